"""Extract values from the JSON columns of credit decisions and merchants."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    to_json,
    when,
    xxhash64,
)

from bouncebook.functions.numbers import safe_cast

# The dot is part of the key, not a nested field separator.
SALES_KEY = "merchant.average_monthly_sales"
LEGAL_ADDRESS_KEY = "legal_business_address"

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_QUOTED_DECIMAL = r'^"([+-]?[0-9]+(?:\.[0-9]+)?)"$'


def _extract_top_level_value(
    json_col: Column | str, key: str, data_type: str
) -> Column:
    """Return the value of a top-level JSON key, or null if the JSON is malformed.

    Other keys are skipped without being materialized. Spark stops parsing after the first value
    and ignores trailing text. To detect it, the document is parsed as the first element of an
    array whose second element must be a sentinel containing the document's checksum.
    """
    checksum = xxhash64(json_col)
    wrapped = concat(
        lit("["), json_col, lit(',{"_seal":'), checksum.cast("string"), lit("}]")
    )
    schema = f"array<struct<`{key}`: {data_type}, _seal: bigint>>"
    parsed = from_json(wrapped, schema, _STRICT_JSON)
    # aggregate() only binds the parsed array to a variable, so the JSON is parsed once.
    return aggregate(
        array(),
        parsed,
        lambda acc, _: acc,
        lambda acc: when(get(acc, 1)["_seal"] == checksum, get(acc, 0)[key]),
    )


def monthly_sales(offer_context: Column | str) -> Column:
    """Extract a credit decision's rounded monthly sales.

    Returns null unless the value is a JSON number or a plain decimal string.
    """
    value = to_json(_extract_top_level_value(offer_context, SALES_KEY, "variant"))
    return safe_cast(regexp_replace(value, _QUOTED_DECIMAL, "$1"), "bigint")


def legal_province(addresses: Column | str) -> Column:
    """Return the province of a merchant's first legal address, or null if there is none."""
    legal_addresses = _extract_top_level_value(
        addresses, LEGAL_ADDRESS_KEY, "array<struct<province: string>>"
    )
    return get(legal_addresses, 0)["province"]
