"""License text detection by diagonal voting, using only built-in Spark functions.

Each word n-gram in a document is hashed and joined to the template n-grams with the same hash. Each
match votes for its *diagonal*: its position in the document minus its position in the template. A
verbatim copy puts all its votes on one diagonal, and each inserted or deleted word shifts later
votes to an adjacent diagonal. Nearby diagonals are therefore merged into spans, and each span is
verified against the actual words.
"""

import re
import string
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    flatten,
    get,
    inline,
    lag,
    least,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    translate,
    when,
    xxhash64,
)

from bouncebook.llm.corpus import ROW_KEY, Corpus
from bouncebook.llm.license_templates import TEMPLATES, LicenseTemplate

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MAX_TEMPLATE_WORDS = 1_000_000

_WORDS_PER_DRIFT = 8
_SPAN_GROUP_KEY = [*ROW_KEY, "template", "label", "template_words"]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    gram_words: int = 3,
    min_coverage: float = 0.8,
) -> DataFrame:
    """Add ``n_words`` and ``license_spans``, the template matches sorted by position.

    Each span has zero-based ``first_word`` and ``last_word``, the ``template`` and its ``label``,
    and ``coverage``: the fraction of the template's words matched in order. Diagonals are merged
    if they differ by at most one word per eight template words, so a short name must match exactly
    and produces one span per occurrence. Letters A to Z are lowercased, and non-alphanumeric ASCII
    characters separate words. A null or empty text has no words and no spans. Rows with a null or
    duplicate id are each scanned using their own text.

    Raises:
        ValueError: If the templates, which are broadcast, total zero or over a million words.
    """
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.lower())) for template in templates
    ]
    if not 0 < sum(lengths) <= MAX_TEMPLATE_WORDS:
        raise ValueError(
            f"the templates must have 1 to {MAX_TEMPLATE_WORDS} words together"
        )
    widths = sorted({min(length, gram_words) for length in lengths if length})

    corpus = Corpus.of(documents)
    template_ngrams = _build_template_ngrams(documents, templates, widths)
    votes = _explode_ngrams(corpus.texts(), widths).join(
        broadcast(template_ngrams), ["hash", "width"]
    )
    spans = _verify_spans(
        _merge_diagonals(_group_votes_by_diagonal(votes)), min_coverage
    )
    span = struct("first_word", "last_word", "template", "label", "coverage")
    matches = spans.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(span)).alias("license_spans")
    )

    with_word_count = documents.withColumn("n_words", size(_words()).cast("long"))
    with_spans = replace(corpus, documents=with_word_count).attach(matches)
    return with_spans.withColumn("license_spans", coalesce("license_spans", array()))


def _words() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    lowercased = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowercased, lit(WORD_PATTERN), 0)


def _explode_ngrams(df: DataFrame, widths: list[int]) -> DataFrame:
    """Explode ``text`` into n-gram rows with ``position``, ``width``, ``hash`` and ``gram``."""
    other_cols = [name for name in df.columns if name != "text"]
    shifted_words = [
        F.slice("words", shift + 1, size("words")).alias(f"w{shift}")
        for shift in range(widths[-1])
    ]
    word_cols = [col("ahead")[f"w{shift}"] for shift in range(widths[-1])]
    hashes = [
        struct(lit(width).alias("width"), xxhash64(*word_cols[:width]).alias("hash"))
        for width in widths
    ]
    ngram = concat_ws(" ", F.slice(array(*word_cols), 1, col("width")))
    return (
        df.select(*other_cols, _words().alias("words"))
        .select(
            *other_cols,
            posexplode(arrays_zip(*shifted_words)).alias("position", "ahead"),
        )
        .select("*", inline(array(*hashes)))
        .select(*other_cols, "position", "width", "hash", ngram.alias("gram"))
    )


def _build_template_ngrams(
    documents: DataFrame, templates: Sequence[LicenseTemplate], widths: list[int]
) -> DataFrame:
    """Return each template's maximum-width n-grams, or the whole template if it is shorter."""
    template_structs = array(*[struct(*map(lit, template)) for template in templates])
    templates_df = (
        documents.sparkSession.range(1, numPartitions=1)
        .select(inline(template_structs))
        .toDF("template", "label", "text")
        .withColumn("template_words", size(_words()))
    )
    return (
        _explode_ngrams(templates_df, widths)
        .filter(col("width") == least("template_words", lit(widths[-1])))
        .filter("position + width <= template_words")
        .withColumnsRenamed({"position": "place", "gram": "expected"})
    )


def _group_votes_by_diagonal(votes: DataFrame) -> DataFrame:
    """Collect the votes on each diagonal, at most one per template position."""
    vote = struct(
        "position", "place", "width", (col("gram") == col("expected")).alias("true")
    )
    diagonal = (col("position") - col("place")).alias("diagonal")
    return votes.groupBy(*_SPAN_GROUP_KEY, diagonal).agg(
        collect_set(vote).alias("votes")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    window = Window.partitionBy(*_SPAN_GROUP_KEY).orderBy("diagonal")
    gap = col("diagonal") - lag("diagonal").over(window)
    return (
        diagonals.withColumn("apart", gap > col("template_words") / _WORDS_PER_DRIFT)
        .withColumn("span", count_if("apart").over(window))
        .groupBy(*_SPAN_GROUP_KEY, "span")
        .agg(sort_array(flatten(collect_list("votes"))).alias("votes"))
    )


def _verify_spans(spans: DataFrame, min_coverage: float) -> DataFrame:
    """Keep spans whose coverage is at least ``min_coverage``.

    A vote counts only if its words match exactly and it advances in both document and template.
    """

    def make_state(doc_pos: Column, template_pos: Column, covered: Column) -> Column:
        return struct(
            doc_pos.alias("position"),
            template_pos.alias("place"),
            covered.alias("covered"),
        )

    def add_vote(acc: Column, vote: Column) -> Column:
        is_in_order = (vote["position"] > acc["position"]) & (
            vote["place"] > acc["place"]
        )
        step = when(acc["covered"] > 0, vote["place"] - acc["place"])
        covered = acc["covered"] + least(step, vote["width"])
        return when(
            is_in_order, make_state(vote["position"], vote["place"], covered)
        ).otherwise(acc)

    first_vote = get("votes", 0)
    return (
        spans.withColumn("votes", F.filter("votes", lambda vote: vote["true"]))
        .withColumn(
            "chain", aggregate("votes", make_state(lit(-1), lit(-1), lit(0)), add_vote)
        )
        .select(
            *_SPAN_GROUP_KEY,
            first_vote["position"].cast("long").alias("first_word"),
            (col("chain.position") + first_vote["width"] - 1)
            .cast("long")
            .alias("last_word"),
            (col("chain.covered") / col("template_words")).alias("coverage"),
        )
        .filter(col("coverage") >= min_coverage)
    )
