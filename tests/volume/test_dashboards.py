"""Shuffle volume tests for the dashboards."""

from bouncebook.dashboards.segments import nsf_rate_cube
from tests.comparison import values
from tests.volume.measuring import LONG_ID, ROW_COUNT, measure_shuffle_ratio


def test_cube_does_not_shuffle_loans_per_grouping_set(spark):
    report = spark.range(ROW_COUNT, numPartitions=2).selectExpr(
        f"{LONG_ID} AS loan_id",
        "explode(array('2024', '2025')) AS posted_year",
        "'retail' AS industry",
        "string(NULL) AS province",
        "'3' AS risk_group_combined",
        "true AS is_nsf",
        "'NSF' AS pymt_type",
        "1 AS amount",
    )
    cube = nsf_rate_cube(report)
    cells, shuffle_ratio = measure_shuffle_ratio(
        spark, lambda: values(cube, "rolled_up", "nsf_loan_count")
    )
    assert cells == [
        (grouping_id, ROW_COUNT) for grouping_id in sorted([*range(8), *range(16)])
    ]
    assert shuffle_ratio < 4
