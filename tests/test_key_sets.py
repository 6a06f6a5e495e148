"""Test filtering by a key set that is too large to broadcast."""

from matchform.operators.joins import KeySet
from matchform.session import BROADCAST_ROWS


def test_prefilter_drops_most_unmatched_rows_before_join(spark, configure):
    configure(BROADCAST_ROWS, 10)
    df = spark.range(20_000)
    keys = KeySet(spark.range(0, 20_000, 10).selectExpr("int(id) AS id"), n_tasks=3)
    assert keys.roughly_in(df).count() < 4_000
    assert sorted(row.id for row in keys.exactly_in(df).collect()) == list(
        range(0, 20_000, 10)
    )
