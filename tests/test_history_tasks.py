"""Test how player histories are partitioned across Spark tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from matchform.operators.history import Timeline, inactivity_flag
from matchform.session import TASK_ROWS


def test_partition_size_stays_bounded_for_large_input(spark, configure):
    configure(TASK_ROWS, 10_000)
    columns = [
        "id % 5000 AS player_id",
        "DATE'2020-01-01' AS pseudo_date",
        "1 AS match_num",
        "id AS match_id",
    ]
    features_df = Timeline().before_events(
        spark.range(100_000).selectExpr(*columns), {"rusty": inactivity_flag(60)}
    )
    stats = features_df.groupBy(spark_partition_id()).agg(
        count("*").alias("size"), F.sum("rusty").alias("firsts")
    )
    stats = stats.collect()
    assert (
        max(row.size for row in stats) < 15_000
        and sum(row.firsts for row in stats) == 5_000
    )
