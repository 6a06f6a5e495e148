"""Job that clusters players by their serve and return statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, expr, struct

from matchform.models.kmeans import CentreSet, assign, fit_kmeans
from matchform.models.training import TrainingSet
from matchform.operators.cleaning import get_valid_matches
from matchform.operators.moments import moments
from matchform.operators.sides import serve_pairs, to_appearances
from matchform.operators.transforms import standardize
from matchform.session import materialize
from matchform.sources.schemas import RAW_MATCHES
from matchform.sources.stored import Output
from matchform.sources.tables import load

# Numerator and denominator of each rate, from the player's and the opponent's serve counts.
PROFILE_RATES = {
    "ace_rate": ("{own}_ace", "{own}_svpt"),
    "double_fault_rate": ("{own}_df", "{own}_svpt"),
    "first_in_rate": ("{own}_1stin", "{own}_svpt"),
    "first_won_rate": ("{own}_1stwon", "{own}_1stin"),
    "second_won_rate": ("{own}_2ndwon", "{own}_svpt - {own}_1stin"),
    "return_won_rate": (
        "{other}_svpt - {other}_1stwon - {other}_2ndwon",
        "{other}_svpt",
    ),
}
_SERVE_COUNT_COLUMNS = [
    f"{side}_{stat}"
    for side in "wl"
    for stat in ("ace", "df", "svpt", "1stin", "1stwon", "2ndwon")
]


def build_player_profiles(raw_matches: DataFrame, min_matches: int) -> DataFrame:
    """Aggregate each player's serve and return rates over valid matches with complete serve counts.

    Players with fewer than ``min_matches`` such matches or with any null rate are dropped.
    """
    matches = get_valid_matches(raw_matches).dropna(subset=_SERVE_COUNT_COLUMNS)
    matches = matches.withColumns(
        {name: expr(f"bigint({name})") for name in _SERVE_COUNT_COLUMNS}
    )
    terms = {
        f"{name}_part": numerator for name, (numerator, _) in PROFILE_RATES.items()
    }
    terms |= {
        f"{name}_whole": denominator for name, (_, denominator) in PROFILE_RATES.items()
    }
    rates = (
        expr(f"try_divide(sum({name}_part), greatest(sum({name}_whole), 0)) {name}")
        for name in PROFILE_RATES
    )
    by_player = to_appearances(matches, [], serve_pairs(**terms)).groupBy("player_id")
    return (
        by_player.agg(count("*").alias("n_matches"), *rates)
        .where(col("n_matches") >= min_matches)
        .dropna()
    )


def play_style_clusters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    k: int = 8,
    min_matches: int = 5,
) -> DataFrame:
    """Cluster players into at most ``k`` styles using the best of ten k-means runs on standardized profiles.

    Writes and returns ``profiles`` with cluster assignments. Also writes cluster sizes and mean rates to ``styles``.
    """
    rate_cols = list(PROFILE_RATES)
    profiles = materialize(
        build_player_profiles(load(spark, data_dir, RAW_MATCHES), min_matches)
    )
    summary = moments(profiles, rate_cols)
    scaled = standardize(
        profiles.withColumn("profile", struct(*profiles.columns)), summary
    )
    centres = CentreSet(0, [], [])
    if n_clusters := profiles.select(*rate_cols).distinct().limit(k).count():
        with TrainingSet(
            scaled, rate_cols, key="player_id", n_rows=summary.n
        ) as training:
            centres = fit_kmeans(training, [n_clusters])[0].centre_set
    assigned = assign(scaled, rate_cols, centres).selectExpr(
        "profile.*", "int(centroid_id) cluster_no", "squared_distance"
    )
    writer = Output(spark, output, "styles")
    saved_profiles = writer.publish(profiles=assigned)
    means = (avg(name).alias(name) for name in rate_cols)
    writer.publish(
        styles=saved_profiles.groupBy("cluster_no").agg(
            count("*").alias("n_players"), *means
        )
    )
    return saved_profiles
