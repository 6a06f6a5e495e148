"""Match-level jobs: ingestion, merging, validation, cleaning and reshaping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from matchform.functions.parsing import parse_season
from matchform.operators.cleaning import (
    FILL_RULES,
    clean,
    mark_unknown_hands,
    with_parsed_score,
    with_validation_errors,
)
from matchform.operators.features import (
    FORM_COUNTS,
    ORIENTED_COLUMNS,
    PHYSIQUE,
    POINTS_COLUMNS,
    distances_from_mean,
    pooled_means,
)
from matchform.operators.feed import latest_deliveries, not_outdated, standing_results
from matchform.operators.imputation import fill_report
from matchform.operators.sides import (
    SERVE_MEASURES,
    to_player_ab,
    to_appearances,
    with_points_share,
)
from matchform.session import materialize
from matchform.sources.csv_files import NULL_VALUES, parse_lines, read_csv, read_lines
from matchform.sources.inference import InferredCsv
from matchform.sources.schemas import MATCH_CSV_LINES, RAW_MATCHES, RESULT_FEED, Table
from matchform.sources.stored import Output
from matchform.sources.tables import holds, load


def _load_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    table_exists = holds(spark, data_dir, MATCH_CSV_LINES)
    return (
        load(spark, data_dir, MATCH_CSV_LINES)
        if table_exists
        else read_lines(spark, data_dir)
    )


def ingest_match_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw CSV lines into typed match records and reject malformed lines.

    ``data_dir`` contains either the raw lines table or ``*.csv`` files with headers. Accepted rows are written to
    ``raw_matches``, and the rest to ``rejected_lines`` with their file name, line number and text. Returns every data
    line with its status.
    """
    parsed_df = parse_lines(_load_csv_lines(spark, data_dir), RAW_MATCHES)
    parsed_df = materialize(
        parsed_df.withColumn("line", expr("if(status = 'ok', NULL, line)"))
    )
    Output(spark, output, "ingest").publish(
        raw_matches=parsed_df.where("status = 'ok'").drop(
            "status", *MATCH_CSV_LINES.columns
        ),
        rejected_lines=parsed_df.where("status = 'rejected'").select(
            *MATCH_CSV_LINES.columns
        ),
    )
    return parsed_df.drop("line_no", "line")


def infer_csv_types(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    missing: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Load CSV files with an unknown schema, inferring the narrowest type that fits all values of each column.

    ``data_dir`` contains either the raw lines table or ``*.csv`` files with headers. Accepted lines are written to
    ``typed_rows`` and the rest to ``rejected_lines``. Returns each column's type, counts and min/max values, which are
    also written to ``column_types`` along with the column's name in ``typed_rows``.
    """
    inferred_csv = InferredCsv(_load_csv_lines(spark, data_dir), missing)
    typed_df = inferred_csv.rows()
    rejected_df = inferred_csv.rejected()
    # Parquet does not support an empty schema.
    typed_df = typed_df if typed_df.columns else rejected_df.select("line_id").limit(0)
    sink = Output(spark, output, "inferred")
    return sink.publish(
        column_types=inferred_csv.report(),
        typed_rows=typed_df,
        rejected_lines=rejected_df,
    ).drop("stored_as")


def import_archive(
    spark: SparkSession, data_dir: str, output: str | None = None, *, pool_id: int = 1
) -> DataFrame:
    """Import one circuit's historical CSV results, which have no match or pool IDs, into ``raw_matches``.

    Columns are resolved by name regardless of order or case, and extra columns are ignored. Each match gets a new ID.
    """
    csv_columns = {
        name: dtype
        for name, dtype in RAW_MATCHES.columns.items()
        if name not in ("match_id", "pool_id")
    }
    archive_df = read_csv(spark, data_dir, Table("archive", csv_columns))
    keyed_df = archive_df.selectExpr(
        "monotonically_increasing_id() AS match_id", f"{pool_id:d}L AS pool_id", "*"
    )
    return Output(spark, output, "archive").publish(raw_matches=keyed_df)


def merge_result_feed(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the latest feed delivery for each match to the stored match table as an upsert or delete.

    The first run copies the input matches to ``raw_matches`` under ``output``; the merge itself writes only matches
    in the feed. ``versions`` tracks the latest delivery per match, including withdrawals, so stale deliveries that
    arrive late are ignored. Returns the merged table with each row's ``origin``: kept, updated or inserted.
    """
    raw_df = load(spark, data_dir, RAW_MATCHES)
    feed_df = load(spark, data_dir, RESULT_FEED)
    sink = Output(spark, output, "merge")
    target, versions = (
        sink.table(name, key=["match_id"]) for name in (RAW_MATCHES.name, "versions")
    )
    if not target.exists():
        target.replace(raw_df)
    existing_df = target.read().selectExpr("match_id", "'updated' AS origin")
    changes_df = latest_deliveries(feed_df)
    changes_df = materialize(
        not_outdated(changes_df, versions.read()) if versions.exists() else changes_df
    )
    # Write versions first: after a failure between the writes, a retry applies these changes but not stale ones.
    versions.upsert(
        changes_df.select("match_id", "sent_at", "delivery_id", "withdrawn")
    )
    target.upsert(standing_results(changes_df), deleted=changes_df.where("withdrawn"))
    origins_df = (
        changes_df.select("match_id")
        .join(existing_df, "match_id", "left")
        .fillna({"origin": "inserted"})
    )
    return target.read().join(origins_df, "match_id", "left").fillna({"origin": "kept"})


def validate_matches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate matches against the assumptions of the feature job.

    Valid matches are written to ``raw_matches``. Each invalid match is written once to ``quarantine`` with all its
    validation errors. Returns one row per match and error.
    """
    validated_df = with_validation_errors(load(spark, data_dir, RAW_MATCHES))
    quarantine_df = Output(spark, output, "validate").publish(
        quarantine=validated_df.where("size(problems) > 0"),
        raw_matches=validated_df.where("size(problems) = 0").drop("problems"),
    )
    return quarantine_df.selectExpr(
        "match_id", "explode(problems) AS problem", "pool_id", "tourney_id"
    )


def clean_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw match columns and impute missing values with maxima, medians, modes and constants."""
    return clean(load(spark, data_dir, RAW_MATCHES))


def fill_value_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the null count, unparseable count and fill value of each imputed column."""
    return fill_report(load(spark, data_dir, RAW_MATCHES), FILL_RULES)


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise free-text scores and derive the winner's margin in games."""
    return with_parsed_score(load(spark, data_dir, RAW_MATCHES)).select(
        "match_id", "clean_score", "game_diff"
    )


def orient_sides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign winner and loser to sides A and B by a deterministic hash, so the outcome can be used as a label."""
    return to_player_ab(with_parsed_score(clean_matches(spark, data_dir))).selectExpr(
        *ORIENTED_COLUMNS
    )


def points_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the regression target: each side's share of all points played."""
    imputed_df = clean(load(spark, data_dir, RAW_MATCHES), FORM_COUNTS)
    return with_points_share(to_player_ab(imputed_df)).select(
        "match_id", *POINTS_COLUMNS
    )


def player_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot matches to one row per player and match, without imputing serve and return counts."""
    matches_df = mark_unknown_hands(
        clean(load(spark, data_dir, RAW_MATCHES), columns=())
    )
    bigint_casts = {name: expr(f"bigint({name})") for name in FORM_COUNTS}
    appearances_df = to_appearances(
        matches_df.withColumns({**bigint_casts, "season": parse_season("tourney_id")}),
        ["match_id", "pool_id", "season", "tourney_date"],
        {"hand": ("winner_hand", "loser_hand"), **SERVE_MEASURES},
    )
    base_columns = [
        "match_id",
        "won",
        "pool_id",
        "player_id",
        "opponent_id",
        "season",
        "tourney_date",
        "hand",
    ]
    return appearances_df.select(
        *base_columns, "serve_points", "serve_won", "return_points", "return_won"
    )


def prime_age_height(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute deviation of each player's age and height from the mean over all appearances."""
    physique_columns = [column for columns in PHYSIQUE.values() for column in columns]
    matches_df = clean(load(spark, data_dir, RAW_MATCHES), physique_columns)
    value_columns = {**PHYSIQUE, **distances_from_mean(pooled_means(matches_df))}
    return to_appearances(matches_df, ["match_id"], value_columns).select(
        "match_id", "won", *value_columns
    )
