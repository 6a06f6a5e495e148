"""Input table schemas and the column groups shared across jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from matchform.functions.literals import quoted

# Per side: aces, double faults, serve points, first serves in, points won on first and on second serve, serve games,
# break points saved and faced.
SERVE_COUNTS = (
    "ace",
    "df",
    "svpt",
    "1stin",
    "1stwon",
    "2ndwon",
    "svgms",
    "bpsaved",
    "bpfaced",
)
SERVE_COLUMNS = tuple(f"{side}_{stat}" for side in "wl" for stat in SERVE_COUNTS)

# Pre-match training features, each computed as side A minus side B.
NUMERIC_FEATURES = (
    "combined_elo_diff",
    "ace_pct_diff",
    "fatigue_10d_diff",
    "year_fatigue_diff",
    "prime_age_diff",
    "raw_age_diff",
    "prime_height_diff",
    "service_advantage_diff",
)
CATEGORIES = ("rusty_diff", "best_of")
INDICATED_VALUES = {"rusty_diff": (0, 1), "best_of": (5,)}
INDICATORS = tuple(
    f"{column}_{value}"
    for column, values in INDICATED_VALUES.items()
    for value in values
)
COMPONENTS = tuple(f"pc{number}" for number in range(1, 8))
# Seven principal components are stored, but the models use only the first six.
MODEL_FEATURES = (*COMPONENTS[:6], *INDICATORS)

LABEL = "log_target"
POINTS_SHARE = "playera_points_won_pct"
TARGETS = {LABEL: "int", POINTS_SHARE: "double", "minutes": "double"}


class SchemaError(ValueError):
    """Raised when an input column is missing or has the wrong type."""


class Table(NamedTuple):
    """A table name and the SQL type of each of its columns."""

    name: str
    columns: Mapping[str, str]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quoted(name)} {dtype}" for name, dtype in self.columns.items()
        )

    def check(self, df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
        """Select the declared columns of ``df``, or raise ``SchemaError`` listing every missing or mistyped column.

        ``extra_columns`` are also required and selected, but their types are not validated.
        """
        actual_types = dict(df.dtypes)
        required = list(dict.fromkeys([*self.columns, *extra_columns]))
        errors = [
            (
                f"{name} is {actual_types[name]}, expected {dtype}"
                if name in actual_types
                else f"{name} is missing"
            )
            for name, dtype in self.columns.items()
            if actual_types.get(name) != dtype
        ]
        errors += [
            f"{name} is missing"
            for name in required[len(self.columns) :]
            if name not in actual_types
        ]
        if errors:
            raise SchemaError(f"{self.name}: " + "; ".join(errors))
        return (
            df
            if list(actual_types) == required
            else df.selectExpr(*map(quoted, required))
        )


def _build_player_schema(side: str) -> dict[str, str]:
    return {
        f"{side}_id": "bigint",
        f"{side}_seed": "string",
        f"{side}_entry": "string",
        f"{side}_name": "string",
        f"{side}_hand": "string",
        f"{side}_ht": "string",
        f"{side}_age": "double",
        f"{side}_rank": "string",
        f"{side}_rank_points": "string",
    }


_MATCH_IDENTITY = {
    "match_id": "bigint",
    "pseudo_date": "date",
    "match_num": "int",
    "playera_name": "string",
    "playerb_name": "string",
}

RAW_MATCHES = Table(
    "raw_matches",
    {
        "match_id": "bigint",
        "pool_id": "bigint",
        "tourney_id": "string",
        "tourney_name": "string",
        "surface": "string",
        "tourney_level": "string",
        "tourney_date": "string",
        "match_num": "int",
        **_build_player_schema("winner"),
        **_build_player_schema("loser"),
        "score": "string",
        "best_of": "int",
        "round": "string",
        "minutes": "string",
        **dict.fromkeys(SERVE_COLUMNS, "int"),
    },
)
RESULT_FEED = Table(
    "result_feed",
    {
        "delivery_id": "bigint",
        "sent_at": "timestamp",
        "withdrawn": "boolean",
        **RAW_MATCHES.columns,
    },
)
MATCH_CSV_LINES = Table(
    "match_csv_lines",
    {"line_id": "bigint", "file_name": "string", "line_no": "int", "line": "string"},
)
UPCOMING_MATCHES = Table(
    "upcoming_matches",
    {
        "pairing_id": "bigint",
        "pool_id": "bigint",
        "match_date": "date",
        "surface": "string",
        "playera_id": "bigint",
        "playerb_id": "bigint",
    },
)
FEATURE_ROWS = Table(
    "feature_rows",
    {
        **_MATCH_IDENTITY,
        **dict.fromkeys(NUMERIC_FEATURES, "double"),
        "rusty_diff": "double",
        "best_of": "int",
    }
    | TARGETS,
)
REDUCED_ROWS = Table(
    "reduced_rows",
    {**_MATCH_IDENTITY, **dict.fromkeys(COMPONENTS + INDICATORS, "double"), **TARGETS},
)
FORECASTS = Table(
    "forecasts",
    {
        "forecast_id": "bigint",
        "model_name": "string",
        "match_id": "bigint",
        "scored_at": "timestamp",
        "predicted": "int",
        "score": "double",
        LABEL: "int",
    },
)
START_CENTROIDS = Table(
    "start_centroids",
    {"centroid_id": "bigint", "k": "int", **dict.fromkeys(MODEL_FEATURES, "double")},
)
# Jobs also read the ``embedding`` (an array of any numeric type) and ``label`` columns.
EMBEDDINGS = Table("embeddings", {"vec_id": "bigint"})
