"""Input tables for the tests. All players, results and corrupted values are synthetic."""

from __future__ import annotations

import csv
import hashlib
import io
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq

from matchform.models.training import TrainingSet
from matchform.sources import schemas
from matchform.sources.schemas import (
    COMPONENTS,
    MODEL_FEATURES,
    NUMERIC_FEATURES,
    RAW_MATCHES,
    SERVE_COLUMNS,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}
SENTINEL_ID = 2**62 + 1
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    " Padded ",
    'Ann "Ace" Made, Jr.',
    '"',
    "NA",
    "#1",
    "slash\\",
    "two\nlines",
    "a\r\nb",
]


def to_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named table's declared schema. Missing columns are null."""
    columns = getattr(schemas, name.upper()).columns
    return pa.Table.from_pylist(
        rows,
        pa.schema({column: _ARROW_TYPES[dtype] for column, dtype in columns.items()}),
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    data_dir.mkdir(exist_ok=True)
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(name, rows), data_dir / f"{name}.parquet")
    return str(data_dir)


def result(
    match_id: int,
    winner: int | None,
    loser: int | None,
    day: str | None = "20190107",
    **overrides,
) -> dict:
    """Build a raw match row with its own tournament id, unless ``overrides`` sets one."""
    key_fields = {
        "match_id": match_id,
        "pool_id": 1,
        "tourney_id": f"2019-{match_id}",
        "match_num": 1,
    }
    return (
        key_fields
        | {"tourney_date": day, "winner_id": winner, "loser_id": loser}
        | overrides
    )


def make_delivery(
    delivery_id: int, hour: int, row: dict, withdrawn: bool = False
) -> dict:
    sent_at = datetime(2020, 1, 1, tzinfo=UTC) + timedelta(hours=hour)
    return row | {
        "delivery_id": delivery_id,
        "sent_at": sent_at,
        "withdrawn": withdrawn,
    }


def _make_dirty_result(rng: random.Random, match_id: int) -> dict:
    def maybe_dirty(value, *dirty_values):
        return value if rng.random() < 0.9 else rng.choice([None, *dirty_values])

    tournament = 20 if rng.random() < 1 / 3 else rng.randrange(40)
    start = date(2018, 8, 1) + timedelta(days=7 * tournament + 100 * (tournament > 34))
    players = rng.sample(range(1, 30), 2)
    if rng.random() < 1 / 3:
        players = rng.sample([SENTINEL_ID, rng.choice([1, players[0]])], 2)
    row = result(
        match_id,
        maybe_dirty(players[0], players[1], players[0]),
        maybe_dirty(players[1], players[1]),
        maybe_dirty(
            f"{start:%Y%m%d}",
            "20190230",
            "2019-01-07",
            "00000101",
            f"{start + timedelta(days=1):%Y%m%d}",
        ),
        pool_id=rng.choice([1, 1, 2, 3]),
        tourney_id=maybe_dirty(f"{(start + timedelta(days=14)).year}-{tournament}", "x")
        or f"2018-{tournament}",
        match_num=rng.randrange(12),
        tourney_name=maybe_dirty(
            "US Open" if tournament % 5 == 1 else 'Made-up "Cup", Week 2', "us open"
        ),
        tourney_level=maybe_dirty("GA"[tournament % 2]),
        round=maybe_dirty(rng.choice(["F", "SF", "QF", "QF"]), "f"),
        surface=maybe_dirty(["Hard", "Clay", "Grass"][tournament % 3], "hard", "Clay "),
        score=maybe_dirty("6-4 7-6(5)", "W/O", "", "6-1 2-6\t[10-8] ", "6-4 (3-1 ret"),
        minutes=maybe_dirty(
            str(rng.randrange(50, 200)), "95 min", " 80.5 ", "NaN", "1e2", "-3"
        ),
        best_of=maybe_dirty(rng.choice([3, 5])),
        **{
            name: maybe_dirty(rng.randrange(30) + 60 * ("svpt" in name))
            for name in SERVE_COLUMNS
        },
    )
    for side in ("winner", "loser"):
        row[f"{side}_name"] = maybe_dirty("Zoë Madeup", "", "NA")
        row[f"{side}_hand"] = maybe_dirty(rng.choice("RRL"), "N", "r")
        row[f"{side}_ht"] = maybe_dirty(
            str(rng.randrange(170, 200)), "1,85", "6/1", "185.5 cm", "unknown"
        )
        row[f"{side}_age"] = maybe_dirty(
            rng.uniform(17, 38), float("nan"), float("inf")
        )
        row[f"{side}_rank"] = maybe_dirty(str(rng.randrange(1, 300)), "NR", "12.0")
    return row | (dict.fromkeys(SERVE_COLUMNS, 0) if rng.random() < 0.05 else {})


def _make_csv_line(rng: random.Random, row: dict) -> str | None:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(
        row.get(name) for name in RAW_MATCHES.columns
    )
    line = buffer.getvalue()
    malformed = [
        None,
        "",
        "\r",
        line + "\r",
        line[:60],
        line + ",extra",
        '"' + line,
        ",".join(RAW_MATCHES.columns),
    ]
    return line if rng.random() < 0.7 else rng.choice(malformed)


def _make_model_row(rng: random.Random, match_id: int) -> dict:
    """Build a row for both model tables. A third share a date and match number, and a third share a feature vector."""
    is_hot_key = rng.random() < 1 / 3
    same_features = rng.random() < 1 / 3
    values = [
        0.25 if same_features else rng.gauss(0, 1) * rng.choice([1, 1, 3])
        for _ in NUMERIC_FEATURES
    ]
    rusty, best_of = (
        (0.0, 3)
        if same_features
        else (rng.choice([-1.0, 0.0, 1.0, None]), rng.choice([3, 5, None]))
    )
    match_date = date(2020, 1, 1) + timedelta(
        days=75 if is_hot_key else rng.randrange(100)
    )
    return {
        "match_id": match_id,
        "pseudo_date": match_date if rng.random() < 0.97 else None,
        "match_num": 1 if is_hot_key else rng.randrange(5),
        "playera_name": rng.choice(_EDGE_CASE_NAMES),
        **dict(zip(NUMERIC_FEATURES, values)),
        **dict(zip(COMPONENTS, values)),
        "raw_age_diff": values[5] if rng.random() < 0.97 else None,
        "rusty_diff": rusty,
        "best_of": best_of,
        **{
            "rusty_diff_0": float(rusty == 0),
            "rusty_diff_1": float(rusty == 1),
            "best_of_5": float(best_of == 5),
        },
        "log_target": int(values[0] + rng.gauss(0, 1) > 0),
        "playera_points_won_pct": (
            0.5 + 0.03 * values[0] + rng.gauss(0, 0.05) if rng.random() < 0.95 else None
        ),
    }


def _make_forecast(rng: random.Random, forecast_id: int) -> dict:
    model = rng.choice(
        [
            "busy",
            "busy",
            "busy",
            "Busy",
            "it's ${odd}",
            "it's ${odd}",
            "constant",
            "only wins",
        ]
    )
    label = 1 if model == "only wins" else rng.choice([0, 0, 1, 1, None])
    score = 0.5 if model == "constant" else round(rng.gauss(label or 0, 1), 2)
    return {
        "forecast_id": forecast_id,
        "model_name": model,
        "match_id": rng.randrange(100),
        "scored_at": datetime(2023, 1, 30, tzinfo=UTC)
        + timedelta(hours=rng.randrange(100)),
        "predicted": int(score > 0.5) if rng.random() < 0.95 else None,
        "score": score if rng.random() < 0.95 else None,
        "log_target": label,
    }


def make_skewed_tables() -> dict[str, list[dict]]:
    """Build all tables with dirty, skewed data: one pool, tournament, player, day and model holds a third or more."""
    rng = random.Random(7)
    updated_ids = [
        rng.choice([5, rng.randrange(700), rng.randrange(700)]) for _ in range(150)
    ]
    feed = [
        make_delivery(
            i,
            rng.randrange(5),
            _make_dirty_result(rng, match_id),
            withdrawn=rng.random() < 0.2,
        )
        for i, match_id in enumerate(updated_ids)
    ]
    lines = [_make_csv_line(rng, _make_dirty_result(rng, i)) for i in range(150)]
    pairings = [
        {
            "pairing_id": i,
            "pool_id": rng.choice([1, 1, 2, 9]),
            "match_date": (
                date(2018, 7, 25) + timedelta(days=rng.randrange(420))
                if i % 20
                else None
            ),
            "surface": rng.choice(["Hard", "Clay", "clay", None]),
            "playera_id": rng.choice(
                [SENTINEL_ID, rng.randrange(1, 33), rng.randrange(1, 33)]
            ),
            "playerb_id": rng.choice([1, None, *range(1, 12)]),
        }
        for i in range(200)
    ]
    model_rows = [_make_model_row(rng, 2**60 + i) for i in range(500)]
    forecasts = [_make_forecast(rng, i) for i in range(1_500)]
    centres = [[rng.gauss(0, 1) for _ in MODEL_FEATURES] for _ in range(40)]
    by_k = {
        2: [centres[0], [900.0] * 9],
        3: [centres[1], centres[2], centres[1]],
        12: centres[:12],
        25: centres[15:],
    }
    return {
        "raw_matches": [_make_dirty_result(rng, match_id) for match_id in range(600)],
        "result_feed": feed + feed[:10],
        "match_csv_lines": [
            {"line_id": i, "file_name": "made-up.csv", "line_no": i + 1, "line": line}
            for i, line in enumerate([",".join(RAW_MATCHES.columns), *lines])
        ],
        "upcoming_matches": pairings,
        "feature_rows": model_rows,
        "reduced_rows": model_rows,
        "forecasts": forecasts + forecasts[:50],
        "start_centroids": [
            {"centroid_id": 100 * k - i, "k": k, **dict(zip(MODEL_FEATURES, centroid))}
            for k, centroids in by_k.items()
            for i, centroid in enumerate(centroids)
        ],
    }


def make_feature_df(spark, x: np.ndarray, labels: np.ndarray, first_id: int = 0):
    """Build a DataFrame with ``match_id``, ``label`` and feature columns ``x0``, ``x1``, etc."""
    columns = {
        f"x{i}": np.ascontiguousarray(values, float) for i, values in enumerate(x.T)
    }
    ids = np.arange(first_id, first_id + len(x))
    return spark.createDataFrame(
        pa.table({"match_id": ids, "label": np.asarray(labels, np.int32), **columns})
    )


def make_training_set(
    spark, x: np.ndarray, labels: np.ndarray, n_folds: int = 1
) -> TrainingSet:
    df = make_feature_df(spark, x, labels)
    return TrainingSet(df, df.columns[2:], "label", n_folds, n_rows=len(x))


def collect_folds(training_set: TrainingSet) -> np.ndarray:
    return training_set.rows.toArrow().sort_by("id")["fold"].to_numpy()


def make_rings(n_samples: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Generate two concentric rings, which are not linearly separable."""
    rng = np.random.default_rng(seed)
    labels = rng.integers(0, 2, n_samples)
    angles = rng.uniform(0, 2 * np.pi, n_samples)
    radii = 0.7 + 1.3 * labels + rng.normal(0, 0.12, n_samples)
    return np.column_stack([radii * np.cos(angles), radii * np.sin(angles)]), labels


def model_table(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Return a chronological 80/20 train/test split of ``reduced_rows``, using an in-memory sort."""
    table = pq.read_table(f"{data_dir}/reduced_rows.parquet")
    pdf = table.sort_by(
        [(name, "ascending") for name in ("pseudo_date", "match_num", "match_id")]
    ).to_pandas()
    return pdf[: len(pdf) * 4 // 5], pdf[len(pdf) * 4 // 5 :]


def reference_folds(train: pd.DataFrame) -> np.ndarray:
    """Assign stratified folds round-robin, ordering each class by the MD5 digests of its ids."""
    ordered = train.sort_values(
        "match_id",
        key=lambda ids: [hashlib.md5(f"42:{i}".encode()).hexdigest() for i in ids],
    )
    return (ordered.groupby("log_target").cumcount() % 5)[train.index].to_numpy()


def get_feature_matrix(pdf: pd.DataFrame) -> np.ndarray:
    return pdf[list(MODEL_FEATURES)].to_numpy()
