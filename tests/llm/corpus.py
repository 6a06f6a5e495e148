"""Small corpora for the tests. All texts are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from functools import cache

import pyarrow as pa
import pyarrow.parquet as pq

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "an ber ción do el fü gra is ka lo mè nu or pi".split()
# The operators' output and temporary column names. Input columns with these names must not affect results.
COLLIDING_COLUMN_NAMES = (
    "_row _found _document _id _rank _judged doc tag bucket row range fingerprint hashes identity part ids "
    "seed step cells others start length spans item_ids n_words n_hit KEPT shard slot matches longest_repeat"
).split()


def generate_text(n_words: int, seed: int) -> str:
    """Generate random pseudo-words in which repeated phrases are rare."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    )


@cache
def odd_documents() -> tuple[tuple[int | None, str | None], ...]:
    """Return edge cases: nulls, empty and very long texts, unusual characters, extreme ids, duplicate ids and rows."""
    return (
        (901, None),
        (902, ""),
        (903, " \t\r\n\x0b\x0c "),
        (904, "one"),
        (905, "ÉCOLE İstanbul ǅ no-break em line \x00nul \x1cfs 🎾🎾 中文, DON'T"),
        (906, generate_text(70_000, 906)),
        (907, "x" * 50_000),
        (None, generate_text(30, 908)),
        (None, None),
        (909, generate_text(40, 909)),
        (909, generate_text(40, 909)),
        (909, generate_text(25, 910)),
        (-(2**63), generate_text(12, 911)),
        (2**63 - 2, "  leading and trailing\n\n"),
    )


def documents(spark, pairs, clashing: bool = False):
    ids, texts = zip(*pairs) if pairs else ((), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
    }
    extra = dict.fromkeys(
        [*COLLIDING_COLUMN_NAMES, "odd.name"] if clashing else [],
        pa.array(["x"] * len(ids), pa.string()),
    )
    return spark.createDataFrame(pa.table(columns | extra))


def benchmark(spark, pairs):
    return documents(spark, pairs).withColumnRenamed("doc_id", "item_id")


def read_sample_table(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_TABLE)


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def windows(words: list[str], length: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(length))))


def collect_multiset(df, *columns: str) -> Counter:
    """Collect rows into a Counter for order-independent comparison, converting lists to tuples."""
    rows = df.select(*columns or df.columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )
