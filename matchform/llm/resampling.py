"""Select documents that resemble a target corpus by importance resampling on hashed n-grams (Xie et al., 2023).

Web text has many duplicate lines, and a document's features are those of its lines plus the n-grams that cross a line
break. Texts are therefore split into lines, and each distinct line is hashed and weighted once. Its feature counts are
multiplied by its occurrences, and its weight is joined back to the documents. Cross-line n-grams are added per document.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    col,
    concat,
    conv,
    count,
    explode,
    floor,
    lit,
    ln,
    monotonically_increasing_id,
    sha2,
    split,
    struct,
    substring,
    transform,
    unhex,
)

from matchform.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    from_binary,
    ranges,
    to_binary,
    with_arrow_columns,
)
from matchform.llm.columns import (
    decodable_text,
    unique_column_name,
    doc_id_nulls_last,
    repartition_if_small,
    text_or_empty,
)
from matchform.llm.prefix_sums import prefix_sums, with_row_keys
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.staging import StagedTable
from matchform.llm.words import ASCII_NON_ALPHANUMERIC, Words
from matchform.operators.joins import with_group_aggregates

MAX_BUCKETS = 1 << 22
UNITS_PER_NAT = 1000
"""Fixed-point scale. Weights and scores are integers, so their sums do not depend on summation order."""

_SPACE = pa.scalar(b" ", pa.large_binary())
_TOTALS = ("n_words", "n_features", "weight")


@dataclass(frozen=True)
class HashedNgrams:
    """Feature hasher that assigns space-joined n-grams of 1 to ``longest`` words to buckets by CRC-32.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased.
    """

    longest: int = 2
    n_buckets: int = 10_000

    def __post_init__(self) -> None:
        if self.longest < 1 or not 1 <= self.n_buckets <= MAX_BUCKETS:
            raise ValueError(
                f"features have at least one word, and there are 1 to {MAX_BUCKETS} buckets"
            )

    @property
    def dtype(self) -> np.dtype:
        return np.min_scalar_type(self.n_buckets)

    def buckets(self, words: Words, crossing_only: bool = False) -> pa.Array:
        """Return each text's bucket ids, packed as ``dtype``. ``crossing_only`` limits them to cross-line n-grams."""
        word_ids, vocabulary = words.encode(fold_case=True)
        line_numbers = words.line_numbers() if crossing_only else None
        all_starts = []
        all_buckets = []
        for length in range(1 + crossing_only, self.longest + 1):
            starts = ranges(words.bounds[:-1], np.maximum(words.counts - length + 1, 0))
            if crossing_only:
                starts = starts[
                    line_numbers[starts] != line_numbers[starts + length - 1]
                ]
            ngram_ids, ngrams = word_ids, vocabulary
            if length > 1:
                parts = (
                    vocabulary.take(word_ids[starts + offset])
                    for offset in range(length)
                )
                encoded = pc.binary_join_element_wise(
                    *parts, _SPACE
                ).dictionary_encode()
                ngram_ids = encoded.indices.to_numpy()
                ngrams = encoded.dictionary
            checksums = np.fromiter(
                map(zlib.crc32, ngrams.to_numpy(zero_copy_only=False)),
                np.int64,
                len(ngrams),
            )
            all_buckets.append(
                (checksums % self.n_buckets).astype(self.dtype)[ngram_ids]
            )
            all_starts.append(starts)
        starts = np.concatenate(all_starts)
        order = np.argsort(starts, kind="stable")
        return to_binary(
            np.concatenate(all_buckets)[order],
            np.searchsorted(starts, words.bounds, sorter=order),
        )


def _lines() -> Column:
    return array_remove(split("text", "\n"), "")


def _digest(text: Column) -> Column:
    """Return a 128-bit hash of the text for use as a join key."""
    return unhex(substring(sha2(text, 256), 1, 32))


def _texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    return repartition_if_small(
        docs.select(*extra_columns, decodable_text().alias("text"))
    )


def _aggregate_distinct_lines(texts: DataFrame, features: HashedNgrams) -> DataFrame:
    """Return one row per distinct ``line`` digest, with its ``occurrences``, ``n_words`` and feature ``buckets``."""

    def extract_features(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"], ASCII_NON_ALPHANUMERIC)
        return [words.counts, features.buckets(words)]

    line_counts = (
        texts.select(explode(_lines()).alias("text"))
        .groupBy("text")
        .agg(count("*").alias("occurrences"))
    )
    keyed = line_counts.withColumn("line", _digest(col("text")))
    return with_arrow_columns(
        keyed, "text", extract_features, "n_words long, buckets binary", drop=["text"]
    )


def _with_cross_line_ngrams(texts: DataFrame, features: HashedNgrams) -> DataFrame:
    """Replace ``text`` with the ``buckets`` of its n-grams that cross a line break."""
    if features.longest == 1:
        return texts.drop("text").withColumn("buckets", lit(b""))

    def extract_features(chunk: pa.RecordBatch) -> list:
        return [
            features.buckets(
                Words(chunk["text"], ASCII_NON_ALPHANUMERIC), crossing_only=True
            )
        ]

    return with_arrow_columns(
        texts, "text", extract_features, "buckets binary", drop=["text"]
    )


def _bucket_counts(
    lines: DataFrame, cross_line_ngrams: DataFrame, features: HashedNgrams
) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(features.n_buckets, np.int64)
        for chunk in iter_chunks(batches, "buckets"):
            buckets, bounds = from_binary(chunk["buckets"], features.dtype)
            np.add.at(
                counts,
                buckets.astype(np.intp),
                np.repeat(chunk["occurrences"].to_numpy(), np.diff(bounds)),
            )
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    segments = lines.select("buckets", "occurrences").union(
        cross_line_ngrams.select("buckets", lit(1))
    )
    totals = (
        segments.mapInArrow(count_partition, "bucket long, n long")
        .groupBy("bucket")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(features.n_buckets, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def _log_importance_weights(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return each bucket's target-to-corpus log probability ratio, with add-one smoothing, floored to fixed point."""
    ratios = (
        (target + 1.0)
        * (corpus.sum() + len(corpus))
        / ((corpus + 1.0) * (target.sum() + len(target)))
    )
    return np.array(
        [math.floor(UNITS_PER_NAT * math.log(ratio)) for ratio in ratios], np.int64
    )


def importance_weights(
    docs: DataFrame, target: DataFrame, features: HashedNgrams = HashedNgrams()
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``n_words``, ``n_features`` and ``weight`` for every input row.

    The weight is the log-likelihood ratio of the full text's features under ``target`` versus the whole corpus. A null
    or empty text has no features and a weight of 0. Invalid UTF-8 bytes are replaced with U+FFFD. A very long line is
    hashed in full within a single task. Every row is counted and weighted, even if its id is null or duplicated. Other
    columns are ignored. An empty target is treated as a uniform distribution over the buckets, and an empty input
    gives an empty result.
    """
    texts = _texts(docs, "doc_id")
    target_texts = _texts(target)
    lines = StagedTable(_aggregate_distinct_lines(texts, features), "distinct-lines")
    digest_columns = {
        "text_digest": _digest(col("text")),
        "lines": transform(_lines(), _digest),
    }
    doc_features = _with_cross_line_ngrams(texts.withColumns(digest_columns), features)
    doc_features = StagedTable(
        doc_features.withColumn("row", monotonically_increasing_id()), "outlines"
    )
    target_counts = _bucket_counts(
        _aggregate_distinct_lines(target_texts, features),
        _with_cross_line_ngrams(target_texts, features),
        features,
    )
    bucket_weights = broadcast_with_code(
        docs.sparkSession,
        _log_importance_weights(
            _bucket_counts(lines.rows, doc_features.rows, features), target_counts
        ),
    )

    def with_weights(segments: DataFrame) -> DataFrame:
        def compute_weights(chunk: pa.RecordBatch) -> list:
            buckets, bounds = from_binary(chunk["buckets"], features.dtype)
            return [
                np.diff(bounds),
                np.diff(lengths_to_offsets(bucket_weights.value[buckets])[bounds]),
            ]

        return with_arrow_columns(
            segments,
            "buckets",
            compute_weights,
            "n_features long, weight long",
            drop=["buckets"],
        )

    # Use a sort-merge join: Python UDF output has no size estimate that could justify a broadcast.
    line_weights = with_weights(lines.rows.drop("occurrences")).hint("merge")
    doc_lines = doc_features.rows.select("row", explode("lines").alias("line"))
    weighted_lines = with_group_aggregates(
        doc_lines, ["line"], "row", [], lambda keys: keys.join(line_weights, "line")
    )
    line_totals = weighted_lines.groupBy("row").agg(
        *(F.sum(name).alias(f"line_{name}") for name in _TOTALS)
    )
    joined = (
        with_weights(doc_features.rows.drop("lines"))
        .withColumn("n_words", lit(0))
        .join(line_totals.hint("merge"), "row", "left")
    )
    total_exprs = (f"{name} + coalesce(line_{name}, 0) AS {name}" for name in _TOTALS)
    weights = StagedTable(
        joined.selectExpr("doc_id", "text_digest", *total_exprs), "importance-weights"
    )
    lines.discard()
    doc_features.discard()
    return weights.rows


def draw(
    weights: DataFrame, percent: float = 10, min_words: int = 20, seed: int = 2024
) -> DataFrame:
    """Add ``score`` and ``rank`` by sampling without replacement, in proportion to the exponentiated weights.

    Uses Gumbel top-k sampling: the score is the weight plus Gumbel noise determined by ``seed`` and ``doc_id``, with a
    null id treated as an empty string. Among rows with at least ``min_words`` words, the top ``percent`` (rounded down)
    are ranked from 1. All other rows get a null rank. Ties are broken by ascending id, nulls last, and then by text
    digest. Duplicate rows get consecutive ranks.
    """
    if not 0 <= percent <= 100:
        raise ValueError("the share to draw must be from 0 to 100 percent")
    seeded_hash = sha2(concat(lit(f"{seed}:"), text_or_empty("doc_id")), 256)
    uniform = (conv(substring(seeded_hash, 1, 8), 16, 10).cast("long") + 0.5) / float(
        1 << 32
    )
    noise = floor(-UNITS_PER_NAT * ln(-ln(uniform)))
    scored, row_key = with_row_keys(
        weights.drop("rank").withColumn("score", col("weight") + noise)
    )
    eligible = scored.where(col("n_words") >= min_words)
    sample_size = int(eligible.count() * Fraction(str(percent)) / 100)
    positions = prefix_sums(
        eligible,
        row_key,
        [-col("score"), doc_id_nulls_last(), col("text_digest")],
        {"rows": lit(1)},
    )
    ranks = positions.where(col("rows_before") < sample_size).selectExpr(
        row_key, "rows_before + 1 AS rank"
    )
    return scored.join(ranks, row_key, "left").drop(row_key)


def resample(
    docs: DataFrame,
    target: DataFrame,
    features: HashedNgrams = HashedNgrams(),
    **options,
) -> DataFrame:
    """Return the documents sampled by ``draw`` with the given ``options``, with all their columns plus ``rank``.

    An existing ``rank`` column is overwritten. Rows with the same id and text are treated as interchangeable.
    """
    join_key = unique_column_name(docs, "document")

    def build_join_key(digest: Column) -> Column:
        return struct(doc_id_nulls_last().alias("id"), digest.alias("digest")).alias(
            join_key
        )

    sampled = draw(importance_weights(docs, target, features), **options).where(
        "rank IS NOT NULL"
    )
    sampled = sampled.select(build_join_key(col("text_digest")), "rank")
    keyed = docs.drop("rank").withColumn(
        join_key, build_join_key(_digest(decodable_text()))
    )
    return keyed.dropDuplicates([join_key]).join(sampled, join_key).drop(join_key)
