"""Group near-duplicate documents by SimHash (Charikar, 2002), using a meet-in-the-middle neighbour search.

Two fingerprints within a given Hamming distance share a bit-flipped variant within half that distance of each. Every
distinct fingerprint emits all such variants, and candidates are grouped by variant. Exact duplicates share a
fingerprint and emit only once, so group size is bounded by the variants per fingerprint: 65 for a distance of 2.
"""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    coalesce,
    col,
    concat_ws,
    expr,
    first,
    get,
    greatest,
    lit,
    row_number,
    sequence,
    size,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from matchform.functions.literals import array_literal_sql, quoted
from matchform.llm.arrays import parent_indices
from matchform.llm.columns import (
    unique_column_name,
    doc_id_nulls_last,
    let,
    repartition_if_small,
    text_or_empty,
    split_words,
)
from matchform.llm.components import connected_components
from matchform.llm.staging import StagedTable
from matchform.operators.joins import with_group_aggregates
from matchform.session import task_count

BITS = 64
MAX_DISTANCE = 6
_VOTE_BATCH_ROWS = 512
_VARIANTS_PER_TASK = (200_000, 4_000_000)


def _shingle_hashes(shingle_words: int) -> Column:
    """Hash every shingle with XXH64, using Spark's seed of 42.

    A text shorter than ``shingle_words`` yields a single shingle, or none if it has no words.
    """

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(0), greatest(size(words) - shingle_words, lit(0)))
        hashes = transform(
            starts,
            lambda start: xxhash64(
                concat_ws(" ", *(get(words, start + i) for i in range(shingle_words)))
            ),
        )
        return when(size(words) > 0, hashes).otherwise(array())

    return let(
        split_words(
            translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
        ),
        hash_shingles,
    )


def _majority_bits(hashes: pa.ListArray) -> np.ndarray:
    """Return the bits set in more than half of each list's hashes, counting one byte position at a time."""
    n_hashes = hashes.value_lengths().to_numpy()
    histogram_offsets = 256 * parent_indices(n_hashes)
    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(histogram_offsets + byte, minlength=256 * len(hashes)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.flatten().to_numpy().view(np.uint8).reshape(-1, 8).T
    ]
    return np.packbits(
        2 * np.hstack(bit_counts) > n_hashes[:, None], bitorder="little"
    ).view("<i8")


def _document_sort_key() -> Column:
    """Return a key that sorts by id, nulls last, with a text hash to distinguish different texts with the same id."""
    return struct(doc_id_nulls_last().alias("id"), xxhash64("text").alias("text_hash"))


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    def fingerprint_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _VOTE_BATCH_ROWS):
                chunk = batch.slice(offset, _VOTE_BATCH_ROWS)
                yield chunk.drop_columns("hashes").append_column(
                    "fingerprint", pa.array(_majority_bits(chunk["hashes"]))
                )

    hashed = repartition_if_small(docs.select("doc_id", "text")).select(
        "doc_id",
        _document_sort_key().alias("identity"),
        _shingle_hashes(shingle_words).alias("hashes"),
    )
    return hashed.mapInArrow(
        fingerprint_partition, hashed.drop("hashes").schema.add("fingerprint", "long")
    )


def find_near_duplicate_edges(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return verified edges (``fingerprint``, ``hub``) with the same connectivity as all pairs within ``max_distance``.

    Fingerprints that share a variant are paired only with the hub, the fingerprint nearest to that variant. If two of
    them are within ``max_distance`` via the variant, both are also within it of the hub, so connectivity is preserved.
    """
    bit_flips = (
        bits
        for n_bits in range((max_distance + 1) // 2 + 1)
        for bits in combinations(range(BITS), n_bits)
    )
    masks = (
        np.array([sum(1 << bit for bit in bits) for bits in bit_flips], np.uint64)
        .view(np.int64)
        .tolist()
    )
    # By default, Spark would size these tasks by the fingerprints rather than the much larger exploded output.
    n_tasks = task_count(
        fingerprints.sparkSession,
        fingerprints.count() * len(masks),
        *_VARIANTS_PER_TASK,
    )
    distinct = fingerprints.select("fingerprint").distinct().repartition(n_tasks)
    exploded = distinct.selectExpr(
        "fingerprint", f"explode({array_literal_sql(masks, 'long')}) AS mask"
    )
    variants = exploded.selectExpr("fingerprint ^ mask AS variant", "mask")
    variant_window = Window.partitionBy("variant").orderBy(bit_count("mask"), "mask")
    candidates = variants.withColumn(
        "hub_mask", first("mask").over(variant_window)
    ).where("mask != hub_mask")
    pairs = candidates.selectExpr(
        "variant ^ mask AS fingerprint", "variant ^ hub_mask AS hub"
    )
    return pairs.where(expr("bit_count(fingerprint ^ hub)") <= max_distance)


def _select_representatives(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct fingerprint to ``leader``, the sort key and id of the first document in its group."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be between 0 and {MAX_DISTANCE} bits")
    components = connected_components(
        find_near_duplicate_edges(fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    first_docs = fingerprints.groupBy("fingerprint").agg(
        F.min(struct("identity", "doc_id")).alias("first")
    )
    clustered = first_docs.join(components, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )
    representatives = with_group_aggregates(
        clustered, ["root"], "fingerprint", [F.min("first").alias("leader")]
    )
    return StagedTable(
        representatives.select(
            "fingerprint", "leader", expr("first = leader AS leads")
        ),
        "leaders",
    ).rows


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's ``doc_id``, signed 64-bit ``fingerprint`` and ``component_id``, the minimum id in its group.

    Text is split into words on ASCII whitespace, and A to Z are lowercased. Documents are linked if their fingerprints
    differ in at most ``max_distance`` bits, and each group is a connected component. A null text or one without words
    has fingerprint 0 and is linked like any other. Duplicate rows are preserved. ``component_id`` is null only if the
    group has no non-null id. A very long text is hashed in full within a single task. Other columns are ignored, and
    an empty input gives an empty result.
    """
    fingerprints = StagedTable(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    ).rows
    representatives = _select_representatives(fingerprints, max_distance)
    joined = with_group_aggregates(
        fingerprints,
        ["fingerprint"],
        "identity",
        [],
        lambda keys: keys.join(representatives, "fingerprint"),
    )
    return joined.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the ``near_duplicate_groups``.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then by the other columns.
    """
    fingerprints = StagedTable(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    id_col, hash_col, rank_col = (
        unique_column_name(docs, name) for name in ("id", "text_hash", "rank")
    )
    representatives = (
        _select_representatives(fingerprints.rows, max_distance)
        .where("leads")
        .select("leader.identity.*")
    )
    fingerprints.discard()
    # Top-level key columns let the window reuse the join's partitioning, so the texts are shuffled only once.
    keyed = docs.withColumns(
        {
            id_col: _document_sort_key()["id"],
            hash_col: _document_sort_key()["text_hash"],
        }
    )
    representative_docs = keyed.join(
        representatives.toDF(id_col, hash_col), [id_col, hash_col], "left_semi"
    )
    tiebreaker = struct(*(col(quoted(name)) for name in docs.columns if name != "text"))
    dedup_window = Window.partitionBy(id_col, hash_col).orderBy(
        tiebreaker.cast("string")
    )
    return (
        representative_docs.withColumn(rank_col, row_number().over(dedup_window))
        .where(col(rank_col) == 1)
        .drop(id_col, hash_col, rank_col)
    )
