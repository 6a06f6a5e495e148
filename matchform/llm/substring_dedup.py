"""Remove repeated passages by prefix doubling (based on Karp, Miller and Rosenberg, 1972).

A window can only repeat if both its halves do, so only the first level examines all windows. Each later level pairs the
previous level's repeated windows into windows of twice the length, until none remain. A window is identified by a
64-bit hash (the ``name`` field), initially computed from its words. Longer windows are compared by the hashes of both
halves, so later levels never reread the text.

Duplicate windows within a chunk are resolved map-side, and only the first occurrence is shuffled to the bucket for its
hash. This limits skew: a passage that makes up much of the corpus reaches its bucket only once per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    first,
    lit,
    octet_length,
    struct,
    when,
    xxhash64,
)

from matchform.functions.hashing import splitmix64
from matchform.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    from_binary,
    parent_indices,
    ranges,
    run_start_mask,
    sort_with_indices,
    to_binary,
    with_arrow_columns,
)
from matchform.llm.columns import (
    unique_column_name,
    doc_id_nulls_last,
    repartition_if_small,
)
from matchform.llm.exchange import PACKET_SCHEMA, Exchange, Records, select
from matchform.llm.staging import StagedTable
from matchform.llm.words import SPANS_TYPE, Spans, Words, window_hashes, word_hashes
from matchform.session import parallelism

# Window states: no duplicate found yet, first of several occurrences, or duplicate of an earlier window.
_SINGLE, _EARLIEST, _LATER = range(3)
# ``tag`` distinguishes texts that share a ``doc``. Both are shuffled with every window, so they use narrow types if possible.
_WINDOW_DTYPES = {"doc": "i8", "tag": "i8", "start": "i4", "name": "u8", "state": "u1"}
_NARROW_DTYPES = {"tinyint": "i1", "int": "i4"}
_REPEATED_WINDOWS_SCHEMA = (
    f"n_windows long, starts binary, names binary, spans {SPANS_TYPE}"
)
_BYTES_PER_WORD = 6


def _factorize_documents(
    doc: np.ndarray, tag: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode (``doc``, ``tag``) pairs as integer codes. Return the codes and one representative index per code."""
    run_starts = np.flatnonzero(run_start_mask(doc) | run_start_mask(tag))
    pairs = to_binary(
        np.column_stack([doc[run_starts], tag[run_starts]]).ravel(),
        2 * np.arange(len(run_starts) + 1),
    )
    encoded = pairs.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.int64)
    unique_indices = np.empty(len(encoded.dictionary), np.int64)
    unique_indices[codes] = run_starts
    return codes.repeat(np.diff(run_starts, append=len(doc))), unique_indices


def _build_window_records(
    chunk: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    hashes: np.ndarray,
) -> Records:
    doc = chunk["doc"].to_numpy()[row_indices]
    tag = chunk["tag"].to_numpy()[row_indices]
    state = np.full(len(row_indices), _SINGLE, np.uint8)
    return {
        "doc": doc,
        "tag": tag,
        "start": starts.astype(np.int32),
        "name": hashes,
        "state": state,
    }


def _extract_windows(texts: pa.RecordBatch, length: int) -> Records:
    texts = texts.take(
        _factorize_documents(texts["doc"].to_numpy(), texts["tag"].to_numpy())[1]
    )
    words = Words(texts["text"])
    word_ids, vocabulary = words.encode()
    n_windows = np.maximum(words.counts - length + 1, 0)
    hashes = window_hashes(word_hashes(vocabulary)[word_ids], length)[
        ranges(words.bounds[:-1], n_windows)
    ]
    return _build_window_records(
        texts, parent_indices(n_windows), ranges(0, n_windows), hashes
    )


def _pair_windows(survivors: pa.RecordBatch, step: int) -> Records:
    """Pair each repeated window with the one ``step`` words later. ``name`` and ``half`` together identify both halves."""
    starts, bounds = from_binary(survivors["starts"], np.int32)
    hashes, _ = from_binary(survivors["names"], np.uint64)
    row_indices = parent_indices(np.diff(bounds))
    positions = row_indices << 32 | starts
    right = np.minimum(np.searchsorted(positions, positions + step), len(positions) - 1)
    left = np.flatnonzero(positions[right] == positions + step)
    pair_hashes = splitmix64(splitmix64(hashes[left]) + hashes[right[left]])
    return _build_window_records(
        survivors, row_indices[left], starts[left], pair_hashes
    ) | {"half": hashes[left]}


def _mark_repeats(windows: Records) -> Records:
    """Promote, in place, the ``state`` of each window that has a duplicate at another position in ``windows``."""
    hashes, order = sort_with_indices(windows["name"])
    is_group_start = run_start_mask(hashes)
    duplicate_indices = np.flatnonzero(
        ~(is_group_start & np.append(is_group_start[1:], True))
    )
    order = order.take(duplicate_indices)
    is_group_start = is_group_start.take(duplicate_indices)
    if (
        "half" in windows
        and (run_start_mask(windows["half"][order]) & ~is_group_start).any()
    ):
        order = order[np.lexsort((windows["half"][order], windows["name"][order]))]
        is_group_start = run_start_mask(windows["name"][order]) | run_start_mask(
            windows["half"][order]
        )
    group_starts = np.flatnonzero(is_group_start)
    group_ids = np.cumsum(is_group_start) - 1
    is_earliest = np.ones(len(order), bool)
    for field in ("doc", "tag", "start") if windows["tag"].any() else ("doc", "start"):
        values = np.where(
            is_earliest, windows[field].take(order), np.iinfo(windows[field].dtype).max
        )
        is_earliest &= values == np.minimum.reduceat(values, group_starts).take(
            group_ids
        )
    has_later = np.logical_or.reduceat(~is_earliest, group_starts)[group_ids]
    new_state = np.where(is_earliest, np.where(has_later, _EARLIEST, _SINGLE), _LATER)
    windows["state"][order] = np.maximum(windows["state"][order], new_state)
    return windows


def _document_key(windows: Records) -> np.ndarray:
    return splitmix64(
        np.add(windows["doc"], windows["tag"], dtype=np.int64).view(np.uint64)
    )


def _window_partition_key(windows: Records) -> np.ndarray:
    """Partition windows by hash. Known duplicates need no further comparison, so salt their keys to avoid skew."""
    key = windows["name"].copy()
    duplicate_indices = np.flatnonzero(windows["state"] == _LATER)
    key[duplicate_indices] += _document_key(select(windows, duplicate_indices))
    return key


def _group_by_document(windows: Records, length: int) -> pa.Table:
    row_indices, unique_indices = _factorize_documents(windows["doc"], windows["tag"])
    positions, order = sort_with_indices(
        (row_indices << 31 | windows["start"]).view(np.uint64)
    )
    is_run_start = run_start_mask(positions)
    positions = positions[is_run_start].view(np.int64)
    order = order[is_run_start]
    row_indices = positions >> 31
    starts = (positions & (1 << 31) - 1).astype(np.int32)
    is_later = windows["state"][order] == _LATER
    bounds = lengths_to_offsets(np.bincount(row_indices))
    return pa.table(
        {
            "doc": windows["doc"][unique_indices],
            "tag": windows["tag"][unique_indices],
            "n_windows": np.diff(bounds),
            "starts": to_binary(starts, bounds).cast(pa.binary()),
            "names": to_binary(windows["name"][order], bounds).cast(pa.binary()),
            "spans": Spans(
                row_indices[is_later], starts[is_later], starts[is_later] + length
            )
            .merged()
            .to_arrow(len(unique_indices)),
        }
    )


def _stage_repeated_windows(
    df: DataFrame,
    source_col: str,
    generate_candidates: Callable[[pa.RecordBatch], Records],
    length: int,
    n_buckets: int,
) -> StagedTable:
    """Run one doubling level: generate candidate windows from ``df`` and stage those that repeat, one row per document."""
    doc_keys = df.select("doc", "tag")
    fields = _WINDOW_DTYPES | {
        name: _NARROW_DTYPES[dtype]
        for name, dtype in doc_keys.dtypes
        if dtype in _NARROW_DTYPES
    }
    hash_exchange = Exchange(
        fields if source_col == "text" else fields | {"half": "u8"},
        _window_partition_key,
        n_buckets,
    )
    doc_exchange = Exchange(fields, _document_key, n_buckets)
    schema = f"{doc_keys.schema.toDDL()}, {_REPEATED_WINDOWS_SCHEMA}"

    def emit_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, source_col):
            yield from hash_exchange.send(
                _mark_repeats(generate_candidates(chunk))
            ).to_batches()

    def emit_repeats(_: int, windows: Records) -> pa.Table:
        return doc_exchange.send(
            select(windows, np.flatnonzero(_mark_repeats(windows)["state"]))
        )

    # Which windows are resolved map-side depends on chunk boundaries, so a retried task must see the same row order.
    candidates = df.sortWithinPartitions("doc", "tag").mapInArrow(
        emit_candidates, PACKET_SCHEMA
    )
    repeats = hash_exchange.receive(candidates, emit_repeats, PACKET_SCHEMA)
    return StagedTable(
        doc_exchange.receive(
            repeats, lambda _, windows: _group_by_document(windows, length), schema
        ),
        "repeats",
    )


def _find_repeats(
    texts: DataFrame,
    n_words: int,
    window_words: int,
    longest_words: int | None,
    bucket_windows: int,
) -> DataFrame:
    """Return the ``spans`` to remove and the ``longest_repeat`` for each document with a repeated window."""

    def get_bucket_count(n_windows: int) -> int:
        return max(parallelism(texts.sparkSession), n_windows // bucket_windows + 1)

    length = (window_words + 1) // 2
    levels = {
        length: _stage_repeated_windows(
            texts,
            "text",
            partial(_extract_windows, length=length),
            length,
            get_bucket_count(n_words),
        )
    }
    while True:
        next_length = window_words if length < window_words else 2 * length
        if longest_words is not None and next_length > max(longest_words, window_words):
            break
        n_repeats = levels[length].rows.agg(F.sum("n_windows")).first()[0]
        if not n_repeats:
            break
        previous_level = levels[length].rows.drop("spans")
        pair_windows = partial(_pair_windows, step=next_length - length)
        levels[next_length], length = (
            _stage_repeated_windows(
                previous_level,
                "names",
                pair_windows,
                next_length,
                get_bucket_count(n_repeats),
            ),
            next_length,
        )

    all_levels = reduce(
        DataFrame.union,
        (
            level.rows.withColumn("length", lit(level_length))
            for level_length, level in levels.items()
        ),
    )
    spans = first(when(col("length") == window_words, col("spans")), ignorenulls=True)
    by_document = all_levels.where(col("length") >= window_words).groupBy("doc", "tag")
    repeats = StagedTable(
        by_document.agg(spans.alias("spans"), F.max("length").alias("longest_repeat")),
        "repeat-spans",
    )
    for level in levels.values():
        level.discard()
    return repeats.rows


def remove_repeated_passages(
    docs: DataFrame,
    window_words: int = 20,
    longest_words: int | None = None,
    bucket_windows: int = 1_000_000,
) -> DataFrame:
    """Remove from ``text`` every window of ``window_words`` consecutive words that also occurs earlier in the corpus.

    Text is split into words on ASCII whitespace. Earlier means a smaller ``doc_id``, or an earlier start in the same
    document. All windows are compared before any removal. ``bucket_windows`` is the approximate number of windows a
    task holds in memory at a time.

    Every row is returned with its other columns, and these are added or overwritten: ``n_words`` (word count before
    removal), ``spans`` (merged word spans that were removed), ``n_removed`` (words in those spans) and
    ``longest_repeat``. The last is the largest length among ``window_words``, twice that and so on at which a passage
    of the text occurs at least twice in the corpus, or 0. ``longest_words`` stops the doubling early, which caps
    ``longest_repeat`` and changes nothing else.

    Null ids sort last. Different texts with the same id are separate documents, ordered by text hash. Rows with the
    same id and text count as one document and get the same result. A text with nothing to remove, including null, is
    unchanged. A very long text is processed in full within a single task. An empty input gives an empty result.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    docs = docs.withColumn("text", col("text").cast("string")).drop(
        "spans", "longest_repeat"
    )
    size_aggs = count("*").alias("rows"), F.sum(octet_length("text")).alias("bytes")
    id_stats = docs.groupBy(doc_id_nulls_last().alias("doc")).agg(*size_aggs)
    fits_int = col("doc").try_cast("int").isNotNull()
    max_rows_per_id, n_bytes, all_ids_fit_int = id_stats.agg(
        F.max("rows"), F.sum("bytes"), every(fits_int)
    ).first()
    doc = doc_id_nulls_last().cast("int" if all_ids_fit_int else "long")
    tag = lit(0).cast("tinyint") if max_rows_per_id == 1 else xxhash64("text")
    texts = repartition_if_small(
        docs.select(doc.alias("doc"), tag.alias("tag"), "text")
    )
    repeats = _find_repeats(
        texts,
        (n_bytes or 0) // _BYTES_PER_WORD,
        window_words,
        longest_words,
        bucket_windows,
    )

    def remove_spans(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"])
        spans = Spans.from_arrow(chunk["spans"])
        return [
            words.without(spans),
            words.counts,
            spans.words_per_row(len(chunk)),
            spans.to_arrow(len(chunk)),
        ]

    join_key = unique_column_name(docs, "document")
    repeats = repeats.select(
        struct("doc", "tag").alias(join_key), "spans", "longest_repeat"
    )
    joined = (
        docs.withColumn(join_key, struct(doc.alias("doc"), tag.alias("tag")))
        .join(repeats, join_key, "left")
        .drop(join_key)
    )
    joined = joined.withColumn("longest_repeat", coalesce("longest_repeat", lit(0)))
    return with_arrow_columns(
        joined,
        "text",
        remove_spans,
        f"text string, n_words long, n_removed long, spans {SPANS_TYPE}",
    )
