"""Remove benchmark passages from a corpus by searching a per-shard FM-index.

A shard is a few megabytes of consecutive documents, indexed in the task that reads them. Benchmark phrases are
broadcast, so frequent phrases or sources cannot cause skew. Each index is built once. If the benchmark is too large
for one broadcast, the indexes are staged and each benchmark block scans them without rereading the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    collect_list,
    flatten,
    monotonically_increasing_id,
    sort_array,
)

from matchform.llm.arrays import (
    CHUNK_BYTES,
    lengths_to_offsets,
    parent_indices,
    index_in,
    ranges,
    to_lists,
    with_arrow_columns,
)
from matchform.llm.columns import unique_column_name, repartition_if_small
from matchform.llm.fm_index import FMIndex
from matchform.llm.sharding import assign_shards, record_size
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.staging import StagedTable
from matchform.llm.words import ASCII_NON_ALPHANUMERIC, SPANS_TYPE, Spans, Words

_DOCUMENT_END = 1
_FIRST_WORD = 2
_STORED_SHARD_TYPE = (
    "struct<size:long,bits:binary,samples:binary,vocabulary:binary,starts:binary>"
)
_REMOVAL_SCHEMA = f"text string, n_words long, n_hit long, spans {SPANS_TYPE}"


@dataclass(frozen=True)
class _ShardIndex:
    """A shard's word-level FM-index, with its vocabulary and document start offsets."""

    index: FMIndex
    vocabulary: pa.Array
    starts: np.ndarray

    @classmethod
    def of(cls, words: Words) -> _ShardIndex:
        word_ids, vocabulary = words.encode(fold_case=True)
        index = FMIndex.of(
            np.insert(word_ids + _FIRST_WORD, words.bounds[1:], _DOCUMENT_END)
        )
        return cls(index, vocabulary, words.bounds + np.arange(len(words.bounds)))

    def stored(self) -> tuple:
        return (
            *self.index.stored(),
            b" ".join(self.vocabulary.to_pylist()),
            self.starts.astype("<i8").tobytes(),
        )

    @classmethod
    def restored(cls, vocabulary: bytes, starts: bytes, **index) -> _ShardIndex:
        words = pa.array(vocabulary.split(), pa.large_binary())
        return cls(FMIndex.restored(**index), words, np.frombuffer(starts, "<i8"))


@dataclass(frozen=True)
class _BenchmarkWindows:
    """The deduplicated word windows (n-grams) of a block of benchmark items.

    ``windows`` holds 1-based indices into ``vocabulary``, with short windows left-padded with zeros. ``items`` and
    its offsets ``item_bounds`` map each window to the indices of its items in ``item_ids``.
    """

    vocabulary: pa.Array
    windows: np.ndarray
    items: np.ndarray
    item_bounds: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, length: int) -> _BenchmarkWindows:
        words = Words(block["text"].combine_chunks(), ASCII_NON_ALPHANUMERIC)
        word_ids, vocabulary = words.encode(fold_case=True)
        n_windows = np.maximum(words.counts - length + 1, words.counts > 0)
        item_idx = parent_indices(n_windows)
        positions = ranges(words.bounds[1:] - n_windows, n_windows)[
            :, None
        ] + np.arange(1 - length, 1)
        windows = np.where(
            positions >= words.bounds[item_idx, None],
            word_ids[np.maximum(positions, 0)] + 1,
            0,
        )
        windows, inverse, counts = np.unique(
            windows, axis=0, return_inverse=True, return_counts=True
        )
        return cls(
            vocabulary,
            windows,
            item_idx[np.argsort(inverse)],
            lengths_to_offsets(counts),
            block["item_id"].combine_chunks(),
        )

    def find(self, shard: _ShardIndex) -> tuple[Spans, pa.Array]:
        """Return the merged spans of all window matches in a shard, and the matched item ids per document."""
        shard_word_ids = index_in(self.vocabulary, shard.vocabulary)
        phrases = np.append(
            np.int32(0), np.where(shard_word_ids < 0, -1, shard_word_ids + _FIRST_WORD)
        )[self.windows]
        candidates = np.flatnonzero((phrases >= 0).all(axis=1))
        first_suffix, n_occurrences = shard.index.search(phrases[candidates])
        positions = shard.index.locate(ranges(first_suffix, n_occurrences))
        window_idx = np.repeat(candidates, n_occurrences)
        row_idx = np.searchsorted(shard.starts, positions, "right") - 1
        starts = positions - shard.starts[row_idx]
        lengths = np.repeat(
            np.count_nonzero(phrases[candidates], axis=1), n_occurrences
        )
        return Spans(row_idx, starts, starts + lengths).merged(), self._items_per_row(
            row_idx, window_idx, len(shard.starts) - 1
        )

    def _items_per_row(
        self, row_idx: np.ndarray, window_idx: np.ndarray, n_rows: int
    ) -> pa.Array:
        row_idx, window_idx = np.divmod(np.unique(row_idx << 32 | window_idx), 1 << 32)
        n_items = self.item_bounds[window_idx + 1] - self.item_bounds[window_idx]
        item_idx = self.items[ranges(self.item_bounds[window_idx], n_items)]
        row_idx, item_idx = np.divmod(
            np.unique(np.repeat(row_idx, n_items) << 32 | item_idx), 1 << 32
        )
        return to_lists(self.item_ids.take(item_idx), row_idx, n_rows)


def _remove_spans(words: Words, spans: Spans) -> list:
    n_rows = len(words.counts)
    return [
        words.without(spans),
        words.counts,
        spans.words_per_row(n_rows),
        spans.to_arrow(n_rows),
    ]


def _item_ids_field(items: DataFrame) -> str:
    return f"item_ids array<{items.schema['item_id'].dataType.simpleString()}>"


def _decontaminate_single_pass(
    docs: DataFrame, items: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Index each shard and remove its matches in one pass, for benchmarks that fit in a single broadcast."""
    broadcast_windows = broadcast_with_code(
        docs.sparkSession, _BenchmarkWindows.of(items.toArrow(), window_words)
    )

    def decontaminate_shard(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"], ASCII_NON_ALPHANUMERIC)
        spans, item_ids = broadcast_windows.value.find(_ShardIndex.of(words))
        return [*_remove_spans(words, spans), item_ids]

    return with_arrow_columns(
        docs,
        "text",
        decontaminate_shard,
        f"{_REMOVAL_SCHEMA}, {_item_ids_field(items)}",
        chunk_bytes=shard_bytes,
    )


def _search_staged_shards(
    shards: DataFrame, items: DataFrame, window_words: int
) -> StagedTable:
    """Stage ``spans`` and ``item_ids`` for each matching ``row``. Row ids in a ``shard`` start at ``first_row``."""
    broadcast_windows = broadcast_with_code(
        shards.sparkSession, _BenchmarkWindows.of(items.toArrow(), window_words)
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first_row, serialized in zip(
                batch["first_row"].to_numpy(), batch["shard"]
            ):
                spans, item_ids = broadcast_windows.value.find(
                    _ShardIndex.restored(**serialized.as_py())
                )
                hit_rows = np.unique(spans.row)
                columns = [
                    pa.array(first_row + hit_rows),
                    spans.to_arrow(len(item_ids)).take(hit_rows),
                    item_ids.take(hit_rows),
                ]
                yield pa.record_batch(columns, names=["row", "spans", "item_ids"])

    hits = StagedTable(
        shards.mapInArrow(
            search_partition, f"row long, spans {SPANS_TYPE}, {_item_ids_field(items)}"
        ),
        "phrase-hits",
    )
    broadcast_windows.destroy()
    return hits


def _decontaminate_staged(
    docs: DataFrame,
    items: DataFrame,
    n_blocks: int,
    window_words: int,
    shard_bytes: int,
) -> DataFrame:
    """Stage the corpus with each shard's index on its first row, search per benchmark block, then remove all hits."""
    row_id_col = unique_column_name(docs, "row")
    shard_col = unique_column_name(docs, "shard")

    def build_index(chunk: pa.RecordBatch) -> list:
        return [
            [
                _ShardIndex.of(Words(chunk["text"], ASCII_NON_ALPHANUMERIC)).stored(),
                *[None] * (len(chunk) - 1),
            ]
        ]

    def remove_hits(chunk: pa.RecordBatch) -> list:
        words = Words(chunk["text"], ASCII_NON_ALPHANUMERIC)
        return [
            *_remove_spans(words, Spans.from_arrow(chunk["spans"]).merged()),
            chunk["item_ids"],
        ]

    docs_with_ids = docs.drop("spans", "item_ids").withColumn(
        row_id_col, monotonically_increasing_id()
    )
    indexed = with_arrow_columns(
        docs_with_ids,
        "text",
        build_index,
        f"{shard_col} {_STORED_SHARD_TYPE}",
        chunk_bytes=shard_bytes,
    )
    indexed = StagedTable(indexed, "indexed-corpus").rows
    shards = (
        indexed.where(col(shard_col).isNotNull())
        .select(row_id_col, shard_col)
        .toDF("first_row", "shard")
    )
    blocks = StagedTable(
        assign_shards(items, n_blocks, order=[col("item_id")]),
        "benchmark-blocks",
        ["shard"],
    )
    block_hits = [
        _search_staged_shards(
            shards, blocks.rows.where(col("shard") == i), window_words
        )
        for i in range(n_blocks)
    ]
    agg_exprs = (
        flatten(collect_list(name)).alias(name) for name in ("spans", "item_ids")
    )
    hits = (
        reduce(DataFrame.union, (staged.rows for staged in block_hits))
        .groupBy(col("row").alias(row_id_col))
        .agg(*agg_exprs)
    )
    hits = StagedTable(hits, "document-hits").rows
    for table in (blocks, *block_hits):
        table.discard()
    docs_with_hits = indexed.drop(shard_col).join(hits, row_id_col, "left")
    return with_arrow_columns(
        docs_with_hits,
        "text",
        remove_hits,
        f"{_REMOVAL_SCHEMA}, {_item_ids_field(items)}",
        [row_id_col],
        shard_bytes,
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 10,
    shard_bytes: int = CHUNK_BYTES,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove from ``text`` every occurrence of ``window_words`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text`` columns. An item shorter than ``window_words`` forms a single
    window; items with null text or no words are ignored. Text is tokenized on non-alphanumeric ASCII characters, and
    matching is case-insensitive for ASCII letters. A benchmark larger than ``block_bytes`` is broadcast in blocks of
    at most that size plus one item.

    All rows and other columns are preserved. These columns are added or overwritten: ``n_words`` (word count before
    removal), ``spans`` (merged word spans removed), ``n_hit`` (number of words removed) and ``item_ids`` (sorted,
    distinct ids of the matched items). Matches of an item with a null id are removed but not listed.

    Rows are processed independently, so ids may be null or duplicated. Null text and text without hits are unchanged.
    A very long text gets its own shard and is searched in full. Empty input produces an empty result.
    """
    if window_words < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", col("text").cast("string"))
    n_blocks = (items.agg(F.sum(record_size())).first()[0] or 0) // block_bytes + 1
    corpus = repartition_if_small(docs).withColumn("text", col("text").cast("string"))
    if n_blocks == 1:
        decontaminated = _decontaminate_single_pass(
            corpus, items, window_words, shard_bytes
        )
    else:
        decontaminated = _decontaminate_staged(
            corpus, items, n_blocks, window_words, shard_bytes
        )
    matched_ids = array_compact(array_distinct(coalesce("item_ids", array())))
    return decontaminated.withColumn("item_ids", sort_array(matched_ids))
