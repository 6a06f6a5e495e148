"""Read and write a corpus as Huffman-coded token ids.

A token directory holds two Parquet tables, so that Spark's commit protocol covers them on any file system:

``code``
    One row: the code ``lengths`` as one byte per token id, ``block_tokens`` and the format ``version``. It is written
    last, so a directory without it is incomplete.
``documents/part=N``
    One row per document, sorted by ``doc_id`` within and across partitions: ``start`` (its token offset in the corpus),
    ``n_tokens``, the encoded ``bits``, and ``checkpoints`` (the bit offset of every ``block_tokens``-th token). Each
    block can be decoded independently.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, spark_partition_id, xxhash64

from matchform.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    from_binary,
    parent_indices,
    ranges,
    to_binary,
    to_lists,
    with_arrow_columns,
)
from matchform.llm.columns import decodable_text, doc_id_nulls_last
from matchform.llm.huffman import HuffmanCode, compute_code_lengths
from matchform.llm.prefix_sums import prefix_sums
from matchform.llm.sharding import record_size
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.staging import StagedTable
from matchform.llm.tokenizing import TokenEncoder
from matchform.operators.joins import make_lookup_join
from matchform.session import parallelism, create_small_df
from matchform.sources.files import escaped

FORMAT_VERSION = 1
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, bits binary, checkpoints array<long>, part int"
_CODING_CHUNK_BYTES = 1 << 20


def _stage_ordered_token_ids(
    docs: DataFrame, encoder: TokenEncoder, end_id: int, part_bytes: int
) -> StagedTable:
    """Stage each document's token ids, range-partitioned by ``doc_id``, with its token offset within the partition."""
    spark = docs.sparkSession
    broadcast_encoder = broadcast_with_code(spark, encoder)

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for chunk in iter_chunks(batches, "text"):
            ids, bounds = broadcast_encoder.value.encode(chunk["text"], end_id)
            columns = {"start": token_offset + bounds[:-1], "n_tokens": np.diff(bounds)}
            columns["ids"] = to_binary(ids, bounds).cast(pa.binary())
            yield pa.record_batch(
                {"part": chunk["part"], "doc_id": chunk["doc_id"], **columns}
            )
            token_offset += len(ids)

    texts = docs.select(col("doc_id").cast("long"), decodable_text().alias("text"))
    n_partitions = max(
        parallelism(spark),
        (texts.agg(F.sum(record_size())).first()[0] or 0) // part_bytes + 1,
    )
    sort_keys = [doc_id_nulls_last(), xxhash64("text")]
    partitioned = texts.repartitionByRange(
        n_partitions, *sort_keys
    ).sortWithinPartitions(*sort_keys)
    partitioned = partitioned.withColumn("part", spark_partition_id())
    return StagedTable(
        partitioned.mapInArrow(
            tokenize, "part int, doc_id long, start long, n_tokens long, ids binary"
        ),
        "ids",
    )


def _count_token_ids(tokens: DataFrame, dtype: np.dtype, vocab_size: int) -> np.ndarray:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for chunk in iter_chunks(batches, "ids", _CODING_CHUNK_BYTES):
            counts += np.bincount(
                from_binary(chunk["ids"], dtype)[0], minlength=vocab_size
            )
        yield pa.record_batch({"id": np.flatnonzero(counts), "n": counts[counts > 0]})

    totals = (
        tokens.select("ids")
        .mapInArrow(count_partition, "id long, n long")
        .groupBy("id")
        .sum("n")
        .toArrow()
    )
    counts = np.zeros(vocab_size, np.int64)
    counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = 0,
    max_code_bits: int = 18,
    block_tokens: int = 128,
    part_bytes: int = 32 << 20,
) -> None:
    """Tokenize each text in full, append ``end_id``, and write the token ids to the new directory ``path``.

    The Huffman code is built from token frequencies over the whole corpus. Each partition covers about ``part_bytes``
    of text. A null text is treated as empty. Null document ids sort last, ties are broken by text hash, and duplicate
    rows are preserved. Invalid UTF-8 bytes are replaced with U+FFFD, and other columns are ignored. An empty input
    gives a directory with no documents.
    """
    spark = docs.sparkSession
    encoder = TokenEncoder(tokenizer_file)
    if not 0 <= end_id < encoder.n_ids or block_tokens < 1:
        raise ValueError(
            "the end id must be in the vocabulary, and a block must hold at least one id"
        )
    dtype = encoder.dtype
    tokens = _stage_ordered_token_ids(docs, encoder, end_id, part_bytes)
    code = HuffmanCode(
        compute_code_lengths(
            _count_token_ids(tokens.rows, dtype, encoder.n_ids), max_code_bits
        )
    )
    partition_sizes = tokens.rows.groupBy("part").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    partition_offsets = prefix_sums(
        partition_sizes, "part", [], {"tokens": col("n_tokens")}
    ).select("part", "tokens_before")
    tokens_with_offsets = make_lookup_join(partition_offsets, "part", "part")(
        tokens.rows
    ).withColumn("start", expr("tokens_before + start"))

    def compress(chunk: pa.RecordBatch) -> list:
        ids, bounds = from_binary(chunk["ids"], dtype)
        data, bit_offsets = code.encode(ids, bounds)
        n_blocks = -(-np.diff(bounds) // block_tokens)
        row_indices = parent_indices(n_blocks)
        checkpoints = (
            bit_offsets[bounds[row_indices] + block_tokens * ranges(0, n_blocks)]
            - bit_offsets[bounds[row_indices]]
        )
        return [
            to_binary(data, bit_offsets[bounds] // 8),
            to_lists(pa.array(checkpoints), row_indices, len(chunk)),
        ]

    encoded_schema = "bits binary, checkpoints array<long>"
    encoded = with_arrow_columns(
        tokens_with_offsets,
        "ids",
        compress,
        encoded_schema,
        drop=["ids", "tokens_before"],
        chunk_bytes=_CODING_CHUNK_BYTES,
    )
    sorted_docs = encoded.sortWithinPartitions("part", "start")
    sorted_docs.write.partitionBy("part").parquet(
        f"{path}/documents", compression="none"
    )
    header = [(code.lengths.tobytes(), block_tokens, FORMAT_VERSION)]
    create_small_df(
        spark, header, "lengths binary, block_tokens int, version int"
    ).write.parquet(f"{path}/code")
    tokens.discard()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a token directory, returning ``doc_id``, ``start``, ``n_tokens``, and ``ids`` as little-endian uint32."""
    header = spark.read.parquet(escaped(f"{path}/code")).first()
    if header.version != FORMAT_VERSION:
        raise ValueError(f"{path} has the unknown format version {header.version}")
    code = HuffmanCode(np.frombuffer(header.lengths, np.uint8))
    block_tokens = header.block_tokens

    def decompress(chunk: pa.RecordBatch) -> list:
        data, byte_bounds = from_binary(chunk["bits"], np.uint8)
        n_tokens = chunk["n_tokens"].to_numpy()
        n_blocks = chunk["checkpoints"].value_lengths().to_numpy()
        row_indices = parent_indices(n_blocks)
        bit_offsets = (
            8 * byte_bounds[row_indices] + chunk["checkpoints"].flatten().to_numpy()
        )
        block_sizes = np.minimum(
            n_tokens[row_indices] - block_tokens * ranges(0, n_blocks), block_tokens
        )
        return [
            to_binary(
                code.decode(data, bit_offsets, block_sizes).astype("<u4", copy=False),
                lengths_to_offsets(n_tokens),
            )
        ]

    encoded = (
        spark.read.schema(_DOCUMENT_SCHEMA)
        .parquet(escaped(f"{path}/documents"))
        .drop("part")
    )
    return with_arrow_columns(
        encoded,
        "bits",
        decompress,
        "ids binary",
        ["bits", "checkpoints"],
        _CODING_CHUNK_BYTES,
    )
