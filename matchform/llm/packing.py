"""Pack documents into as few fixed-length training sequences as possible, splitting only those that do not fit."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from matchform.llm.arrays import (
    lengths_to_offsets,
    iter_chunks,
    parent_indices,
    ranges,
    to_binary,
)
from matchform.llm.columns import (
    decodable_text,
    doc_id_nulls_last,
    repartition_if_small,
)
from matchform.llm.packing_plan import Placement, select_best_plan
from matchform.llm.prefix_sums import prefix_sums, with_row_keys
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.tokenizing import TokenEncoder
from matchform.session import create_small_df


def split_into_pieces(
    docs: DataFrame,
    capacity: int = 1024,
    tokenizer_file: str | None = None,
    eos_id: int = 2,
) -> DataFrame:
    """Tokenize each full text, append ``eos_id`` and split into pieces of ``capacity``. Only the first may be shorter.

    Returns ``doc_id``, the zero-based ``piece`` index, its ``start`` in the document, its ``length``, and its ``ids``
    as little-endian uint32. Null text is treated as empty and yields only the EOS token. Rows with null or duplicate
    ids are processed too. Invalid UTF-8 bytes become U+FFFD, and other columns are ignored.
    """
    encoder = TokenEncoder(tokenizer_file)
    if not 0 <= eos_id < encoder.n_ids or capacity < 1:
        raise ValueError(
            "the end id must be in the vocabulary, and a sequence must hold at least one id"
        )
    broadcast_encoder = broadcast_with_code(docs.sparkSession, encoder)

    def tokenize_and_split(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "text"):
            ids, offsets = broadcast_encoder.value.encode(chunk["text"], eos_id)
            n_tokens = np.diff(offsets)
            n_pieces = -(-n_tokens // capacity)
            row = parent_indices(n_pieces)
            piece = ranges(0, n_pieces)
            end = n_tokens[row] - capacity * (n_pieces[row] - 1 - piece)
            length = np.minimum(end, capacity)
            columns = {
                "piece": piece.astype(np.int32),
                "start": end - length,
                "length": length,
            }
            columns["ids"] = to_binary(
                ids.astype("<u4"), lengths_to_offsets(length)
            ).cast(pa.binary())
            yield pa.record_batch({"doc_id": chunk["doc_id"].take(row), **columns})

    texts = repartition_if_small(
        docs.select(col("doc_id").cast("long"), decodable_text().alias("text"))
    )
    return texts.mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = 1024,
    n_groups: int = 256,
    small_shares: Sequence[float] = (1 / 4, 1 / 3, 1 / 2),
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset`` within that sequence, replacing any columns with these names.

    ``pieces`` requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``. Only the length histogram is
    collected for ``select_best_plan``, whose plan size is bounded by the capacity. Pieces are ranked by length, id and
    index, then joined to the plan. Duplicate rows are placed separately, and empty input gives an empty result.
    """
    pieces, row_key = with_row_keys(pieces)
    valid_length = when(col("length").between(1, capacity), col("length"))
    counts = dict(pieces.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(f"{counts[None]} pieces have no length from 1 to {capacity}")
    rank_offsets = dict(
        zip(
            sorted(counts),
            lengths_to_offsets([counts[length] for length in sorted(counts)]).tolist(),
        )
    )
    placements = select_best_plan(counts, capacity, n_groups, small_shares)
    placements = [
        p._replace(first_rank=rank_offsets[p.length] + p.first_rank) for p in placements
    ]
    plan = create_small_df(
        pieces.sparkSession,
        placements,
        ", ".join(f"{name} long" for name in Placement._fields),
    )

    order_by = [col("length"), doc_id_nulls_last(), col("piece")]
    ranked = prefix_sums(
        pieces, row_key, order_by, {"rows": lit(1), "length": col("length")}
    )
    joined = ranked.join(broadcast(plan), "length").withColumn(
        "nth", expr("rows_before - first_rank")
    )
    assignments = joined.where("nth >= 0 AND nth < n_sequences * copies").selectExpr(
        row_key,
        "first_sequence + nth div copies AS sequence_id",
        "offset + nth % copies * length AS offset",
    )
    return pieces.drop("sequence_id", "offset").join(assignments, row_key).drop(row_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence, with its ``ids`` and their ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
