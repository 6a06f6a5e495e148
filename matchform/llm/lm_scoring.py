"""Score documents with a hashed maximum-entropy language model trained on the corpus itself.

The model uses a two-tier hierarchical softmax. The first tier predicts either a frequent word or a vocabulary shard.
Its weights have a fixed size and are broadcast, and each training step aggregates their gradient over a mini-batch of
documents. The second tier predicts the word within its shard. Tokens are shuffled to their shard with their context,
and each shard trains its own weights. The shard count, and therefore the model size, scales with the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftrightunsigned,
    when,
    xxhash64,
)

from matchform.llm.arrays import (
    iter_chunks,
    from_binary,
    numbered,
    run_start_mask,
    to_binary,
    with_arrow_columns,
)
from matchform.llm.columns import repartition_if_small, text_or_empty
from matchform.llm.exchange import PACKET_SCHEMA, Exchange, Records
from matchform.llm.maxent import (
    HISTORY_LENGTH,
    GradientAscent,
    MaxEntModel,
    Tokens,
    token_random_keys,
)
from matchform.llm.shipping import broadcast_with_code
from matchform.llm.staging import StagedTable
from matchform.llm.word_shards import (
    GROUP_BITS,
    HASH_BITS,
    VocabularyLayout,
    WordShard,
    ids_to_fingerprints,
    word_ids,
)
from matchform.llm.words import Words
from matchform.session import task_count

_END = pa.array([b""], pa.large_binary())
_HELD_OUT_STEP = -1
_EARLIER = [f"back{distance + 1}" for distance in range(HISTORY_LENGTH)]
_TOKEN = {"row": "i8", "id": "u8", "lot": "u1", "is_training": "?"} | dict.fromkeys(
    _EARLIER, "u4"
)
_SUMS = "n_known long, log_counts double, score double"
_MIN_SHARDS = 16
_MIN_SHARD_TOKENS = 1_000
_CHUNK_BYTES = 8 << 20
_MIN_TASK_TOKENS = 200_000
_MAX_TASK_TOKENS = 16_000_000
_TALLY_TOKENS = 1 << 28
_WEIGHTS_PER_SUM = 1 << 18
SENDERS_PER_SUM = 64


@dataclass(frozen=True)
class ModelSettings:
    """Language model hyperparameters.

    Each softmax has ``n_classes`` outputs, and the hierarchy has as many levels as the vocabulary requires.

    The first tier has ``2 ** hash_bits`` rows of weights per feature and is trained for one epoch of ``n_steps``
    updates. It covers words that occur more than ``rare_count`` times, capped at the ``broadcast_words`` most frequent.
    The remaining words are split into shards of about ``shard_tokens`` tokens (fewer in a small corpus), with 16 to 32
    weights per token.
    """

    n_classes: int = 16
    hash_bits: int = 13
    n_steps: int = 6
    broadcast_words: int = 400_000
    rare_count: int = 100
    shard_tokens: int = 450_000

    def __post_init__(self) -> None:
        if not (
            2 <= self.n_classes <= 256
            and min(self.hash_bits, self.n_steps, self.shard_tokens) >= 1
        ):
            raise ValueError(
                "there must be 2 to 256 classes, and at least one hash bit, step and token per shard"
            )


def _encode(chunk: pa.RecordBatch) -> list:
    """Return each text's token ids and token count, including a trailing end-of-text token (the empty word)."""
    words = Words(chunk["text"])
    indices, vocabulary = words.encode(fold_case=True)
    ids = word_ids(pa.concat_arrays([vocabulary, _END])).take(
        np.insert(indices, words.bounds[1:], len(vocabulary))
    )
    return [
        to_binary(ids, words.bounds + np.arange(len(words.bounds))),
        words.counts + 1,
    ]


def _count_words(encoded: DataFrame, n_tokens: int) -> DataFrame:
    """Count occurrences of each word ``id`` in the training set (``n``) and in all documents (``uses``)."""
    n_buckets = task_count(
        encoded.sparkSession, n_tokens, _MIN_TASK_TOKENS, _MAX_TASK_TOKENS
    )
    exchange = Exchange(
        {"id": "u8", "n": "i8", "uses": "i8"}, lambda words: words["id"], n_buckets
    )

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids", 4 * _CHUNK_BYTES):
            held_out_mask = chunk["held_out"].to_numpy(zero_copy_only=False)
            for held_out in np.unique(held_out_mask):
                ids = np.sort(
                    from_binary(
                        chunk["ids"].filter(held_out_mask == held_out), np.uint64
                    )[0]
                )
                starts = np.flatnonzero(run_start_mask(ids))
                counts = np.diff(starts, append=len(ids))
                yield from exchange.send(
                    {"id": ids[starts], "n": counts * (not held_out), "uses": counts}
                ).to_batches()

    def merge_counts(_: int, words: Records) -> pa.Table:
        inverse, ids = numbered(words.pop("id").view(np.int64))
        return pa.table(
            {"id": ids}
            | {
                name: np.bincount(inverse, col).astype(np.int64)
                for name, col in words.items()
            }
        )

    packets = encoded.select("ids", "held_out").mapInArrow(
        count_partition, PACKET_SCHEMA
    )
    return exchange.receive(packets, merge_counts, "id long, n long, uses long")


def _layout(
    vocabulary: DataFrame, n_tokens: int, settings: ModelSettings
) -> VocabularyLayout:
    shard_tokens = min(
        settings.shard_tokens, max(n_tokens // _MIN_SHARDS, _MIN_SHARD_TOKENS)
    )

    def get_top_words(words: DataFrame, by: str) -> DataFrame:
        return (
            words.where(F.col(by) > settings.rare_count)
            .orderBy(desc(by), "id")
            .limit(settings.broadcast_words)
        )

    top_words = (
        get_top_words(vocabulary, "n")
        .union(get_top_words(vocabulary.where("n = 0"), "uses"))
        .toArrow()
    )
    ids = top_words["id"].to_numpy().view(np.uint64)
    counts = top_words["n"].to_numpy()
    totals = vocabulary.groupBy(shiftrightunsigned("id", HASH_BITS)).sum("n").toArrow()
    group_tokens = np.zeros(1 << GROUP_BITS, np.int64)
    group_tokens[totals[0].to_numpy()] = totals[1].to_numpy()
    np.subtract.at(group_tokens, (ids >> HASH_BITS).view(np.int64), counts)
    return VocabularyLayout(
        np.sort(ids),
        counts[np.argsort(ids)],
        group_tokens,
        int(group_tokens.sum()) // shard_tokens + 1,
    )


def _build_slice_exchange(n_slices: int, n_groups: int) -> Exchange:
    """Build an exchange that partitions gradient counts by sender group and weight slice."""
    fields = {"group": "u4", "place": "u4", "observed": "u8", "expected": "u8"}
    return Exchange(
        fields,
        lambda rows: rows["group"] * n_slices + rows["place"] // _WEIGHTS_PER_SUM,
        n_groups * n_slices,
    )


def _sum_partial_counts(parts: Iterable[Records], first: int) -> Records:
    sums = np.zeros((2, _WEIGHTS_PER_SUM), np.uint64)
    for part in parts:
        for total, name in zip(sums, ("observed", "expected")):
            np.add.at(total, (part["place"] - first).astype(np.intp), part[name])
    indices = np.flatnonzero(sums.any(axis=0))
    return {
        "place": first + indices,
        "observed": sums[0, indices],
        "expected": sums[1, indices],
    }


def _aggregate_gradient_counts(
    encoded: DataFrame, n_tasks: int, layout: Broadcast, model: MaxEntModel
) -> pa.Table:
    """Sum the observed and expected counts per weight, omitting weights where both are zero.

    Uses tree aggregation to limit the fan-in of each task.
    """
    model_bc = broadcast_with_code(encoded.sparkSession, model)
    n_slices = math.ceil(model.weights.size / _WEIGHTS_PER_SUM)
    fan_in = SENDERS_PER_SUM

    def send_counts(n_senders: int, sender_id: int, records: Records) -> pa.Table:
        group = np.full(len(records["place"]), sender_id // fan_in)
        return _build_slice_exchange(n_slices, math.ceil(n_senders / fan_in)).send(
            records | {"group": group}
        )

    def build_packets(counts: np.ndarray) -> list[pa.RecordBatch]:
        indices = np.flatnonzero(counts.view(np.uint64) != 0)
        records = dict(
            zip(
                ("observed", "expected"), counts.reshape(-1, 2).take(indices, axis=0).T
            ),
            place=indices,
        )
        return send_counts(
            n_tasks, TaskContext.get().partitionId(), records
        ).to_batches()

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((*model_bc.value.weights.shape, 2), np.uint32)
        n_accumulated = 0
        for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
            ids, bounds = from_binary(chunk["ids"], np.uint64)
            leaves = layout.value.look_up(ids).leaves
            model_bc.value.tally(
                leaves,
                bounds,
                chunk["seed"].to_numpy(),
                counts,
                ids_to_fingerprints(ids),
            )
            n_accumulated += len(ids)
            if n_accumulated > _TALLY_TOKENS:
                yield from build_packets(counts)
                counts[:], n_accumulated = 0, 0
        yield from build_packets(counts)

    def merge_counts(n_groups: int, bucket: int, parts: Iterable[Records]) -> pa.Table:
        return send_counts(
            n_groups,
            bucket // n_slices,
            _sum_partial_counts(parts, bucket % n_slices * _WEIGHTS_PER_SUM),
        )

    def finalize(bucket: int, parts: Iterable[Records]) -> pa.Table:
        sums = _sum_partial_counts(parts, bucket * _WEIGHTS_PER_SUM)
        return pa.table(
            {
                name: col.astype(np.int32 if name == "place" else np.float32)
                for name, col in sums.items()
            }
        )

    packets, n_groups = (
        encoded.select("ids", "seed")
        .coalesce(n_tasks)
        .mapInArrow(count_partition, PACKET_SCHEMA),
        n_tasks,
    )
    while (n_groups := math.ceil(n_groups / fan_in)) > 1:
        packets = _build_slice_exchange(n_slices, n_groups).receive_in_parts(
            packets, partial(merge_counts, n_groups), PACKET_SCHEMA
        )
    totals = _build_slice_exchange(n_slices, 1).receive_in_parts(
        packets, finalize, "place int, observed float, expected float"
    )
    totals = totals.toArrow()
    model_bc.destroy()
    return totals


def _first_tier(
    encoded: DataFrame, layout: Broadcast, n_tokens: int, settings: ModelSettings
) -> MaxEntModel:
    optimizer = GradientAscent(
        layout.value.first_tier(settings.n_classes, settings.hash_bits)
    )
    n_tasks = task_count(
        encoded.sparkSession,
        n_tokens // settings.n_steps,
        _MIN_TASK_TOKENS,
        _MAX_TASK_TOKENS,
    )
    for step in range(settings.n_steps):
        for batch in _aggregate_gradient_counts(
            encoded.where(F.col("step") == step), n_tasks, layout, optimizer.model
        ).to_batches():
            optimizer.step(*(column.to_numpy() for column in batch.columns))
    return optimizer.model


def _with_first_tier_sums(
    encoded: DataFrame, layout: Broadcast, model: MaxEntModel
) -> DataFrame:
    """Replace the token ids with each document's first-tier score and the unigram statistics of its frequent words."""
    model_bc = broadcast_with_code(encoded.sparkSession, model)

    def score_chunk(chunk: pa.RecordBatch) -> list:
        ids, bounds = from_binary(chunk["ids"], np.uint64)
        leaves, counts = layout.value.look_up(ids)
        n_known, n_unknown = (
            np.add.reduceat(mask, bounds[:-1], dtype=np.int64)
            for mask in (counts > 0, counts == 0)
        )
        log_counts = np.add.reduceat(
            np.log10(counts + 1, where=counts > 0, out=np.zeros(len(ids))), bounds[:-1]
        )
        scores = model_bc.value.log10_probabilities(
            leaves, bounds, ids_to_fingerprints(ids)
        )
        return [n_known, log_counts, scores + n_unknown * layout.value.unknown_score]

    return with_arrow_columns(
        encoded.drop("seed", "step"), "ids", score_chunk, _SUMS, ["ids"], _CHUNK_BYTES
    )


def _compute_shard_sums(
    encoded: DataFrame, layout: Broadcast, n_classes: int
) -> DataFrame:
    """Train the second tier and sum the within-shard scores and unigram statistics of sharded words per ``row``."""
    exchange = Exchange(
        _TOKEN,
        lambda tokens: layout.value.shard_of(tokens["id"]),
        layout.value.n_shards,
    )

    def send_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches, "ids", _CHUNK_BYTES):
            ids, bounds = from_binary(chunk["ids"], np.uint64)
            rare_idx = np.flatnonzero(layout.value.places(ids) < 0)
            n_rare = np.diff(rare_idx.searchsorted(bounds))
            history = Tokens.of(ids, bounds, ids_to_fingerprints(ids)).history
            tokens = {
                "row": np.repeat(chunk["row"].to_numpy(), n_rare),
                "id": ids.take(rare_idx),
                "lot": token_random_keys(chunk["seed"].to_numpy(), bounds).take(
                    rare_idx
                ),
                "is_training": np.repeat(
                    ~chunk["held_out"].to_numpy(zero_copy_only=False), n_rare
                ),
            }
            yield from exchange.send(
                tokens | dict(zip(_EARLIER, history.take(rare_idx, axis=1)))
            ).to_batches()

    def train_and_score(_: int, tokens: Records) -> pa.Table:
        history = np.array([tokens.pop(name) for name in _EARLIER])
        unknown_score = layout.value.unknown_score
        words, counts, model = WordShard.train(
            Tokens(tokens["id"], history),
            tokens["lot"],
            tokens["is_training"],
            n_classes,
        )
        known_scores = (
            model.token_scores(Tokens(words, history))
            + math.log10(1 - 10**unknown_score)
            if model
            else 0
        )
        (inverse, rows), scores = numbered(tokens["row"]), np.where(
            counts > 0, known_scores, unknown_score
        )
        n_known, log_counts, score = (
            np.bincount(inverse, col)
            for col in (counts > 0, np.log10(counts + 1), scores)
        )
        return pa.table(
            {
                "row": rows,
                "n_known": n_known.astype(np.int64),
                "log_counts": log_counts,
                "score": score,
            }
        )

    packets = encoded.select("row", "ids", "seed", "held_out").mapInArrow(
        send_tokens, PACKET_SCHEMA
    )
    sums = exchange.receive(packets, train_and_score, f"row long, {_SUMS}")
    return sums.groupBy("row").agg(
        *(F.sum(name).alias(f"more_{name}") for name in sums.columns[1:])
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on all rows where ``held_out`` is not true, and score the full text of every row.

    Text is split on ASCII whitespace, ASCII letters are lowercased, and an end-of-text token is appended. Each word is
    identified by a 64-bit hash of all its bytes. Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens
    seen in training), ``train_tokens`` (total training tokens), and two log10 probabilities of the text: ``base_score``
    from a unigram model with add-one smoothing and ``score`` from the trained model.

    Null text is treated as empty and has only the end-of-text token. Very long texts are processed in full within a
    single task. Every row is counted and scored, even if its id is null or duplicated. Other columns are ignored. With
    no training rows all tokens are out of vocabulary, and empty input returns an empty result.
    """
    held_out = lit(False) if held_out is None else coalesce(held_out, lit(False))
    texts = repartition_if_small(
        docs.select("doc_id", held_out.alias("held_out"), text_or_empty().alias("text"))
    )
    step = (
        when(F.col("held_out"), _HELD_OUT_STEP)
        .otherwise(pmod("seed", lit(settings.n_steps)))
        .cast("int")
    )
    seeded = texts.withColumn("seed", xxhash64("doc_id", "text")).withColumn(
        "step", step
    )
    encoded = with_arrow_columns(
        seeded, "text", _encode, "ids binary, n_tokens long", drop=["text"]
    )
    # Stage without compression: hashes compress poorly, and this table is read four times.
    encoded = StagedTable(
        encoded.withColumn("row", monotonically_increasing_id()),
        "word-ids",
        ["step"],
        "none",
    ).rows

    vocabulary = StagedTable(
        _count_words(encoded, encoded.agg(F.sum("n_tokens")).first()[0] or 0),
        "word-counts",
    )
    n_tokens, n_words = vocabulary.rows.selectExpr(
        "coalesce(sum(n), 0)", "count_if(n > 0)"
    ).first()
    layout = broadcast_with_code(
        docs.sparkSession, _layout(vocabulary.rows, n_tokens, settings)
    )
    vocabulary.discard()
    first_tier_sums = _with_first_tier_sums(
        encoded, layout, _first_tier(encoded, layout, n_tokens, settings)
    )
    shard_sums = StagedTable(
        _compute_shard_sums(encoded, layout, settings.n_classes), "shard-sums"
    ).rows

    def sum_tiers(name: str) -> Column:
        return F.col(name) + coalesce(f"more_{name}", lit(0))

    return first_tier_sums.join(shard_sums.hint("merge"), "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        sum_tiers("n_known").alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        (
            sum_tiers("log_counts")
            - F.col("n_tokens") * math.log10(n_tokens + n_words + 1)
        ).alias("base_score"),
        sum_tiers("score").alias("score"),
    )
