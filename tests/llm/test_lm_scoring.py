import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, pmod, xxhash64

from matchform.functions.hashing import splitmix64
from matchform.llm import jobs, lm_scoring
from matchform.llm.lm_scoring import ModelSettings, score_documents
from matchform.llm.maxent import START_PADDING, GOLDEN_RATIO, MaxEntModel, Tokens
from matchform.llm.word_classes import LEAF
from matchform.llm.word_shards import WordShard, word_ids
from tests.comparing import assert_close, assert_tables_equal, frame
from tests.llm.corpus import (
    documents,
    lowercase_ascii,
    odd_documents,
    generate_text,
    spaced_words,
)

SMALL_MODEL_SETTINGS = ModelSettings(
    n_classes=8, hash_bits=12, n_steps=3, rare_count=16
)


@pytest.fixture
def random_model():
    rng = np.random.default_rng(0)
    model = MaxEntModel.from_counts(rng.integers(1, 50, 16), 4, 5)
    model.weights += rng.normal(0, 0.5, model.weights.shape).astype(np.float32)
    return model


def test_sequence_probabilities_sum_to_one(random_model):
    sequences = np.indices((16, 16, 16)).reshape(3, -1).T.astype(np.uint16)
    scores = random_model.log10_probabilities(
        sequences.ravel(), 3 * np.arange(len(sequences) + 1)
    )
    assert (10**scores).sum() == pytest.approx(1, abs=1e-5)


def test_feature_counts_approximate_finite_difference_gradient(random_model):
    document = np.array([3, 9, 3, 14, 0], np.uint16)
    n_copies = 20_000
    counts = np.zeros((*random_model.weights.shape, 2), np.uint32)
    random_model.tally(
        np.tile(document, n_copies),
        5 * np.arange(n_copies + 1),
        5 * np.arange(n_copies),
        counts,
    )
    for weight_index in zip(*np.nonzero(counts.any(axis=3))):
        scores = []
        for delta in (0.01, -0.01):
            perturbed_model = MaxEntModel(
                random_model.unigram, random_model.weights.copy()
            )
            perturbed_model.weights[weight_index] += delta
            scores.append(
                perturbed_model.log10_probabilities(document, np.array([0, 5]))[0]
                * math.log(10)
            )
        observed, expected = counts[weight_index] / n_copies
        assert observed - expected == pytest.approx(
            (scores[0] - scores[1]) / 0.02, abs=0.02
        )


@pytest.mark.parametrize("broadcast_words", [0, 50, 10**6])
def test_base_scores_match_reference_on_edge_cases(spark, broadcast_words):
    pairs = [
        *odd_documents(),
        *((i, f"{generate_text(30, i)} Word{i // 2}") for i in range(40)),
    ]
    doc_tokens = [[*spaced_words(lowercase_ascii(text)), None] for _, text in pairs]
    held_out_mask = [doc_id is not None and doc_id % 4 == 1 for doc_id, _ in pairs]
    counts = Counter(
        token
        for tokens, is_held_out in zip(doc_tokens, held_out_mask)
        if not is_held_out
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    base_scores = [
        sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        for tokens in doc_tokens
    ]
    n_known = [sum(token in counts for token in tokens) for tokens in doc_tokens]
    expected = sorted(zip(base_scores, map(len, doc_tokens), n_known, held_out_mask))
    settings = replace(SMALL_MODEL_SETTINGS, n_steps=1, broadcast_words=broadcast_words)
    scored_df = score_documents(
        documents(spark, pairs, clashing=True), pmod("doc_id", lit(4)) == 1, settings
    )
    scored_df = frame(scored_df, "base_score", "held_out")
    assert_close(scored_df[["base_score", "n_tokens", "n_known", "held_out"]], expected)
    assert (
        set(scored_df.train_tokens) == {counts.total()}
        and np.isfinite(scored_df.score).all()
        and (scored_df.score < 0).all()
    )


@pytest.mark.parametrize("distance", [1, 2], ids=["bigrams", "skips"])
@pytest.mark.parametrize("rare_count", [16, 10**6], ids=["listed", "in shards"])
def test_model_learns_word_order(spark, distance, rare_count):
    def generate_words(seed):
        rng = random.Random(seed)
        words = rng.choices(range(20), k=distance)
        while len(words) < 100:
            words.append((7 * words[-distance] + rng.randrange(2)) % 20)
        return [f"w{word}" for word in words]

    pairs = [(i, " ".join(generate_words(i))) for i in range(300)] + [
        (-1, " ".join(generate_words(-1_000)))
    ]
    pairs.append((-2, " ".join(random.Random(0).sample(generate_words(-1_000), 100))))
    settings = replace(SMALL_MODEL_SETTINGS, rare_count=rare_count)
    shuffled, ordered, *_ = sorted(
        score_documents(documents(spark, pairs), col("doc_id") < 0, settings).collect()
    )
    assert shuffled.base_score == pytest.approx(ordered.base_score)
    assert (
        shuffled.score < ordered.base_score and ordered.score > 0.6 * ordered.base_score
    )


@pytest.mark.parametrize("distance", [1, 2], ids=["bigrams", "skips"])
def test_model_learns_word_order_in_large_vocabulary_with_shared_prefix(
    spark, distance
):
    cycle = random.Random(0).sample(range(3_000), 3_000)
    successor = dict(zip(cycle, cycle[1:] + cycle[:1]))

    def generate_words(doc_index):
        """Generate a sequence with evenly distributed start words, so only word order is informative, not frequency."""
        words = [doc_index * factor % 3_000 for factor in (1, 7)[:distance]]
        while len(words) < 100:
            words.append(successor[words[-distance]])
        return [f"th{word}" for word in words]

    pairs = [(i, " ".join(generate_words(i))) for i in range(-20, 3_000)]
    pairs += [(i - 20, " ".join(generate_words(i)[::-1])) for i in range(-20, 0)]
    settings = ModelSettings(broadcast_words=1_000)
    held_out_rows = sorted(
        score_documents(documents(spark, pairs), col("doc_id") < 0, settings)
        .where("held_out")
        .collect()
    )
    for reversed_row, ordered_row in zip(
        held_out_rows[:20], held_out_rows[20:], strict=True
    ):
        assert reversed_row.base_score == pytest.approx(ordered_row.base_score)
        assert (
            reversed_row.score < ordered_row.base_score
            and ordered_row.score > 0.3 * ordered_row.base_score
        )


def test_word_probabilities_are_correct_at_any_class_tree_depth():
    counts = np.array([900, 7, 40, 1])
    n_words = np.array([1, 300, 11, 5_000])
    model = MaxEntModel.from_counts(counts, 4, 5, n_words, group_shift=8)
    words = np.arange(n_words.sum())
    offsets = np.arange(len(words) + 1)
    unigram_probs = np.repeat(counts, n_words) / (counts @ n_words)
    assert 10 ** model.log10_probabilities(words, offsets) == pytest.approx(
        unigram_probs, rel=1e-4
    )
    model.weights += (
        np.random.default_rng(0).normal(0, 0.5, model.weights.shape).astype(np.float32)
    )
    assert (10 ** model.log10_probabilities(words, offsets)).sum() == pytest.approx(
        1, abs=1e-5
    )


def reference_score(model, word, history):
    """Return a token's log10 probability by descending the class tree, computing one softmax per level."""

    def hash_to_bucket(value):
        return int(value) * GOLDEN_RATIO % 2**64 * model.weights.shape[1] >> 64

    prev1, prev2, prev3 = map(int, history)
    contexts = [
        prev1,
        prev1 << 32 | prev2,
        prev2,
        prev3,
        prev1 >> model.group_shift,
        prev2 >> model.group_shift,
    ]
    tree, shape, class_start, level, score = model.unigram, 0, 0, 1, 0.0
    while shape != LEAF:
        logits, (class_hash,) = tree.log_shares[shape].astype(float), splitmix64(
            np.uint64([class_start + (level << 48)])
        )
        for table, context in zip(
            model.weights, contexts if level <= 2 else contexts[:4]
        ):
            logits += table[hash_to_bucket(context) ^ hash_to_bucket(class_hash)]
        child_starts = [
            class_start + int(start - tree.starts[shape, 0])
            for start in tree.starts[shape]
        ]
        branch = max(
            i for i, child_start in enumerate(child_starts) if child_start <= word
        )
        score += math.log10(math.exp(logits[branch]) / sum(map(math.exp, logits)))
        shape, class_start, level = (
            tree.shapes[shape, branch],
            child_starts[branch],
            level + 1,
        )
    return score


def test_scores_match_per_token_reference(spark, monkeypatch):
    """The reference trains shards without Spark. One word dominates the held-out rows and is absent from training."""
    pairs = [
        (i, f"{generate_text(70, i)} only{i}" + " flood" * 100 * (i < 3))
        for i in range(40)
    ]
    docs_df = documents(spark, pairs)
    captured = []
    train_first_tier = lm_scoring._first_tier

    def capture_first_tier(encoded, layout, *args):
        captured.extend([layout.value, train_first_tier(encoded, layout, *args)])
        return captured[1]

    monkeypatch.setattr(lm_scoring, "_first_tier", capture_first_tier)
    scored_df, (layout, first_tier) = (
        frame(score_documents(docs_df, col("doc_id") < 3, SMALL_MODEL_SETTINGS)),
        captured,
    )
    assert layout.n_shards > 1 and layout.counts.min() == 0 < layout.counts.max()
    expected = np.zeros(len(pairs))
    tokens_by_shard = {}
    for doc_id, text, seed in docs_df.select("*", xxhash64("doc_id", "text")).collect():
        ids = word_ids(pa.array([word.encode() for word in [*text.split(), ""]]))
        history = [START_PADDING] * 3
        random_bytes = splitmix64((seed + np.arange(len(ids))).view(np.uint64)).astype(
            np.uint8
        )
        for word, random_byte, shard, leaf, count in zip(
            ids, random_bytes, layout.shard_of(ids), *layout.look_up(ids)
        ):
            expected[doc_id] += (
                reference_score(first_tier, leaf, history)
                + (count == 0) * layout.unknown_score
            )
            if count < 0:
                tokens_by_shard.setdefault(shard, []).append(
                    (doc_id, word, random_byte, np.uint32(history))
                )
            history = [int(word) >> 32, *history[:2]]
    for tokens in tokens_by_shard.values():
        doc_ids, ids, random_bytes, histories = map(np.array, zip(*tokens))
        words, counts, model = WordShard.train(
            Tokens(ids, histories.T),
            random_bytes,
            doc_ids >= 3,
            SMALL_MODEL_SETTINGS.n_classes,
        )
        for doc_id, word, count, history in zip(doc_ids, words, counts, histories):
            word_weight = (
                10 ** reference_score(model, word, history) * (layout.shard_weight - 1)
                if count
                else 1
            )
            expected[doc_id] += math.log10(word_weight / layout.shard_weight)
    assert_close(scored_df.score, expected, 1e-6)


def test_model_size_scales_with_training_token_count():
    def count_weights(n_tokens):
        ids = splitmix64(np.arange(n_tokens, dtype=np.uint64) % 300)
        tokens = Tokens.of(ids, np.array([0, n_tokens]))
        return WordShard.train(
            tokens, ids, np.ones(n_tokens, bool), 16
        ).model.weights.size

    assert 16 * 1_000 <= count_weights(1_000) == count_weights(16_000) / 16


def test_tree_aggregation_of_gradients_preserves_scores(spark, monkeypatch):
    docs_df = documents(spark, [(i, generate_text(50, i)) for i in range(40)])
    settings = ModelSettings(hash_bits=12, n_steps=1)
    single_level_scores = score_documents(docs_df, settings=settings).toArrow()
    monkeypatch.setattr(lm_scoring, "SENDERS_PER_SUM", 2)
    monkeypatch.setattr(lm_scoring, "task_count", lambda *_: 5)
    assert_tables_equal(
        score_documents(docs_df, settings=settings), single_level_scores
    )


def test_model_is_independent_of_held_out_rows_and_partitioning(spark):
    pairs = [(i, generate_text(50, i)) for i in range(60)]
    baseline_df = score_documents(
        documents(spark, pairs), settings=SMALL_MODEL_SETTINGS
    )
    with_held_out_df = documents(
        spark, [*pairs[::-1], *((-i, generate_text(80, i)) for i in range(1, 20))]
    ).repartition(5)
    assert_tables_equal(
        score_documents(
            with_held_out_df, col("doc_id") < 0, SMALL_MODEL_SETTINGS
        ).where("NOT held_out"),
        baseline_df,
    )


def test_model_outperforms_unigram_baseline_on_held_out_sample(spark, medium_dir):
    scored_df = frame(jobs.language_model_report(spark, medium_dir))
    assert list(scored_df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in scored_df.doc_id
    ]
    held_out_df = scored_df[scored_df.held_out]
    assert (
        held_out_df.score - held_out_df.base_score
    ).sum() / held_out_df.n_tokens.sum() > 0.2


def test_handles_empty_training_set(spark):
    settings = replace(SMALL_MODEL_SETTINGS, n_steps=1)
    assert score_documents(documents(spark, []), settings=settings).count() == 0
    (row,) = score_documents(
        documents(spark, [(1, "two words")]), lit(True), settings
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (
        3,
        0,
        0,
        0,
    ) and row.score < 0
