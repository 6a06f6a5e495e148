"""Test importance resampling against a reference implementation that processes whole documents, not lines."""

import hashlib
import math
import random
import zlib
from collections import Counter

import pytest

from matchform.llm import jobs, resampling
from matchform.llm.resampling import HashedNgrams, draw, importance_weights, resample
from tests.llm.corpus import (
    collect_multiset,
    benchmark,
    documents,
    odd_documents,
    plain_words,
    generate_text,
    read_sample_table,
    windows,
)

COLUMNS = ("doc_id", "n_features", "weight", "score", "rank")


def reference_resample(pairs, target_pairs, longest=1, n_buckets=10_000, percent=10):
    def hash_ngrams(text):
        ngrams = (
            ngram
            for length in range(1, longest + 1)
            for ngram in windows(plain_words(text), length)
        )
        return [zlib.crc32(" ".join(ngram).encode()) % n_buckets for ngram in ngrams]

    def compute_gumbel_noise(doc_id):
        id_hash = int(
            hashlib.sha256(
                f"2024:{'' if doc_id is None else doc_id}".encode()
            ).hexdigest()[:8],
            16,
        )
        return math.floor(-1000 * math.log(-math.log((id_hash + 0.5) / 2**32)))

    features = [hash_ngrams(text) for _, text in pairs]
    corpus_counts = Counter(bucket for buckets in features for bucket in buckets)
    target_counts = Counter(
        bucket for _, text in target_pairs for bucket in hash_ngrams(text)
    )
    corpus_total = corpus_counts.total() + n_buckets
    target_total = target_counts.total() + n_buckets
    ratios = [
        (target_counts[i] + 1) * corpus_total / ((corpus_counts[i] + 1) * target_total)
        for i in range(n_buckets)
    ]
    log_ratios = [math.floor(1000 * math.log(ratio)) for ratio in ratios]
    weighted_docs = [
        (doc_id, len(buckets), sum(log_ratios[bucket] for bucket in buckets))
        for (doc_id, _), buckets in zip(pairs, features)
    ]
    rows = [
        (doc_id, n_features, weight, weight + compute_gumbel_noise(doc_id))
        for doc_id, n_features, weight in weighted_docs
    ]
    eligible = [i for i, (_, text) in enumerate(pairs) if len(plain_words(text)) >= 20]
    eligible.sort(
        key=lambda i: (-rows[i][3], math.inf if rows[i][0] is None else rows[i][0])
    )
    ranks = {
        i: rank for rank, i in enumerate(eligible[: percent * len(eligible) // 100], 1)
    }
    return Counter((*row, ranks.get(i)) for i, row in enumerate(rows))


def make_texts_with_duplicate_lines(seed):
    """Generate a text with lines of zero or more words, most of them duplicated within and across texts."""
    rng = random.Random(seed)
    lines = [
        "",
        " ",
        "--\r",
        "Home",
        "one TWO",
        *(generate_text(9, i) for i in range(5)),
        generate_text(7, 100 + seed),
    ]
    return "\n".join(rng.choices(lines, k=12))


@pytest.mark.parametrize(("longest", "n_buckets"), [(1, 10_000), (2, 256), (4, 70_000)])
def test_resampling_matches_reference_on_edge_cases_and_duplicate_lines(
    spark, longest, n_buckets
):
    pairs = [
        *odd_documents(),
        *((i, make_texts_with_duplicate_lines(i)) for i in range(40)),
    ]
    target_pairs = [
        (1, make_texts_with_duplicate_lines(1)),
        (1, make_texts_with_duplicate_lines(1)),
        (None, generate_text(50, 3)),
        (2, None),
    ]
    docs_df = documents(spark, pairs, clashing=True)
    features = HashedNgrams(longest, n_buckets)
    ranked_df = draw(
        importance_weights(docs_df, benchmark(spark, target_pairs), features),
        percent=95,
    )
    assert collect_multiset(ranked_df, *COLUMNS) == reference_resample(
        pairs, target_pairs, longest, n_buckets, percent=95
    )


def test_lines_are_deduplicated_across_documents_and_partitions(spark):
    docs_df = documents(
        spark, [(i, f"the same line\nline {i % 2}\nthe same line") for i in range(300)]
    ).repartition(5)
    lines_df = resampling._aggregate_distinct_lines(docs_df, HashedNgrams())
    assert collect_multiset(lines_df, "occurrences", "n_words") == Counter(
        [(600, 3), (150, 2), (150, 2)]
    )


def test_score_ties_are_broken_by_lowest_doc_id(spark):
    zero_weight_df = spark.range(20).selectExpr(
        "id AS doc_id", "X'' AS text_digest", "19 + sign(id) AS n_words", "0L AS weight"
    )
    tied_df = draw(
        draw(zero_weight_df).selectExpr("* EXCEPT (weight)", "-score AS weight"),
        percent=25,
    )
    assert collect_multiset(tied_df, "doc_id", "score", "rank") == Counter(
        (i, 0, i if 1 <= i <= 4 else None) for i in range(20)
    )


def test_resample_selects_documents_similar_to_target(spark):
    def generate_topic_text(topic, seed):
        return " ".join(
            f"{topic}{number}"
            for number in random.Random(seed).choices(range(30), k=40)
        )

    pairs = [
        (i, generate_topic_text("court" if i % 5 == 0 else "stock", i))
        for i in range(50)
    ]
    target_df = benchmark(
        spark, [(i, generate_topic_text("court", -i)) for i in range(60, 70)]
    )
    sampled_df = resample(documents(spark, pairs, clashing=True), target_df, percent=20)
    rows = sampled_df.select("doc_id", "text", "`odd.name`", "rank").collect()
    assert sorted(row[:3] for row in rows) == [(*pair, "x") for pair in pairs[::5]]
    assert sorted(row.rank for row in rows) == list(range(1, 11))


def test_handles_empty_corpus_and_empty_target(spark):
    pairs = [(1, generate_text(30, 1))]
    empty_df = documents(spark, [])
    assert draw(importance_weights(empty_df, documents(spark, pairs))).count() == 0
    ranked_df = draw(importance_weights(documents(spark, pairs), empty_df), percent=100)
    assert collect_multiset(ranked_df, *COLUMNS) == reference_resample(
        pairs, [], longest=2, percent=100
    )


def test_resampling_report_matches_reference(spark, medium_dir):
    pairs = read_sample_table(medium_dir, "documents", "doc_id", "text")
    target_pairs = read_sample_table(medium_dir, "benchmark", "item_id", "text")
    report_df = jobs.resampling_report(spark, medium_dir)
    assert report_df.dtypes == [
        (name, "bigint") for name in COLUMNS
    ] and collect_multiset(report_df) == reference_resample(pairs, target_pairs)
