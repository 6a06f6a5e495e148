import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from matchform.llm import jobs
from matchform.llm.substring_dedup import _mark_repeats, remove_repeated_passages
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    generate_text,
    read_sample_table,
    spaced_words,
    windows,
)


def reference_substring_dedup(pairs, length):
    seen, kept_words = set(), {}
    for doc_id, text in sorted(
        set(pairs), key=lambda pair: (pair[0] is None, pair[0] or 0)
    ):
        words, removed_positions = spaced_words(text), set()
        for start, window in enumerate(windows(words, length)):
            if window in seen:
                removed_positions.update(range(start, start + length))
            seen.add(window)
        kept_words[doc_id, text] = tuple(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
    return [kept_words[pair] for pair in pairs]


@pytest.mark.parametrize("length", [20, 7, 1])
def test_deduplication_matches_sequential_reference(spark, length):
    rng = random.Random(length)
    passage = generate_text(60, 0).split()
    pairs = [
        *odd_documents()[: None if length > 1 else 5],
        (1, "la " * 100),
        (2, " ".join(passage[:10])),
        (3, "\n\t".join(passage[10:])),
        *((i, " ".join(rng.choices("ab", k=300))) for i in range(10, 20)),
        *(
            (
                i,
                f"{generate_text(5, i)} {' '.join(passage[rng.randrange(30) :][: i % 30])} .",
            )
            for i in range(20, 80)
        ),
        *((i, generate_text(25, 1)) for i in range(100, 150)),
    ]
    docs_df = documents(spark, pairs, clashing=True)
    deduped_rows = remove_repeated_passages(
        docs_df, length, longest_words=length, bucket_windows=2_000
    ).collect()
    expected = [
        (
            doc_id,
            len(spaced_words(text)),
            len(spaced_words(text)) - len(kept_words),
            kept_words,
        )
        for (doc_id, text), kept_words in zip(
            pairs, reference_substring_dedup(pairs, length)
        )
    ]
    actual = [
        (row.doc_id, row.n_words, row.n_removed, tuple(spaced_words(row.text)))
        for row in deduped_rows
    ]
    assert Counter(actual) == Counter(expected)
    assert all(
        (row.doc_id, row.text) in pairs and row.tag == "x"
        for row in deduped_rows
        if not row.n_removed
    )


def test_window_length_doubles_until_no_repeats_remain(spark):
    words = generate_text(100, 0).split()
    texts = [
        " ".join(words),
        f"New  start\n{' '.join(words[:85])} end.",
        " ".join(words[:39]),
        " ".join(words[:19]),
    ]
    deduped_rows = (
        remove_repeated_passages(documents(spark, list(enumerate(texts))))
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.longest_repeat, row.text) for row in deduped_rows] == [
        (80, texts[0]),
        (80, "New  start\nend."),
        (20, ""),
        (0, texts[3]),
    ]
    assert [tuple(span) for span in deduped_rows[1].spans] == [(2, 87)]


def test_deduplicates_passages_across_documents_with_same_id(spark):
    pairs = [
        (None, f"{generate_text(30, 0)} {suffix}") for suffix in ("one", "two", "three")
    ]
    deduped_df = remove_repeated_passages(documents(spark, pairs), longest_words=20)
    assert collect_multiset(deduped_df, "n_removed") == Counter([(0,), (30,), (30,)])


@pytest.mark.parametrize("ids", [(-(2**31), 2**31 - 1), (1, 2**32 + 1)])
def test_extreme_doc_ids_remain_distinct_and_ordered(spark, ids):
    docs_df = documents(spark, [(doc_id, "word") for doc_id in ids])
    deduped_rows = remove_repeated_passages(
        docs_df, window_words=1, longest_words=1
    ).collect()
    assert {row.doc_id: row.n_removed for row in deduped_rows} == dict(zip(ids, (0, 1)))


def test_hash_collisions_are_not_marked_as_repeats():
    window_columns = {
        "doc": np.arange(3),
        "tag": np.zeros(3, int),
        "start": np.zeros(3, int),
        "state": np.zeros(3, np.uint8),
    }
    marked = _mark_repeats(
        window_columns
        | {"name": np.full(3, 5, np.uint64), "half": np.array([1, 2, 1], np.uint64)}
    )
    assert marked["state"].tolist() == [1, 0, 2]


def test_repeated_passage_report_matches_reference(spark, small_dir):
    pairs = read_sample_table(small_dir, "documents", "doc_id", "text")
    expected = [
        (
            doc_id,
            len(spaced_words(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, text), kept_words in zip(
            pairs, reference_substring_dedup(pairs, 20)
        )
    ]
    report_df = jobs.repeated_passage_report(spark, small_dir)
    assert collect_multiset(report_df, "doc_id", "n_removed", "kept_sha256") == Counter(
        expected
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
