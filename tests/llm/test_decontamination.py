import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm import fm_index, jobs, jobs_sql
from matchform.llm.decontamination import decontaminate
from matchform.llm.fm_index import FMIndex, suffix_array
from tests.comparing import assert_tables_equal, run_sql
from tests.llm.corpus import (
    collect_multiset,
    benchmark,
    documents,
    odd_documents,
    plain_words,
    generate_text,
    windows,
)


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 3, 70_000]), min_size=1, max_size=200),
    st.integers(1, 20),
)
def test_fm_index_finds_all_occurrences(symbols, sample_interval):
    sequence = [*symbols, 0]
    assert suffix_array(np.array(sequence)).tolist() == sorted(
        range(len(sequence)), key=lambda start: sequence[start:]
    )
    index = FMIndex.restored(*FMIndex.of(np.array(symbols), sample_interval).stored())
    patterns = [symbols[:1], symbols[-3:], symbols[:4][::-1]]
    for pattern, first, count in zip(
        patterns, *index.search(np.array([[0] * (4 - len(p)) + p for p in patterns]))
    ):
        expected = [
            start
            for start in range(len(symbols))
            if symbols[start : start + len(pattern)] == pattern
        ]
        assert sorted(index.locate(np.arange(first, first + count))) == expected


def reference_decontamination(text, items):
    words = plain_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        length = min(len(plain_words(item)), 10)
        item_ngrams = set(windows(plain_words(item), length))
        for start, ngram in enumerate(windows(words, length)):
            if ngram in item_ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    clean_words = tuple(
        word for pos, word in enumerate(words) if pos not in hit_positions
    )
    return (
        len(words),
        len(hit_positions),
        tuple(sorted(matched_ids - {None})),
        clean_words,
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_bytes": 700, "block_bytes": 400}], ids=["whole", "in blocks"]
)
def test_decontamination_matches_brute_force_search(spark, sizes):
    item = generate_text(30, 1).split()
    items = [
        (10, " ".join(item)),
        (10, " ".join(item)),
        (9, " ".join(item[5:20])),
        (2, "Short, ITEM"),
        (3, "one"),
        (None, "nameless item"),
        (4, None),
        (5, "?!"),
        (6, "la " * 12),
    ]
    rng = random.Random(0)
    pairs = [
        *odd_documents(),
        (1, f"{generate_text(5, 2)} {' '.join(item[:5])}"),
        (2, " ".join(item[5:10])),
        (3, " -- ".join(item[3:13]).title()),
        (4, "a short item; a Nameless\nItem. " + "la " * 30),
        *(
            (
                i,
                f"{generate_text(8, i)} {' '.join(item[rng.randrange(15) :][: i % 15])} end",
            )
            for i in range(20, 60)
        ),
    ]
    rows = decontaminate(
        documents(spark, pairs, clashing=True), benchmark(spark, items), **sizes
    ).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_hit,
            tuple(row.item_ids),
            tuple(plain_words(row.text)),
        )
        for row in rows
    ]
    assert Counter(actual) == Counter(
        (doc_id, *reference_decontamination(text, items)) for doc_id, text in pairs
    )
    assert all((row.doc_id, row.text) in pairs for row in rows if not row.n_hit)
    assert all(
        sum(span.end - span.start for span in row.spans) == row.n_hit
        and row["_found"] == "x"
        for row in rows
    )


def test_each_shard_is_indexed_once_regardless_of_block_count(spark, monkeypatch):
    items_df = benchmark(spark, [(i, generate_text(20, i)) for i in range(4)])
    docs_df = documents(
        spark,
        [
            (i, f"{generate_text(20, i % 6)} {generate_text(12, (i + 3) % 6)}")
            for i in range(30)
        ],
    )
    baseline = decontaminate(docs_df, items_df)
    n_indexed = spark.sparkContext.accumulator(0)
    expected = baseline.orderBy("doc_id").collect()

    def counting_suffix_array(symbols):
        n_indexed.add(len(symbols) - 1)
        return np.array(
            sorted(range(len(symbols)), key=lambda start: symbols[start:].tolist())
        )

    monkeypatch.setattr(fm_index, "suffix_array", counting_suffix_array)
    blockwise = decontaminate(docs_df, items_df, shard_bytes=1_000, block_bytes=200)
    assert (
        sorted(blockwise.collect(), key=lambda row: row.doc_id) == expected
        and blockwise.dtypes == baseline.dtypes
    )
    assert n_indexed.value == sum(row.n_words + 1 for row in expected)
    assert max(len(row.item_ids) for row in expected) == 2


def test_contamination_report_matches_sql(spark, small_dir):
    report = jobs.contamination_report(spark, small_dir).toArrow()
    assert any(report["contaminated"].to_pylist())
    assert_tables_equal(report, run_sql(small_dir, jobs_sql.BENCHMARK_HITS))


def test_handles_empty_inputs(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "item")])).count()
        == 0
    )
    assert (
        decontaminate(
            documents(spark, []), benchmark(spark, [(1, "item")]), block_bytes=15
        ).count()
        == 0
    )
    unchanged_df = decontaminate(
        documents(spark, [(1, "a text")]), benchmark(spark, [])
    )
    assert collect_multiset(unchanged_df, "text", "n_hit", "item_ids") == Counter(
        [("a text", 0, ())]
    )
