"""Test word splitting, spans, the packet exchange, staged tables and connected components against plain Python."""

import random
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm.arrays import iter_chunks, sort_with_indices
from matchform.llm.columns import normalize_whitespace, text_or_empty
from matchform.llm.components import connected_components
from matchform.llm.exchange import PACKET_SCHEMA, Exchange
from matchform.llm.staging import StagedTable
from matchform.llm.words import ASCII_NON_ALPHANUMERIC, Spans, Words
from tests.llm.corpus import documents, plain_words, spaced_words

TEXTS = st.lists(st.none() | st.text("aB1 .\n\x0b\x00é 🎾"), max_size=6)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_word_splitting_matches_reference_regexes(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    for words, lowercase, split_fn in (
        (Words(column), False, spaced_words),
        (Words(column, ASCII_NON_ALPHANUMERIC), True, plain_words),
    ):
        word_ids, vocabulary = words.encode(lowercase)
        decoded = [word.decode() for word in vocabulary.take(word_ids).to_pylist()]
        assert [
            decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])
        ] == list(map(split_fn, texts))


@settings(deadline=None, database=None)
@given(TEXTS, st.randoms())
def test_span_removal_keeps_only_words_outside_spans(texts, rng):
    words = list(map(spaced_words, texts))
    raw_spans = [
        (row, start, rng.randint(start + 1, len(row_words)))
        for row, row_words in enumerate(words)
        for start in range(len(row_words))
        if rng.random() < 0.3
    ]
    spans = Spans(*np.array(raw_spans, int).reshape(-1, 3).T).merged()
    for row, text in enumerate(
        Words(pa.array(texts, pa.string())).without(spans).to_pylist()
    ):
        removed = {
            pos
            for span_row, start, end in raw_spans
            if span_row == row
            for pos in range(start, end)
        }
        assert spaced_words(text) == [
            word for pos, word in enumerate(words[row]) if pos not in removed
        ]
        assert removed or text == texts[row]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.integers(0, 9)
        | st.integers(2**64 - 9, 2**64 - 1)
        | st.integers(0, 2**64 - 1)
    )
)
def test_sorts_keys_that_differ_only_in_low_bits(keys):
    sorted_keys, order = sort_with_indices(np.array(keys, np.uint64))
    assert sorted_keys.tolist() == sorted(keys) and order.tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


def test_normalize_whitespace_collapses_ascii_whitespace(spark):
    texts = [None, *map("".join, product("a \n\x0b\r\xa0\x1c", repeat=4))]
    rows = (
        documents(spark, list(enumerate(texts)))
        .select("text", normalize_whitespace(text_or_empty()))
        .collect()
    )
    assert all(normalized == " ".join(spaced_words(text)) for text, normalized in rows)


def test_chunks_respect_size_limit_except_for_oversized_rows():
    batch = pa.record_batch(
        {"text": ["a" * 100, None, "b" * 5_000, "c" * 100, "d" * 900]}
    )
    assert [len(chunk) for chunk in iter_chunks([batch], "text", 1_000)] == [2, 1, 1, 1]


@pytest.mark.parametrize(
    ("n_buckets", "n_shuffles"), [(20, 1), (100_000, 2), (50_000_000, 3)]
)
def test_exchange_routes_each_record_to_its_bucket_exactly_once(
    spark, n_buckets, n_shuffles
):
    stride = n_buckets // 20
    exchange = Exchange(
        {"key": "u8", "value": "i2"}, lambda records: records["key"] * stride, n_buckets
    )

    def send_packets(batches):
        for batch in batches:
            keys = batch["id"].to_numpy()
            yield from exchange.send(
                {"key": keys.astype(np.uint64), "value": -keys}
            ).to_batches()

    def collect_bucket(bucket, records):
        return pa.table(
            {"bucket": [bucket], "values": [sorted((-records["value"]).tolist())]}
        )

    packets = spark.range(1_000, numPartitions=5).mapInArrow(
        send_packets, PACKET_SCHEMA
    )
    received = exchange.receive(
        packets, collect_bucket, "bucket long, values array<long>"
    )
    assert (
        received._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Exchange hashpartitioning")
        == n_shuffles
    )
    assert sorted(map(tuple, received.collect())) == [
        (i * stride, list(range(i, 1_000, 20))) for i in range(20)
    ]


def test_packet_overhead_is_bounded_with_many_buckets():
    keys = np.random.default_rng(0).integers(0, 2**64, 600_000, np.uint64)
    records = {"name": keys, "doc": np.arange(len(keys)) // 300}
    fields = {"name": "u8", "doc": "i8"}
    few, many = (
        Exchange(fields, lambda batch: batch["name"], n_buckets).send(records)
        for n_buckets in (84, 500_000)
    )
    assert len(many) < 1_000 and many.nbytes < 1.25 * few.nbytes


def test_discard_does_not_affect_other_staged_tables(spark):
    discarded, retained = (StagedTable(spark.range(5), "numbers") for _ in range(2))
    staging_dir = Path(urlparse(discarded.rows.inputFiles()[0]).path).parent
    discarded.discard()
    assert not staging_dir.exists() and retained.rows.count() == 5


def test_connected_components_of_chain_star_and_cycle(spark):
    chain = random.Random(0).sample(range(-50, 50), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((500, leaf) for leaf in range(100, 400)),
        (601, 602),
        (602, 603),
        (603, 601),
    ]
    roots = connected_components(
        spark.createDataFrame([*edges, edges[0], (700, 700)], "a long, b long")
    ).collect()
    expected = {-50: chain, 100: [500, *range(100, 400)], 601: [601, 602, 603]}
    assert sorted(map(tuple, roots)) == sorted(
        (node, root) for root, nodes in expected.items() for node in nodes
    )
