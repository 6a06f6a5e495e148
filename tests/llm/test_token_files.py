import heapq
import os
import zlib
from collections import Counter
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from matchform.llm import jobs
from matchform.llm.huffman import HuffmanCode, compute_code_lengths
from matchform.llm.token_files import read_token_files, write_token_files
from matchform.llm.tokenizing import TokenEncoder
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    generate_text,
    read_sample_table,
)

UNICODE_SPACES = [chr(code) for code in range(0x80, 0x3001) if chr(code).isspace()] + [
    "᠎",
    "​",
    "﻿",
]
TEXT_FRAGMENTS = [*" \n\t\r\x0b\x1c.,!?'s1Aé-🎾", "  ", "'ll", " the", "<|endoftext|>"]


@pytest.fixture(scope="module")
def forgetful_encoder():
    return TokenEncoder(memory_bytes=2_000)


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.none()
        | st.lists(
            st.sampled_from(TEXT_FRAGMENTS * 3 + UNICODE_SPACES), max_size=30
        ).map("".join)
        | st.text()
    )
)
def test_fragment_encoding_matches_full_text_tokenization(
    forgetful_encoder, tokenize, texts
):
    ids, offsets = forgetful_encoder.encode(pa.array(texts, pa.string()), 7)
    actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
    assert actual == [[*tokenize(text), 7] for text in texts]


def test_bypassing_pre_tokenizer_preserves_token_ids(tokenize):
    texts = [
        f" a{char}b {char}{char}\n{char}s\n\n{char}" for char in map(chr, range(0x600))
    ]
    ids, offsets = TokenEncoder().encode(pa.array(texts), 0)
    assert [
        doc_tokens[:-1].tolist() for doc_tokens in np.split(ids, offsets[1:-1])
    ] == list(map(tokenize, texts))


def test_other_tokenizer_types_fall_back_to_full_text_encoding():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "Some  TEXT, made up."
    ids, _ = TokenEncoder(path).encode(pa.array([text, None]), 0)
    assert ids.tolist() == Tokenizer.from_file(path).encode(
        text, add_special_tokens=False
    ).ids + [0, 0]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200), min_size=2, max_size=6))
def test_length_limited_code_is_optimal(counts):
    codes = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(0.5**n for n in lengths) <= 1
    )
    lengths = compute_code_lengths(np.array(counts), 3)
    assert lengths.max() <= 3 and (0.5**lengths).sum() == 1
    assert np.dot(counts, lengths) == min(np.dot(counts, code) for code in codes)


def test_large_length_limit_matches_unconstrained_huffman_cost():
    counts = np.random.default_rng(0).integers(1, 1_000, 500)
    heap, cost = sorted(counts), 0
    while len(heap) > 1:
        merged_count = heapq.heappop(heap) + heapq.heappop(heap)
        cost += merged_count
        heapq.heappush(heap, merged_count)
    assert counts @ compute_code_lengths(counts, 24) == cost
    with pytest.raises(ValueError, match="cannot code"):
        compute_code_lengths(counts, 8)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([2, 0, 3, 1, 3], np.uint8))
    data, offsets = code.encode(np.array([3, 0, 2, 4, 0, 3]), np.array([0, 4, 6]))
    assert (
        "".join(map(str, np.unpackbits(data)))
        == "0" + "10" + "110" + "111" + "0" * 7 + "10" + "0" + "0" * 5
    )
    assert code.decode(data, offsets[[4, 2]], np.array([1, 2])).tolist() == [0, 2, 4]


def test_edge_cases_round_trip_in_doc_id_order(spark, tokenize, tmp_path):
    pairs = [*odd_documents(), *((200 - i, generate_text(i, i)) for i in range(100))]
    path = str(tmp_path / "tokens")
    write_token_files(
        documents(spark, pairs, clashing=True), path, max_code_bits=11, block_tokens=16
    )
    rows = read_token_files(spark, path).orderBy("start").collect()
    expected = Counter(
        (doc_id, np.array([*tokenize(text), 0], "<u4").tobytes())
        for doc_id, text in pairs
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in rows) == expected
    assert [row.doc_id for row in rows] == sorted(
        (doc_id for doc_id, _ in pairs), key=lambda doc_id: (doc_id is None, doc_id)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]
    stored_table = pa.concat_tables(
        map(pq.read_table, sorted((tmp_path / "tokens").glob("documents/*/*.parquet")))
    )
    assert stored_table["start"].to_pylist() == [row.start for row in rows]
    assert sum(map(len, stored_table["bits"].to_pylist())) < sum(
        row.n_tokens for row in rows
    )


@pytest.mark.parametrize(
    "pairs", [[], [(1, None), (2, "")]], ids=["no rows", "only end ids"]
)
def test_corpora_without_text_round_trip(spark, tmp_path, pairs):
    write_token_files(documents(spark, pairs), str(tmp_path / "tokens"))
    tokens_df = read_token_files(spark, str(tmp_path / "tokens"))
    assert collect_multiset(tokens_df) == Counter(
        (doc_id, doc_id - 1, 1, bytes(4)) for doc_id, _ in pairs
    )


def test_token_export_report_matches_reference(spark, small_dir, tokenize):
    start, expected = 0, []
    for doc_id, text in sorted(
        read_sample_table(small_dir, "documents", "doc_id", "text")
    ):
        ids = np.array([*tokenize(text), 0], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert collect_multiset(jobs.export_tokens(spark, small_dir)) == Counter(expected)
