import base64
import hashlib
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm import jobs
from matchform.llm.byte_pairs import (
    DEFAULT_RANKS,
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
    merge_pairs,
)
from matchform.llm.perfect_hash import PerfectHash
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    read_sample_table,
)

SINGLE_BYTES = {bytes([code]): code for code in range(256)}


def make_tiktoken_encoder(name):
    lines = Path(os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_file()


@pytest.fixture(scope="module")
def expected_ids():
    return make_tiktoken_encoder(DEFAULT_RANKS)


@pytest.mark.parametrize("n_keys", [1, 2, 3, 10, 5_000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(n_keys):
    keys = pa.array([b"%d" % number for number in range(n_keys)])
    table = PerfectHash(keys)
    assert sorted(table.slots(keys)) == list(table.find(keys)) == list(range(n_keys))
    assert set(
        table.find(pa.array([b"", *(b"%d " % number for number in range(1_000))]))
    ) == {-1}


@settings(deadline=None, database=None)
@given(
    st.text("ab", max_size=30),
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=20),
)
def test_heap_merge_matches_brute_force_for_arbitrary_ranks(text, tokens):
    ranks = SINGLE_BYTES | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    parts = [char.encode() for char in text]
    while candidates := [
        (ranks[a + b], i)
        for i, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    assert merge_pairs(text.encode(), ranks) == [ranks[part] for part in parts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.text("the'sSlrv 19.\n\t\r\x0b\x1c\x00\x85\xa0 ́²é中🎾<|>"),
        max_size=5,
    )
)
def test_encoding_matches_tiktoken_and_round_trips(codec, expected_ids, texts):
    ids = codec.encode(pa.array(["skipped", *texts], pa.string()))[1:]
    assert ids.to_pylist() == [expected_ids(text or "") for text in texts]
    assert codec.decode(ids).to_pylist() == [(text or "").encode() for text in texts]


def test_exact_token_match_is_used_even_if_unreachable_by_merges():
    codec = BytePairCodec(SINGLE_BYTES | {b"abc": 700}, r"(a)\w+|.")
    assert codec.encode(pa.array(["abc abcd"])).to_pylist() == [[700, *b" abcd"]]
    token_ids = pa.array([[700, 33], [], None, [300], [701], [-1], [97, None]])
    assert codec.decode(token_ids).to_pylist() == [
        b"abc!",
        b"",
        None,
        None,
        None,
        None,
        None,
    ]


def test_loads_non_default_ranks_file():
    name = "byte_bpe_multi_50k.tiktoken"
    text = "Grüße, мир! 你好 <|endoftext|>  it's\n\n"
    codec = BytePairCodec.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    assert codec.encode(pa.array([text])).to_pylist() == [
        make_tiktoken_encoder(name)(text)
    ]


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, SINGLE_BYTES | {b"ab": 5}, SINGLE_BYTES | {b"ab": 2**31}]
)
def test_rejects_invalid_vocabularies(ranks):
    with pytest.raises(ValueError):
        BytePairCodec(ranks)


def test_handles_edge_case_rows_and_empty_input(spark, codec, expected_ids):
    docs_df = documents(spark, odd_documents(), clashing=True).withColumnRenamed(
        "tag", "DECODED"
    )
    round_trip_df = decode_ids(encode_texts(docs_df, codec), codec)
    texts = [(doc_id, text or "") for doc_id, text in odd_documents()]
    expected = [
        (doc_id, tuple(expected_ids(text)), text.encode(), "x")
        for doc_id, text in texts
    ]
    assert collect_multiset(
        round_trip_df, "doc_id", "ids", "decoded", "`odd.name`"
    ) == Counter(expected)
    assert decode_ids(encode_texts(docs_df.limit(0), codec), codec).count() == 0
    # Synthetic text with deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert (
        decode_ids(encode_texts(invalid_df, codec), codec).first().decoded
        == "a�b".encode()
    )


def test_byte_pair_report_matches_tiktoken_on_sample_documents(
    spark, medium_dir, expected_ids
):
    def make_expected_row(doc_id, text):
        ids = expected_ids(text)
        return (
            doc_id,
            len(ids),
            *(
                hashlib.sha256(s.encode()).hexdigest()
                for s in (" ".join(map(str, ids)), text)
            ),
        )

    expected = [
        make_expected_row(*pair)
        for pair in read_sample_table(medium_dir, "documents", "doc_id", "text")
    ]
    assert collect_multiset(jobs.byte_pair_report(spark, medium_dir)) == Counter(
        expected
    )
