import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchform.llm import jobs
from matchform.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from matchform.llm.packing_plan import select_best_plan, linear_groups, plan_packing
from matchform.session import TASK_ROWS
from tests.llm.corpus import documents, odd_documents, generate_text, read_sample_table


def reference_chunks(pairs, tokenize, capacity):
    for doc_id, text in pairs:
        ids = np.array([*tokenize(text), 2], "<u4")
        boundaries = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            yield doc_id, piece, start, end - start, ids[start:end].tobytes()


def count_sequences(placements, capacity):
    """Count sequences, asserting that (sequence, offset, length) placements are contiguous and within capacity."""
    sequence_lengths = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == sequence_lengths[sequence] and offset + length <= capacity
        sequence_lengths[sequence] += length
    return len(sequence_lengths)


def n_sequences(plan):
    return max(entry.first_sequence + entry.n_sequences for entry in plan)


def test_linear_groups_are_equal_sized_and_round_lengths_up():
    assert linear_groups({9: 1, 8: 4, 5: 2, 4: 1}, 3) == {
        9: {9: 1, 8: 2},
        8: {8: 2, 5: 1},
        5: {5: 1, 4: 1},
    }


@settings(deadline=None, database=None)
@given(st.dictionaries(st.integers(1, 50), st.integers(1, 30)), st.integers(1, 20))
def test_plan_assigns_each_piece_exactly_once(counts, n_groups):
    pieces, placements = [], []
    for entry in plan_packing(counts, 50, n_groups, 0.125):
        for i in range(entry.n_sequences * entry.copies):
            pieces.append((entry.length, entry.first_rank + i))
            sequence, copy = divmod(i, entry.copies)
            placements.append(
                (
                    entry.first_sequence + sequence,
                    entry.offset + copy * entry.length,
                    entry.length,
                )
            )
    assert sorted(pieces) == [
        (length, rank) for length in sorted(counts) for rank in range(counts[length])
    ]
    count_sequences(placements, 50)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 50), min_size=1, max_size=9))
def test_plan_is_within_one_sequence_of_optimal_and_no_worse_than_best_fit(lengths):
    packings = {()}
    for length in lengths:
        candidates = (
            (*loads[:i], load + length, *loads[i + 1 :])
            for loads in packings
            for i, load in enumerate((*loads, 0))
        )
        packings = {tuple(sorted(loads)) for loads in candidates if max(loads) <= 50}
    actual = n_sequences(select_best_plan(Counter(lengths), 50, 256, (1 / 4, 1 / 2)))
    optimum = min(map(len, packings))
    assert (
        optimum
        <= actual
        <= min(optimum + 1, n_sequences(plan_packing(Counter(lengths), 50, 1, 1.0)))
    )


def test_configuration_packing_outperforms_best_fit_at_scale():
    """In this classic bin-packing case, best fit uses 11 sequences for every 9 in the optimal packing."""
    scale = 10**10
    counts = {51: 6 * scale, 27: 6 * scale, 26: 6 * scale, 23: 12 * scale}
    assert n_sequences(plan_packing(counts, 100, 5, small_share=1.0)) == 11 * scale
    assert n_sequences(plan_packing(counts, 100, 5, small_share=0.125)) <= 9 * scale + 1


def test_packing_preserves_all_tokens_on_edge_cases(spark, tokenize, configure):
    configure(TASK_ROWS, 500)
    pairs = [*odd_documents(), *((i, generate_text(i % 50, i)) for i in range(200))]
    pieces_df = split_into_pieces(
        documents(spark, pairs, clashing=True), 64
    ).selectExpr("*", "'x' AS offset", "'x' AS _row")
    packed_df = pack_pieces(pieces_df, 64)
    rows = packed_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        reference_chunks(pairs, tokenize, 64)
    )
    count_sequences([(row.sequence_id, row.offset, row.length) for row in rows], 64)
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids) for row in rows
    )


def test_sample_documents_pack_within_one_percent_of_lower_bound(
    spark, medium_dir, tokenize
):
    rows = jobs.packing_report(spark, medium_dir).collect()
    pieces = reference_chunks(
        read_sample_table(medium_dir, "documents", "doc_id", "text"), tokenize, 1024
    )
    assert Counter(row[:5] for row in rows) == Counter(
        (*piece, zlib.crc32(ids)) for *piece, ids in pieces
    )
    sequence_count = count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in rows], 1024
    )
    assert sequence_count <= 1.01 * sum(row.length for row in rows) / 1024


def test_invalid_utf8_bytes_become_replacement_characters(spark, tokenize):
    # The input deliberately contains invalid UTF-8.
    (piece,) = split_into_pieces(
        spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    ).collect()
    assert np.frombuffer(piece.ids, "<u4").tolist() == [*tokenize("a\ufffdb"), 2]


def test_handles_empty_input_and_rejects_oversized_piece(spark):
    assert pack_pieces(split_into_pieces(documents(spark, []))).count() == 0
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_pieces(
            spark.createDataFrame([(1, 0, 9)], "doc_id long, piece int, length long"), 8
        )
