import re
import zlib
from collections import Counter
from itertools import groupby

import pyarrow.parquet as pq

from matchform.llm import jobs
from matchform.llm.sharding import assign_shards, write_shards
from matchform.session import TASK_ROWS
from tests.llm.corpus import (
    collect_multiset,
    documents,
    odd_documents,
    generate_text,
    read_sample_table,
)


def estimate_row_bytes(text):
    return len((text or "").encode()) + 16


def test_shard_report_matches_cumulative_sum_reference(spark, medium_dir, configure):
    configure(TASK_ROWS, 70)
    pairs = sorted(read_sample_table(medium_dir, "documents", "doc_id", "text"))
    total_bytes = sum(estimate_row_bytes(text) for _, text in pairs)
    byte_offset = 0
    shard_counts = Counter()
    expected = []
    for doc_id, text in pairs:
        shard = (2 * byte_offset + estimate_row_bytes(text)) * 40 // (2 * total_bytes)
        expected.append(
            (
                doc_id,
                estimate_row_bytes(text),
                zlib.crc32(text.encode()),
                "bytes",
                shard,
                shard_counts[shard],
                None,
            )
        )
        byte_offset, shard_counts[shard] = (
            byte_offset + estimate_row_bytes(text),
            shard_counts[shard] + 1,
        )
    report_df = jobs.shard_report(spark, medium_dir)
    assert collect_multiset(report_df) == Counter(expected) and len(shard_counts) == 40
    assert not re.search(
        "Python|Arrow|Pandas", report_df._jdf.queryExecution().executedPlan().toString()
    )


def test_shards_are_contiguous_and_balanced_with_edge_cases_and_hot_key(
    spark, configure
):
    configure(TASK_ROWS, 50)
    short_edge_cases = [
        pair for pair in odd_documents() if estimate_row_bytes(pair[1]) < 1_000
    ]
    pairs = [
        *short_edge_cases,
        *((i, generate_text(i % 40, i)) for i in range(200)),
        *[(7, "the same row")] * 150,
    ]
    sharded_rows = (
        assign_shards(documents(spark, pairs, clashing=True), 6)
        .orderBy("shard", "slot")
        .collect()
    )
    assert Counter((row.doc_id, row.text) for row in sharded_rows) == Counter(pairs)
    assert [row.doc_id for row in sharded_rows] == sorted(
        (doc_id for doc_id, _ in pairs), key=lambda doc_id: (doc_id is None, doc_id)
    )
    sizes = [estimate_row_bytes(text) for _, text in pairs]
    for _, rows in groupby(sharded_rows, lambda row: row.shard):
        rows = list(rows)
        assert [(row.slot, row["_row"]) for row in rows] == [
            (slot, "x") for slot in range(len(rows))
        ]
        assert abs(
            sum(estimate_row_bytes(row.text) for row in rows) - sum(sizes) / 6
        ) <= max(sizes)


def test_shard_files_are_sorted_by_doc_id(spark, tmp_path):
    write_shards(
        documents(spark, [(99 - i, "text") for i in range(100)]),
        str(tmp_path / "shards"),
        4,
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    assert [pq.read_table(path)["doc_id"].to_pylist() for path in files] == [
        list(range(start, start + 25)) for start in range(0, 100, 25)
    ]


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), 3).count() == 0
