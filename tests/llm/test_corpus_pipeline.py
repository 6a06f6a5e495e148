from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import length, lit

import corpus_pipeline
from matchform.llm import jobs
from tests.comparing import assert_tables_equal, stored
from tests.llm.corpus import (
    collect_multiset,
    benchmark,
    documents,
    odd_documents,
    generate_text,
)

ITEM = generate_text(15, 100)
PASSAGE = generate_text(60, 101)


@pytest.fixture
def folder(spark, tmp_path):
    benchmark(spark, [(1, ITEM)]).write.parquet(str(tmp_path / "benchmark.parquet"))
    return tmp_path


def test_each_stage_consumes_previous_stage_output(spark, folder, tokenize):
    clean = f"{generate_text(40, 1)}\n\n  {generate_text(40, 2)}"
    texts = {
        1: f"{PASSAGE} {' | '.join(generate_text(90, 3).split())}",
        2: clean,
        3: clean,
        4: f"{generate_text(100, 4)} {PASSAGE}",
        5: f"{PASSAGE} {generate_text(100, 5)}",
        6: f"{generate_text(30, 6)} {ITEM}. {generate_text(30, 7)}",
        7: ITEM,
        8: None,
    }
    docs_df = documents(spark, list(texts.items())).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(folder / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(folder), str(folder / "out"))
    stage_outputs = [
        stored(spark, folder / "out", name) for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_outputs)
    assert [sorted(row.doc_id for row in df.collect()) for df in stage_outputs] == [
        [2, 3, 4, 5, 6, 7],
        [2, 4, 5, 6, 7],
        [2, 4, 5, 6, 7],
        [2, 4, 5, 6],
    ]
    expected = {
        2: clean,
        4: texts[4],
        5: generate_text(100, 5),
        6: f"{generate_text(30, 6)} {generate_text(30, 7)}",
    }
    assert collect_multiset(stage_outputs[-1]) == Counter(
        (doc_id, text, len(text)) for doc_id, text in expected.items()
    )
    expected_ids = [
        (doc_id, np.array([*tokenize(text), 2], "<u4").tobytes())
        for doc_id, text in expected.items()
    ]
    assert collect_multiset(packed_df, "doc_id", "ids") == Counter(expected_ids)


@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_each_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, stage):
    docs_df = documents(spark, odd_documents(), clashing=True).withColumn(
        "n_chars", lit(None).cast("long")
    )
    result_df = stage(spark, docs_df, str(folder))
    rows = result_df.collect()
    assert {906, 909, None} <= {row.doc_id for row in rows}
    if name != corpus_pipeline.STAGES[-1][0]:
        input_rows = docs_df.collect()
        dropped = {
            "quality_rules": {0, 1, 2, 3, 4, 6, 8, 13},
            "simhash_near_dedup": {1, 2, 8, 10},
        }.get(name, set())
        assert result_df.dtypes == docs_df.dtypes
        assert Counter(rows) == Counter(
            row for i, row in enumerate(input_rows) if i not in dropped
        )
    assert stage(spark, docs_df.limit(0), str(folder)).count() == 0


@pytest.mark.parametrize(
    "job", [jobs.export_tokens, jobs.language_model_report, corpus_pipeline.run]
)
def test_task_retry_after_partial_output_does_not_change_results(
    spark, small_dir, monkeypatch, job
):
    baseline_df = job(spark, small_dir)
    expected = baseline_df.toArrow()
    map_in_arrow = type(baseline_df).mapInArrow

    def flaky_map_in_arrow(df, func, schema):
        def fail_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if (
                    TaskContext.get().attemptNumber()
                    == TaskContext.get().partitionId()
                    == 0
                ):
                    raise OSError("simulated crash")

        return map_in_arrow(df, fail_first_attempt, schema)

    monkeypatch.setattr(type(baseline_df), "mapInArrow", flaky_map_in_arrow)
    assert_tables_equal(job(spark, small_dir), expected)
