"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input directory. Every stage except the last
preserves its input columns, regardless of their names or null values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, struct, when

from matchform.functions.literals import quoted
from matchform.llm.decontamination import decontaminate
from matchform.llm.jobs import read_table
from matchform.llm.packing import split_into_pieces, pack_pieces
from matchform.llm.quality import evaluate_quality
from matchform.llm.simhash import drop_near_duplicates
from matchform.llm.substring_dedup import remove_repeated_passages
from matchform.sources.stored import Output

PASSAGE_WORDS = 20


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Select the id and text, nesting all non-text columns in a struct so that operators cannot overwrite them."""
    extra_columns = (col(quoted(name)) for name in docs.columns if name != "text")
    return docs.select("doc_id", "text", struct(*extra_columns).alias("others"))


def _unnest_extra_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(
        *(
            col("text") if name == "text" else col("others")[name].alias(name)
            for name in columns
        )
    )


def _finalize_trimmed_docs(
    df: DataFrame, removed_count_col: str, columns: list[str]
) -> DataFrame:
    """Drop documents whose words were all removed, update ``n_chars`` for trimmed ones, and restore ``columns``."""
    is_changed = col(removed_count_col) > 0
    df = df.where(~is_changed | (col(removed_count_col) < col("n_words")))
    if "n_chars" in columns:
        length = F.length("text").cast(df.schema["others"].dataType["n_chars"].dataType)
        n_chars = when(is_changed, length).otherwise(col("others.n_chars"))
        df = df.withColumn("others", col("others").withField("n_chars", n_chars))
    return _unnest_extra_columns(df, columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out rows that fail a quality rule, including those with null or empty text.

    Each text is evaluated independently and in full, so duplicate rows are all kept or all dropped. Empty input
    produces empty output.
    """
    return _unnest_extra_columns(
        evaluate_quality(_nest_extra_columns(docs)).where("kept"), docs.columns
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group (nulls last).

    Texts are compared in full regardless of length. Texts with no words, including nulls, form a single group. Ties
    are broken by text hash. Empty input produces empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages, keeping only the first occurrence of each.

    Texts are searched in full regardless of length. Those without duplicate passages, including null and empty texts,
    are unchanged. A document is dropped if all its words are removed. Rows with the same id and text count as one
    document; other rows sharing an id are ordered by text hash. Empty input produces empty output.
    """
    trimmed_df = remove_repeated_passages(_nest_extra_columns(docs), PASSAGE_WORDS)
    return _finalize_trimmed_docs(trimmed_df, "n_removed", docs.columns)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all passages that match the benchmark table in ``sf_dir``.

    Each text is searched independently and in full, so duplicate rows get the same result. Texts without matches,
    including null and empty texts, are unchanged. A document is dropped if all its words are removed. Empty input
    produces empty output.
    """
    return _finalize_trimmed_docs(
        decontaminate(
            _nest_extra_columns(docs), read_table(spark, sf_dir, "benchmark")
        ),
        "n_hit",
        docs.columns,
    )


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids, their checksum, and its position in a training sequence.

    A null or empty text yields one piece containing only the end token id. Long texts are split into as many pieces as
    needed. Duplicate rows each get their own positions. Empty input produces empty output.
    """
    return pack_pieces(split_into_pieces(docs)).withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each result to ``output`` under its stage name."""
    writer = Output(spark, output, "corpus-pipeline")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = writer.publish(**{name: stage(spark, docs, sf_dir)})
    return docs
