"""Jobs that run the corpus operators on a directory of ``documents``, ``benchmark``, ``pages`` and ``embeddings``.

Each job returns a report with one row per document, page, piece or coordinate. Texts and ids are replaced by
checksums so that reports from two runs can be compared cheaply.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    crc32,
    floor,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
    try_add,
)

from matchform.functions.literals import array_literal_sql
from matchform.llm.byte_pairs import BytePairCodec, decode_ids, encode_texts
from matchform.llm.columns import doc_id_nulls_last, normalize_whitespace, text_or_empty
from matchform.llm.decontamination import decontaminate
from matchform.llm.html_text import extract_main_text
from matchform.llm.licenses import scan_licenses
from matchform.llm.lm_scoring import score_documents
from matchform.llm.packing import split_into_pieces, pack_pieces
from matchform.llm.quality import REPEATED_PHRASES, TOO_SHORT, evaluate_quality
from matchform.llm.resampling import HashedNgrams, draw, importance_weights
from matchform.llm.sharding import assign_shards, record_size
from matchform.llm.simhash import near_duplicate_groups
from matchform.llm.staging import StagedTable
from matchform.llm.substring_dedup import remove_repeated_passages
from matchform.llm.token_files import read_token_files, write_token_files
from matchform.llm.whitening import fit_whitening
from matchform.operators.vectors import as_doubles, is_finite_vector
from matchform.session import new_scratch_path
from matchform.sources.files import escaped


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escaped(f"{data_dir.rstrip('/')}/{name}.parquet"))


def _sha256(values: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, values), 256)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    quality_df = evaluate_quality(
        read_table(spark, data_dir, "documents"), report=metric_names
    )
    metrics = {name: col(name) for name in metric_names}
    base_failed = TOO_SHORT.rejects(metrics) | REPEATED_PHRASES.rejects(metrics)
    return quality_df.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, with a count and checksum of the matched items."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return decontaminate(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _sha256(sort_array(col("item_ids").cast("array<string>")), ",").alias(
            "items_sha256"
        ),
        (col("n_hit") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages and report each document's removed word count, retained-text checksum and longest repeat."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    checksum = sha2(normalize_whitespace(text_or_empty()), 256)
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        checksum.alias("kept_sha256"),
        "longest_repeat",
    )


def shard_report(spark: SparkSession, data_dir: str, n_shards: int = 40) -> DataFrame:
    """Report each document's shard and slot.

    Sharding is by size rather than by key, so assignments may change when shards are added and ``grown_shard`` is null.
    """
    checksum = crc32(text_or_empty().cast("binary")).alias("text_crc32")
    sizes = read_table(spark, data_dir, "documents").select(
        "doc_id", record_size().alias("size"), checksum
    )
    sharded = assign_shards(
        sizes,
        n_shards,
        col("size"),
        [doc_id_nulls_last(), col("text_crc32"), col("size")],
    )
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        *sizes.columns, lit("bytes").alias("law"), "shard", "slot", grown_shard
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's comma-separated licenses, notice count and highest template containment."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        concat_ws(",", "licenses").alias("licenses"),
        size("matches").cast("long").alias("n_notices"),
        array_max("matches.containment").alias("containment"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def export_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the documents as token files to the new directory ``output``, then read them back to build the report."""
    output = output or new_scratch_path(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), output)
    return (
        read_token_files(spark, output)
        .withColumn("ids_crc32", crc32("ids"))
        .drop("ids")
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models trained on the corpus, holding out a seventh of the document ids."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def packing_report(
    spark: SparkSession, data_dir: str, capacity: int = 1024
) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"), capacity)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )


def whitening_report(
    spark: SparkSession, data_dir: str, n_components: int = 8
) -> DataFrame:
    """Quantize each embedding to integers and report its whitened coordinates, one row per component.

    Quantization uses a step of 1/1024 and a zero point of 100,000. ``deviation`` is n^2 times the squared distance from
    the mean in the quantized space. It is exact, or null if it or the underlying sums are too large to be exact.
    """
    finite_df = read_table(spark, data_dir, "embeddings").where(
        is_finite_vector("embedding")
    )
    quantized = transform(
        as_doubles("embedding"), lambda x: try_add(floor(1024 * x), lit(100_000))
    )
    points = StagedTable(
        finite_df.select("vec_id", quantized.alias("point")), "grid-points"
    ).rows
    model = fit_whitening(points, "point", n_components)
    sums = array_literal_sql(
        [int(total) if abs(total) < 2**53 else None for total in model.sums], "long"
    )
    diffs = f"zip_with(point, {sums}, (x, total) -> try_subtract(try_multiply({model.n_rows}L, x), total))"
    deviation = f"aggregate({diffs}, 0L, (so_far, gap) -> try_add(so_far, try_multiply(gap, gap))) AS deviation"
    whitened = model.transform(points, "point").selectExpr(
        "vec_id", deviation, "whitened"
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened)"
    ).selectExpr(
        "vec_id",
        "pos + 1 AS component",
        f"{model.n_rows}L AS n",
        "deviation",
        "col AS whitened",
        f"get({array_literal_sql(model.explained.tolist(), 'double')}, pos) AS explained",
        f"{model.identity_error!r}D AS identity_error",
    )


def resampling_report(
    spark: SparkSession, data_dir: str, longest_ngram: int = 1, percent: float = 10
) -> DataFrame:
    """Report each document's importance weight with the benchmark as target, its score, and its rank if sampled."""
    docs, target = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    ranked_df = draw(
        importance_weights(docs, target, HashedNgrams(longest_ngram)), percent
    )
    return ranked_df.select("doc_id", "n_features", "weight", "score", "rank")


def byte_pair_report(
    spark: SparkSession, data_dir: str, ranks_file: str | None = None
) -> DataFrame:
    """Report each document's BPE token count and checksums of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(ranks_file)
    docs = read_table(spark, data_dir, "documents")
    return decode_ids(encode_texts(docs.select("doc_id", "text"), codec), codec).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _sha256(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
