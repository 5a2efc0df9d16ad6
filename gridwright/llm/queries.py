"""Queries that apply the corpus operators to the standard tables. Each takes a session and the data directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from gridwright.llm import (
    bpe,
    decontamination,
    language,
    licenses,
    search,
    sharding,
    toxicity,
    warc,
)
from gridwright.llm.near_duplicates import JaccardJoin
from gridwright.llm.tables import read_table
from gridwright.llm.training import fold_id
from gridwright.plans.checkpoints import work_folder
from gridwright.plans.shaping import repartition_for_parallelism

QUERY_STRIDE, NEIGHBOURS = 50, 5
SHARDS, ROW_OVERHEAD_BYTES = 24, 8
WORD_TOKENIZER = "word_bpe_49k.json"
# Notices counted in every licence report, regardless of which others the scanner supports.
BASE_NOTICES = ("cc by", "general public license", "all rights reserved")
# The number of folds and the held-out fold for each model.
TOXICITY_FOLDS, TOXICITY_HELD_OUT = 5, 0
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 3, 1


def tokenizer_path(folder: str | None = None) -> Path:
    """Return the word-level tokenizer's path in ``folder`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    labels = read_table(spark, data_dir, "labels").filter(
        fold_id(TOXICITY_FOLDS) != TOXICITY_HELD_OUT
    )
    return toxicity.train(read_table(spark, data_dir, "documents"), labels)


def train_language_model(spark: SparkSession, data_dir: str) -> language.LanguageModel:
    return language.train(
        read_table(spark, data_dir, "documents").filter(
            fold_id(LANGUAGE_FOLDS) != LANGUAGE_HELD_OUT
        )
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours of every fiftieth vector by quantized inner product, excluding itself."""
    vectors = search.quantize(
        read_table(spark, data_dir, "embeddings"), "vec_id", "embedding"
    )
    neighbours = search.top_k(
        vectors.filter(col("id") % QUERY_STRIDE == 0), vectors, NEIGHBOURS
    )
    return neighbours.withColumnRenamed("id", "vec_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using a Jaccard threshold of 0.85 on four-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=4, similarity=0.85
    ).groups()


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode_documents(
        _texts(spark, data_dir),
        tokenizer_path(tokenizer_dir),
        packed=True,
        decoded=True,
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) ids_sha256",
        "sha2(decoded, 256) decoded_sha256",
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base notice positions, licence labels and reuse restriction score."""
    scanned = licenses.scan_licenses(_texts(spark, data_dir))
    base_notices = F.filter(
        "notices", lambda notice: notice["phrase"].isin(*BASE_NOTICES)
    )
    return scanned.withColumn("base", base_notices).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) n_base",
        "array_min(base.word) first_word",
        "array_max(base.word) last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') base_labels",
        "array_join(labels, ',') labels",
        "score",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether its label was held out of training."""
    scored = toxicity.score_documents(
        _texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        (fold_id(TOXICITY_FOLDS) == TOXICITY_HELD_OUT).alias("held_out"),
        "score",
        "predicted",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 24 shards in the shared folder, then read them back.

    Return each document's shard and slot, its text size and checksum, and its shard if the shard count grew by one.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("bigint") + ROW_OVERHEAD_BYTES
    checksum = crc32(text_bytes)
    # Order rows with the same id by size and checksum, to avoid copying the text into the sort key.
    tiebreakers = {"order_size": size, "order_crc32": checksum}
    docs = read_table(spark, data_dir, "documents").withColumns(tiebreakers)
    sharded = sharding.assign_shards(
        docs, "doc_id", SHARDS, list(tiebreakers), sharding.ROWS_PER_FILE
    ).drop(*tiebreakers)
    folder = work_folder(spark, "shards")
    sharding.write_shards(sharded, folder, in_runs=True)
    written = spark.read.schema(sharded.schema).parquet(folder)
    return written.select(
        "doc_id",
        size.alias("size"),
        checksum.alias("text_crc32"),
        lit("key").alias("law"),
        "shard",
        "slot",
        sharding.shard_for_key("doc_id", SHARDS + 1).alias("grown_shard"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and whether the document was held out of training."""
    predictions = language.identify_languages(
        _texts(spark, data_dir), train_language_model(spark, data_dir)
    )
    return predictions.select(
        "doc_id",
        (fold_id(LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"),
        "lang_pred",
        "score",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document contains a benchmark 13-gram with at most two word substitutions."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.detect_contamination(docs, benchmark)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared folder, then read back and summarize every record."""
    folder = work_folder(spark, "warc")
    index = warc.write_archive(read_table(spark, data_dir, "pages"), folder)
    return warc.summarize_records(warc.read_records(index, folder))


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
