"""Clean and tokenize raw documents to build a training corpus.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py hdfs:///tables hdfs:///tokens

Each stage takes the session, the previous stage's output, and the tables directory, from which it reads only
training or reference data. Every stage except the last filters rows and preserves all columns. Each result is
written as Parquet to the shared directory and read back, so losing an executor requires recomputing at most the
current stage. All stages accept empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from gridwright.llm import bpe, decontamination, language, near_duplicates, toxicity
from gridwright.llm.queries import (
    train_language_model,
    tokenizer_path,
    train_toxicity_model,
)
from gridwright.llm.tables import read_table
from gridwright.plans.checkpoints import work_folder
from gridwright.plans.shaping import repartition_for_parallelism
from gridwright.session import build_session
from gridwright.sources.files import write_parquet


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents. Null or empty text is treated as non-toxic."""
    return toxicity.drop_toxic(
        repartition_for_parallelism(docs), train_toxicity_model(spark, sf_dir)
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters (including null or empty text) or no language with probability above 0.5."""
    return language.filter_by_language(
        repartition_for_parallelism(docs), train_language_model(spark, sf_dir)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at Jaccard similarity 0.8 on five-word shingles, keeping one row per cluster (the lowest doc_id)."""
    return near_duplicates.drop_near_duplicates(docs, width=5, similarity=0.8)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match a benchmark 13-gram with at most two word substitutions."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document, returning doc_id, n_tokens, token_ids and ``decoded`` (the text a model will see)."""
    return bpe.encode_documents(
        repartition_for_parallelism(docs), tokenizer_path(), decoded=True
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    work_dir = work_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, decontaminate and tokenize a corpus."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="a new folder for the tokenized documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
