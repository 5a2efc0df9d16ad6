"""The corpus tables that the named queries read, each stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col

from gridwright.plans.skew import LookupTable

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def only(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose doc_id is in ``ids_df``."""
    return docs.join(_broadcast_ids_if_small(ids_df), "doc_id", "left_semi")


def exclude_documents(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose doc_id is not in ``ids_df``, preserving all columns and their order."""
    excluded_ids_df = _broadcast_ids_if_small(ids_df).select(
        col("doc_id").alias("listed")
    )
    return docs.join(
        excluded_ids_df, docs["doc_id"] == excluded_ids_df["listed"], "left_anti"
    )


def _broadcast_ids_if_small(ids_df: DataFrame) -> DataFrame:
    """Broadcast the IDs if their measured size is small, to avoid shuffling the document text."""
    lookup = LookupTable(ids_df.select("doc_id"), ["doc_id"])
    return broadcast(lookup.table) if lookup.is_small else lookup.table
