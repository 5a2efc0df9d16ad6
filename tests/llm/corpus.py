"""Test helpers for building small synthetic corpora and reading the standard tables without Spark."""

import random

import duckdb
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from gridwright.llm.tables import SCHEMAS
from gridwright.plans.shaping import create_local_table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "12 34",
    "x",
    "İstanbul ΣΊΣΥΦΟΣ 😀 \x00\x1f 漢字",
]
EDGE_CASE_TEXTS += ["long " * 60_000, "y" * 50_000]
# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """score predicted found label labels bytes words place seed key row order range first count band size digest
    payload original n n_words n_tokens token_ids component_id representative listed lang_pred part id""".split()


def make_documents(spark, texts):
    return create_local_table(spark, enumerate(texts), "doc_id bigint, text string")


def make_edge_case_documents(spark):
    """Build documents with all edge-case texts, a duplicate row, a null ID and conflicting column names."""
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (100, "twice the same"),
        (100, "twice the same"),
        (None, "no id"),
    ]
    return with_conflicting_columns(
        create_local_table(spark, rows, "doc_id bigint, text string")
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def words(rng: random.Random, count, vocab_size=5000):
    return [f"w{rng.randrange(vocab_size)}" for _ in range(count)]


def table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sql_rows(data_dir, query):
    with duckdb.connect(config={"temp_directory": ""}) as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return sorted(connection.sql(query).fetchall())
