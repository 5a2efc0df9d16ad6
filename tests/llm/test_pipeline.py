import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from gridwright.llm import queries, queries_sql
from gridwright.llm.tables import SCHEMAS
from gridwright.plans.shaping import create_local_table
from gridwright.sources.files import write_parquet
from tests.helpers import collect_sorted_tuples
from tests.llm.corpus import sql_rows, table_rows, with_conflicting_columns
from tests.test_lost_work import losing_shuffle_output

EXPECTED_SCHEMAS = {
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score bigint",
    queries.near_duplicate_groups: "doc_id bigint, n_shingles bigint, component_id bigint",
    queries.token_digests: "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string",
    queries.license_report: "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint, "
    "base_labels string, labels string, score double",
    queries.toxicity_scores: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.document_shards: "doc_id bigint, size bigint, text_crc32 bigint, law string, shard int, slot bigint, "
    "grown_shard int",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.benchmark_leaks: "doc_id bigint, contaminated boolean, leaked_words bigint, "
    "spans array<struct<first_word:int,n_words:int,item_id:bigint>>",
    queries.archived_pages: "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
    "refers_to bigint",
    corpus_pipeline.run: "doc_id bigint, n_tokens bigint, token_ids array<int>, decoded string",
}


@pytest.fixture(scope="module")
def empty_dir(corpus_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("no-corpus")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{corpus_dir}/{name}.parquet").empty_table(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_expected_schema_and_no_rows(spark, empty_dir, query):
    result = query(spark, empty_dir)
    assert ", ".join(map(" ".join, result.dtypes)) == EXPECTED_SCHEMAS[query]
    assert result.collect() == []


def test_each_stage_drops_only_expected_documents(spark, corpus_dir, tmp_path):
    texts = {
        doc["doc_id"]: doc["text"]
        for doc in table_rows(corpus_dir, "documents")
        if doc["lang"] == "en"
    }
    benchmark_texts = [item["text"] for item in table_rows(corpus_dir, "benchmark")]
    labels = [
        label
        for label in table_rows(corpus_dir, "labels")
        if label["quality"] and label["doc_id"] in texts
    ]
    toxic_text = max(
        (texts[label["doc_id"]] for label in labels if label["toxic"]), key=len
    )
    clean_texts = [texts[label["doc_id"]] for label in labels if not label["toxic"]]
    distinct_texts = {text[500:550]: text for text in clean_texts if len(text) > 2000}
    a, b, c, *_ = (
        text
        for text in distinct_texts.values()
        if not any(item[:30] in text for item in benchmark_texts)
    )
    cases = {
        "toxicity": {10: toxic_text},
        "language_id": {20: None, 21: "", 22: "12 + 34"},
        "near_duplicates": {30: a, 31: f"{a} and the end"},
        "decontamination": {40: f"{c} {benchmark_texts[0]}"},
        "bpe": {},
    }
    rows = [
        (1, a),
        (2, b),
        *(row for stage_cases in cases.values() for row in stage_cases.items()),
    ]
    docs = with_conflicting_columns(
        create_local_table(
            spark, [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
        )
    )
    columns = docs.columns
    remaining_ids = {doc_id for doc_id, _ in rows}
    assert [name for name, _ in corpus_pipeline.STAGES] == list(cases)
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = write_parquet(stage(spark, docs, corpus_dir), str(tmp_path / name))
        remaining_ids -= cases[name].keys()
        assert [
            doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")
        ] == sorted(remaining_ids), name
    assert docs.filter("n_tokens > 0 AND n_tokens = size(token_ids)").count() == 2


def test_near_duplicate_groups_are_correct_after_shuffle_output_loss(spark, data_root):
    with losing_shuffle_output(spark):
        rows = collect_sorted_tuples(
            queries.near_duplicate_groups(spark, str(data_root / "sf0.001"))
        )
    assert rows == sql_rows(data_root / "sf0.001", queries_sql.NEAR_DUPLICATE_GROUPS)


def test_readme_example_runs(spark, data_root, tokenizer_dir, tmp_path):
    [example] = re.findall(
        r"```python\n(.*?)```",
        Path(queries.__file__).with_name("README.md").read_text(),
        re.DOTALL,
    )
    exec(
        example,
        {
            "spark": spark,
            "tables": data_root / "sf0.001",
            "tokenizers": tokenizer_dir,
            "output": tmp_path,
        },
    )
    assert 140 < spark.read.parquet(f"{tmp_path}/shards").count() < 189
