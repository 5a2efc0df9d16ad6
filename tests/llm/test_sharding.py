import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from gridwright.llm import queries, sharding
from gridwright.plans.limits import TASK_ROWS
from gridwright.plans.shaping import create_local_table
from tests.helpers import plan_of, session_settings, collect_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, table_rows


def reference_jump_hash(key, n_shards):
    shard, next_shard = -1, 0
    while next_shard < n_shards:
        shard = next_shard
        key = (key * 2862933555777941757 + 1) % 2**64
        next_shard = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def assert_contiguous_slots(assignments):
    slots_by_shard = defaultdict(list)
    for shard, slot in sorted(assignments):
        slots_by_shard[shard].append(slot)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())


@pytest.mark.parametrize("n_shards", [1, 2, 24, 1000, 2**31 - 1])
def test_vectorized_jump_hash_matches_scalar_reference(n_shards):
    keys = np.append(
        np.random.default_rng(0).integers(1 << 64, size=500, dtype=np.uint64),
        np.uint64([0, 2**64 - 1]),
    )
    assert sharding.jump_hash(keys, n_shards).tolist() == [
        reference_jump_hash(key, n_shards) for key in keys.tolist()
    ]


def test_resharding_moves_rows_evenly_to_new_shards_only(spark):
    df = spark.range(30_000)
    shards = collect_sorted_tuples(
        df.select(
            "id", sharding.shard_for_key("id", 24), sharding.shard_for_key("id", 30)
        )
    )
    moved = [(n, old, new) for n, old, new in shards if old != new]
    assert collect_sorted_tuples(sharding.find_moved_rows(df, "id", 24, 30)) == moved
    assert len(moved) == pytest.approx(6000, rel=0.05)
    assert all(
        size == pytest.approx(1000, rel=0.15)
        for size in Counter(new for *_, new in shards).values()
    )


def test_slots_are_contiguous_and_deterministic_with_hot_key(spark, any_size):
    keys = ["hot" if n % 3 else None if n % 2 else str(n) for n in range(900)]
    df = create_local_table(spark, enumerate(keys), "n int, k string")
    assigned = collect_sorted_tuples(sharding.assign_shards(df, "k", 5, ["n"]))
    assert_contiguous_slots(row[2:] for row in assigned)
    assert (
        len(assigned) == 900
        and len({shard for _, key, shard, _ in assigned if key == "hot"}) == 1
    )
    assert assigned == collect_sorted_tuples(
        sharding.assign_shards(df.repartition(3), "k", 5, ["n"])
    )


def test_slot_assignment_spreads_duplicate_rows_across_tasks(spark):
    df = spark.range(6000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, -1, id) k", "'extra' rank", "'extra' origin"
    )
    expected = collect_sorted_tuples(sharding.assign_shards(df, "k", 5))
    with session_settings(
        spark,
        {TASK_ROWS: "100", "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        actual = collect_sorted_tuples(
            sharding.assign_shards(df, "k", 5).withColumn("task", spark_partition_id())
        )
    assert [row[:-1] for row in actual] == expected
    assert_contiguous_slots(row[-2:] for row in expected)
    assert max(Counter(task for key, *_, task in actual if key == -1).values()) < 1000


def test_edge_case_documents_round_trip(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    assigned = sharding.assign_shards(
        docs.selectExpr("*", "'old' shard", "'old' slot"), "doc_id", 3
    )
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    sharding.write_shards(assigned, str(tmp_path / "shards"), rows_per_file=2)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_tuples(written_df, *docs.columns) == collect_sorted_tuples(
        docs
    )
    assert_contiguous_slots(collect_sorted_tuples(written_df, "shard", "slot"))


@pytest.mark.parametrize("run_rows", [70, 1000])
def test_run_based_assignment_writes_identical_files(
    spark, tmp_path, any_size, run_rows
):
    df = spark.range(900).selectExpr(
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id > 5 THEN id END k", "'extra' run"
    )

    def read_shard_files(root):
        files = [
            (path.parent.name, pq.ParquetFile(path).read().to_pylist())
            for path in root.glob("*/*.parquet")
        ]
        return sorted(files, key=lambda file: (file[0], file[1][0]["slot"]))

    sharding.write_shards(
        sharding.assign_shards(df, "k", 3), str(tmp_path / "plain"), run_rows
    )
    runs_df = sharding.assign_shards(df, "k", 3, run_rows=run_rows)
    sharding.write_shards(runs_df, str(tmp_path / "runs"), run_rows, in_runs=True)
    assert read_shard_files(tmp_path / "runs") == read_shard_files(tmp_path / "plain")
    assert sum(len(rows) for _, rows in read_shard_files(tmp_path / "runs")) == 900


def test_query_shuffles_text_once(spark, corpus_dir, monkeypatch):
    write, plans = DataFrameWriter.parquet, []
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda writer, path: plans.append(plan_of(writer._df)) or write(writer, path),
    )
    queries.document_shards(spark, corpus_dir)
    assert len(re.findall(r"\) Exchange\nInput .*(?:row|text)#", "".join(plans))) == 1


def test_query_is_independent_of_input_order_for_duplicate_ids(spark, tmp_path):
    rows = [(doc_id, f"text {n}") for doc_id in (None, 7) for n in range(20)]
    results = []
    for name, ordered in (("rising", rows), ("falling", rows[::-1])):
        create_local_table(spark, ordered, "doc_id bigint, text string").write.parquet(
            f"{tmp_path}/{name}/documents.parquet"
        )
        results.append(
            collect_sorted_tuples(queries.document_shards(spark, f"{tmp_path}/{name}"))
        )
    assert results[0] == results[1]


def test_query_writes_all_columns_and_reports_sizes_and_checksums(spark, tmp_path):
    docs = make_edge_case_documents(spark)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    report_df = queries.document_shards(spark, str(tmp_path))
    [output_dir] = {path.split("/shard=")[0] for path in report_df.inputFiles()}
    written_df = spark.read.parquet(output_dir)
    assert collect_sorted_tuples(written_df, *docs.columns) == collect_sorted_tuples(
        docs
    )
    texts = {
        (row.shard, row.slot): (row.text or "").encode() for row in written_df.collect()
    }
    expected = [
        (*assignment, len(text) + 8, zlib.crc32(text))
        for assignment, text in sorted(texts.items())
    ]
    assert (
        sorted(collect_sorted_tuples(report_df, "shard", "slot", "size", "text_crc32"))
        == expected
    )


def test_query_matches_reference_shard_assignment(spark, corpus_dir):
    rows_by_id = {
        row.doc_id: row for row in queries.document_shards(spark, corpus_dir).collect()
    }
    assert_contiguous_slots((row.shard, row.slot) for row in rows_by_id.values())
    for doc in table_rows(corpus_dir, "documents"):
        row, text = rows_by_id.pop(doc["doc_id"]), doc["text"].encode()
        key = xxhash.xxh64_intdigest(str(doc["doc_id"]).encode(), seed=42)
        assert (row.size, row.text_crc32, row.law) == (
            len(text) + 8,
            zlib.crc32(text),
            "key",
        )
        assert (row.shard, row.grown_shard) == (
            reference_jump_hash(key, 24),
            reference_jump_hash(key, 25),
        )
    assert not rows_by_id
