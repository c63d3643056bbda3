from collections import Counter
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
from pyspark.sql.functions import col, concat, lit

from lakesteward.llm import jobs
from lakesteward.llm.sharding import assign_shards, write_shards
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents
from tests.support import sample_dir

SCHEMA = "doc_id long, key string, size long"


def collect_sharded_rows(df, num_shards):
    result = assign_shards(df, num_shards, col("key"), col("size"))
    return result.orderBy("shard", "slot").collect()


def shard_sizes(rows):
    sizes, counts = Counter(), Counter()
    for row in sorted(rows, key=lambda row: row.slot):
        assert row.slot == counts[row.shard]
        counts[row.shard] += 1
        sizes[row.shard] += row["size"] or 1
    return sizes


def test_balances_skewed_keys_and_duplicate_rows_in_key_order(spark):
    rng = Random(0)
    rows = [(i, f"{rng.random():.3f}", rng.randint(1, 99)) for i in range(3000)]
    rows += [(i, "0.5 語", 50) for i in range(3000)] + [(None, None, 50)] * 3000
    result = collect_sharded_rows(
        corpora.with_conflicting_columns(documents(spark, rows, SCHEMA)), 10
    )
    sizes = shard_sizes(result)
    assert to_multiset(result, "doc_id", "key", "size") == Counter(rows)
    assert sorted(sizes) == list(range(10))
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert [row.key or "" for row in result] == sorted(key or "" for _, key, _ in rows)
    assert corpora.preserves_conflicting_columns(result)


def test_shard_assignment_is_independent_of_input_partitioning(spark):
    df = documents(spark, [(i, str(i % 70), 1 + i % 9) for i in range(400)], SCHEMA)
    assert collect_sharded_rows(df, 4) == collect_sharded_rows(df.repartition(7), 4)


def test_handles_oversized_record_and_more_shards_than_records(spark):
    rows = [(1, "a", None), (2, "b", 10**12), (3, "c", 0), (4, "", -5)]
    result = collect_sharded_rows(documents(spark, rows, SCHEMA), 9)
    assert [row[:1] + row[3:] for row in result] == [
        (4, 0, 0),
        (1, 0, 1),
        (2, 4, 0),
        (3, 8, 0),
    ]


def test_empty_input(spark):
    assert collect_sharded_rows(documents(spark, [], SCHEMA), 3) == []


def test_job_computes_checksums_after_sharding(spark, tmp_path, monkeypatch):
    def assign_shards_and_append_marker(*args):
        return assign_shards(*args).withColumn("text", concat("text", lit("!")))

    monkeypatch.setattr(jobs.sharding, "assign_shards", assign_shards_and_append_marker)
    docs = documents(spark, [(1, "語 ka"), (2, ""), (3, None)])
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    result = jobs.balanced_shards(spark, str(tmp_path), shards=2)
    expected_bytes = {1: "語 ka!".encode(), 2: b"!", 3: b""}
    assert to_multiset(result.collect(), "doc_id", "size", "text_crc32") == Counter(
        (doc_id, len(text) + 16, crc32(text)) for doc_id, text in expected_bytes.items()
    )
    plan = result._jdf.queryExecution().optimizedPlan().toString()
    after_shuffle, before_shuffle = plan.split("Window ", 1)
    assert "crc32" in after_shuffle and "crc32" not in before_shuffle


def test_job_avoids_python_udfs_and_shards_are_written_in_slot_order(spark, tmp_path):
    data_dir = sample_dir("sf0.01")
    result = jobs.balanced_shards(spark, data_dir)
    rows = result.collect()
    docs = (
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    assert to_multiset(
        rows, "doc_id", "size", "text_crc32", "law", "grown_shard"
    ) == Counter(
        (doc_id, len(text.encode()) + 16, crc32(text.encode()), "bytes", None)
        for doc_id, text in docs
    )
    sizes = shard_sizes(rows)
    max_record_size = max(row["size"] for row in rows)
    assert all(
        abs(sizes[shard] - sizes.total() / 40) <= max_record_size for shard in range(40)
    )
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()

    write_shards(result, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=7").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == list(range(sum(row.shard == 7 for row in rows)))
