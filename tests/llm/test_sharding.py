import random
import re
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count, create_map, lit, spark_partition_id

from playtrail.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    run_balance_shards,
    write_shards,
)
from tests.llm.corpora import (
    make_edge_case_rows,
    documents,
    with_conflicting_columns,
    write_documents,
)
from tests.support import sort_nulls_last, physical_plan, rows


def partition_loads(sizes, assignments, num_partitions):
    return sorted(
        sum(s for s, p in zip(sizes, assignments) if p == i)
        for i in range(num_partitions)
    )


def assert_contiguous_positions(positions):
    counts = Counter(shard for shard, _ in positions)
    assert sorted(positions) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]


def test_differencing_matches_known_partitions():
    sizes = [8, 7, 6, 5, 4]
    assert partition_loads(sizes, partition_by_differencing(sizes, 2), 2) == [14, 16]
    assert partition_loads(sizes, partition_by_differencing(sizes, 3), 3) == [8, 11, 11]


@given(st.lists(st.integers(0, 1000), max_size=60), st.integers(1, 9))
def test_partition_imbalance_is_bounded_by_largest_item(sizes, num_partitions):
    loads = partition_loads(
        sizes, partition_by_differencing(sizes, num_partitions), num_partitions
    )
    assert sum(loads) == sum(sizes)
    assert loads[-1] - loads[0] <= max(sizes, default=0)


def test_multilevel_partitioning_balances_skewed_input_in_any_row_order(spark):
    rng = random.Random(1)
    corpus = [(n, f"{n:x}".ljust(rng.randrange(4, 200), ".")) for n in range(4000)]
    corpus += [(-n, "the same twenty bytes") for n in range(1, 2000)]
    results = [
        rows(
            assign_shards(docs, block_items_per_shard=20),
            "doc_id",
            "text",
            "shard",
            "slot",
        )
        for docs in (
            documents(spark, corpus),
            documents(spark, corpus[::-1]).repartition(5),
        )
    ]
    assert results[0] == results[1]
    _, texts, shards, slots = zip(*results[0])
    assert len(set(zip(texts, shards))) == len(set(texts))
    loads = partition_loads([len(text) + 1 for text in texts], shards, 8)
    assert loads[-1] < 1.06 * loads[0]
    assert_contiguous_positions(list(zip(shards, slots)))


def test_report_includes_edge_case_rows(spark, tmp_path):
    report = run_balance_shards(
        spark, write_documents(tmp_path, make_edge_case_rows())
    ).collect()
    encoded = [
        (doc_id, (text or "").encode()) for doc_id, text, *_ in make_edge_case_rows()
    ]
    expected = [
        (doc_id, len(data) + 1, zlib.crc32(data), "bytes") for doc_id, data in encoded
    ]
    assert sort_nulls_last(row[:4] for row in report) == sort_nulls_last(expected)
    assert_contiguous_positions([(row.shard, row.slot) for row in report])
    shards_by_checksum = defaultdict(set)
    for row in report:
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert {len(shards) for shards in shards_by_checksum.values()} == {1}


def test_written_shards_contain_all_rows_and_columns_in_slot_order(spark, tmp_path):
    corpus = make_edge_case_rows() + [(7, "one row, very often")] * 5000
    docs = with_conflicting_columns(documents(spark, corpus))
    sharded_df = assign_shards(
        docs.withColumn("tags", create_map(lit("a"), "doc_id")), shards=3
    )
    write_shards(sharded_df, str(tmp_path / "out"))
    total_rows = 0
    for shard_dir in (tmp_path / "out").glob("shard=*"):
        files = sorted(shard_dir.glob("part-*"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        assert {(row["key"], row["odd.name"]) for row in shard_rows} == {
            ("mine", "mine")
        }
        total_rows += len(shard_rows)
    assert total_rows == len(corpus)


def test_duplicate_rows_are_distributed_across_tasks(spark):
    docs = spark.range(100_000).select(
        lit(7).alias("doc_id"), lit("again").alias("text")
    )
    sharded_df = assign_shards(docs).withColumn("task", spark_partition_id())
    task_stats = rows(sharded_df.groupBy("task").agg(count("*"), F.sum("slot")))
    _, counts, slot_sums = zip(*task_stats)
    assert (sum(counts), sum(slot_sums)) == (100_000, sum(range(100_000)))
    assert max(counts) < 50_000


def test_full_rows_are_shuffled_once(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = physical_plan(assign_shards(documents(spark, [(1, "a"), (2, "b")])))
    join_subplan = re.search(r"(?s)SortMergeJoin.*?Scan", plan)[0]
    assert "first(row" in join_subplan and join_subplan.count("Exchange") == 1


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert rows(run_balance_shards(spark, write_documents(tmp_path, []))) == []
