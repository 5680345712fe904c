from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, raise_error, unix_date

from playtrail.operators.grouping import fold
from playtrail.schemas import BY_BATCH, SINGLE_PARTITION, Table, by_date
from playtrail.sources.merged_table import MergedTable
from tests.support import day, make_df, rows

COLUMNS = {"date": "date", "item": "int", "amount": "bigint"}
DAILY = Table("example", COLUMNS, key=("date", "item"), partitioning=by_date("date"))
TOTALS = MergedTable(DAILY, partial(fold, keys=DAILY.key, folds={"amount": F.sum}))


@pytest.fixture
def amounts(spark):
    return lambda *records: make_df(
        spark, COLUMNS, [(day(n), *rest) for n, *rest in records]
    )


def read_stored_rows(warehouse, table=DAILY):
    return rows(warehouse.read(table), unix_date("date"), "item", "amount")


def test_missing_table_is_read_as_empty(warehouse):
    assert warehouse.read(DAILY).dtypes == list(COLUMNS.items())
    assert warehouse.count(DAILY) == 0


@pytest.mark.parametrize(
    "table", [DAILY, replace(DAILY, partitioning=SINGLE_PARTITION)]
)
def test_replace_overwrites_all_existing_rows(warehouse, amounts, table):
    warehouse.replace(table, amounts((1, 1, 10), (2, 1, 20)))
    warehouse.replace(table, amounts((2, 2, 30)))
    assert read_stored_rows(warehouse, table) == [(2, 2, 30)]
    warehouse.replace(table, amounts())
    assert read_stored_rows(warehouse, table) == []


def test_failed_replace_preserves_existing_table(warehouse, amounts):
    table = replace(DAILY, partitioning=SINGLE_PARTITION)
    warehouse.replace(table, amounts((1, 1, 10)))
    failing_df = (
        amounts((2, 2, 20))
        .repartition(2)
        .withColumn("amount", raise_error("disk full"))
    )
    with pytest.raises(PySparkException, match="disk full"):
        warehouse.replace(table, failing_df)
    assert read_stored_rows(warehouse, table) == [(1, 1, 10)]


def test_replace_overwrites_only_matching_partitions(warehouse, amounts):
    warehouse.replace(DAILY, amounts((1, 1, 10), (2, 1, 20), (3, 1, 30)))
    warehouse.replace(
        DAILY, amounts((1, 1, 11), (2, 2, 22)), where=col("date") >= day(2)
    )
    assert read_stored_rows(warehouse) == [(1, 1, 10), (2, 2, 22)]


@pytest.mark.parametrize("partitioning", [DAILY.partitioning, SINGLE_PARTITION])
def test_files_are_sorted_by_clustering_columns(warehouse, amounts, partitioning):
    table = replace(DAILY, partitioning=partitioning, clustering=("item",))
    warehouse.replace(table, amounts((1, 3, 0), (1, 1, 0), (1, 2, 0)).coalesce(1))
    assert [row.item for row in warehouse.read(table).collect()] == [1, 2, 3]


def test_append_batch_is_idempotent(warehouse, amounts):
    table = replace(DAILY, partitioning=BY_BATCH)
    for batch_id in ("a", "b", "b"):
        warehouse.append_batch(table, amounts((1, 1, 10)), batch_id)
    assert read_stored_rows(warehouse, table) == [(1, 1, 10)] * 2


def test_upsert_rewrites_files_only_for_existing_keys(warehouse, amounts):
    warehouse.upsert(DAILY, amounts((1, 1, 10), (1, None, 5)))
    initial_files = set(warehouse.read(DAILY).inputFiles())
    warehouse.upsert(DAILY, amounts((1, 2, 20)))
    assert initial_files < set(warehouse.read(DAILY).inputFiles())

    for _ in range(2):
        warehouse.upsert(DAILY, amounts((1, None, 6), (2, 1, 30)))
        assert read_stored_rows(warehouse) == [
            (1, 1, 10),
            (1, 2, 20),
            (1, None, 6),
            (2, 1, 30),
        ]


def test_merge_is_immediately_visible_and_rewrites_only_affected_partitions(
    warehouse, amounts
):
    TOTALS.merge(warehouse, amounts((1, 7, 0), (1, 8, 0), (2, 7, 5)), "first")
    unaffected_files = set(warehouse.read(DAILY).inputFiles())
    unaffected_files = {file for file in unaffected_files if f"date={day(2)}" in file}
    for batch_number in (1, 2):
        for _ in range(2):
            TOTALS.merge(
                warehouse, amounts((1, 7, 1), (1, 7, 10)), f"batch {batch_number}"
            )
            assert read_stored_rows(warehouse) == [
                (1, 7, 11 * batch_number),
                (1, 8, 0),
                (2, 7, 5),
            ]
    assert unaffected_files and unaffected_files < set(
        warehouse.read(DAILY).inputFiles()
    )


def test_retry_completes_partially_applied_merge(warehouse, amounts):
    TOTALS.merge(warehouse, amounts((1, 7, 1)), "interrupted")
    TOTALS.merge(warehouse, amounts((1, 7, 1), (2, 7, 5)), "interrupted")
    assert read_stored_rows(warehouse) == [(1, 7, 1), (2, 7, 5)]


def test_apply_once_does_not_recompute_after_post_write_failure(
    warehouse, amounts, monkeypatch
):
    def shift_date_and_double_amount():
        old_df = warehouse.read(DAILY, col("item") == 1)
        return old_df, old_df.withColumns(
            {"date": date_add("date", 1), "amount": col("amount") * 2}
        )

    def write_then_fail(*args):
        type(warehouse).replace(warehouse, *args)
        raise OSError("connection lost")

    warehouse.replace(DAILY, amounts((1, 1, 10), (2, 2, 5)))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "replace", write_then_fail)
        warehouse.apply_once(DAILY, "2024/week 1", shift_date_and_double_amount)

    assert warehouse.apply_once(DAILY, "2024/week 1", shift_date_and_double_amount)
    assert not warehouse.apply_once(DAILY, "2024/week 1", shift_date_and_double_amount)
    assert read_stored_rows(warehouse) == [(2, 1, 20), (2, 2, 5)]
