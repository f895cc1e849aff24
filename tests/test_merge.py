"""Merges into stored tables, tables read by name, and large files read in parts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.builders import line, write_tables
from tidemark.operators.merge import DuplicateKeyError
from tidemark.plans import jobs
from tidemark.sources import landing
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables

SCHEMA = "k bigint, side string, amount bigint, day bigint"
ROWS = [(1, "a", 10, 1), (1, "a", 11, 1), (None, "a", 20, 2), (3, None, 30, 3), (4, "b", None, None)]


def rows_of(store):
    return sorted((tuple(r) for r in store.read("a", "t").collect()), key=repr)


@pytest.fixture(params=["day", None])
def store(spark, scratch, request):
    store = TableStore(spark, scratch)
    store.replace("a", "t", spark.createDataFrame(ROWS, SCHEMA), request.param)
    return store


def test_matched_rows_are_updated(spark, store):
    source = spark.createDataFrame([(1, "a", None, 5), (None, "a", 7, 5), (3, "b", 8, 5), (4, "b", 9, 1)], "k bigint, side string, amount bigint, least bigint")
    store.update("a", "t", source, ["k", "side"], {"amount": F.col("source.amount") + F.coalesce("target.amount", F.lit(0))},
                 when=F.col("source.least") > 1)
    # a matched row takes a NULL as well; k=3 differs in side, and k=4 fails the condition
    assert rows_of(store) == sorted([(1, "a", None, 1), (1, "a", None, 1), (None, "a", 27, 2), (3, None, 30, 3), (4, "b", None, None)], key=repr)
    with pytest.raises(DuplicateKeyError, match="'k': 1"):
        store.update("a", "t", source.unionAll(source), ["k"], {"amount": F.lit(1)})


def test_unmatched_rows_are_inserted_once(spark, store):
    new = spark.createDataFrame([("a", None), ("c", 3), ("a", 1)], "side string, k int")
    for _ in range(2):
        store.insert("a", "t", new, ["k", "side"])
        assert rows_of(store) == sorted([*ROWS, (3, "c", None, None)], key=repr)
    with pytest.raises(ValueError, match="no column x"):
        store.insert("a", "t", new.withColumn("x", F.lit(1)), ["k"])


def test_rows_are_deleted_where_the_condition_is_true(spark, store):
    def files():
        return {r[0] for r in store.read("a", "t").filter("day = 3").select(F.input_file_name()).collect()}

    before = files()
    store.delete("a", "t", F.col("amount") < 21)
    assert rows_of(store) == sorted(ROWS[3:], key=repr)  # an unknown amount stays
    if any("day=3" in file for file in before):  # only partitions that lose a row are written
        assert files() == before
    store.delete("a", "t", F.lit(True))
    assert rows_of(store) == []


def test_landed_counts_are_merged_into_the_inventory(spark, scratch):
    stored = [(1, 1, 1, 5), (1, 1, 1, 6), (1, 2, 1, 7), (2, 1, 1, None)]
    lines = [("a", 1, "1,1,1,9"), ("b", 2, "1,1,1,"), ("b", 10, "1,1,1,8"), ("b", 3, "2,1,1,3"), ("a", 2, "3,1,1,"), ("a", 3, "3,,1,4"), ("a", 4, "x")]
    store = TableStore(spark, scratch)
    store.replace(*jobs.INVENTORY, spark.createDataFrame(stored, "inv_date_sk bigint, inv_item_sk bigint, inv_warehouse_sk bigint, inv_quantity_on_hand bigint"))
    for _ in range(2):
        jobs.merge_inventory(store, spark.createDataFrame(lines, "file_name string, line_number bigint, line string"))
        assert sorted((tuple(r) for r in store.read(*jobs.INVENTORY).collect()), key=repr) == sorted(
            [(1, 1, 1, 8), (1, 1, 1, 8), (1, 2, 1, 7), (2, 1, 1, 3), (3, 1, 1, None)], key=repr)
    assert [tuple(r) for r in store.read(*jobs.INVENTORY_WITHOUT_KEY).collect()] == [("a", 3, "3,,1,4")]


def test_tables_are_read_by_name(spark, tiny_dir, scratch):
    first = jobs.create_model_tables(spark, tiny_dir).collect()
    assert spark.table("analytics.customer_dim").count() == 0
    assert [r.data_type for r in first if r.table_name == "daily_agg_sales"][:3] == ["bigint"] * 3
    store, t = TableStore(spark, scratch), RawTables(spark, tiny_dir)
    jobs.run_nightly(store, t, bucket_width=28)
    jobs.publish_by_name(store, t)
    assert jobs.create_model_tables(spark, tiny_dir).collect() == first
    for table in (jobs.HISTORY, jobs.DIMENSION, jobs.DAILY, jobs.WEEKLY):
        assert spark.table(".".join(table)).count() == store.read(*table).count() > 0
    spark.sql("DROP DATABASE analytics CASCADE")
    spark.sql("DROP DATABASE intermediate CASCADE")


def test_line_numbers_are_exact_across_the_parts_of_a_file(spark, scratch):
    texts = {"large.csv": [f"{i},{'x' * (i % 7)}" for i in range(5000)], "small.csv": ["one", "", "three\r"], "empty.csv": []}
    for name, lines in texts.items():
        with open(os.path.join(scratch, name), "w", newline="") as file:
            file.write("".join(f"{text}\n" for text in lines))
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        found = landing.read_landed_files(spark, scratch)
        assert found.select(F.spark_partition_id()).distinct().count() > 1
        rows = {(os.path.basename(r.file_name), r.line_number): r.line for r in found.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert rows == {(name, n): text for name, lines in texts.items() for n, text in enumerate(lines, 1)}


def test_every_line_is_counted_or_set_aside(spark, scratch):
    lines = [line(1, 2442410, 1, 1, 1, 1.0), line(2, None, 1, 1, 1, 1.0), line(3, 2442411, 1, 1, None, 1.0), line(4, 2442411, 1, 1, 2, None)]
    t = RawTables(spark, write_tables(spark, f"{scratch}/raw", catalog=lines, web=lines[:2]))
    store = TableStore(spark, f"{scratch}/store")
    for _ in range(2):
        jobs.refresh_daily_sales(store, t)
        aside = sorted((r.channel, r.order_number, *r.reasons) for r in store.read(*jobs.QUARANTINE).collect())
        assert aside == [("catalog", 2, "null_date"), ("catalog", 3, "null_quantity"), ("catalog", 4, "null_price"), ("web", 2, "null_date")]
        assert [r.daily_qnt for r in jobs.read_daily(store).collect()] == [2]


def test_a_refresh_goes_on_where_a_stopped_one_began(spark, scratch):
    lines = [line(n, 2442410 + 7 * n, 1, 1, 1, 1.0) for n in range(4)]
    t = RawTables(spark, write_tables(spark, f"{scratch}/raw", catalog=lines))
    store = TableStore(spark, f"{scratch}/store")
    # only the newest bucket got in place before the stop
    fresh, low = jobs.daily_increment_frame(store, t)
    store.note("daily_agg_sales_refreshed_from", low)
    store.replace_partitions(*jobs.DAILY, fresh.filter("sold_date_sk = 2442431"), "date_bucket")
    jobs.refresh_daily_sales(store, t)
    assert jobs.read_daily(store).count() == 4
    assert jobs.refresh_daily_sales(store, t) == 2442431
