"""Refreshes after returns empty a week, and customer extracts that arrive in parts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.builders import line, write_tables
from tidemark.operators import scd2
from tidemark.plans import facts, jobs
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tidemark.streaming.customers import customer_feed_stream, extract_stream


def test_a_week_emptied_by_returns_leaves_the_weekly_fact(spark, scratch):
    store, raw = TableStore(spark, os.path.join(scratch, "store")), os.path.join(scratch, "raw")
    sold = [line(1, 2442410, 1, 1, 3, 1.0), line(2, 2442417, 1, 1, 5, 1.0)]
    for rows in (sold, [*sold, line(3, 2442418, 1, 1, -5, 1.0)]):
        t = RawTables(spark, write_tables(spark, raw, catalog=rows))
        jobs.refresh_daily_sales(store, t)
        jobs.refresh_weekly_sales_inventory(store, t)
    stored = sorted(map(tuple, jobs.read_weekly(store).collect()))
    assert stored == sorted(map(tuple, facts.weekly_sales_inventory(spark, raw).collect()))
    assert [row[2] for row in stored] == [2442410]
    assert jobs.stored_weekly_mark(store) == 2442410


def test_one_large_bucket_is_written_by_many_tasks(spark, scratch):
    rows = spark.range(200_000).select("id", F.rand(1).alias("x"), F.lit(1).alias("bucket"))
    size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        store = TableStore(spark, scratch)
        store.replace("raw", "rows", rows.hint("rebalance", F.col("bucket")), partition_by="bucket")
        assert len(store.read("raw", "rows").inputFiles()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", size)


def test_extracts_in_parts_and_out_of_order_give_the_whole_history(spark, tiny_dir, scratch):
    t = RawTables(spark, tiny_dir)
    feed, store = t.customer_feed, TableStore(spark, os.path.join(scratch, "store"))
    days = sorted(r[0] for r in feed.select("extract_date").distinct().collect())
    half = F.col("c_customer_sk") % 2 == 0
    day = F.col("extract_date")
    arrivals = [day.isin(days[0], days[1]) & half, (day == days[3]) | ((day == days[1]) & ~half), (day == days[0]) & ~half, day == days[2]]
    for number, part in enumerate(arrivals):
        feed.filter(part).repartition(3).write.parquet(f"{scratch}/in/{number}")
        customer_feed_stream(extract_stream(spark, f"{scratch}/in/*"), store, t, f"{scratch}/checkpoint")
    expected = scd2.history_from_feed(feed.filter(day <= days[3]))
    assert sorted(map(str, jobs.read_history(store).collect())) == sorted(map(str, expected.collect()))
