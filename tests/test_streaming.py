"""Streaming jobs on small files built here: final states and restarts."""

import datetime as dt
import os

from pyspark.sql import functions as F

from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tidemark.streaming import landing, sales
from tidemark.streaming.sinks import add_to_totals, upsert_rows
from tests.builders import SALES_SCHEMA, line, money, write_tables


def land(spark, folder, name, prefix, rows):
    fixed = [(*r[:6], money(r[6]), money(r[7]), r[8]) for r in rows]
    spark.createDataFrame(fixed, SALES_SCHEMA.format(p=prefix)).coalesce(1).write.mode("overwrite").parquet(folder)


def test_daily_stream_counts_late_lines_and_restarts(spark, scratch):
    raw = write_tables(spark, os.path.join(scratch, "raw"))
    date_dim = RawTables(spark, raw).date_dim
    arrivals, store = os.path.join(scratch, "arrivals"), TableStore(spark, os.path.join(scratch, "store"))
    day = dt.datetime(1998, 1, 5)
    first = [line(1, 2442410, 1, 1, 2, 1.0, loaded=day), line(2, 2442411, 1, None, 3, 2.0, loaded=day),
             line(3, None, 1, 1, 3, 2.0, loaded=day)]
    land(spark, f"{arrivals}/catalog/a1", "catalog_sales", "cs_", first)
    land(spark, f"{arrivals}/web/a1", "web_sales", "ws_", [line(4, 2442417, 2, 1, 1, 5.0, loaded=day)])
    ck = os.path.join(scratch, "ck")

    def run():
        lines = sales.sales_stream(spark, f"{arrivals}/catalog/*", f"{arrivals}/web/*", files_per_batch=1)
        sales.daily_fact_stream(lines, date_dim, store, ck)
        return sorted((r.sold_date_sk, r.warehouse_sk, r.daily_qnt) for r in sales.read_stream_daily(store).collect())

    assert run() == [(2442410, 1, 2), (2442411, None, 3), (2442417, 1, 1)]
    # A restart with nothing new changes nothing.
    assert run() == [(2442410, 1, 2), (2442411, None, 3), (2442417, 1, 1)]
    # A line for an old day arrives much later and still counts.
    land(spark, f"{arrivals}/catalog/a2", "catalog_sales", "cs_",
         [line(5, 2442410, 1, 1, 10, 1.0, loaded=dt.datetime(1998, 3, 1))])
    assert run() == [(2442410, 1, 12), (2442411, None, 3), (2442417, 1, 1)]
    quarantined = store.read("intermediate", "sales_quarantine").collect()
    assert [r.order_number for r in quarantined] == [3]


def test_dedup_stream_keeps_first_arrival(spark, scratch):
    arrivals, store = os.path.join(scratch, "arrivals"), TableStore(spark, os.path.join(scratch, "store"))
    a, b = dt.datetime(1998, 1, 5), dt.datetime(1998, 1, 9)
    land(spark, f"{arrivals}/catalog/a1", "catalog_sales", "cs_",
         [line(1, 2442410, 1, None, 2, 1.0, loaded=a), line(1, 2442410, 1, None, 2, 1.0, loaded=a)])
    land(spark, f"{arrivals}/catalog/a2", "catalog_sales", "cs_", [line(1, 2442410, 1, None, 2, 1.0, loaded=b),
                                                                  line(2, None, 1, 1, 2, 1.0, loaded=b)])
    land(spark, f"{arrivals}/web/a1", "web_sales", "ws_", [line(1, 2442410, 1, None, 2, 1.0, loaded=b)])
    lines = sales.sales_stream(spark, f"{arrivals}/catalog/*", f"{arrivals}/web/*", files_per_batch=1)
    sales.dedup_stream(lines, store, os.path.join(scratch, "ck"))
    got = sorted((r.channel, r.order_number, r.first_loaded_at, r.copies) for r in sales.read_dedup(store).collect())
    assert got == [("catalog", 1, a, 3), ("catalog", 2, b, 1), ("web", 1, b, 1)]


def test_alert_stream_withdraws_alerts(spark, scratch):
    # Stock 1 in week 2442410: 8 units raise an alert; a return of -2 withdraws it.
    raw = write_tables(spark, os.path.join(scratch, "raw"), inventory=[(2442414, 1, 1, 1)])
    t = RawTables(spark, raw)
    arrivals, store = os.path.join(scratch, "arrivals"), TableStore(spark, os.path.join(scratch, "store"))
    land(spark, f"{arrivals}/catalog/a1", "catalog_sales", "cs_", [line(1, 2442411, 1, 1, 8, 1.0)])
    land(spark, f"{arrivals}/web/a1", "web_sales", "ws_", [])
    ck = os.path.join(scratch, "ck")

    def run():
        lines = sales.sales_stream(spark, f"{arrivals}/catalog/*", f"{arrivals}/web/*", files_per_batch=1)
        sales.low_stock_alert_stream(lines, t.inventory, t.date_dim, store, ck)
        return [(r.item_sk, r.sum_qty_wk) for r in sales.read_active_alerts(store).collect()]

    assert run() == [(1, 8)]
    land(spark, f"{arrivals}/catalog/a2", "catalog_sales", "cs_",
         [line(2, 2442412, 1, 1, -2, 1.0, loaded=dt.datetime(1998, 1, 9))])
    assert run() == []
    events = sorted((r.batch_id, r.event) for r in store.read("analytics", "low_stock_alert_events").collect())
    assert [e for _, e in events] == ["raise", "withdraw"]


def test_landing_stream_matches_batch_load(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    # Made-up landed files with a byte-order mark, a carriage return and bad lines.
    files = {"a.csv": "﻿inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand\n2442414,1,1,5\r\n\n",
             "b.csv": "2442414,2,1,\n2442414,3,1,abc\n2442414,2,1,\n"}
    for name, text in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
            fh.write(text)
    store = TableStore(spark, os.path.join(scratch, "store"))
    landing.inventory_landing_stream(landing.landed_file_stream(spark, folder, files_per_batch=1), store,
                                     os.path.join(scratch, "ck"))
    got = sorted((tuple(r) for r in landing.read_stream_inventory(store).collect()), key=repr)
    assert got == sorted([(2442414, 1, 1, 5), (2442414, 2, 1, None), (2442414, 2, 1, None)], key=repr)
    rejects = store.read("raw", "inventory_stream_rejects").collect()
    assert sorted(r.reason for r in rejects) == ["bad_field", "bad_field"]


def test_upserts_write_one_file_to_each_partition(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    for first in (0, 20):
        rows = spark.range(first, first + 40).repartition(8).select("id", (F.col("id") % 2).alias("bucket"), F.lit(first).alias("total"))
        upsert_rows(store, "analytics", "totals", rows, ["id"], "bucket")
        assert store.read("analytics", "totals").select(F.input_file_name()).distinct().count() == 2
    assert sorted((r.id, r.total) for r in store.read("analytics", "totals").collect()) == [(k, 0 if k < 20 else 20) for k in range(60)]


def test_replayed_batches_count_once(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))

    def add(batch_id, *rows):
        df = spark.createDataFrame(rows, "id bigint, total bigint, bucket bigint")
        add_to_totals(store, "analytics", "totals", df, ["id"], {"total": F.sum}, "bucket", batch_id)
        return sorted((tuple(r) for r in store.read("analytics", "totals").select("id", "total").collect()), key=repr)

    first, second = [(1, 5, 0), (None, 1, 0), (2, 7, 1)], [(1, 10, 0), (1, 10, 0), (None, 1, 0), (3, 1, 1)]
    assert add(0, *first) == add(0, *first) == [(1, 5), (2, 7), (None, 1)]
    # The second batch stops after it has replaced one of its two partitions, then runs again.
    assert add(1, *second[:3]) == [(1, 25), (2, 7), (None, 2)]
    assert add(1, *second) == add(1, *second) == [(1, 25), (2, 7), (3, 1), (None, 2)]
    # A new checkpoint starts again from the first batch, and so does the table.
    assert add(0, *first) == [(1, 5), (2, 7), (None, 1)]


def test_sales_streams_keep_no_state_beside_their_tables(spark, scratch):
    raw = write_tables(spark, os.path.join(scratch, "raw"))
    arrivals, store = os.path.join(scratch, "arrivals"), TableStore(spark, os.path.join(scratch, "store"))
    land(spark, f"{arrivals}/catalog/a1", "catalog_sales", "cs_", [line(1, 2442410, 1, 1, 2, 1.0)])
    land(spark, f"{arrivals}/web/a1", "web_sales", "ws_", [])
    lines = sales.sales_stream(spark, f"{arrivals}/catalog/*", f"{arrivals}/web/*")
    for query in (sales.daily_fact_stream(lines, RawTables(spark, raw).date_dim, store, os.path.join(scratch, "daily")),
                  sales.dedup_stream(lines, store, os.path.join(scratch, "dedup"))):
        assert [p.stateOperators for p in query.recentProgress] == [[]]
