"""Refresh jobs on small tables built here, checked against hand-worked results."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.plans import customers, facts, jobs
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tests.builders import line, write_tables


def daily_pairs(store):
    return sorted((r.sold_date_sk, r.daily_qnt) for r in jobs.read_daily(store).collect())


def weekly_pairs(store):
    return sorted((r.sold_wk_sk, r.sum_qty_wk) for r in jobs.read_weekly(store).collect())


def test_increments_follow_the_mark_rule(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.create_layers()
    raw = os.path.join(scratch, "raw")
    run1 = [line(1, 2442410, 1, 1, 1, 1.0), line(2, 2442411, 1, 1, 2, 1.0)]
    write_tables(spark, raw, catalog=run1)
    t = RawTables(spark, raw)
    jobs.refresh_daily_sales(store, t)
    jobs.refresh_weekly_sales_inventory(store, t)
    assert daily_pairs(store) == [(2442410, 1), (2442411, 2)]
    assert weekly_pairs(store) == [(2442410, 3)]

    run2 = run1 + [line(3, 2442410, 1, 1, 4, 1.0), line(4, 2442411, 1, 1, 8, 1.0), line(5, 2442417, 1, 1, 16, 1.0)]
    write_tables(spark, raw, catalog=run2)
    t = RawTables(spark, raw)
    jobs.refresh_daily_sales(store, t)
    jobs.refresh_weekly_sales_inventory(store, t)
    assert daily_pairs(store) == [(2442410, 1), (2442411, 10), (2442417, 16)]
    assert weekly_pairs(store) == [(2442410, 11), (2442417, 16)]

    # A rerun with no new lines leaves both tables unchanged.
    jobs.refresh_daily_sales(store, t)
    jobs.refresh_weekly_sales_inventory(store, t)
    assert daily_pairs(store) == [(2442410, 1), (2442411, 10), (2442417, 16)]
    assert weekly_pairs(store) == [(2442410, 11), (2442417, 16)]

    # A lookback of seven days and one week picks up the late line.
    jobs.refresh_daily_sales(store, t, lookback_days=7)
    jobs.refresh_weekly_sales_inventory(store, t, lookback_weeks=1)
    assert daily_pairs(store) == [(2442410, 5), (2442411, 10), (2442417, 16)]
    assert weekly_pairs(store) == [(2442410, 15), (2442417, 16)]


def test_weekly_measures_hand_worked(spark, scratch):
    # Week 1 of 1998 (keys 2442410-2442416); all stock in warehouse 1.
    cat = [line(1, 2442412, 14714, 1, 42, 47.15, 70.00), line(2, 2442410, 2, 1, 10, 1.00, -10.00),
           line(3, 2442411, 4, 1, None, 1.00, 1.00), line(4, 2442411, 5, 1, 0, 1.00, 0.00),
           line(5, 2442411, 6, None, 7, 1.00, 7.00), line(6, 2442411, 7, 1, 7, 1.00, 7.00),
           line(7, None, 8, 1, 1, 1.00, 1.00), line(8, 1, 9, 1, 1, 1.00, 1.00)]
    web = [line(9, 2442410, 2, 1, 4, 2.00, -7.50), line(10, 2442416, 3, 1, 3, 5.00, None),
           line(11, 2442411, 4, 1, 1, None, 1.00)]
    stock = [(2442414, 14714, 1, 105), (2442414, 2, 1, 2), (2442414, 4, 1, 9), (2442414, 5, 1, 9),
             (2442414, 6, 1, 9), (2442411, 7, 1, 30), (2442414, 7, 1, 14)]
    d = write_tables(spark, os.path.join(scratch, "raw"), catalog=cat, web=web, inventory=stock)
    daily = facts.daily_sales_full(spark, d).collect()
    assert len(daily) == 7
    got = {r.item_sk: r for r in facts.weekly_sales_inventory(spark, d).collect()}
    assert sorted(got) == [2, 3, 6, 7, 14714]
    assert all(r.sold_wk_sk == 2442410 for r in got.values())

    def row(i):
        r = got[i]
        return (r.sum_qty_wk, float(r.sum_amt_wk), None if r.sum_profit_wk is None else float(r.sum_profit_wk),
                r.avg_qty_dy, r.avg_daily_amt_wk, r.avg_daily_net_profit_wk, r.inv_on_hand_qty_wk, r.wks_sply,
                r.low_stock_flg_wk)

    assert row(14714) == (42, 1980.30, 70.0, 6, 283, 10, 105, 3, False)
    assert row(2) == (14, 18.0, -17.5, 2, 3, -3, 2, 0, False)
    assert row(3) == (3, 15.0, None, 0, 2, None, 0, 0, True)
    assert row(6) == (7, 7.0, 7.0, 1, 1, 1, 0, 0, True)
    assert row(7) == (7, 7.0, 7.0, 1, 1, 1, 14, 2, False)


@pytest.mark.parametrize("which", ["tiny_dir", "odd_dir"])
def test_daily_merges_equal_the_closed_form_history(spark, which, request):
    feed = RawTables(spark, request.getfixturevalue(which)).customer_feed
    days = sorted(r.extract_date for r in feed.select("extract_date").distinct().collect())
    history = spark.createDataFrame([], customers.history_frame(RawTables(spark, request.getfixturevalue(which))).schema)
    for day in days:
        history = scd2.apply_extract(history, feed.filter(F.col("extract_date") == day), day).checkpoint()
    closed = scd2.history_from_feed(feed)
    assert sorted(map(tuple, history.collect()), key=repr) == sorted(map(tuple, closed.collect()), key=repr)
    # Applying the last day again changes nothing.
    again = scd2.apply_extract(history, feed.filter(F.col("extract_date") == days[-1]), days[-1])
    assert sorted(map(tuple, again.collect()), key=repr) == sorted(map(tuple, history.collect()), key=repr)
    checks = {r.check_name: r.violations for r in scd2.history_checks(closed).collect()}
    assert checks == {"open_versions": 0, "bad_interval": 0, "overlap": 0, "gap": 0, "no_change": 0}


def test_history_rules_on_built_extracts(spark, scratch):
    cols = ("c_customer_sk bigint, c_customer_id string, c_salutation string, c_first_name string, c_last_name string, "
            "c_preferred_cust_flag string, c_birth_day bigint, c_birth_month bigint, c_birth_year bigint, "
            "c_birth_country string, c_login string, c_email_address string, c_current_cdemo_sk bigint, "
            "c_current_hdemo_sk bigint, c_current_addr_sk bigint, c_first_sales_date_sk bigint, "
            "c_first_shipto_date_sk bigint, c_last_review_date_sk bigint, extract_date date")

    def cust(k, day, email="a@x", login=None, addr=1, review=None):
        return (k, f"C{k}", "Mr", "Ann", "Lee", "N", 1, 2, 1970, "X", login, email, 1, 1, addr, 1, 1, review, day)

    d1, d2, d3 = dt.date(2003, 1, 1), dt.date(2003, 1, 2), dt.date(2003, 1, 3)
    rows = [cust(1, d1), cust(1, d2), cust(1, d3),                       # unchanged, NULL login
            cust(2, d1), cust(2, d2, email="new.a@x"),                   # changed once
            cust(3, d1), cust(3, d2, addr=2), cust(3, d3),                # A to B to A
            cust(4, d1),                                                  # absent later: unchanged
            cust(5, d1), cust(5, d2, review=0),                           # NULL to 0 is a change
            cust(6, d2), cust(6, d2),                                     # identical repeat counts once
            cust(7, d1), cust(7, d2, email="b@x"), cust(7, d2, email="c@x")]  # conflict on day 2: no change
    feed = spark.createDataFrame(rows, cols)
    h = scd2.history_from_feed(feed).collect()
    per = {}
    for r in h:
        per.setdefault(r.c_customer_sk, []).append(r)
    summary = {k: (len(v), sum(1 for r in v if r.end_date is None)) for k, v in per.items()}
    assert summary == {1: (1, 1), 2: (2, 1), 3: (3, 1), 4: (1, 1), 5: (2, 1), 6: (1, 1), 7: (1, 1)}
    closed2 = [r for r in per[2] if r.end_date is not None][0]
    assert closed2.end_date == dt.datetime(2003, 1, 2)
    assert {r.c_customer_sk for r in scd2.conflicting_rows(feed).collect()} == {7}


# Landed lines as a loader meets them; the odd ones are made up for the test.
LANDED = [
    ("f1.csv", 1, "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand"),
    ("f1.csv", 2, "2442414,1,1,5"),
    ("f1.csv", 3, "2442414,2,1,"),
    ("f1.csv", 4, "2442414,3,1,abc"),
    ("f1.csv", 5, "2442414,4,1"),
    ("f1.csv", 6, "2442414,5,1,7,9"),
    ("f1.csv", 7, "2442414,6,1,0"),
    ("f2.csv", 1, "﻿inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand"),
    ("f2.csv", 2, " 2442414 , 7 ,1, -3 \r"),
    ("f2.csv", 3, ""),
    ("f2.csv", 4, "\r"),
    ("f2.csv", 5, "2442414,8,1,12.0"),
    ("f2.csv", 6, "2442414,9,1,1e3"),
    ("f2.csv", 7, "2442414,10,1,+4"),
    ("f2.csv", 8, "2442414,6,1,0"),
    ("f2.csv", 9, "0002442414,11,1,0007"),
    ("f2.csv", 10, "2442414,12,1,5\r\r"),
]


def test_inventory_load_rules(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.create_layers()
    lines = spark.createDataFrame(LANDED, "file_name string, line_number bigint, line string")
    result = jobs.load_inventory(store, lines)
    got = sorted((tuple(r) for r in store.read(*jobs.INVENTORY).collect()), key=repr)
    assert got == sorted([(2442414, 1, 1, 5), (2442414, 2, 1, None), (2442414, 6, 1, 0), (2442414, 7, 1, -3),
                          (2442414, 6, 1, 0), (2442414, 11, 1, 7)], key=repr)
    assert (result.loaded, result.rejected, result.skipped) == (6, 9, 2)
    rejects = {(r.file_name, r.line_number): r.reason for r in store.read(*jobs.INVENTORY_REJECTS).collect()}
    assert rejects[("f1.csv", 5)] == "field_count" and rejects[("f1.csv", 4)] == "bad_field"
    # A rerun on the same lines leaves the same table.
    jobs.load_inventory(store, lines)
    assert sorted((tuple(r) for r in store.read(*jobs.INVENTORY).collect()), key=repr) == got
    # With nothing loadable the job fails and keeps the previous table.
    with pytest.raises(jobs.RefreshError):
        jobs.load_inventory(store, lines.filter(F.col("line_number") == 1))
    assert sorted((tuple(r) for r in store.read(*jobs.INVENTORY).collect()), key=repr) == got


def test_landed_files_read_with_line_numbers(spark, scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    with open(os.path.join(folder, "inventory_0.csv"), "w", newline="") as fh:
        fh.write("inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand\n2442414,1,1,5\r\n\n2442414,2,1,3\n")
    from tidemark.sources.landing import read_landed_files

    rows = sorted((r.line_number, r.line) for r in read_landed_files(spark, folder).collect())
    assert rows == [(1, "inv_date_sk,inv_item_sk,inv_warehouse_sk,inv_quantity_on_hand"), (2, "2442414,1,1,5\r"),
                    (3, ""), (4, "2442414,2,1,3")]


def test_nightly_run_is_idempotent(spark, tiny_dir, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    t = RawTables(spark, tiny_dir)
    first = {r.table_name: r.row_count for r in jobs.run_nightly(store, t, bucket_width=28).collect()}
    assert first["customer_scd"] == customers.customer_history_scd2(spark, tiny_dir).count()
    assert first["customer_dim"] == customers.customer_dim_current(spark, tiny_dir).count()
    assert first["daily_agg_sales"] == facts.daily_sales_full(spark, tiny_dir).count()
    assert first["weekly_sales_inv"] == facts.weekly_sales_inventory(spark, tiny_dir).count()
    weekly_before = sorted(map(tuple, jobs.read_weekly(store).collect()), key=repr)
    second = {r.table_name: r.row_count for r in jobs.run_nightly(store, t, bucket_width=28).collect()}
    assert second == first
    assert sorted(map(tuple, jobs.read_weekly(store).collect()), key=repr) == weekly_before


def test_a_failing_write_leaves_the_table_as_it_was(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    store.replace("analytics", "t", spark.range(5))
    with pytest.raises(Exception, match="no more rows"):
        store.replace("analytics", "t", spark.range(7).select(F.when(F.col("id") < 6, F.col("id")).otherwise(
            F.raise_error(F.lit("no more rows")).cast("bigint")).alias("id")))
    assert store.read("analytics", "t").count() == 5
    # a job may read the table that it replaces
    store.replace("analytics", "t", store.read("analytics", "t").filter("id > 2"))
    assert TableStore(spark, store.root).read("analytics", "t").count() == 2


def test_store_creates_truncates_and_reads_empty_tables(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    schema = "k bigint, v string, p bigint"
    store.create("analytics", "t", spark.createDataFrame([], schema).schema, partition_by="p")
    assert store.exists("analytics", "t") and store.read("analytics", "t").count() == 0
    store.replace_partitions("analytics", "t", spark.createDataFrame([(1, "a", 7), (2, "b", 8)], schema), "p")
    back = store.read("analytics", "t")
    assert [f.dataType.simpleString() for f in back.schema.fields] == ["bigint", "string", "bigint"]
    assert sorted(tuple(r) for r in back.collect()) == [(1, "a", 7), (2, "b", 8)]
    store.truncate("analytics", "t")
    assert store.read("analytics", "t").count() == 0
    assert [f.name for f in store.read("analytics", "t").schema.fields] == ["k", "v", "p"]


def test_nightly_run_stops_at_a_bad_calendar_and_keeps_earlier_tables(spark, tiny_dir, scratch):
    from tidemark.operators.calendar import CalendarError

    raw = os.path.join(scratch, "raw")
    t = RawTables(spark, tiny_dir)
    for name in ("catalog_sales", "web_sales", "inventory", "customer_feed", "customer_address",
                 "customer_demographics", "household_demographics", "income_band"):
        getattr(t, name).write.parquet(f"{raw}/{name}.parquet")
    # A calendar with one day repeated: its week now has two Sundays.
    cal = t.date_dim
    cal.unionByName(cal.filter(F.col("day_of_wk_num") == 0).limit(1)).write.parquet(f"{raw}/date_dim.parquet")
    store = TableStore(spark, os.path.join(scratch, "store"))
    with pytest.raises(CalendarError):
        jobs.run_nightly(store, RawTables(spark, raw), bucket_width=28)
    assert store.read(*jobs.HISTORY).count() == customers.customer_history_scd2(spark, tiny_dir).count()
    assert store.read(*jobs.DIMENSION).count() == customers.customer_dim_current(spark, tiny_dir).count()
    assert store.read(*jobs.DAILY).count() == 0


def test_partition_replace_ignores_a_dynamic_session_default(spark, scratch):
    store = TableStore(spark, os.path.join(scratch, "store"))
    schema = "k bigint, p bigint"
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        store.replace_partitions("a", "t", spark.createDataFrame([(1, 1), (2, 2)], schema), "p")
        store.replace_partitions("a", "t", spark.createDataFrame([(10, 1)], schema), "p")
        store.replace_partitions("a", "t", spark.createDataFrame([(20, 2)], schema), "p")
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    assert sorted(tuple(r) for r in store.read("a", "t").collect()) == [(10, 1), (20, 2)]
