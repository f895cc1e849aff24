"""Physical plans: filters reach the scans, small sides are broadcast, no Python UDFs."""

import os

from tidemark.plans import facts, incremental, jobs, planning, quality, reports
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tests.builders import line, write_tables


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_plan(spark, tiny_dir):
    plan = physical(facts.weekly_sales_inventory(spark, tiny_dir))
    assert "BroadcastHashJoin" in plan
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "PushedFilters: [IsNotNull(cs_sold_date_sk), IsNotNull(cs_quantity), IsNotNull(cs_sales_price)" in plan
    # Two shuffles: weekly sales and weekly stock, both on the join keys.
    assert plan.count("Exchange hashpartitioning") == 2


def test_daily_increment_pushes_the_mark(spark, scratch):
    raw = write_tables(spark, os.path.join(scratch, "raw"),
                       catalog=[line(1, 2442410, 1, 1, 1, 1.0), line(2, 2442420, 1, 1, 1, 1.0)])
    store = TableStore(spark, os.path.join(scratch, "store"))
    t = RawTables(spark, raw)
    jobs.refresh_daily_sales(store, t, bucket_width=7)
    fresh, low = jobs.daily_increment_frame(store, t, lookback_days=0, bucket_width=7)
    assert low == 2442420
    plan = physical(fresh)
    assert "GreaterThanOrEqual(cs_sold_date_sk,2442420)" in plan
    assert "GreaterThanOrEqual(ws_sold_date_sk,2442420)" in plan
    assert "PartitionFilters: [isnotnull(date_bucket" in plan


def test_only_the_calendar_is_forced_to_every_task(spark, tiny_dir):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert physical(facts.weekly_sales_inventory(spark, tiny_dir)).count("BroadcastExchange") == 2
        assert "BroadcastHashJoin" not in physical(reports.revenue_by_category(spark, tiny_dir))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_replay_scans_each_sales_table_twice(spark, tiny_dir):
    plan = physical(incremental.daily_sales_incremental_replay(spark, tiny_dir)).split("== Initial Plan ==")[0]
    scans = [part for part in plan.split("FileScan parquet ")[1:]]
    assert sum(part.startswith("[cs_") for part in scans) == 2
    assert sum(part.startswith("[ws_") for part in scans) == 2


def sales_scans(df) -> list[int]:
    """Scans of the catalog and of the web sales that ran; a stage that is used again counts once."""
    df.collect()
    plan = physical(df).split("== Initial Plan ==")[0].split("FileScan parquet ")[1:]
    return [sum(scan.startswith(f"[{prefix}_") for scan in plan) for prefix in ("cs", "ws")]


def test_quality_checks_share_one_scan_of_each_sales_table(spark, tiny_dir):
    assert sales_scans(quality.sales_quality_summary(spark, tiny_dir)) == [1, 1]


def test_demand_panel_takes_its_last_week_from_the_same_scan(spark, tiny_dir):
    assert sales_scans(planning.weekly_demand_panel(spark, tiny_dir)) == [1, 1]


def test_customer_reports_read_only_the_lookups_they_use(spark, tiny_dir):
    plan = physical(reports.revenue_by_customer_state(spark, tiny_dir))
    assert "customer_address.parquet" in plan
    assert not any(name in plan for name in ("demographics.parquet", "income_band.parquet"))


def test_stock_counts_are_dealt_out_before_they_are_grouped(spark, tiny_dir):
    plan = physical(planning.inventory_reload_difference(spark, tiny_dir))
    assert "HashAggregate" in plan and "HashAggregate" not in plan.split("REPARTITION_BY_NUM")[1]
