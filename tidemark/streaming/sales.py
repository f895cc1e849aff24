"""Sales lines arriving as files: the daily fact, de-duplication and low-stock alerts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.functions.columns import MONEY
from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators.sales import DAILY_COLUMNS, channel_lines, usable_lines
from tidemark.plans.quality import quarantined_lines
from tidemark.sources.storage import TableStore
from tidemark.streaming.sinks import add_to_totals, overwrite_batch, upsert_rows

SALES_SCHEMA = ("{p}order_number bigint, {p}sold_date_sk bigint, {p}item_sk bigint, {p}warehouse_sk bigint, "
                "{p}bill_customer_sk bigint, {p}quantity bigint, {p}sales_price decimal(7,2), "
                "{p}net_profit decimal(7,2), {p}loaded_at timestamp_ntz")
COPY_COLUMNS = ("order_number", "sold_date_sk", "item_sk", "warehouse_sk", "bill_customer_sk", "quantity",
                "sales_price", "net_profit")
DATE_BUCKET_WIDTH = 28


def sales_stream(spark: SparkSession, catalog_path: str, web_path: str, files_per_batch: int = 8) -> DataFrame:
    """Lines of both channels as one stream, in the unprefixed layout.

    Files are taken oldest first, ``files_per_batch`` per channel and batch.
    """
    def one(path: str, channel: str, prefix: str) -> DataFrame:
        raw = (spark.readStream.schema(SALES_SCHEMA.format(p=prefix)).option("maxFilesPerTrigger", files_per_batch)
               .parquet(path))
        return channel_lines(raw, channel, prefix)

    return one(catalog_path, "catalog", "cs_").unionByName(one(web_path, "web", "ws_"))


def _bucket(date_col: str) -> Column:
    """The partition of a date key; lines without a date have one of their own."""
    return F.coalesce(F.floor(F.col(date_col) / DATE_BUCKET_WIDTH).cast("bigint"), F.lit(-1).cast("bigint"))


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _start(lines: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, wait: bool) -> StreamingQuery:
    """Hand all lines that have arrived to ``sink``, batch by batch."""
    return _run(lines.writeStream.foreachBatch(sink).option("checkpointLocation", f"{checkpoint}/lines").trigger(availableNow=True).start(), wait)


def daily_fact_stream(lines: DataFrame, date_dim: DataFrame, store: TableStore, checkpoint: str,
                      wait: bool = True) -> StreamingQuery:
    """Keep the daily fact current from arriving lines, late lines included.

    Unusable lines go to ``intermediate/sales_quarantine`` as they arrive;
    usable ones are added to the totals of their warehouse, item and day in the
    fact itself, which only rewrites the days around those that the batch
    touches. No line is dropped for lateness.
    """
    cal.assert_calendar_valid(date_dim)
    calendar = F.broadcast(date_dim.select(F.col("d_date_sk").alias("sold_date_sk"),
                                                     F.col("wk_num").alias("sold_wk_num"), F.col("yr_num").alias("sold_yr_num")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(store, "intermediate", "sales_quarantine", quarantined_lines(batch), batch_id)
        rows = usable_lines(batch).join(calendar, "sold_date_sk", "left").select(
            "warehouse_sk", "item_sk", "sold_date_sk", "sold_wk_num", "sold_yr_num",
            F.col("quantity").alias("daily_qnt"), F.col("sales_amt").cast(MONEY).alias("daily_sales_amt"),
            F.col("net_profit").cast(MONEY).alias("daily_net_profit"), _bucket("sold_date_sk").alias("date_bucket"))
        add_to_totals(store, "intermediate", "daily_agg_sales_stream", rows, ["warehouse_sk", "item_sk", "sold_date_sk"],
                      {"sold_wk_num": F.max, "sold_yr_num": F.max, "daily_qnt": F.sum, "daily_sales_amt": F.sum,
                       "daily_net_profit": F.sum}, "date_bucket", batch_id)

    return _start(lines, sink, checkpoint, wait)


def read_stream_daily(store: TableStore) -> DataFrame:
    return store.read("intermediate", "daily_agg_sales_stream").select(*DAILY_COLUMNS)


def dedup_stream(lines: DataFrame, store: TableStore, checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Collapse copies (equal in every column but ``loaded_at``) to one row each.

    The table ``intermediate/sales_dedup`` keeps the earliest arrival and the
    number of copies of each set. A copy sent again months later still joins
    its set.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("channel", *COPY_COLUMNS, F.col("loaded_at").alias("first_loaded_at"), F.lit(1).cast("bigint").alias("copies"),
                            _bucket("sold_date_sk").alias("date_bucket"))
        add_to_totals(store, "intermediate", "sales_dedup", rows, ["channel", *COPY_COLUMNS],
                      {"first_loaded_at": F.min, "copies": F.sum}, "date_bucket", batch_id)

    return _start(lines, sink, checkpoint, wait)


def read_dedup(store: TableStore) -> DataFrame:
    return store.read("intermediate", "sales_dedup").select("channel", *COPY_COLUMNS, "first_loaded_at", "copies")


def low_stock_alert_stream(lines: DataFrame, inventory: DataFrame, date_dim: DataFrame, store: TableStore,
                           checkpoint: str, wait: bool = True) -> StreamingQuery:
    """Raise and withdraw low-stock alerts as weekly sales totals change.

    Lines meet the calendar (a broadcast join) and are added to the quantity of
    their warehouse, item and week in ``intermediate/weekly_qnt_stream``. Each batch's
    changed weeks meet that week's stock; the alert state of every changed
    week is upserted into ``analytics/low_stock_alerts`` (``active`` false
    once withdrawn), and only changes of state are appended, once per batch,
    to ``analytics/low_stock_alert_events``.
    """
    cal.assert_calendar_valid(date_dim)
    weeks = cal.bounded_calendar(date_dim)
    stock = inv.weekly_stock(inventory, weeks)
    weeks = weeks.select(F.col("d_date_sk").alias("sold_date_sk"), "sold_wk_sk")
    keys = ["warehouse_sk", "item_sk", "sold_wk_sk"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = usable_lines(batch).join(weeks, "sold_date_sk").select(
            *keys, F.col("quantity").alias("sum_qty_wk"), _bucket("sold_wk_sk").alias("date_bucket"))
        add_to_totals(store, "intermediate", "weekly_qnt_stream", rows, keys, {"sum_qty_wk": F.sum}, "date_bucket", batch_id)
        changed = store.read("intermediate", "weekly_qnt_stream").filter(F.col("batch_id") == batch_id)
        state = changed.join(stock, keys, "left").select(
            *keys, F.col("sum_qty_wk").cast("bigint").alias("sum_qty_wk"),
            F.coalesce("stock", F.lit(0)).cast("bigint").alias("inv_on_hand_qty_wk"))
        state = state.withColumn("active", (F.col("sum_qty_wk") > 0) &
                                 (F.col("sum_qty_wk") > F.col("inv_on_hand_qty_wk") * 7)).persist()
        try:
            if store.exists("analytics", "low_stock_alerts"):
                before = store.read("analytics", "low_stock_alerts").select(*keys, F.col("active").alias("was"))
                match = [state[k].eqNullSafe(before[k]) for k in keys]
                cond = match[0] & match[1] & match[2]
                joined = state.join(before, cond, "left").select(state["*"], before["was"])
            else:
                joined = state.withColumn("was", F.lit(None).cast("boolean"))
            events = joined.filter(F.col("active") != F.coalesce(F.col("was"), F.lit(False))).select(
                *keys, "sum_qty_wk", "inv_on_hand_qty_wk",
                F.when(F.col("active"), "raise").otherwise("withdraw").alias("event"))
            overwrite_batch(store, "analytics", "low_stock_alert_events", events, batch_id)
            upsert_rows(store, "analytics", "low_stock_alerts", state, keys, "sold_wk_sk")
        finally:
            state.unpersist()

    return _start(lines, sink, checkpoint, wait)


def read_active_alerts(store: TableStore) -> DataFrame:
    return store.read("analytics", "low_stock_alerts").filter(F.col("active")).select(
        "warehouse_sk", "item_sk", F.col("sold_wk_sk").cast("bigint").alias("sold_wk_sk"), "sum_qty_wk",
        "inv_on_hand_qty_wk")
