"""Refresh jobs that maintain the stored tables, and the queries that run them.

Tables live in a :class:`~tidemark.sources.storage.TableStore`:

* ``intermediate/customer_scd``     - customer history, partitioned by
  ``closed_on`` ('open' or the closing day), so a daily merge rewrites only
  the open versions and adds the day's closures;
* ``analytics/customer_dim``        - replaced whole on each rebuild;
* ``intermediate/daily_agg_sales``  - partitioned by ``date_bucket``
  (the first date key of a run of ``width`` keys);
* ``analytics/weekly_sales_inv``    - partitioned by ``sold_wk_sk``;
* ``raw/inventory``                 - replaced by each CSV load.

Only high-water marks and row counts reach the driver.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import calendar as cal
from tidemark.operators import inventory as inv
from tidemark.operators import sales
from tidemark.operators import scd2
from tidemark.operators.customer import customer_dim
from tidemark.operators.weekly import WEEKLY_COLUMNS, weekly_sales_inventory
from tidemark.plans.quality import quarantined_lines
from tidemark.session import run_folder
from tidemark.sources import catalog, landing
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables

HISTORY = ("intermediate", "customer_scd")
APPLIED = ("intermediate", "customer_extracts_applied")
DIMENSION = ("analytics", "customer_dim")
DAILY = ("intermediate", "daily_agg_sales")
WEEKLY = ("analytics", "weekly_sales_inv")
INVENTORY = ("raw", "inventory")
INVENTORY_WITHOUT_KEY = ("raw", "inventory_without_key")
INVENTORY_REJECTS = ("raw", "inventory_rejects")
QUARANTINE = ("intermediate", "sales_lines_set_aside")
CUSTOMER_CONFLICTS = ("intermediate", "customer_feed_conflicts")

# Width, in date keys, of one daily-fact partition. One day per partition
# suits a large table; small tables are better served by wider buckets.
DEFAULT_BUCKET_WIDTH = 7


class RefreshError(RuntimeError):
    """A refresh stopped before writing, leaving earlier tables as they were."""


# -- customer history and dimension ------------------------------------------

def _history_with_state(history: DataFrame) -> DataFrame:
    return history.withColumn("closed_on", F.coalesce(F.date_format("end_date", "yyyy-MM-dd"), F.lit("open")))


def read_history(store: TableStore) -> DataFrame:
    """The stored history, or None while it holds no version."""
    if not store.partition_values(*HISTORY, "closed_on"):
        return None
    return store.read(*HISTORY).select(*scd2.HISTORY_COLUMNS)


def applied_extracts(store: TableStore) -> set[dt.date]:
    """The extract days that the history holds; one row per day."""
    return {r.extract_date for r in store.read(*APPLIED).collect()} if store.exists(*APPLIED) else set()


def refresh_customer_history(store: TableStore, feed: DataFrame) -> list[dt.date]:
    """Apply every extract of ``feed`` not applied yet and return their days.

    New days are merged in date order, each rewriting only the open versions and that
    day's closures. An applied day is logged after the history holds it; merging a day
    again changes nothing, so a run that stops anywhere is simply run again.
    The first load, and a day that comes after a later one was applied, derive the
    whole history from the feed, which must then hold all extracts applied so far.
    The log is emptied before such a rebuild, so that a stop in the middle of it leads to
    another rebuild. Conflicting customers are written aside with their day.
    """
    applied = applied_extracts(store)
    landed = {r.extract_date for r in feed.select("extract_date").distinct().collect()}
    days = sorted(landed - applied)
    if not days:
        return []
    if applied and days[0] > max(applied):
        todo = feed.filter(F.col("extract_date").isin(days))
        _write_conflicts(store, todo)
        for day in days:
            current = store.read(*HISTORY).filter(F.col("closed_on") == "open").select(*scd2.HISTORY_COLUMNS)
            merged = scd2.apply_extract(current, todo.filter(F.col("extract_date") == F.lit(day)), day)
            # Hashing on the state and the customer keeps the file count of
            # each write at the shuffle width, however many days have run.
            store.replace_partitions(*HISTORY, _history_with_state(merged).repartition("closed_on", scd2.KEY), "closed_on")
            store.insert(*APPLIED, _days(store, [day]), ["extract_date"])
    else:
        rebuild_customer_history(store, feed)
    return days


def rebuild_customer_history(store: TableStore, feed: DataFrame) -> None:
    """Derive the history anew from ``feed``, which must hold every extract applied so far."""
    landed = {r.extract_date for r in feed.select("extract_date").distinct().collect()}
    if missing := applied_extracts(store) - landed:
        raise RefreshError(f"the extract of {min(missing)} was applied from elsewhere; rebuild the history from the whole feed")
    store.replace(*APPLIED, _days(store, []))
    _write_conflicts(store, feed)
    store.replace(*HISTORY, _history_with_state(scd2.history_from_feed(feed)), partition_by="closed_on")
    store.replace(*APPLIED, _days(store, sorted(landed)))


def _days(store: TableStore, days: list[dt.date]) -> DataFrame:
    return store.spark.createDataFrame([(day,) for day in days], "extract_date date").coalesce(1)


def _write_conflicts(store: TableStore, feed: DataFrame) -> None:
    store.replace_partitions(*CUSTOMER_CONFLICTS, scd2.conflicting_rows(feed).withColumn(
        "extract_day", F.date_format("extract_date", "yyyy-MM-dd")), "extract_day")


def rebuild_customer_dim(store: TableStore, t: RawTables) -> None:
    """Check the history's invariants, then replace the dimension in full."""
    history = read_history(store)
    bad = scd2.history_checks(history).filter(F.col("violations") > 0).collect()
    if bad:
        raise RefreshError("customer history check failed: " + ", ".join(f"{r.check_name}={r.violations}" for r in bad))
    store.replace(*DIMENSION, customer_dim(history, t.customer_address, t.customer_demographics,
                                           t.household_demographics, t.income_band))


# -- daily and weekly facts ------------------------------------------------------

def _max_of(df: DataFrame, col: str):
    return df.agg(F.max(col).alias("m")).collect()[0].m


def _newest_partition(store: TableStore, table: tuple[str, str], col: str) -> int | None:
    """Largest value of a numeric partition column that has rows.

    Values come from the folder listing; only the newest folders are opened,
    since a refresh can leave some of them empty.
    """
    values = sorted((int(v) for v in store.partition_values(*table, col) if v.lstrip("-").isdigit()), reverse=True)
    return next((v for v in values if not store.read(*table).filter(F.col(col) == v).isEmpty()), None)


def stored_daily_mark(store: TableStore) -> int | None:
    """Largest date key in the daily fact, read from its newest bucket alone."""
    bucket = _newest_partition(store, DAILY, "date_bucket")
    if bucket is None:
        return None
    return _max_of(store.read(*DAILY).filter(F.col("date_bucket") == bucket), "sold_date_sk")


def stored_weekly_mark(store: TableStore) -> int | None:
    """Largest week key in the weekly fact."""
    return _newest_partition(store, WEEKLY, "sold_wk_sk")


def _replace_from(store: TableStore, table: tuple[str, str], low: int, rows: DataFrame, column: str, first: int) -> None:
    """Replace the partitions from ``first`` on, noting the low mark until all of them are in place.

    Partitions are moved in one by one. Should that stop halfway, the newest one may
    be there and one before it not, and the next refresh goes on from the noted mark.
    """
    note = f"{table[1]}_refreshed_from"
    store.note(note, low)
    store.replace_partitions(*table, rows.hint("rebalance", F.col(column)), column, first)
    store.note(note, None)


def _low_mark(store: TableStore, table: tuple[str, str], mark: int | None, lookback: int) -> int:
    """Where a refresh begins: at the newest stored day or week, less the lookback, or where a stopped one began."""
    stopped = store.noted(f"{table[1]}_refreshed_from")
    return min(m for m in (0 if mark is None else mark - lookback, stopped) if m is not None)


def bucket_of(date_key, width: int):
    """The daily fact's partition of a date key: the first key of its bucket."""
    return date_key - date_key % width


def daily_increment_frame(store: TableStore, t: RawTables, lookback_days: int = 0,
                          bucket_width: int = DEFAULT_BUCKET_WIDTH) -> tuple[DataFrame, int]:
    """The rows that replace the daily fact's buckets from the mark on, and the low mark.

    With mark ``M`` (none when the table is empty), lines dated from
    ``M - lookback_days`` on are re-aggregated, and the first rewritten
    bucket's older rows are carried over from the table. The mark reaches
    the Parquet scans as a literal, and the carried rows are read from one
    partition only.
    """
    mark = stored_daily_mark(store)
    low = _low_mark(store, DAILY, mark, lookback_days)
    printed, web = t.catalog_sales, t.web_sales
    if low > 0:
        printed = printed.filter(F.col("cs_sold_date_sk") >= low)
        web = web.filter(F.col("ws_sold_date_sk") >= low)
    lines = sales.usable_lines(sales.sales_lines(printed, web))
    calendar = F.broadcast(t.date_dim.select("d_date_sk", "wk_num", "yr_num"))
    fresh = sales.daily_sales(lines, calendar).withColumn(
        "date_bucket", bucket_of(F.col("sold_date_sk"), bucket_width).cast("bigint"))
    if low > bucket_of(low, bucket_width):
        kept = store.read(*DAILY).filter((F.col("date_bucket") == bucket_of(low, bucket_width)) & (F.col("sold_date_sk") < low))
        fresh = fresh.unionByName(kept.select(*fresh.columns))
    return fresh, low


def refresh_daily_sales(store: TableStore, t: RawTables, lookback_days: int = 0,
                        bucket_width: int = DEFAULT_BUCKET_WIDTH) -> int:
    """Replace the newest stored day (less ``lookback_days``) and add later days.

    Only buckets from the low mark's bucket on are replaced. Lines that can't be counted
    are set aside first (``refresh_sales_quarantine``), so every line that has arrived is in
    one of the two tables. Returns the low mark used (0 for the first, full load).
    """
    cal.assert_calendar_valid(t.date_dim)
    refresh_sales_quarantine(store, t)
    fresh, low = daily_increment_frame(store, t, lookback_days, bucket_width)
    _replace_from(store, DAILY, low, fresh, "date_bucket", bucket_of(low, bucket_width))
    return low


def refresh_sales_quarantine(store: TableStore, t: RawTables) -> None:
    """Set aside the sales lines without a date, quantity or price that arrived since the newest day set aside.

    Lines are kept by the month they arrived in. They have no usable date, so
    the facts' mark can't place them; later lines always arrive later, and a rerun
    writes the newest months again.
    """
    months = [m for m in store.partition_values(*QUARANTINE, "arrived_in") if m[:1].isdigit()]
    since = F.lit(f"{max(months)}-01" if months else "0001-01-01").cast("timestamp_ntz")
    lines = sales.sales_lines(t.catalog_sales.filter(F.col("cs_loaded_at") >= since), t.web_sales.filter(F.col("ws_loaded_at") >= since))
    store.replace_partitions(*QUARANTINE, quarantined_lines(lines).withColumn(
        "arrived_in", F.date_format("loaded_at", "yyyy-MM")).coalesce(1 if months else 8), "arrived_in")


def read_daily(store: TableStore) -> DataFrame:
    return store.read(*DAILY).select(*sales.DAILY_COLUMNS)


def refresh_weekly_sales_inventory(store: TableStore, t: RawTables, lookback_weeks: int = 0) -> int:
    """Replace the newest stored week (less ``lookback_weeks``) and add later weeks.

    Weeks are recomputed from the daily fact as it stands. The stored mark is
    read before anything is replaced, and only partitions from that week on
    are written, so a rerun rewrites the same rows and a stopped run
    restarts without duplicating the week. Weeks from the mark on that have no
    row any more, say after returns, are emptied. Returns the mark used.
    """
    if not store.exists(*DAILY):
        raise RefreshError("refresh the daily fact before the weekly fact")
    cal.assert_calendar_valid(t.date_dim)
    low = _low_mark(store, WEEKLY, stored_weekly_mark(store), 7 * lookback_weeks)
    weeks = cal.bounded_calendar(t.date_dim)
    # the bucket that holds the mark is the last one that begins at or before it
    first = max((v for v in map(int, store.partition_values(*DAILY, "date_bucket")) if v <= low), default=low)
    daily = store.read(*DAILY).filter((F.col("date_bucket") >= first) & (F.col("sold_date_sk") >= low)).select(*sales.DAILY_COLUMNS)
    stock = inv.weekly_stock(t.inventory.filter(F.col("inv_date_sk") >= low), weeks)
    fact = weekly_sales_inventory(sales.weekly_sales_from_daily(daily, weeks), stock)
    _replace_from(store, WEEKLY, low, fact.filter(F.col("sold_wk_sk") >= low), "sold_wk_sk", low)
    return low


def read_weekly(store: TableStore) -> DataFrame:
    return store.read(*WEEKLY).select(*WEEKLY_COLUMNS)


# -- inventory load ----------------------------------------------------------------

@dataclass
class LoadResult:
    loaded: int
    rejected: int
    skipped: int


def load_inventory(store: TableStore, lines: DataFrame) -> LoadResult:
    """Parse landed lines and replace the inventory table when any line loads.

    The parsed lines are staged once; counts, the quarantine of rejected
    lines (file, line number, reason) and the new table all read the staged
    copy. With no loaded line the job fails and the previous table stays.
    """
    parsed = landing.parse_landed_lines(lines)
    stage = ("raw", "inventory_parsed")
    store.replace(*stage, parsed, partition_by="status")
    staged = store.read(*stage)
    counts = {r.status: r.n for r in staged.groupBy("status").agg(F.count(F.lit(1)).alias("n")).collect()}
    result = LoadResult(counts.get("loaded", 0), counts.get("rejected", 0), counts.get("skipped", 0))
    store.replace(*INVENTORY_REJECTS, staged.filter(F.col("status") == "rejected").select(
        "file_name", "line_number", "line", "reason"))
    if result.loaded == 0:
        raise RefreshError(f"no landed line loaded ({result.rejected} rejected); inventory kept as it was")
    store.replace(*INVENTORY, staged.filter(F.col("status") == "loaded").select(*landing.INVENTORY_FIELDS))
    return result


def merge_inventory(store: TableStore, lines: DataFrame) -> None:
    """Correct the stored counts that landed again, add new ones and keep all others.

    A count is one item in one warehouse on one day. Of several landed lines
    of a count, the last one of the last file counts. Lines that load but lack a part
    of the key are set aside. Merging the same lines again changes nothing.
    """
    keys = list(landing.INVENTORY_FIELDS[:3])
    quantity = landing.INVENTORY_FIELDS[3]
    loaded = landing.parse_landed_lines(lines).filter(F.col("status") == "loaded")
    whole = F.lit(True)
    for key in keys:
        whole = whole & F.col(key).isNotNull()
    store.replace(*INVENTORY_WITHOUT_KEY, loaded.filter(~whole).select("file_name", "line_number", "line"))
    landed = loaded.filter(whole).groupBy(*keys).agg(
        F.max(F.struct("file_name", "line_number", quantity)).getField(quantity).alias(quantity)).checkpoint()
    store.update(*INVENTORY, landed, keys, {quantity: F.col(f"source.{quantity}")})
    store.insert(*INVENTORY, landed, keys)


# -- queries that run the jobs on a fresh store ------------------------------------

def merge_inventory_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored inventory after merging the landed stock files into it."""
    store, t = TableStore(spark, run_folder(spark, "inventory-merge")), RawTables(spark, tables_dir)
    store.replace(*INVENTORY, t.inventory.select(*landing.INVENTORY_FIELDS))
    merge_inventory(store, t.inventory_landing)
    return store.read(*INVENTORY)


def create_model_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Create the layers and the seven tables that analysts read by name, and list their columns."""
    t = RawTables(spark, tables_dir)
    schemas = {name: frame.schema for name, frame in model_frames(t).items()}
    schemas |= {"analytics.item_dim": t.item.schema, "analytics.warehouse_dim": t.warehouse.schema, "analytics.date_dim": t.date_dim.schema}
    for layer in ("intermediate", "analytics"):
        catalog.create_layer(spark, layer)
    for name, schema in schemas.items():
        catalog.create_table(spark, name, schema)
    return catalog.columns_of(spark, list(schemas))


def load_inventory_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the landed stock lines into a fresh inventory table and return it."""
    store = TableStore(spark, run_folder(spark, "inventory-load"))
    store.create_layers()
    load_inventory(store, RawTables(spark, tables_dir).inventory_landing)
    return store.read(*INVENTORY)


def inventory_landing_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed stock files with their line and byte counts, before parsing."""
    return landing.landing_manifest(RawTables(spark, tables_dir).inventory_landing)


def publish_dimension_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write independent analytics copies of item, warehouse and calendar; count them."""
    t = RawTables(spark, tables_dir)
    store = TableStore(spark, run_folder(spark, "dimension-copies"))
    store.create_layers()
    out = None
    for source, target in ((t.item, "item_dim"), (t.warehouse, "warehouse_dim"), (t.date_dim, "date_dim")):
        store.replace("analytics", target, source)
        counted = store.row_count("analytics", target)
        out = counted if out is None else out.unionByName(counted)
    return out


def model_frames(t: RawTables) -> dict[str, DataFrame]:
    """The four maintained tables as transformations of the raw ones; only their schemas are used, which takes no job."""
    weeks = cal.calendar_weeks(t.date_dim)
    usable = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales))
    history = scd2.history_from_feed(t.customer_feed)
    return {
        "intermediate.customer_scd": history,
        "analytics.customer_dim": customer_dim(history, t.customer_address, t.customer_demographics, t.household_demographics, t.income_band),
        "intermediate.daily_agg_sales": sales.daily_sales(usable, t.date_dim).select(*sales.DAILY_COLUMNS),
        "analytics.weekly_sales_inv": weekly_sales_inventory(
            sales.weekly_sales_from_lines(usable, weeks), inv.weekly_stock(t.inventory, weeks)).select(*WEEKLY_COLUMNS),
    }


def create_tables(store: TableStore, t: RawTables) -> None:
    """Create the layers and the four maintained tables where they are missing."""
    store.create_layers()
    history, dimension, daily, weekly = model_frames(t).values()
    store.create(*HISTORY, _history_with_state(history).schema, partition_by="closed_on")
    store.create(*DIMENSION, dimension.schema)
    store.create(*DAILY, daily.withColumn("date_bucket", F.lit(0).cast("bigint")).schema, partition_by="date_bucket")
    store.create(*WEEKLY, weekly.schema, partition_by="sold_wk_sk")


def publish_by_name(store: TableStore, t: RawTables) -> None:
    """Bring the tables that analysts read by name up to date with the store."""
    create_model_tables(store.spark, t.tables_dir)
    for table in (HISTORY, DIMENSION, DAILY, WEEKLY):
        catalog.publish(".".join(table), store.read(*table))
    for name, rows in (("item_dim", t.item), ("warehouse_dim", t.warehouse), ("date_dim", t.date_dim)):
        catalog.publish(f"analytics.{name}", rows)


def run_nightly(store: TableStore, t: RawTables, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> DataFrame:
    """History, dimension, daily fact and weekly fact, in that order.

    Missing layers and tables are created first. Each step writes before the
    next starts, so a failing step leaves the earlier tables readable, and a
    rerun resumes without duplicating rows. Returns each table's row count.
    """
    create_tables(store, t)
    refresh_customer_history(store, t.customer_feed)
    rebuild_customer_dim(store, t)
    refresh_daily_sales(store, t, bucket_width=bucket_width)
    refresh_weekly_sales_inventory(store, t)
    counts = [store.row_count(*HISTORY), store.row_count(*DIMENSION), store.row_count(*DAILY), store.row_count(*WEEKLY)]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def nightly_refresh_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run on empty targets over all given rows; table sizes afterwards."""
    store = TableStore(spark, run_folder(spark, "nightly"))
    return run_nightly(store, RawTables(spark, tables_dir), bucket_width=28)
