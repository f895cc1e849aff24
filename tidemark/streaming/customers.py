"""Customer extracts applied to the type-2 history as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidemark.plans import jobs
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tidemark.streaming.sinks import overwrite_batch

LANDED = ("raw", "customer_feed")

FEED_SCHEMA = (
    "c_customer_sk bigint, c_customer_id string, c_salutation string, c_first_name string, c_last_name string, "
    "c_preferred_cust_flag string, c_birth_day bigint, c_birth_month bigint, c_birth_year bigint, "
    "c_birth_country string, c_login string, c_email_address string, c_current_cdemo_sk bigint, "
    "c_current_hdemo_sk bigint, c_current_addr_sk bigint, c_first_sales_date_sk bigint, "
    "c_first_shipto_date_sk bigint, c_last_review_date_sk bigint, extract_date date")


def extract_stream(spark: SparkSession, path: str) -> DataFrame:
    """Arriving extract files. A batch takes all files that have arrived, so a day's files meet in one."""
    return spark.readStream.schema(FEED_SCHEMA).parquet(path)


def customer_feed_stream(extracts: DataFrame, store: TableStore, lookups: RawTables, checkpoint: str,
                         wait: bool = True) -> StreamingQuery:
    """Merge each arriving extract day into the history, then rebuild the dimension.

    Every batch's rows are kept in ``raw/customer_feed``. New days are merged in
    order as in the nightly job. When rows arrive for a day that was applied
    already, or for one before it, the history is derived anew from all
    kept rows, so it doesn't matter how an extract is split into files or when they come. A batch replayed after a failure gives
    the same tables. ``lookups`` supplies the address and demographic tables.
    """
    store.create_layers()

    def sink(batch: DataFrame, batch_id: int) -> None:
        overwrite_batch(store, *LANDED, batch, batch_id)
        landed = store.read(*LANDED)
        arrived = {r.extract_date for r in landed.filter(F.col("batch_id") == batch_id).select("extract_date").distinct().collect()}
        if not arrived:
            return
        if arrived & jobs.applied_extracts(store):
            jobs.rebuild_customer_history(store, landed.drop("batch_id"))
        else:
            jobs.refresh_customer_history(store, landed.drop("batch_id"))
        jobs.rebuild_customer_dim(store, lookups)

    q = (extracts.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    if wait:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
    return q
