"""Customer extracts that arrive late, and refreshes that stop halfway, must give the whole feed's history."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tidemark.operators import scd2
from tidemark.plans import jobs
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables


class Stopped(RuntimeError):
    """Stands for a job that is killed."""


class StoppingStore(TableStore):
    """A store whose job stops after a given number of writes."""

    def __init__(self, spark, root, writes):
        super().__init__(spark, root)
        self.left = writes

    def _counted(self, write, *args, **kwargs):
        if self.left == 0:
            raise Stopped
        self.left -= 1
        write(*args, **kwargs)

    def replace(self, *args, **kwargs):
        self._counted(super().replace, *args, **kwargs)

    def replace_partitions(self, *args, **kwargs):
        self._counted(super().replace_partitions, *args, **kwargs)

    def insert(self, *args, **kwargs):
        self._counted(super().insert, *args, **kwargs)


def versions(rows) -> list[str]:
    return sorted(map(str, rows.select(*scd2.HISTORY_COLUMNS).collect()))


@pytest.fixture(scope="module")
def feed(spark, tiny_dir):
    feed = RawTables(spark, tiny_dir).customer_feed
    return feed.filter(F.col("c_customer_sk") <= 60).filter(F.col("extract_date") <= "2003-01-05").persist()


@pytest.mark.parametrize("loaded_days", [0, 2])
def test_a_refresh_stopped_after_any_write_can_be_run_again(spark, feed, scratch, loaded_days):
    days = sorted(r[0] for r in feed.select("extract_date").distinct().collect())
    expected = versions(scd2.history_from_feed(feed))
    writes, stopped = 0, True
    while stopped:
        root = f"{scratch}/{writes}"
        if loaded_days:
            jobs.refresh_customer_history(TableStore(spark, root), feed.filter(F.col("extract_date").isin(days[:loaded_days])))
        try:
            jobs.refresh_customer_history(StoppingStore(spark, root, writes), feed)
            stopped = False
        except Stopped:
            jobs.refresh_customer_history(TableStore(spark, root), feed)
        assert versions(jobs.read_history(TableStore(spark, root))) == expected
        writes += 1
    assert writes >= 4


def test_a_late_extract_is_worked_in_if_the_feed_holds_all_others(spark, feed, scratch):
    days = sorted(r[0] for r in feed.select("extract_date").distinct().collect())
    store = TableStore(spark, scratch)
    jobs.refresh_customer_history(store, feed.filter(F.col("extract_date").isin(days[0], days[2])))
    before = versions(jobs.read_history(store))
    with pytest.raises(jobs.RefreshError, match=str(days[0])):
        jobs.refresh_customer_history(store, feed.filter(F.col("extract_date") == days[1]))
    assert versions(jobs.read_history(store)) == before
    assert jobs.refresh_customer_history(store, feed) == [days[1], *days[3:]]
    assert versions(jobs.read_history(store)) == versions(scd2.history_from_feed(feed))


def test_overlaps_are_never_negative(spark, feed):
    history = scd2.history_from_feed(feed)
    broken = history.withColumn("end_date", F.when(F.col("end_date").isNotNull(), F.col("start_date") - F.expr("INTERVAL 1 DAY")))
    found = {r.check_name: r.violations for r in scd2.history_checks(broken).collect()}
    assert found["overlap"] == 0 and found["bad_interval"] == history.filter("end_date IS NOT NULL").count() > 0
