"""Repairing facts that lost late lines: they end up as if built from all lines, however often it runs or stops."""

import os

import pytest

from tests.oracle import rows_of
from tidemark.operators.weekly import WEEKLY_COLUMNS
from tidemark.operators.sales import DAILY_COLUMNS
from tidemark.plans import facts, jobs, repair
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables


def stored(store):
    return rows_of(jobs.read_daily(store).collect()), rows_of(jobs.read_weekly(store).collect())


def rebuilt(spark, folder):
    return (rows_of(facts.daily_sales_full(spark, folder).select(*DAILY_COLUMNS).collect()),
            rows_of(facts.weekly_sales_inventory(spark, folder).select(*WEEKLY_COLUMNS).collect()))


def written(store, table):
    """When each partition's newest file was written."""
    folder = store.path(*table)
    return {part: max(os.stat(os.path.join(folder, part, f)).st_mtime_ns for f in os.listdir(os.path.join(folder, part)))
            for part in os.listdir(folder) if "=" in part}


def test_a_stopped_repair_restarts_and_gives_the_full_facts(spark, scratch, odd_dir, monkeypatch):
    store, t = TableStore(spark, scratch), RawTables(spark, odd_dir)
    repair.store_incremental_facts(store, t, bucket_width=28)
    full = rebuilt(spark, odd_dir)
    assert stored(store) != full

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(repair, "repair_weeks", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            repair.add_late_sales(store, t, bucket_width=28)
    before = written(store, jobs.WEEKLY)
    report = repair.add_late_sales(store, t, bucket_width=28)
    assert stored(store) == full

    weeks = {r.sold_wk_sk for r in repair.late_sales_by_day(t).collect()}
    after = written(store, jobs.WEEKLY)
    changed = {part for part in after if after[part] != before.get(part)}
    assert changed <= {f"sold_wk_sk={week}" for week in weeks}
    again = repair.add_late_sales(store, t, bucket_width=28)
    assert rows_of(again.collect()) == rows_of(report.collect())
    assert stored(store) == full
