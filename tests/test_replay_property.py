"""The replay queries' closed form equals running the refresh jobs day by day.

Random small sales (made up for the test) arrive over several load days,
some late; after each load day the real daily and weekly refreshes run on a
stored table. The final tables must equal the closed forms.
"""

import datetime as dt
import os
import random

import pytest

from tidemark.plans import incremental, jobs
from tidemark.sources.storage import TableStore
from tidemark.sources.tables import RawTables
from tests.builders import FIRST_KEY, FIRST_SUNDAY, line, write_tables


def random_lines(seed: int):
    rng = random.Random(seed)
    rows = []
    for n in range(30):
        day = rng.randrange(0, 14)
        lag = rng.choice([0, 1, 1, 1, 2, 9])
        loaded = dt.datetime.combine(FIRST_SUNDAY + dt.timedelta(days=day + lag), dt.time(8))
        qty = rng.choice([None, -1, 0, 1, 2, 3, 5])
        price = rng.choice([None, 1.5, 2.0, 3.25])
        rows.append(line(n, FIRST_KEY + day, rng.choice([1, 2]), rng.choice([1, 2, None]), qty, price,
                         rng.choice([None, -1.0, 2.5]), loaded=loaded))
    return rows


@pytest.mark.parametrize("seed,lookback", [(11, False), (5, True)])
def test_daily_and_weekly_replay_equal_the_jobs(spark, scratch, seed, lookback):
    rows = random_lines(seed)
    stock = [(FIRST_KEY + 4 + 7 * w, i, wh, 3 * w + i) for w in range(6) for i in (1, 2) for wh in (1, 2)]
    days = sorted({r[8].date() for r in rows})
    store = TableStore(spark, os.path.join(scratch, "store"))
    for k, day in enumerate(days):
        loaded = [r for r in rows if r[8].date() <= day]
        folder = write_tables(spark, os.path.join(scratch, f"raw{k}"), catalog=[r for r in loaded if r[0] % 2 == 0],
                              web=[r for r in loaded if r[0] % 2 == 1], inventory=stock)
        t = RawTables(spark, folder)
        jobs.refresh_daily_sales(store, t, lookback_days=7 if lookback else 0, bucket_width=7)
        jobs.refresh_weekly_sales_inventory(store, t, lookback_weeks=1 if lookback else 0)
    final = RawTables(spark, folder)

    def rows_of(df):
        return sorted((tuple(r) for r in df.collect()), key=repr)

    assert rows_of(jobs.read_daily(store)) == rows_of(incremental.replay_daily_frame(final, 7 if lookback else 0))
    weekly = (incremental.weekly_sales_inventory_lookback_replay if lookback
              else incremental.weekly_sales_inventory_replay)(spark, folder)
    assert rows_of(jobs.read_weekly(store)) == rows_of(weekly)
