"""Models: held-out accuracy against baselines, and the features against brute force."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tidemark.plans import models, planning
from tidemark.sources.tables import RawTables


def test_series_features_match_brute_force(spark, tiny_dir):
    panel = planning.weekly_demand_panel(spark, tiny_dir).filter("is_complete")
    rows = {(r.item_sk, r.warehouse_sk, r.sold_wk_sk): r for r in panel.collect()}
    series = models.weekly_series(panel).collect()
    assert len(series) == len(rows)
    by_week = defaultdict(list)
    for r in rows.values():
        by_week[r.sold_wk_sk].append(r.sum_qty_wk)
    mean = {week: sum(v) / len(v) for week, v in by_week.items()}
    for r in series:
        def back(weeks):
            return rows.get((r.item_sk, r.warehouse_sk, r.sold_wk_sk - 7 * weeks))
        year = [w for w in map(back, range(52)) if w]
        assert r.ma4 == pytest.approx(sum(w.sum_qty_wk for w in year[:4]) / 4)
        assert r.ma13 == pytest.approx(sum(w.sum_qty_wk for w in year[:13]) / 13)
        assert r.usual == pytest.approx(sum(w.sum_qty_wk for w in year) / len(year))
        assert r.sold_13 == pytest.approx(sum(w.sum_qty_wk > 0 for w in year[:13]) / len(year[:13]))
        assert r.flags_52 == pytest.approx(sum(w.low_stock_flg_wk for w in year) / len(year))
        assert r.last_year_next == (back(51).sum_qty_wk if back(51) else 0)
        assert r.next_qty == (back(-1).sum_qty_wk if back(-1) else None)
        near = [mean.get(r.sold_wk_sk - 7 * k) for k in range(50, 53)]
        around = [mean.get(r.sold_wk_sk - 7 * k) for k in range(26, 78)]
        season = 1 if None in around else (sum(near) / 3) / (sum(around) / 52)
        assert r.season == pytest.approx(season)


@pytest.fixture(scope="module")
def series(spark):
    found = models.demand_series(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")).persist()
    yield found
    found.unpersist()


def test_demand_model_beats_the_four_week_mean_on_held_out_weeks(series):
    found = models.demand_accuracy(series)
    assert found.model_mae < found.mean4_mae
    assert found.model_rmse < found.mean4_rmse


def test_risk_model_beats_repeating_the_flag_and_never_warning(series):
    found = models.risk_accuracy(series)
    assert found.model_f > found.repeat_f > 0
    assert found.model_brier < found.constant_brier


def test_predictions_stay_in_range(spark, tiny_dir):
    assert models.weekly_demand_forecast(spark, tiny_dir).filter(F.col("forecast_qty") < 0).count() == 0
    risk = models.low_stock_risk_model(spark, tiny_dir).collect()
    assert risk and all(0.0 <= r.low_stock_risk <= 1.0 for r in risk)


def test_segments_cover_current_customers_and_order_by_spend(spark, tiny_dir):
    out = models.customer_purchase_segments(spark, tiny_dir).collect()
    rfm = models.customer_rfm(RawTables(spark, tiny_dir)).collect()
    assert sorted(r.c_customer_sk for r in out) == sorted(r.c_customer_sk for r in rfm)
    spend = defaultdict(list)
    for r in out:
        spend[r.segment].append(r.sales_amt)
    means = [sum(v) / len(v) for _, v in sorted(spend.items())]
    assert means == sorted(means, reverse=True)


def test_every_pair_is_predicted_for_the_week_after_the_last_complete_one(spark, tiny_dir):
    panel = planning.weekly_demand_panel(spark, tiny_dir).filter("is_complete").collect()
    pairs, last = sorted({(r.item_sk, r.warehouse_sk) for r in panel}), max(r.sold_wk_sk for r in panel)
    for predict in (models.weekly_demand_forecast, models.low_stock_risk_model):
        rows = predict(spark, tiny_dir).collect()
        assert sorted((r.item_sk, r.warehouse_sk) for r in rows) == pairs
        assert {r.forecast_wk_sk for r in rows} == {last + 7}
