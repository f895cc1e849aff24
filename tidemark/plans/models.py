"""Forecasting, risk and segmentation models on the weekly and customer facts.

Features come from window functions over each item-warehouse series of weeks,
which has a row for every week, and models are fitted with Spark ML, which
trains on the executors. ``demand_accuracy`` and ``risk_accuracy`` keep the
last weeks out of training and report the errors there against simple
baselines; the forecasts themselves are fitted on all weeks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.operators import sales
from tidemark.plans.customers import dimension_frame
from tidemark.plans.planning import weekly_demand_panel
from tidemark.session import run_folder, shared_root
from tidemark.sources.tables import RawTables

HOLDOUT_WEEKS = 8
FORECAST_FEATURES = ("qty", "ma4", "ma13", "last_year_next", "usual", "seasonal")
RISK_FEATURES = ("sold_4", "sold_13", "sold_52", "flags_4", "flags_52", "no_stock", "cover", "cover_squared",
                 "no_stock_sold_13", "no_stock_sold_52", "cover_sold_52", "season")
SEGMENT_FEATURES = ("log_recency", "log_orders", "log_amount")


def seasons(panel: DataFrame) -> DataFrame:
    """How the week after each week usually compares with its year: ``sold_wk_sk, season``.

    The mean demand of the three weeks around the same week last year over
    that of the 52 weeks around it; 1 while there is no such history.
    """
    weekly = panel.groupBy("sold_wk_sk").agg(F.avg("sum_qty_wk").alias("mean_qty"))
    order = Window.orderBy("sold_wk_sk")  # one row per calendar week
    near, year = order.rowsBetween(-52, -50), order.rowsBetween(-77, -26)
    ratio = F.avg("mean_qty").over(near) / F.nullif(F.avg("mean_qty").over(year), F.lit(0.0))
    return weekly.select("sold_wk_sk", F.when(F.count("*").over(year) == 52, ratio).alias("season")).fillna({"season": 1.0})


def weekly_series(panel: DataFrame) -> DataFrame:
    """Features of each week of ``panel`` (gapless, as ``weekly_demand_panel`` gives it) and what the next week brought.

    ``ma4`` and ``ma13`` average the last 4 and 13 weeks, with 0 before the
    first sale; ``usual`` averages up to 52 weeks and ``seasonal`` is that
    times the season. ``last_year_next`` is the quantity a year before the next
    week. ``sold_n`` and ``flags_n`` are the shares of the last n weeks with
    sales and with low stock. ``next_qty`` and ``next_flag`` are NULL in the
    last week.
    """
    order = Window.partitionBy("item_sk", "warehouse_sk").orderBy("sold_wk_sk")

    def last(weeks: int) -> Window:
        return order.rowsBetween(1 - weeks, 0)

    base = panel.select("item_sk", "warehouse_sk", "sold_wk_sk", F.col("sum_qty_wk").cast("double").alias("qty"),
                        F.greatest(F.coalesce("on_hand_qty", F.lit(0)), F.lit(0)).cast("double").alias("stock"),
                        F.col("low_stock_flg_wk").cast("double").alias("flag_now"), (F.col("sum_qty_wk") > 0).cast("double").alias("sold_now"))
    features = base.select(
        "*", *[(F.sum("qty").over(last(n)) / n).alias(f"ma{n}") for n in (4, 13)],
        F.avg("qty").over(last(52)).alias("usual"), F.lag("qty", 51, 0.0).over(order).alias("last_year_next"),
        *[F.avg("sold_now").over(last(n)).alias(f"sold_{n}") for n in (4, 13, 52)],
        *[F.avg("flag_now").over(last(n)).alias(f"flags_{n}") for n in (4, 52)],
        (F.col("stock") == 0).cast("double").alias("no_stock"),
        F.lead("qty").over(order).alias("next_qty"), F.lead("flag_now").over(order).alias("next_flag"))
    return features.join(F.broadcast(seasons(panel)), "sold_wk_sk").withColumns({
        "seasonal": F.col("usual") * F.col("season"), "cover": F.log1p(F.col("stock") / (F.col("usual") + 0.1)),
        "no_stock_sold_13": F.col("no_stock") * F.col("sold_13"), "no_stock_sold_52": F.col("no_stock") * F.col("sold_52"),
    }).withColumns({"cover_squared": F.col("cover") * F.col("cover"), "cover_sold_52": F.col("cover") * F.col("sold_52")})


def demand_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``weekly_series`` of all complete weeks of the raw tables."""
    return weekly_series(weekly_demand_panel(spark, tables_dir).filter("is_complete"))


def fit_demand_model(weeks: DataFrame) -> PipelineModel:
    """A linear model of ``next_qty``, fitted on the rows of ``weekly_series`` that have one."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FORECAST_FEATURES), outputCol="features"),
        LinearRegression(labelCol="next_qty", regParam=0.01)]).fit(weeks.filter("next_qty is not null"))


def fit_risk_model(weeks: DataFrame) -> PipelineModel:
    """A logistic model of ``next_flag``.

    Low stock is rare, so few pairs ever have a risk above one half. A pair is
    predicted low from the risk on at which warnings found and warnings right
    balance best (the F-measure) over the weeks of training.
    """
    known = weeks.filter("next_flag is not null")
    fitted = Pipeline(stages=[
        VectorAssembler(inputCols=list(RISK_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="next_flag", regParam=0.0001, maxIter=50)]).fit(known)
    # A fitted classifier takes its training summary into every task, and with it the session, which
    # can't be sent once it has observed a query. A stored model has no summary.
    folder = run_folder(weeks.sparkSession, "risk-model")
    fitted.write().save(folder)
    model = PipelineModel.load(folder)
    assembler, classifier = model.stages
    best = classifier.evaluate(assembler.transform(known)).fMeasureByThreshold.orderBy(F.desc("F-Measure"), "threshold").first()
    classifier.setThreshold(best.threshold)
    return model


def split_weeks(series: DataFrame, holdout: int = HOLDOUT_WEEKS) -> tuple[DataFrame, DataFrame]:
    """Weeks to train on, and the last ``holdout`` weeks whose next week is known."""
    known = series.filter("next_qty is not null")
    cut = known.agg(F.max("sold_wk_sk")).first()[0] - 7 * holdout
    # The last training week's target is the first held-out week, which is known by then.
    return known.filter(F.col("sold_wk_sk") <= cut), known.filter(F.col("sold_wk_sk") > cut)


@dataclass
class DemandAccuracy:
    """Mean absolute and root mean squared errors on held-out weeks."""

    model_mae: float
    mean4_mae: float
    model_rmse: float
    mean4_rmse: float


def demand_accuracy(series: DataFrame) -> DemandAccuracy:
    """The demand model against the mean of the last four weeks."""
    train, held_out = split_weeks(series)
    scored = fit_demand_model(train).transform(held_out)
    errors = {"model": F.greatest("prediction", F.lit(0.0)) - F.col("next_qty"), "mean4": F.col("ma4") - F.col("next_qty")}
    return DemandAccuracy(**scored.agg(
        *[F.avg(F.abs(e)).alias(f"{n}_mae") for n, e in errors.items()],
        *[F.sqrt(F.avg(e * e)).alias(f"{n}_rmse") for n, e in errors.items()]).first().asDict())


@dataclass
class RiskAccuracy:
    """F-measures of warnings and mean squared errors of the risk on held-out weeks.

    ``repeat_f`` belongs to repeating the current flag. Never warning has an
    F-measure of 0; ``constant_brier`` belongs to giving all pairs the mean
    risk of the training weeks.
    """

    model_f: float
    repeat_f: float
    model_brier: float
    constant_brier: float


def risk_accuracy(series: DataFrame) -> RiskAccuracy:
    """The risk model against repeating the flag and against one risk for all."""
    train, held_out = split_weeks(series)
    usual = train.agg(F.avg("next_flag")).first()[0]
    scored = fit_risk_model(train).transform(held_out).withColumn("risk", vector_to_array("probability")[1])

    def f_measure(warned: str) -> F.Column:
        return 2 * F.sum(F.col(warned) * F.col("next_flag")) / F.sum(F.col(warned) + F.col("next_flag"))

    return RiskAccuracy(**scored.agg(
        f_measure("prediction").alias("model_f"), f_measure("flag_now").alias("repeat_f"),
        F.avg((F.col("risk") - F.col("next_flag")) ** 2).alias("model_brier"),
        F.avg((F.lit(usual) - F.col("next_flag")) ** 2).alias("constant_brier")).first().asDict())


def _predict_next_week(spark: SparkSession, tables_dir: str, fit) -> DataFrame:
    """Fit on all weeks and score each pair's last one; one row per pair is kept, the series itself is released."""
    shared_root(spark)
    series = demand_series(spark, tables_dir).persist()
    try:
        return fit(series).transform(series.filter("next_qty is null")).withColumn(
            "forecast_wk_sk", F.col("sold_wk_sk") + 7).checkpoint()
    finally:
        series.unpersist()


def weekly_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next week's quantity per item and warehouse.

    A linear model on recent weeks, the usual level and the season, fitted on
    every complete week. Every pair that has ever sold is forecast for the
    week after the last complete one.
    """
    return _predict_next_week(spark, tables_dir, fit_demand_model).select(
        "item_sk", "warehouse_sk", "forecast_wk_sk", F.greatest("prediction", F.lit(0.0)).alias("forecast_qty"),
        F.col("ma4").alias("avg_qty_4wk"), F.col("last_year_next").alias("qty_last_year"))


def low_stock_risk_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Probability that each item-warehouse pair that has ever sold is flagged low next week.

    Logistic regression on stock cover, how often the pair sells, recent flags
    and the season, trained on the next week's flags of all complete weeks.
    """
    return _predict_next_week(spark, tables_dir, fit_risk_model).select(
        "item_sk", "warehouse_sk", "forecast_wk_sk", vector_to_array("probability")[1].alias("low_stock_risk"),
        (F.col("prediction") == 1.0).alias("predicted_low"), (F.col("flag_now") == 1.0).alias("flagged_now"))


def customer_rfm(t: RawTables) -> DataFrame:
    """Recency (days before the latest sale), orders and spend of each current customer.

    Sales are summed per customer before they meet the dimension, so a large
    account is folded map-side.
    """
    usable = sales.usable_lines(sales.sales_lines(t.catalog_sales, t.web_sales)).filter(
        F.col("bill_customer_sk").isNotNull())
    calendar = F.broadcast(t.date_dim.select(F.col("d_date_sk").alias("sold_date_sk"), "cal_dt"))
    per = usable.join(calendar, "sold_date_sk", "inner").groupBy(F.col("bill_customer_sk").alias("c_customer_sk")).agg(
        F.max("cal_dt").alias("last_sale"), F.count_distinct("channel", "order_number").alias("orders"),
        F.sum("sales_amt").cast("double").alias("sales_amt"))
    as_of = per.agg(F.max("last_sale").alias("m")).collect()[0].m  # one date: the latest sale
    current = dimension_frame(t, ["c_customer_sk"])
    return current.join(per, "c_customer_sk", "inner").select(
        "c_customer_sk", F.datediff(F.lit(as_of), F.col("last_sale")).alias("recency_days"), "orders", "sales_amt")


def fit_segments(rfm: DataFrame, k: int = 4, seed: int = 7):
    feats = rfm.select("*", F.log1p("recency_days").alias("log_recency"), F.log1p("orders").alias("log_orders"),
                       F.log1p(F.greatest(F.col("sales_amt"), F.lit(0.0))).alias("log_amount"))
    assembler = VectorAssembler(inputCols=list(SEGMENT_FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    assembled = assembler.transform(feats)
    scaler_model = scaler.fit(assembled)
    scaled = scaler_model.transform(assembled)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment").fit(scaled)
    return model, model.transform(scaled)


def customer_purchase_segments(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    """Current customers clustered by recency, frequency and spend (k-means).

    Segments are numbered by mean spend, 0 the highest, so the numbering
    does not depend on the initialisation.
    """
    rfm = customer_rfm(RawTables(spark, tables_dir)).cache()
    _, scored = fit_segments(rfm, k)
    rank = scored.groupBy("segment").agg(F.avg("sales_amt").alias("avg_amt"))
    order = Window.orderBy(F.desc("avg_amt"), "segment")  # k rows only
    ranked = rank.select("segment", (F.row_number().over(order) - 1).alias("segment_rank"))
    return scored.join(F.broadcast(ranked), "segment").select(
        "c_customer_sk", "recency_days", "orders", "sales_amt", F.col("segment_rank").cast("bigint").alias("segment"))
