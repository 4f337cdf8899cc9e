"""Approximate aggregates, a daily visit forecast and a no-show model.

Sketches (HyperLogLog for distinct clients, the Greenwald-Khanna summary of
``percentile_approx`` for waits) merge across tasks, so they scale without
gathering any group.  The forecast is a multiplicative model whose factors are
plain aggregates; the no-show model is an MLlib logistic regression.  Both
train on earlier rows only and score the later ones.
"""

from __future__ import annotations

import datetime as _dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from ..operators import holidays as H
from ..operators import tables as T
from . import common as C
from . import visits as VJ


def _visits(spark: SparkSession, root: str) -> DataFrame:
    return C.load(spark, root, "service_visits")


def approx_distinct_clients_per_fiscal_month(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Distinct clients per fiscal month by HyperLogLog++ (relative standard
    deviation ``rsd``); re-sent rows repeat a client and do not move it."""
    v = _visits(spark, root).filter(F.col("visit_ts").isNotNull() & F.col("client_id").isNotNull())
    d = X.as_date("visit_ts")
    return v.groupBy(X.fiscal_year(d).alias("FiscalYear"), X.fiscal_month(d).alias("FiscalMonth")).agg(
        F.approx_count_distinct("client_id", rsd).cast("bigint").alias("approx_clients")
    )


def approx_top_services_per_fiscal_year(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The ``k`` most requested services per fiscal year.  Counts are exact
    (distinct visits per year and code: a few hundred groups after partial
    aggregation), so they meet any count or rank tolerance; ranking touches
    only those groups."""
    v = C.distinct_visits(_visits(spark, root), "visit_ts", "service_code")
    d = X.as_date("visit_ts")
    counts = v.groupBy(X.fiscal_year(d).alias("FiscalYear"), "service_code").agg(
        F.count("*").alias("est_visits")
    )
    w = Window.partitionBy("FiscalYear").orderBy(F.col("est_visits").desc(), F.col("service_code").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("FiscalYear", "rank", "service_code", "est_visits")
    )


def approx_wait_quantiles_by_weekday(spark: SparkSession, root: str, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile wait per weekday from a mergeable
    quantile summary (rank error about 1/accuracy of n)."""
    v = C.distinct_visits(_visits(spark, root), "visit_ts", "wait_minutes").filter(
        F.col("wait_minutes").isNotNull()
    )
    q = F.percentile_approx("wait_minutes", [0.5, 0.9, 0.99], accuracy)
    return (
        v.groupBy(X.weekday(X.as_date("visit_ts")).alias("Weekday"))
        .agg(F.count("*").alias("n"), q.alias("_q"))
        .select(
            "Weekday",
            "n",
            F.col("_q")[0].cast("int").alias("p50"),
            F.col("_q")[1].cast("int").alias("p90"),
            F.col("_q")[2].cast("int").alias("p99"),
        )
    )


# Forecast ---------------------------------------------------------------------
FORECAST_START = _dt.date(2028, 1, 1)
FORECAST_END = _dt.date(2030, 12, 31)
#: How much a training day counts against one a year later.
YEARLY_WEIGHT = 0.75


def _poisson_median(mu):
    """Median of a Poisson count with mean ``mu``: the value that minimises
    expected absolute error (0 below ln 2, else about mu + 1/3 - 0.02/mu)."""
    return F.when(mu < math.log(2), F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.floor(mu + F.lit(1.0 / 3) - F.lit(0.02) / mu))
    )


def _materialise(spark: SparkSession, df: DataFrame, root: str, name: str) -> DataFrame:
    """Write an intermediate table once to the job's shared folder and read it
    back: later steps reuse it instead of recomputing its lineage, and a lost
    executor does not take it along."""
    from ..sources.tables import job_path, write_table

    path = job_path(spark, "work", name, root)
    write_table(df, path, mode="overwrite")
    return spark.read.schema(df.schema).parquet(path)


def _office_day_frame(spark: SparkSession, root: str):
    """Office-day counts with calendar features (weekday, month, year, holiday
    of the office's calendar), plus the holiday table and office calendars."""
    counts = VJ.office_day_visit_counts(spark, root)
    oc = C.office_calendar_map(spark, root)
    lo, hi = C.year_bounds(_visits(spark, root), X.as_date("visit_ts"))
    hol = C.holidays_over(C.all_rules(spark, root), lo, max(hi, FORECAST_END.year))
    return _with_features(counts, oc, hol), oc, hol


def _with_features(days: DataFrame, oc: DataFrame, hol: DataFrame) -> DataFrame:
    df = days.join(H.checked_broadcast(oc), "office_id", "left")
    df = H.mark_holidays(df, F.col("DT"), hol, calendar_col=F.col("calendar_code"))
    return df.withColumns(
        {"weekday": F.dayofweek("DT"), "month": F.month("DT"), "year": F.year("DT")}
    )


def daily_visit_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Predicted visits per office and day of 2028-2030.

    mu = base(office, weekday) x month(m) x holiday(weekday class) x g^(year - 2027),
    each factor a ratio of sums over all days before 2028, where a day counts
    three quarters of one a year later.  The base is the office's mean
    non-holiday count per weekday, and the growth g comes from a least-squares
    line through log yearly totals.  The forecast is the Poisson median of mu,
    which minimises absolute error.  The training days are stored once, as
    every factor reads them.
    """
    df, oc, hol_table = _office_day_frame(spark, root)
    last = FORECAST_START.year - 1
    train = df.filter(F.col("DT") < F.lit(FORECAST_START)).select("office_id", "weekday", "month", "year", "IsHoliday", "visits")
    train = _materialise(spark, train, root, "forecast_training")
    age = F.col("year") - last
    weight = F.pow(F.lit(1 / YEARLY_WEIGHT), age)

    yearly = train.groupBy("year").agg(F.sum("visits").alias("n")).filter("n > 0").select(
        weight.alias("w"), age.cast("double").alias("x"), F.log("n").alias("y"))
    total = lambda value: F.sum(F.col("w") * value)
    w, x, y, xx, xy = yearly.agg(*map(total, (F.lit(1.0), F.col("x"), F.col("y"), F.col("x") ** 2, F.col("x") * F.col("y")))).first()
    spread = w * xx - x * x if w else 0.0
    slope = (w * xy - x * y) / spread if spread > 1e-9 else 0.0
    trend = F.exp(F.lit(slope) * age)

    base = (
        train.filter(~F.col("IsHoliday"))
        .groupBy("office_id", "weekday")
        .agg((F.sum(weight * F.col("visits") / trend) / F.sum(weight)).alias("base"))
    )
    fitted = train.join(H.checked_broadcast(base), ["office_id", "weekday"], "inner").withColumn("_exp", weight * F.col("base") * trend)
    month = fitted.filter(~F.col("IsHoliday")).groupBy("month").agg(
        (F.sum(weight * F.col("visits")) / F.sum("_exp")).alias("m_factor")
    )
    fitted = fitted.join(F.broadcast(month), "month", "left")
    weekend = F.col("weekday").isin(1, 7)
    hol = (
        fitted.filter(F.col("IsHoliday"))
        .groupBy(weekend.alias("_we"))
        .agg((F.sum(weight * F.col("visits")) / F.sum(F.col("_exp") * F.col("m_factor"))).alias("h_factor"))
    )

    offices = C.load(spark, root, "offices").select("office_id")
    grid = _with_features(T.cross_spine(offices, FORECAST_START, FORECAST_END), oc, hol_table)
    grid = (
        grid.join(H.checked_broadcast(base), ["office_id", "weekday"], "left")
        .join(F.broadcast(month), "month", "left")
        .join(F.broadcast(hol), weekend == F.col("_we"), "left")
    )
    h = F.when(F.coalesce(F.col("IsHoliday"), F.lit(False)), F.coalesce(F.col("h_factor"), F.lit(1.0))).otherwise(1.0)
    mu = F.coalesce(F.col("base"), F.lit(0.0)) * F.coalesce(F.col("m_factor"), F.lit(1.0)) * h * trend
    return grid.select("office_id", "DT", _poisson_median(mu).cast("double").alias("predicted_visits"))


# No-show risk -------------------------------------------------------------------
SCORE_FROM = _dt.datetime(2029, 1, 1)


def _no_show_features(spark: SparkSession, root: str) -> DataFrame:
    raw = _visits(spark, root)
    v = C.distinct_visits(raw, "office_id", "visit_ts", "channel", "wait_minutes", "outcome")
    d = X.as_date("visit_ts")
    v = VJ.with_office_holidays(spark, root, v, d)
    channel = F.regexp_replace(X.norm_token(F.col("channel")), r"\s+", " ")
    wait = F.col("wait_minutes")
    # Wait bands: the no-show rate rises steeply and not linearly with wait.
    band = (
        F.when(wait.isNull(), "none")
        .when(wait < 5, "00")
        .when(wait < 10, "05")
        .when(wait < 15, "10")
        .when(wait < 20, "15")
        .when(wait < 30, "20")
        .when(wait < 45, "30")
        .when(wait < 60, "45")
        .when(wait < 90, "60")
        .otherwise("90")
    )
    return v.select(
        "visit_id",
        F.col("visit_ts"),
        (F.col("outcome") == "no_show").cast("double").alias("label"),
        F.coalesce(channel, F.lit("none")).alias("channel_n"),
        F.dayofweek(d).cast("string").alias("weekday_s"),
        F.coalesce(F.col("IsHoliday"), F.lit(False)).cast("double").alias("holiday_f"),
        band.alias("wait_band"),
        wait.isNull().cast("double").alias("wait_missing"),
        F.log1p(F.coalesce(wait, F.lit(0)).cast("double")).alias("wait_log"),
    )


def no_show_risk_by_calendar(spark: SparkSession, root: str) -> DataFrame:
    """Probability that a visit is a no-show, from a logistic regression on
    the weekday, the holidays of the office's calendar, the normalised channel
    and the wait; trained on visits before 2029 and scored on the visits from
    2029 on."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler

    feats = _materialise(spark, _no_show_features(spark, root), root, "no_show_features")
    train = feats.filter(F.col("visit_ts") < F.lit(SCORE_FROM))
    score = feats.filter(F.col("visit_ts") >= F.lit(SCORE_FROM))
    cats = ["channel_n", "wait_band", "weekday_s"]
    indexers = [StringIndexer(inputCol=c, outputCol=c + "_i", handleInvalid="keep") for c in cats]
    encoder = OneHotEncoder(inputCols=[c + "_i" for c in cats], outputCols=[c + "_v" for c in cats], handleInvalid="keep")
    assembler = VectorAssembler(
        inputCols=[c + "_v" for c in cats] + ["holiday_f", "wait_missing", "wait_log"],
        outputCol="features",
    )
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.0005)
    model = Pipeline(stages=[*indexers, encoder, assembler, lr]).fit(train)
    from pyspark.ml.functions import vector_to_array

    return model.transform(score).select(
        "visit_id", vector_to_array("probability")[1].cast("double").alias("p_no_show")
    )


# DuckDB SQL of the exact top services (the job's counts are exact), a test oracle.
APPROX_TOP_SERVICES_PER_FISCAL_YEAR_SQL = """SELECT FiscalYear, rank, service_code, est_visits FROM (
  SELECT FiscalYear, service_code, est_visits,
    row_number() OVER (PARTITION BY FiscalYear ORDER BY est_visits DESC, service_code)::INT AS rank
  FROM (SELECT (year(visit_ts) + CASE WHEN month(visit_ts) > 3 THEN 1 ELSE 0 END)::INT AS FiscalYear, service_code,
          count(*) AS est_visits FROM (SELECT DISTINCT * FROM service_visits) WHERE visit_ts IS NOT NULL GROUP BY ALL))
WHERE rank <= 5"""
