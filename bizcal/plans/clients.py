"""Jobs that follow clients over time through their visits.

Clients with very many visits are reduced inside each task first: a client is a
set of periods or a short list of visits before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import exprs as X
from . import common as C
from .visits import FQL


def cohort_retention(events: DataFrame, member: str, period: Column) -> DataFrame:
    """``cohort``, ``periods_since``, ``members`` and ``active``: how many members
    of each cohort have an event so many periods after their first.

    ``period`` numbers the periods of time.  A member's cohort is the period of
    their first event.  Each task keeps a member's distinct periods only, so the
    shuffle carries one small set per member and task.
    """
    seen = events.groupBy(member).agg(F.collect_set(period).alias("periods"))
    cohort = F.array_min("periods")
    counts = (seen.select(cohort.alias("cohort"), F.explode("periods").alias("period"))
              .groupBy("cohort", (F.col("period") - F.col("cohort")).cast("int").alias("periods_since"))
              .agg(F.count("*").alias("active")))
    # Every member is active in their first period, so that count is the cohort's size.
    size = F.max(F.when(F.col("periods_since") == 0, F.col("active"))).over(Window.partitionBy("cohort"))
    return counts.select("cohort", "periods_since", size.alias("members"), "active")


def client_retention_by_fiscal_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Per fiscal quarter of clients' first visits, the share who visit again in
    each later fiscal quarter."""
    visits = C.load(spark, root, "service_visits").select("client_id", "visit_ts").filter(
        F.col("client_id").isNotNull() & F.col("visit_ts").isNotNull())
    d = C.visit_date()
    # Fiscal years start in April, so fiscal quarters are calendar quarters.
    found = cohort_retention(visits, "client_id", F.year(d) * 4 + F.quarter(d) - 1)
    first_day = F.make_date(F.floor(F.col("cohort") / 4).cast("int"), (F.col("cohort") % 4 * 3 + 1).cast("int"), F.lit(1))
    return found.select(
        X.fiscal_quarter_label(first_day).alias("cohort_quarter"), F.col("periods_since").alias("quarters_since"),
        F.col("members").alias("cohort_clients"), F.col("active").alias("active_clients"),
        (F.col("active") / F.col("members")).alias("retention"))


# DuckDB SQL stating what the jobs return.
CLIENT_RETENTION_BY_FISCAL_QUARTER_SQL = f"""WITH v AS (SELECT DISTINCT client_id, visit_ts::DATE AS d FROM service_visits
  WHERE client_id IS NOT NULL AND visit_ts IS NOT NULL),
c AS (SELECT client_id, min(d) AS d FROM v GROUP BY 1),
cohort AS (SELECT client_id, {FQL} AS cohort_quarter, year(d) * 4 + quarter(d) AS q FROM c),
size AS (SELECT cohort_quarter, count(*) AS cohort_clients FROM cohort GROUP BY 1),
active AS (SELECT cohort_quarter, (year(v.d) * 4 + quarter(v.d) - q)::INT AS quarters_since,
  count(DISTINCT v.client_id) AS active_clients FROM v JOIN cohort USING (client_id) GROUP BY 1, 2)
SELECT cohort_quarter, quarters_since, cohort_clients, active_clients, active_clients / cohort_clients AS retention
FROM active JOIN size USING (cohort_quarter)"""
