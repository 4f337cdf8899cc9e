"""SQL table functions, callable from Spark SQL with ``LATERAL``.

``easter_holidays(year INT)`` returns the three Easter holidays of a year as
(DT, HolidayName); ``pay_period(d DATE, length INT, anchor DATE)`` returns one
(Date, PeriodStartDate, PeriodEndDate) row with the sign-keeping remainder of
the original function, so before the anchor the bounds lie after the date
unless it starts a period.  Both are inline SQL functions: Catalyst inlines and
decorrelates them, so a LATERAL call over a table plans as a projection or
generator, with no join and no Python.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

EASTER_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION easter_holidays(year INT)
RETURNS TABLE (DT DATE, HolidayName STRING)
RETURN
SELECT inline(array(
  named_struct('DT', date_add(e, -2), 'HolidayName', 'Good Friday'),
  named_struct('DT', e, 'HolidayName', 'Easter Sunday'),
  named_struct('DT', date_add(e, 1), 'HolidayName', 'Easter Monday')))
FROM (
  SELECT date_add(make_date(y, 3, 22), CAST(h + l - 7 * ((a + 11 * h + 22 * l) DIV 451) AS INT)) AS e
  FROM (
    SELECT y, a, h,
      pmod(32 + 2 * pmod(b, 4) + 2 * (c DIV 4) - h - pmod(c, 4), 7) AS l
    FROM (
      SELECT y, a, b, c,
        pmod(19 * a + b - (b DIV 4) - ((b - ((b + 8) DIV 25) + 1) DIV 3) + 15, 30) AS h
      FROM (
        SELECT year AS y, pmod(year, 19) AS a, CAST(floor(year / 100) AS INT) AS b,
               pmod(year, 100) AS c
      )
    )
  )
)
"""

PAY_PERIOD_FUNCTION_SQL = """
CREATE OR REPLACE TEMPORARY FUNCTION pay_period(d DATE, length INT, anchor DATE)
RETURNS TABLE (Date DATE, PeriodStartDate DATE, PeriodEndDate DATE)
RETURN
SELECT d AS Date,
       date_sub(d, r) AS PeriodStartDate,
       date_add(d, length - 1 - r) AS PeriodEndDate
FROM (
  SELECT CASE WHEN length < 1 THEN raise_error('pay period length must be at least 1')
              ELSE CAST(datediff(d, anchor) % length AS INT) END AS r
)
"""


def register_easter_function(spark: SparkSession) -> None:
    spark.sql(EASTER_FUNCTION_SQL)


def register_pay_period_function(spark: SparkSession) -> None:
    spark.sql(PAY_PERIOD_FUNCTION_SQL)


def register_all(spark: SparkSession) -> None:
    register_easter_function(spark)
    register_pay_period_function(spark)
