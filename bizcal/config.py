"""Settings of a business calendar.

One frozen object carries every choice that shapes the calendar: the range of
the date dimension, the month that starts the fiscal year, the pay-period
length and anchor, and the holiday calendar.  Operators take it (or its fields)
as arguments, so nothing is read from globals.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass


@dataclass(frozen=True)
class CalendarConfig:
    """Defaults: 30 years from 2005-01-01, fiscal year from April, 28-day pay
    periods counted from Sunday 2004-12-26, the built-in default holiday
    calendar (``calendar_code=None``), Sunday-first weeks and English names."""

    start: _dt.date = _dt.date(2005, 1, 1)
    years: int = 30
    fiscal_start_month: int = 4
    pay_length: int = 28
    pay_anchor: _dt.date = _dt.date(2004, 12, 26)
    # 'floor' keeps every date inside its own period; 'truncate' reproduces the
    # sign-keeping remainder of the original table function.
    pay_rule: str = "floor"
    calendar_code: str | None = None
    # Holiday years used when the data cannot be scanned for its years first
    # (a stream); batch jobs take the years from the data instead.
    stream_holiday_years: tuple[int, int] = (1, 9999)

    def __post_init__(self) -> None:
        if not 1 <= self.fiscal_start_month <= 12:
            raise ValueError("fiscal_start_month must be 1..12")
        if self.pay_length < 1:
            raise ValueError("pay_length must be at least 1")
        if self.years < 1:
            raise ValueError("years must be at least 1")
        if self.pay_rule not in ("floor", "truncate"):
            raise ValueError("pay_rule must be 'floor' or 'truncate'")


DEFAULT = CalendarConfig()


# Session settings these jobs are tuned for.  A calendar projection of many
# attributes fuses into one large generated method; HotSpot does not compile
# methods above 8000 bytes of bytecode, so the stage would run interpreted.
# With this limit Spark itself falls back to per-expression code generation
# for such a stage only.  AQE coalesces the small shuffles of the calendar
# aggregates and re-plans joins from runtime sizes.
RECOMMENDED_SPARK_SETTINGS = {
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def with_recommended_settings(builder):
    """Apply :data:`RECOMMENDED_SPARK_SETTINGS` to a ``SparkSession.Builder``."""
    for key, value in RECOMMENDED_SPARK_SETTINGS.items():
        builder = builder.config(key, value)
    return builder
