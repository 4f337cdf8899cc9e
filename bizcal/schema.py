"""Declared schemas: the date dimension and the source tables.

Sources are read with these schemas rather than inferred ones, so a file whose
columns do not match fails the read instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 40 columns of the date dimension, in output order.
DIMENSION_COLUMNS: list[tuple[str, T.DataType, bool]] = [
    ("DateKey", T.IntegerType(), False),
    ("DT", T.DateType(), False),
    ("Day", T.ByteType(), False),
    ("DaySuffix", T.StringType(), False),
    ("Weekday", T.ByteType(), False),
    ("WeekDayName", T.StringType(), False),
    ("IsWeekend", T.BooleanType(), False),
    ("IsHoliday", T.BooleanType(), False),
    ("HolidayText", T.StringType(), True),
    ("DOWInMonth", T.ByteType(), False),
    ("DayOfYear", T.ShortType(), False),
    ("WeekOfMonth", T.ByteType(), False),
    ("WeekOfYear", T.ByteType(), False),
    ("ISOWeekOfYear", T.ByteType(), False),
    ("Month", T.ByteType(), False),
    ("MonthName", T.StringType(), False),
    ("Quarter", T.ByteType(), False),
    ("QuarterName", T.StringType(), False),
    ("Year", T.IntegerType(), False),
    ("MMYYYY", T.StringType(), False),
    ("MonthYear", T.StringType(), False),
    ("FirstDayOfMonth", T.DateType(), False),
    ("LastDayOfMonth", T.DateType(), False),
    ("FirstDayOfQuarter", T.DateType(), False),
    ("LastDayOfQuarter", T.DateType(), False),
    ("FirstDayOfYear", T.DateType(), False),
    ("LastDayOfYear", T.DateType(), False),
    ("FirstDayOfNextMonth", T.DateType(), False),
    ("FirstDayOfNextYear", T.DateType(), False),
    ("FiscalYear", T.IntegerType(), False),
    ("FiscalMonth", T.ByteType(), False),
    ("FiscalQuarter", T.ByteType(), False),
    ("FiscalQuarterLabel", T.StringType(), False),
    ("PayPeriodLabel", T.StringType(), False),
    ("WeekName", T.StringType(), False),
    ("WeekType", T.StringType(), True),
    ("LastDayOfPayPeriod", T.DateType(), True),
    ("FirstDayOfPayPeriod", T.DateType(), True),
    ("FirstDayOfWeek", T.DateType(), True),
    ("LastDayOfWeek", T.DateType(), True),
]

DIMENSION_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable) for n, t, nullable in DIMENSION_COLUMNS]
)

# Declared text lengths of the dimension, in characters.
DIMENSION_MAX_LENGTHS: dict[str, int] = {
    "DaySuffix": 2,
    "WeekDayName": 10,
    "MonthName": 10,
    "QuarterName": 6,
    "MMYYYY": 6,
    "MonthYear": 7,
    "HolidayText": 64,
    "FiscalQuarterLabel": 20,
    "PayPeriodLabel": 20,
    "WeekName": 20,
}


# Spark types by their SQL names, for declaring schemas as "name TYPE" lists.
_TYPES = {
    "BIGINT": T.LongType(),
    "INT": T.IntegerType(),
    "SMALLINT": T.ShortType(),
    "TINYINT": T.ByteType(),
    "DOUBLE": T.DoubleType(),
    "STRING": T.StringType(),
    "DATE": T.DateType(),
    "BOOLEAN": T.BooleanType(),
    "TIMESTAMP_NTZ": T.TimestampNTZType(),
    "DECIMAL(5,2)": T.DecimalType(5, 2),
}


def struct_of(spec: str) -> T.StructType:
    """A nullable StructType from ``"name TYPE, name TYPE"``."""
    fields = []
    for part in spec.split(", "):
        name, type_name = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _TYPES[type_name.strip()], True))
    return T.StructType(fields)


SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "offices": struct_of(
        "office_id BIGINT, office_name STRING, calendar_code STRING, region_no INT, "
        "opened_on DATE, closed_on DATE"
    ),
    "holiday_rules": struct_of(
        "rule_id BIGINT, calendar_code STRING, kind STRING, holiday_name STRING, "
        "month INT, day INT, weekday INT, nth INT, easter_offset INT, from_year INT, "
        "to_year INT, saturday_shift INT, sunday_shift INT"
    ),
    "holiday_overrides": struct_of(
        "override_id BIGINT, calendar_code STRING, holiday_date DATE, label STRING, "
        "action STRING, entered_ts TIMESTAMP_NTZ, entered_by STRING"
    ),
    "calendar_specs": struct_of(
        "spec_id BIGINT, spec_name STRING, start_date DATE, years INT, "
        "fiscal_start_month INT, pay_length INT, pay_anchor DATE, calendar_code STRING"
    ),
    "employees": struct_of(
        "employee_id BIGINT, employee_code STRING, office_id BIGINT, hired_on DATE, "
        "ended_on DATE, status STRING"
    ),
    "timesheet_entries": struct_of(
        "entry_id BIGINT, version INT, employee_id BIGINT, office_id BIGINT, "
        "work_date DATE, pay_code STRING, hours DOUBLE, submitted_ts TIMESTAMP_NTZ, "
        "comment STRING"
    ),
    "service_visits": struct_of(
        "visit_id BIGINT, office_id BIGINT, client_id BIGINT, service_code STRING, "
        "channel STRING, visit_ts TIMESTAMP_NTZ, loaded_ts TIMESTAMP_NTZ, "
        "wait_minutes INT, outcome STRING, notes STRING"
    ),
    "orders": struct_of(
        "o_orderkey BIGINT, o_custkey BIGINT, o_orderstatus STRING, o_totalprice DOUBLE, "
        "o_orderdate TIMESTAMP_NTZ, o_orderpriority STRING"
    ),
    "lineitem": struct_of(
        "l_orderkey BIGINT, l_partkey BIGINT, l_suppkey BIGINT, l_linenumber INT, "
        "l_quantity DOUBLE, l_extendedprice DOUBLE, l_discount DOUBLE, l_tax DOUBLE, "
        "l_returnflag STRING, l_linestatus STRING, l_shipdate TIMESTAMP_NTZ"
    ),
    "events": struct_of(
        "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, "
        "value DOUBLE, props STRING"
    ),
}

HOLIDAY_RULES_SCHEMA = SOURCE_SCHEMAS["holiday_rules"]
SOURCE_SCHEMAS["local_holiday_rules"] = HOLIDAY_RULES_SCHEMA
SOURCE_SCHEMAS["planned_offices"] = struct_of("office_id BIGINT, office_name STRING, calendar_code STRING, opens_on DATE")
