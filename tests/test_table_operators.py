"""General table operators on small rows built here, odd rows included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizcal.functions.table_functions import register_all
from bizcal.operators import tables as OP
from bizcal.sources.spine import date_spine, request_spine, spine_for

D = dt.date


def test_update_where_sees_old_row_and_ignores_null_condition(spark):
    df = spark.createDataFrame([(1, 10, True), (2, 20, None), (3, 30, False)], "k int, v int, c boolean")
    out = OP.update_where(df, {"v": F.col("v") + F.col("k")}, F.col("c"))
    assert {r.k: r.v for r in out.collect()} == {1: 11, 2: 20, 3: 30}


def test_add_columns_types_and_defaults(spark):
    out = OP.add_columns(spark.range(1), {"WeekType": ("string", None), "Label": ("string", "")})
    r = out.first()
    assert r.WeekType is None and r.Label == "" and dict(out.dtypes)["WeekType"] == "string"


def test_label_first_match(spark):
    df = spark.createDataFrame([(1, True, True), (2, False, True), (3, False, False), (4, None, None)],
                               "k int, a boolean, b boolean")
    out = OP.label_first_match(df, [("first", F.col("a")), ("second", F.col("b"))], "label", "hit")
    assert {r.k: (r.label, r.hit) for r in out.collect()} == {
        1: ("first", True), 2: ("second", True), 3: (None, False), 4: (None, False)
    }


def test_conform_schema_fails_on_overflow_instead_of_null(spark):
    schema = T.StructType([T.StructField("v", T.ShortType()), T.StructField("h", T.DecimalType(5, 2))])
    ok = spark.createDataFrame([(1, 7.25), (None, None)], "v int, h double")
    assert [tuple(r) for r in OP.conform_schema(ok, schema).collect()][0][1] == pytest.approx(7.25)
    for bad in ([(40000, 1.0)], [(1, 1000.0)]):
        with pytest.raises(Exception):
            OP.conform_schema(spark.createDataFrame(bad, "v int, h double"), schema).collect()


def test_check_constraints_counts_every_rule(spark):
    df = spark.createDataFrame([(1, "a"), (1, "abc"), (2, None)], "k int, s string")
    out = OP.check_constraints(
        df,
        {"dup": OP.duplicate_count("k"), "null_s": OP.not_null_count("s"), "long_s": OP.too_long_count("s", 2),
         "never": F.count_if(F.lit(False))},
    )
    assert {r.rule_name: (r.violations, r.checked_rows) for r in out.collect()} == {
        "dup": (1, 3), "null_s": (1, 3), "long_s": (1, 3), "never": (0, 3)
    }


def test_update_from_keeps_unmatched_rows(spark):
    target = spark.createDataFrame([(D(2021, 1, 1), True, "A"), (D(2021, 1, 2), False, None)],
                                   "DT date, IsHoliday boolean, HolidayText string")
    source = spark.createDataFrame([(D(2021, 1, 2), "add", "New")], "DT date, action string, label string")
    out = OP.update_from(target, source, ["DT"], {"IsHoliday": F.col("src_action") == "add",
                                                  "HolidayText": F.col("src_label")})
    assert {r.DT: (r.IsHoliday, r.HolidayText) for r in out.collect()} == {
        D(2021, 1, 1): (True, "A"), D(2021, 1, 2): (True, "New")
    }


def test_first_n_numbered_is_a_total_order(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(10)], "v int, k int")
    out = OP.first_n_numbered(df, [F.col("v").desc(), F.col("k")], 4, "rank").orderBy("rank").collect()
    assert [(r.rank, r.k) for r in out] == [(1, 2), (2, 5), (3, 8), (4, 1)]


def test_spines(spark):
    assert date_spine(spark).count() == 10957
    df = spark.createDataFrame([(D(2003, 5, 5),), (D(2004, 2, 1),), (None,)], "d date")
    s = spine_for(df, "d")
    assert s.count() == 366 + 365 and s.agg(F.min("DT")).first()[0] == D(2003, 1, 1)
    empty = spark.createDataFrame([(None,)], "d date")
    assert spine_for(empty, "d").count() == 0
    req = spark.createDataFrame([(1, D(2008, 2, 29), 4), (2, D(2008, 2, 29), 1)], "id int, s date, y int")
    ends = {r.id: (r.n, r.last) for r in request_spine(req, "s", "y", "id").groupBy("id").agg(
        F.count("*").alias("n"), F.max("DT").alias("last")).collect()}
    assert ends[1][1] == D(2012, 2, 28) and ends[2][1] == D(2009, 2, 27)


def test_cross_spine_grid(spark):
    keys = spark.createDataFrame([("a",), ("b",)], "k string")
    assert OP.cross_spine(keys, D(2024, 1, 1), D(2024, 1, 31)).count() == 62


def test_sql_table_functions(spark):
    register_all(spark)
    rows = spark.sql("SELECT * FROM easter_holidays(2008)").collect()
    assert [(r.DT, r.HolidayName) for r in rows] == [
        (D(2008, 3, 21), "Good Friday"), (D(2008, 3, 23), "Easter Sunday"), (D(2008, 3, 24), "Easter Monday")
    ]
    r = spark.sql("SELECT * FROM pay_period(DATE'2004-12-25', 28, DATE'2004-12-26')").first()
    assert (r.PeriodStartDate, r.PeriodEndDate) == (D(2004, 12, 26), D(2005, 1, 22))
    with pytest.raises(Exception):
        spark.sql("SELECT * FROM pay_period(DATE'2004-12-25', 0, DATE'2004-12-26')").collect()


def test_cross_apply_pairs_rows_with_table_function_rows(spark):
    register_all(spark)
    # Odd rows: a repeated year and a NULL year.
    years = spark.createDataFrame([(2008,), (2021,), (2021,), (None,)], "y int")
    out = OP.cross_apply(years, "easter_holidays", ["y"], on="f.HolidayName <> 'Good Friday'")
    rows = [(r.y, r.DT, r.HolidayName) for r in out.collect()]
    # A NULL year still gets the function's rows, with NULL dates.
    assert sorted(r[2] for r in rows if r[0] is None) == ["Easter Monday", "Easter Sunday"]
    assert all(r[1] is None for r in rows if r[0] is None)
    got = sorted(r for r in rows if r[0] is not None)
    assert got == [
        (2008, D(2008, 3, 23), "Easter Sunday"), (2008, D(2008, 3, 24), "Easter Monday"),
        (2021, D(2021, 4, 4), "Easter Sunday"), (2021, D(2021, 4, 4), "Easter Sunday"),
        (2021, D(2021, 4, 5), "Easter Monday"), (2021, D(2021, 4, 5), "Easter Monday"),
    ]
