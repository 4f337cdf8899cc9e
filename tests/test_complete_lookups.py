"""Streams see every file and every year; dimensions use one calendar; updates keep other rows."""

import os
import shutil
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bizcal.config import DEFAULT
from bizcal.operators import tables as OP
from bizcal.operators.dimension import build_date_dimension
from bizcal.operators.holidays import default_rules
from bizcal.sources.spine import date_spine
from bizcal.streaming.jobs import enrich_visits, read_stream, stream_holidays


def test_stream_loads_a_file_much_older_than_the_newest(spark, sf001, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    source = f"{sf001}/service_visits.parquet"
    for name, days in (("new", 0), ("old", 20)):
        shutil.copy(source, feed / f"{name}.parquet")
        os.utime(feed / f"{name}.parquet", (1.7e9 - days * 86400,) * 2)
        query = (read_stream(spark, str(feed), "service_visits").select("visit_id").writeStream.format("parquet")
                 .option("checkpointLocation", str(tmp_path / "state")).trigger(availableNow=True).start(str(tmp_path / "out")))
        query.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "out")).count() == 2 * spark.read.parquet(source).count()


def test_stream_knows_holidays_of_any_year(spark, sf001):
    visit = spark.read.parquet(f"{sf001}/service_visits.parquet").limit(1)
    for day, holiday in (("2150-07-01", True), ("1801-07-01", True), ("2150-07-08", False)):
        dated = visit.withColumn("visit_ts", F.lit(f"{day} 10:00:00").cast("timestamp_ntz"))
        assert enrich_visits(dated, stream_holidays(spark)).first().IsHoliday is holiday


def test_dimension_uses_the_rules_of_its_own_calendar(spark):
    own = default_rules(spark)
    rules = own.union(own.withColumn("calendar_code", F.lit("XX")).select(own.columns))
    spine = date_spine(spark, "2021-01-01", 1)
    want = build_date_dimension(spine).filter("IsHoliday").count()
    for config in (DEFAULT, replace(DEFAULT, calendar_code="XX")):
        built = build_date_dimension(spine, config, rules)
        assert (built.count(), built.filter("IsHoliday").count()) == (365, want)
    with pytest.raises(ValueError, match="no holiday rules"):
        build_date_dimension(spine, replace(DEFAULT, calendar_code="XX"))


def test_unmatched_rows_keep_label_and_flag(spark):
    df = spark.createDataFrame([(1, "old", True), (2, "old", True), (3, None, False)], "k int, label string, hit boolean")
    out = OP.label_first_match(df, [("new", F.col("k") == 2)], "label", "hit")
    assert sorted(map(tuple, out.collect())) == [(1, "old", True), (2, "new", True), (3, None, False)]


def test_value_that_rounds_out_of_range_fails(spark):
    schema = T.StructType([T.StructField("h", T.DecimalType(5, 2))])
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(Exception, match="does not fit"):
            OP.conform_schema(spark.createDataFrame([(999.999,)], "h double"), schema).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
