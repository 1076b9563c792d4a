import datetime as dt

from pyspark.sql import functions as F

from ledgerlens.functions import calendar


def test_period_bounds_and_formatting(spark):
    df = spark.createDataFrame([("2024-1-5", None), ("2024-01-08", "2024-01-15"), ("2024-02-30", None)],
                               "s string, e string")
    start, end = calendar.period_bounds(F.col("s"), F.col("e"))
    rows = df.select(start.alias("start"), end.alias("end"), calendar.format_day(start).alias("txt")).collect()
    assert (rows[0].start, rows[0].end, rows[0].txt) == (dt.date(2024, 1, 5), dt.date(2024, 1, 6), "2024-01-05")
    assert rows[1].end == dt.date(2024, 1, 15)
    assert rows[2].start is None


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 7),), (dt.date(2024, 1, 8),), (dt.date(2024, 1, 14),)], "d date")
    got = [r.w for r in df.select(calendar.week_start(F.col("d")).alias("w")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 8), dt.date(2024, 1, 8)]


def test_trailing_series_shape(spark):
    rows = calendar.trailing_series(spark, "2024-01-11").collect()
    days = [r for r in rows if r.grain == "day"]
    weeks = [r for r in rows if r.grain == "week"]
    assert [r.period_start for r in days][0] == dt.date(2024, 1, 5) and len(days) == 7
    assert weeks[-1].period_start == dt.date(2024, 1, 8) and weeks[0].period_start == dt.date(2023, 12, 11)
