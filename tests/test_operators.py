"""Operators checked against brute-force versions on small frames built here."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import weekday_rank
from orderlake.functions.draws import uniform, uniform_int
from orderlake.functions.nulls import greatest_strict
from orderlake.functions.times import coerce_epoch, iso_to_ntz, micros_to_ntz, ntz_to_micros
from orderlake.operators.dedup import latest_by_key, newest_first
from orderlake.operators.quantiles import box_plot
from orderlake.operators.ranking import percent_rank_by_value


def test_percent_rank_matches_window(spark):
    weights = [5, 1, 3, 3, 9, 9, 9, 2, 7, 3]
    df = spark.createDataFrame([(i, w) for i, w in enumerate(weights)], "id int, w int")
    ours = {r["id"]: r["pct_rank"] for r in percent_rank_by_value(df, "w").collect()}
    ref = {r["id"]: r["p"] for r in df.select("id", F.percent_rank().over(Window.orderBy("w")).alias("p")).collect()}
    assert ours == ref


def test_percent_rank_single_row_is_zero(spark):
    df = spark.createDataFrame([(1, 10)], "id int, w int")
    assert percent_rank_by_value(df, "w").first()["pct_rank"] == 0.0


def test_box_plot_example(spark):
    df = spark.createDataFrame([("Monday", float(v)) for v in (1, 2, 3, 4, 100)], "day_of_week string, total_price double")
    r = box_plot(df, "day_of_week", "total_price").first()
    assert (r["days"], r["q1"], r["median"], r["q3"], r["low"], r["high"], r["outliers"]) == (5, 2.0, 3.0, 4.0, 1.0, 4.0, 1)


def test_latest_by_key_nulls_first_then_offset(spark):
    rows = [
        ("a", dt.datetime(2020, 1, 1), 1),
        ("a", dt.datetime(2020, 1, 2), 2),
        ("a", None, 3),
        ("b", dt.datetime(2020, 1, 5), 4),
        ("b", dt.datetime(2020, 1, 5), 9),
        ("b", dt.datetime(2020, 1, 5), 9),
    ]
    df = spark.createDataFrame(rows, "k string, c timestamp_ntz, o int")
    out = {r["k"]: r["o"] for r in latest_by_key(df, ["k"], [newest_first("c"), F.col("o").desc()]).collect()}
    assert out == {"a": 3, "b": 9}


def test_greatest_strict_is_null_when_any_input_is(spark):
    df = spark.createDataFrame([(1, 2), (None, 2), (3, None)], "a int, b int")
    assert [r[0] for r in df.select(greatest_strict("a", "b")).collect()] == [2, None, None]


def test_time_conversions_ignore_session_time_zone(spark):
    df = spark.createDataFrame([(1506941793000000, "2017-03-05T12:34:56.123456Z")], "us bigint, iso string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        for tz in ("UTC", "America/Sao_Paulo", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            r = df.select(micros_to_ntz("us").alias("t"), iso_to_ntz("iso").alias("i")).first()
            assert r["t"] == dt.datetime(2017, 10, 2, 10, 56, 33)
            assert r["i"] == dt.datetime(2017, 3, 5, 12, 34, 56, 123456)
            back = df.select(ntz_to_micros(micros_to_ntz("us")).alias("b")).first()["b"]
            assert back == 1506941793000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_coerce_epoch_threshold(spark):
    df = spark.createDataFrame([(930000000000000,), (1506941793000000,), (None,), (-1506941793000000,)], "v bigint")
    out = [r[0] for r in df.select(coerce_epoch("v")).collect()]
    assert out[0] is None and out[2] is None
    assert out[1] == dt.datetime(2017, 10, 2, 10, 56, 33)
    assert out[3] is not None


def test_draws_are_pure_functions_of_their_inputs(spark):
    a = spark.range(1000).select("id", uniform(7, "x", F.col("id")).alias("u"), uniform_int(7, "y", F.col("id"), 1, 6).alias("k"))
    b = spark.range(1000).repartition(13).select("id", uniform(7, "x", F.col("id")).alias("u"), uniform_int(7, "y", F.col("id"), 1, 6).alias("k"))
    assert sorted(a.collect()) == sorted(b.collect())
    stats = a.agg(F.min("u"), F.max("u"), F.min("k"), F.max("k")).first()
    assert 0.0 <= stats[0] and stats[1] < 1.0 and stats[2] == 1 and stats[3] == 6


def test_weekday_rank_orders_monday_first_and_unknown_last(spark):
    names = ["Sunday", "Monday", None, "Friday"]
    df = spark.createDataFrame([(n,) for n in names], "d string")
    assert [r["d"] for r in df.orderBy(weekday_rank("d")).collect()] == ["Monday", "Friday", "Sunday", None]
