import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from carestar.functions import boundary_diff, clean_trailing_cr, contains_ci, date_key, div_round2, same_text


def ts(s):
    return dt.datetime.fromisoformat(s)


def test_boundary_diff_counts_crossed_boundaries(spark):
    df = spark.createDataFrame(
        [(ts("2008-01-01 10:59:00"), ts("2008-01-01 11:01:00")),
         (ts("2008-01-01 00:01:00"), ts("2008-01-31 23:59:00")),
         (ts("2008-01-01 23:59:00"), ts("2008-01-02 00:00:00")),
         (ts("2008-03-01 00:00:00"), ts("2008-02-28 12:30:00"))],
        "a timestamp_ntz, b timestamp_ntz")
    got = df.select(boundary_diff("minute", "a", "b").alias("m"), boundary_diff("hour", "a", "b").alias("h"),
                    boundary_diff("day", "a", "b").alias("d")).collect()
    assert [tuple(r) for r in got] == [(2, 1, 0), (44638, 743, 30), (1, 1, 1), (-2130, -36, -2)]


def test_date_key(spark):
    df = spark.createDataFrame([(ts("2008-01-31 23:59:00"),)], "t timestamp_ntz")
    assert df.select(date_key("t")).first()[0] == 20080131


def test_div_round2_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(36,), (-36,), (1446,), (3,), (-3,), (0,)], "n long")
    got = [r[0] for r in df.select(div_round2(F.col("n"), 1440)).collect()]
    assert got == [Decimal("0.03"), Decimal("-0.03"), Decimal("1.00"), Decimal("0.00"), Decimal("0.00"),
                   Decimal("0.00")]
    # 7.2 / 1440 minutes is not representable; 36 / 60 = 0.6 exactly; 3 / 600 = 0.005 rounds up.
    df = spark.createDataFrame([(3,), (-3,)], "n long")
    assert [r[0] for r in df.select(div_round2(F.col("n"), 600)).collect()] == [Decimal("0.01"), Decimal("-0.01")]


def test_text_rules(spark):
    df = spark.createDataFrame([("4019\r", "MICU "), ("40\r19", "micu"), (None, None)], "c string, u string")
    got = df.select(clean_trailing_cr("c").alias("c"), same_text("u", F.lit("MICU")).alias("s"),
                    contains_ci("u", "Icu").alias("i")).collect()
    assert [tuple(r) for r in got] == [("4019", True, True), ("40\r19", True, True), (None, None, False)]
