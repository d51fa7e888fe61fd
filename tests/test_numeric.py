"""Exact percentages and rounding on small rows built here."""

from __future__ import annotations

from pyspark.sql import functions as F

from lotlens.functions import mean_hundredths, pct, pct_hundredths, r4


def test_pct_is_exact_half_up(spark):
    df = spark.createDataFrame(
        [(201, 20000), (1, 8), (1, 3), (2, 3), (0, 5), (5, 5), (3, 0), (10001, 20002)], "a long, b long"
    )
    got = [r[0] for r in df.select(pct(F.col("a"), F.col("b"))).collect()]
    # 1/8 = 12.5 exactly; 10001/20002 = 50.0 exactly
    assert got == [1.01, 12.5, 33.33, 66.67, 0.0, 100.0, None, 50.0]


def test_half_hundredth_rounds_up(spark):
    # 1/16 = 6.25 and 1/400 = 0.25 exactly; 1/800 = 0.125 rounds to 0.13
    df = spark.createDataFrame([(1, 16), (1, 400), (1, 800)], "a long, b long")
    got = [r[0] for r in df.select(pct_hundredths(F.col("a"), F.col("b"))).collect()]
    assert got == [625, 25, 13]


def test_mean_of_hundredths(spark):
    df = spark.createDataFrame([(10000 + 10000 + 5000, 3), (3333 + 6667, 2), (1, 2)], "s long, n long")
    got = [r[0] for r in df.select(mean_hundredths(F.col("s"), F.col("n"))).collect()]
    assert got == [8333, 5000, 1]


def test_r4_rounds_through_decimal(spark):
    df = spark.createDataFrame(
        [(1.00005,), (-0.33333333,), (None,), (float("inf"),), (2.0,)], "x double"
    )
    got = [r[0] for r in df.select(r4(F.col("x"))).collect()]
    assert got == [1.0001, -0.3333, None, None, 2.0]
