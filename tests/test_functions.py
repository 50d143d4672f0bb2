"""Column helpers on small hand-built rows, including odd inputs."""

from __future__ import annotations

from pyspark.sql import functions as F

from tallyframe.functions import (
    exact_quantiles,
    normalize_text,
    parse_iso_date,
    parse_log_time,
    round_half_even,
    safe_divide,
    to_number,
)


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.5,), (1.5,), (2.5,), (-0.5,), (1.015,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 0)).collect()[:4]]
    assert got == [0.0, 2.0, 2.0, 0.0]
    assert str(df.select(round_half_even("x", 0)).collect()[3][0]) == "0.0"  # no negative zero
    assert df.select(round_half_even("x", 2)).collect()[4][0] == 1.01
    assert df.select(round_half_even("x", 2)).collect()[5][0] is None


def test_to_number_plain_decimals_only(spark):
    values = ["5", " 4.5 ", "1.0", "two", "$9.00", "", "ERROR", "1d", "NaN", "1e5", None, "-3", ".5"]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(to_number("s")).collect()]
    assert got == [5.0, 4.5, 1.0, None, None, None, None, None, None, None, None, -3.0, 0.5]


def test_parse_iso_date_rejects_invalid(spark):
    values = ["2025-01-31", "2025-02-30", "31/12/2025", "2025-1-3", "UNKNOWN", None]
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r[0] for r in df.select(parse_iso_date("s")).collect()]
    assert str(got[0]) == "2025-01-31"
    assert got[1:] == [None, None, None, None, None]


def test_parse_log_time(spark):
    df = spark.createDataFrame([("03/Mar/2025:14:05:09",), ("3/March/2025",), (None,)], "s string")
    got = [r[0] for r in df.select(parse_log_time("s")).collect()]
    assert str(got[0]) == "2025-03-03 14:05:09"
    assert got[1] is None and got[2] is None


def test_normalize_text_strips_unicode_space(spark):
    df = spark.createDataFrame([("\tMobile ",), (" APP　",), (None,)], "s string")
    got = [r[0] for r in df.select(normalize_text("s", lower=True)).collect()]
    assert got == ["mobile", "app", None]


def test_exact_quantiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,), (None,)], "x double")
    q = df.agg(exact_quantiles("x", [0.25, 0.5, 0.75]).alias("q")).collect()[0]["q"]
    assert q == [1.75, 3.0, 5.5]


def test_safe_divide_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    got = [r[0] for r in df.select(safe_divide("a", "b")).collect()]
    assert got == [None, None, 1.5]
    assert df.select(F.lit(1)).count() == 3


def test_work_paths_are_unique_and_below_the_checkpoint_folder(spark):
    from tallyframe.session import checkpoint_root, work_path

    root = checkpoint_root(spark)
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)
