"""Descriptive statistics, distributions and tests.

Everything reduces the table with built-in aggregates. The only Python is the final
p-value of a test, evaluated on the one-row result (Spark has no normal or t CDF).
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from tallyframe.functions import exact_quantiles, safe_divide
from tallyframe.session import materialize, ship_to_workers

# The p-value UDFs run in Python workers; shipping this module by value means workers
# need no installed copy of the package.
ship_to_workers(sys.modules[__name__])


# ---------------------------------------------------------------- p-values


def _log_t_scale(df: float) -> float:
    """Logarithm of the t density at 0. Large ``df`` use the asymptotic series of the gamma
    ratio, as the difference of two huge log-gammas would lose digits."""
    if df > 1000:
        return math.log1p(-1 / (4 * df) + 1 / (32 * df**2) + 5 / (128 * df**3)) - 0.5 * math.log(2 * math.pi)
    return math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t with ``df`` degrees of freedom.

    Integrates the density beyond |t| by double-exponential quadrature (Takahasi and Mori,
    1974): with u = |t| + exp(pi/2 sinh x) an even grid in x suits heavy and light tails.
    """
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    if t == 0:
        return 1.0
    scale, step, terms = _log_t_scale(df), 1 / 64, []
    for i in range(-320, 385):
        x = i * step
        distance = math.exp(math.pi / 2 * math.sinh(x))
        ratio = (abs(t) + distance) / math.sqrt(df)
        log_density = scale - (df + 1) / 2 * (math.log1p(ratio * ratio) if ratio < 1e100 else 2 * math.log(ratio))
        terms.append(math.exp(log_density) * distance * math.pi / 2 * math.cosh(x) if log_density > -745 else 0.0)
    return min(1.0, 2 * step * math.fsum(terms))


def normal_two_sided_p(z: float | None) -> float | None:
    if z is None or math.isnan(z):
        return None
    return math.erfc(abs(z) / math.sqrt(2.0))


@pandas_udf(DoubleType())
def t_p_value(t: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series(
        [t_two_sided_p(None if pd.isna(a) else float(a), None if pd.isna(b) else float(b)) for a, b in zip(t, df)],
        dtype="float64",
    )


def chi2_upper_p(x: float | None, df: float | None) -> float | None:
    """Upper tail of the chi-square distribution with whole ``df``, by its finite series
    (Abramowitz and Stegun 26.4.4 and 26.4.5), summed from logarithms."""
    if x is None or df is None or df < 1:
        return None
    if x <= 0:
        return 1.0
    half, odd = x / 2, int(df) % 2
    powers = np.arange(int(df) // 2) + odd / 2
    logs = powers * math.log(half) - half - np.concatenate([[0.0], np.cumsum(np.log(powers[1:]))]) if len(powers) else powers
    start = math.lgamma(1.5) if odd else 0.0
    series = math.fsum(np.exp(logs - start))
    return min(1.0, series + (math.erfc(math.sqrt(half)) if odd else 0.0))


@pandas_udf(DoubleType())
def chi2_p_value(x: pd.Series, df: pd.Series) -> pd.Series:
    return pd.Series([None if pd.isna(a) else chi2_upper_p(float(a), float(b)) for a, b in zip(x, df)], dtype="float64")


@pandas_udf(DoubleType())
def normal_p_value(z: pd.Series) -> pd.Series:
    return pd.Series([normal_two_sided_p(None if pd.isna(a) else float(a)) for a in z], dtype="float64")


# ---------------------------------------------------------------- summaries


def pearson(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are present; NULL when n < 2 or a side is constant
    (Spark's corr would divide by zero)."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    both = xc.isNotNull() & yc.isNotNull()
    xd, yd = F.when(both, xc.cast("double")), F.when(both, yc.cast("double"))
    return safe_divide(F.regr_sxy(yd, xd), F.sqrt(F.regr_sxx(yd, xd) * F.regr_syy(yd, xd)))


def pair_count(x: str, y: str) -> Column:
    return F.count_if(F.col(x).isNotNull() & F.col(y).isNotNull())


def adjusted_skew(col: Column) -> Column:
    """Bias-adjusted sample skewness sqrt(n(n-1))/(n-2) * m3 / m2^1.5 (Spark's skewness is
    the biased m3 / m2^1.5). NULL when n < 3 or m2 = 0."""
    n = F.count(col).cast("double")
    g1 = F.skewness(col)
    return F.when((n >= 3) & (F.var_pop(col) > 0), g1 * F.sqrt(n * (n - 1)) / (n - 2))


def moment_summary(df: DataFrame, cols: Sequence[str], name: str = "variable") -> DataFrame:
    """n, mean, exact median, sample std, min, max and adjusted skew per column."""
    exprs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        exprs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"mu{i}"),
            exact_quantiles(x, [0.5])[0].alias(f"md{i}"),
            F.stddev_samp(x).alias(f"sd{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            adjusted_skew(x).alias(f"sk{i}"),
        ]
    agg = df.agg(*exprs)
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias(name),
                        F.col(f"n{i}").cast("long").alias("n"),
                        F.col(f"mu{i}").alias("mean"),
                        F.col(f"md{i}").alias("median"),
                        F.col(f"sd{i}").alias("std"),
                        F.col(f"lo{i}").alias("min"),
                        F.col(f"hi{i}").alias("max"),
                        F.col(f"sk{i}").alias("skew"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        )
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """(var_x, var_y, n, r) for every ordered pair, diagonal included.

    Each row is unpivoted into one (pair, x, y) row per unordered pair, with x and y kept
    only where both are present; one grouped aggregate of four terms then serves every
    pair (partial aggregates combine map-side into one row per pair). r is symmetric, so
    the off-diagonal results are mirrored rather than recomputed. A single wide aggregate
    with four terms per pair compiles far slower for many variables."""
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    rows = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(a).alias("var_x"),
                        F.lit(b).alias("var_y"),
                        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(a).cast("double")).alias("_x"),
                        F.when(F.col(a).isNotNull() & F.col(b).isNotNull(), F.col(b).cast("double")).alias("_y"),
                    )
                    for a, b in pairs
                ]
            )
        )
    )
    grouped = rows.groupBy("var_x", "var_y").agg(
        F.count("_x").alias("n"),
        safe_divide(F.regr_sxy("_y", "_x"), F.sqrt(F.regr_sxx("_y", "_x") * F.regr_syy("_y", "_x"))).alias("_r"),
    ).select("var_x", "var_y", F.col("n").cast("long").alias("n"), F.when(F.col("n") >= 2, F.col("_r")).alias("r"))
    same = F.struct(F.col("var_x").alias("var_x"), F.col("var_y").alias("var_y"), "n", "r")
    swapped = F.struct(F.col("var_y").alias("var_x"), F.col("var_x").alias("var_y"), "n", "r")
    both = F.when(F.col("var_x") == F.col("var_y"), F.array(same)).otherwise(F.array(same, swapped))
    return grouped.select(F.inline(both))


def value_counts(df: DataFrame, col: str, *by: str) -> DataFrame:
    """(_x, _c): each non-NULL value of ``col`` as double with its row count (within ``by``), written once to
    the checkpoint folder. Distributions below are computed from this table, whose size is
    the number of distinct values, and read the input once."""
    x = F.col(col).cast("double")
    counts = df.select(*by, x.alias("_x")).where(F.col("_x").isNotNull()).groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    return materialize(counts, df.sparkSession, "value_counts")


def equal_width_histogram(df: DataFrame, col: str, bins: int, by: str | None = None, levels: Sequence = ()) -> DataFrame:
    """(bin, bin_lo, bin_hi, n) over [min, max] in ``bins`` equal widths, the last bin
    closed on the right, empty bins included; one bin when min = max. With ``by``, rows are
    counted for each of its ``levels`` over the same bins.

    Bins are counted from the distinct values and their counts; bounds are a one-row
    aggregate broadcast to them, and the bin spine is generated from that row."""
    groups = [by] if by else []
    vals = value_counts(df, col, *groups)
    bounds = vals.agg(F.min("_x").alias("_lo"), F.max("_x").alias("_hi")).withColumn(
        "_nb", F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.lit(bins))
    ).where(F.col("_lo").isNotNull())
    width = (F.col("_hi") - F.col("_lo")) / F.col("_nb")

    def edge(k: Column) -> Column:
        return F.col("_lo") + k * (F.col("_hi") - F.col("_lo")) / F.col("_nb")

    # The quotient can round a value that equals an edge into the wrong bin, so it is held
    # against the edges that are reported.
    near = F.floor((F.col("_x") - F.col("_lo")) / width).cast("int")
    held = near + F.when(F.col("_x") < edge(near), -1).when(F.col("_x") >= edge(near + 1), 1).otherwise(0)
    binned = vals.crossJoin(F.broadcast(bounds)).select(
        F.when(F.col("_lo") == F.col("_hi"), F.lit(1)).otherwise(F.least(held + 1, F.col("_nb"))).alias("bin"), "_c", *groups
    )
    counts = binned.groupBy(*groups, "bin").agg(F.sum("_c").alias("n"))
    spine = bounds.select(
        "_lo", "_hi", "_nb", F.explode(F.sequence(F.lit(1), F.col("_nb"))).alias("bin")
    ).select(
        "bin",
        edge(F.col("bin") - 1).alias("bin_lo"),
        F.when(F.col("bin") == F.col("_nb"), F.col("_hi"))
        .otherwise(edge(F.col("bin")))
        .alias("bin_hi"),
    )
    if by:
        spine = spine.withColumn(by, F.explode(F.array(*map(F.lit, levels))))
    return spine.join(counts, [*groups, "bin"], "left").select(
        *groups,
        F.col("bin").cast("int"), "bin_lo", "bin_hi", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def gaussian_kde_grid(df: DataFrame, col: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density with Scott's bandwidth s * n^(-1/5) on ``points`` even grid
    points from min to max.

    Values are reduced to (value, count) once; n, s and the range come from that table, and
    the density is its cross product with the broadcast grid, so the work grows with
    distinct values x grid points, not rows x grid points."""
    counts = value_counts(df, col)
    # Sample standard deviation from weighted moments about the minimum (shifting keeps the
    # sums small and the subtraction well conditioned).
    stats_row = counts.agg(
        F.sum("_c").cast("double").alias("_n"),
        F.min("_x").alias("_lo"),
        F.max("_x").alias("_hi"),
    )
    centered = counts.crossJoin(F.broadcast(stats_row)).agg(
        F.first("_n").alias("_n"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        safe_divide(F.sum(F.col("_c") * F.col("_x")), F.first("_n")).alias("_mean"),
    )
    spread = counts.crossJoin(F.broadcast(centered)).agg(
        F.first("_n").alias("_n"),
        F.first("_lo").alias("_lo"),
        F.first("_hi").alias("_hi"),
        F.sqrt(safe_divide(F.sum(F.col("_c") * (F.col("_x") - F.col("_mean")) ** 2), F.first("_n") - 1)).alias("_s"),
    ).withColumn("_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2)))
    grid = spread.select(
        "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point_no")
    ).select(
        "point_no",
        "_n",
        "_h",
        (F.col("_lo") + (F.col("point_no") - 1) * (F.col("_hi") - F.col("_lo")) / F.lit(float(max(points - 1, 1)))).alias("x"),
    )
    z = safe_divide(F.col("x") - F.col("_x"), F.col("_h"))
    phi = F.exp(F.lit(-0.5) * z * z) / F.lit(math.sqrt(2.0 * math.pi))
    dens = counts.crossJoin(F.broadcast(grid)).groupBy("point_no", "x", "_n", "_h").agg(
        F.sum(F.col("_c") * phi).alias("_sum")
    )
    return dens.select(
        F.col("point_no").cast("int"), "x", safe_divide(F.col("_sum"), F.col("_n") * F.col("_h")).alias("density")
    )


def density_curves(values: DataFrame, by: Sequence[str], col: str, bandwidths: DataFrame, low: float, high: float, points: int = 200) -> DataFrame:
    """(*by, point_no, x, density): a Gaussian density for each group on one even grid.

    ``bandwidths`` has a ``bandwidth`` for some or all columns of ``by``; density is NULL where it is 0
    or missing. Each value is shared out between the two nearest bins, a tenth of the bandwidth
    wide, and only bins are spread over the grid. So the work after one pass over the values
    does not grow with them, and a density is off by less than 0.2 % of the curve's maximum.
    """
    by = list(by)
    keys = [c for c in bandwidths.columns if c != "bandwidth"]
    usable = F.when(F.col("bandwidth") > 0, F.col("bandwidth")).alias("_h")
    x = F.col(col).cast("double")
    rows = values.where(x.isNotNull()).join(bandwidths.select(*keys, usable), keys, "left")
    place = F.coalesce((x - F.lit(low)) * 10 / F.col("_h"), F.lit(0.0))
    near = F.floor(place)
    shares = F.array(F.struct(near.alias("_bin"), (near + 1 - place).alias("_w")), F.struct((near + 1).alias("_bin"), (place - near).alias("_w")))
    bins = rows.select(*by, "_h", F.inline(shares)).groupBy(*by, "_h", "_bin").agg(F.sum("_w").alias("_w"))
    bins = materialize(bins, values.sparkSession, "density_bins")

    # A bin reaches the grid points within eight bandwidths; further off the kernel is below 1e-13.
    step = (high - low) / (points - 1)
    centre = F.col("_bin") * F.col("_h") / 10
    first, last = F.lit(1), F.lit(points)
    if step > 0:
        first = F.greatest(first, F.ceil((centre - 8 * F.col("_h")) / step) + 1)
        last = F.least(last, F.floor((centre + 8 * F.col("_h")) / step) + 1)
    reached = bins.where(F.col("_h").isNotNull() & (first <= last)).select(*by, "_h", "_w", centre.alias("_c"), F.explode(F.sequence(first.cast("int"), last.cast("int"))).alias("point_no"))
    z = ((F.col("point_no") - 1) * F.lit(step) - F.col("_c")) / F.col("_h")
    sums = reached.groupBy(*by, "point_no").agg(F.sum(F.col("_w") * F.exp(z * z * -0.5)).alias("_sum"))
    curves = bins.groupBy(*by, "_h").agg(F.sum("_w").alias("_n")).withColumn("point_no", F.explode(F.sequence(F.lit(1), F.lit(points))))
    density = F.coalesce("_sum", F.lit(0.0)) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    at = F.when(F.col("point_no") == points, F.lit(high)).otherwise(F.lit(low) + (F.col("point_no") - 1) * F.lit(step))
    return curves.join(sums, [*by, "point_no"], "left").select(*by, "point_no", at.alias("x"), density.alias("density"))


def boxplot_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Per group: n, exact q1/median/q3, whiskers at the furthest values inside the 1.5 IQR
    fences, and the count outside.

    The rows are reduced once to (group, value, count), written to the checkpoint folder;
    quartiles (``percentile`` with the counts as frequencies), whiskers and outlier counts
    are then taken from that table, so the input is read once."""
    x = F.col(col).cast("double")
    counts = materialize(
        df.select(F.col(by), x.alias("_x"))
        .where(F.col(by).isNotNull() & F.col("_x").isNotNull())
        .groupBy(by, "_x")
        .agg(F.count(F.lit(1)).alias("_c")),
        df.sparkSession,
        "group_value_counts",
    )
    q = counts.groupBy(by).agg(
        F.percentile("_x", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("_c")).alias("_q")
    ).select(
        by,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumns(
        {
            "_lo": F.col("q1") - 1.5 * (F.col("q3") - F.col("q1")),
            "_hi": F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")),
        }
    )
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    return (
        counts.join(q, by)
        .groupBy(by, "q1", "median", "q3")
        .agg(
            F.sum("_c").cast("long").alias("n"),
            F.min(F.when(inside, F.col("_x"))).alias("whisker_low"),
            F.max(F.when(inside, F.col("_x"))).alias("whisker_high"),
            F.coalesce(F.sum(F.when(~inside, F.col("_c"))), F.lit(0)).cast("long").alias("n_outliers"),
        )
        .select(by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers")
    )
