"""Shop orders: missing values and outliers, cleaning, the validity funnel, features,
encoding, scaling, sampling and the CSV round trip.

Statistics (medians, quartiles) are exact and come from one aggregate each, broadcast back
as a single row; group statistics are aggregated and joined back, never computed with a
window over raw rows (keys such as channel have two values, so a window would push the
whole table through two tasks).
"""

from __future__ import annotations

import logging
import os
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import (
    exact_quantiles,
    normalize_text,
    round_half_even,
    safe_divide,
)
from tallyframe.operators import features, profile, sampling
from tallyframe.session import materialize, observed, read_table, work_path
from tallyframe.sources import files

log = logging.getLogger(__name__)

NUMERIC_COLUMNS = ["customer_age", "price", "quantity", "amount", "return_amount"]
FUNNEL_RULES = ["missing", "age_range", "quantity", "duplicate", "kept"]

# Level lists of the encoder, in output order.
MEMBERSHIP_ORDER = ["basic", "silver", "gold", "vip"]
REGION_LEVELS = ["Capital", "Coastal", "Highland", "Inland", "Islands"]
CHANNEL_LEVELS = ["app", "web"]
CATEGORY_LEVELS = ["accessory", "bag", "bottom", "outer", "shoes", "top"]
PREMIUM_LEVELS = ["gold", "vip"]
# Region spellings folded into the canonical name.
REGION_ALIASES = {"Capital City": "Capital"}


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "shop_orders")


# ---------------------------------------------------------------- profiles


def missing_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.missing_summary(read_orders(spark, tables_dir))


def describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.describe(read_orders(spark, tables_dir), NUMERIC_COLUMNS)


def iqr_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profile.iqr_outlier_summary(read_orders(spark, tables_dir), NUMERIC_COLUMNS)


def missing_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Channel shares among rows missing amount beside the channel shares of all rows."""
    per = read_orders(spark, tables_dir).groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("amount").isNull()).alias("n_missing")
    )
    totals = per.agg(F.sum("n_rows").alias("_all"), F.sum("n_missing").alias("_all_missing"))
    return per.crossJoin(F.broadcast(totals)).select(
        "channel",
        "n_rows",
        "n_missing",
        round_half_even(F.lit(100.0) * safe_divide("n_rows", "_all"), 2).alias("pct_of_rows"),
        round_half_even(F.lit(100.0) * safe_divide("n_missing", "_all_missing"), 2).alias("pct_of_missing"),
    )


def duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of fully identical rows (NULL equals NULL) with two or more copies."""
    orders = read_orders(spark, tables_dir)
    return (
        orders.groupBy(*orders.columns)
        .agg(F.count(F.lit(1)).alias("n_copies"))
        .where(F.col("n_copies") >= 2)
        .select("order_id", "n_copies")
    )


# ---------------------------------------------------------------- cleaning


def value_counts(orders: DataFrame) -> DataFrame:
    """(name, group, x, n): how often each value of the cleaned columns occurs, amounts by channel
    and prices by category. All statistics of the cleaning come from this one table."""
    age = F.when(F.col("customer_age").between(1, 110), F.col("customer_age"))
    no_group = F.lit(None).cast("string")
    columns = [("customer_age", no_group, age), ("quantity", no_group, F.col("quantity")),
               ("amount", F.col("channel"), F.col("amount")), ("price", F.col("category"), F.col("price"))]
    cells = [F.struct(F.lit(n).alias("name"), g.alias("group"), x.cast("double").alias("x")) for n, g, x in columns]
    values = orders.select(F.inline(F.array(*cells))).where("x is not null")
    return values.groupBy("name", "group", "x").agg(F.count(F.lit(1)).alias("n"))


def clean(orders: DataFrame) -> DataFrame:
    """Ages and quantity outliers to medians, amount outlier flag, amount by channel
    median, price by category median; each statistic taken after the previous step.

    ``orders`` is read twice: to count its values, which are written, and to clean its rows."""
    counts = materialize(value_counts(orders), orders.sparkSession, "order_values")

    def quantiles(name: str, *probs: float):
        return F.percentile(F.when(F.col("name") == name, F.col("x")), F.array(*map(F.lit, probs)), F.col("n"))

    def fence(q: str, side: int):
        return F.col(q)[side] + (3 * side - 1.5) * (F.col(q)[1] - F.col(q)[0])

    stats = counts.agg(
        quantiles("customer_age", 0.5)[0].alias("_age_med"),
        quantiles("quantity", 0.25, 0.75).alias("_qq"),
        quantiles("amount", 0.25, 0.75).alias("_aq"),
    ).select(
        "_age_med", fence("_qq", 0).alias("_q_lo"), fence("_qq", 1).alias("_q_hi"), fence("_aq", 0).alias("_a_lo"), fence("_aq", 1).alias("_a_hi")
    )
    usual = counts.crossJoin(F.broadcast(stats)).where(F.col("x").between(F.col("_q_lo"), F.col("_q_hi")))
    q_med = usual.agg(quantiles("quantity", 0.5)[0].alias("_q_med"))
    medians = counts.groupBy("name", "group").agg(F.percentile("x", F.lit(0.5), F.col("n")).alias("_med"))
    channel_med = medians.where("name = 'amount'").select(F.col("group").alias("channel"), F.col("_med").alias("_ch_med"))
    category_med = medians.where("name = 'price'").select(F.col("group").alias("category"), F.col("_med").alias("_cat_med"))
    with_stats = orders.crossJoin(F.broadcast(stats))
    age = F.when(F.col("customer_age").between(1, 110), F.col("customer_age"))
    q_out = (F.col("quantity") < F.col("_q_lo")) | (F.col("quantity") > F.col("_q_hi"))
    a_out = (F.col("amount") < F.col("_a_lo")) | (F.col("amount") > F.col("_a_hi"))
    out = (
        with_stats.crossJoin(F.broadcast(q_med))
        .join(channel_med, "channel", "left")
        .join(category_med, "category", "left")
        .withColumns(
            {
                "customer_age": F.coalesce(age, F.col("_age_med")).cast("bigint"),
                "quantity": F.when(F.coalesce(q_out, F.lit(False)), F.col("_q_med").cast("bigint")).otherwise(
                    F.col("quantity")
                ),
                "amount_outlier": F.coalesce(a_out, F.lit(False)).cast("int"),
                "amount": F.coalesce(F.col("amount"), F.col("_ch_med")),
                "price": F.coalesce(F.col("price"), F.col("_cat_med")),
            }
        )
    )
    return out.select(*orders.columns, "amount_outlier")


@dataclass
class CleanedOrders:
    cleaned: DataFrame
    missing_before_after: DataFrame
    path: str


def clean_and_write(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> CleanedOrders:
    """Clean, write the cleaned orders, and report NULLs per column before and after."""
    path = output_dir or work_path(spark, "orders_cleaned")
    orders = read_orders(spark, tables_dir)
    gaps = [F.count_if(F.col(c).isNull()).alias(c) for c in orders.columns]
    before, after = Observation("orders_before"), Observation("orders_after")
    clean(orders.observe(before, *gaps)).observe(after, *gaps).write.mode("overwrite").parquet(path)
    missing = [observed(o, orders) for o in (before, after)]
    rows = [(c, *(int(m.get(c) or 0) for m in missing)) for c in orders.columns]
    for row in rows:
        log.info("orders cleaning: %s missing %d before, %d after", *row)
    report = spark.createDataFrame(rows, "column_name string, missing_before long, missing_after long")
    return CleanedOrders(cleaned=spark.read.parquet(path), missing_before_after=report, path=path)


def cleaning(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_and_write(spark, tables_dir).cleaned


def imputation_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moments of amount with no fill, global median, global mean and channel median fills;
    the four variants are sibling columns of one aggregate."""
    orders = read_orders(spark, tables_dir)
    g = orders.agg(
        exact_quantiles("amount", [0.5])[0].alias("_med"), F.avg("amount").alias("_mean")
    )
    ch = orders.groupBy("channel").agg(exact_quantiles("amount", [0.5])[0].alias("_ch_med"))
    variants = {
        "none": F.col("amount"),
        "global_median": F.coalesce("amount", "_med"),
        "global_mean": F.coalesce("amount", "_mean"),
        "channel_median": F.coalesce("amount", "_ch_med"),
    }
    wide = orders.crossJoin(F.broadcast(g)).join(ch, "channel", "left").select(
        *[v.alias(k) for k, v in variants.items()], "_med", "_mean"
    )
    agg = wide.agg(
        F.first("_med").alias("_med"),
        F.first("_mean").alias("_mean"),
        *[
            e
            for k in variants
            for e in (
                F.count_if(F.col(k).isNull()).alias(f"m_{k}"),
                F.avg(k).alias(f"mu_{k}"),
                exact_quantiles(k, [0.5])[0].alias(f"md_{k}"),
                F.stddev_samp(k).alias(f"sd_{k}"),
            )
        ],
    )
    fill = {"none": F.lit(None), "global_median": F.col("_med"), "global_mean": F.col("_mean"), "channel_median": F.lit(None)}
    return profile.long_form(
        agg,
        [
            F.struct(
                F.lit(k).alias("strategy"),
                F.col(f"m_{k}").cast("long").alias("n_missing"),
                F.col(f"mu_{k}").alias("mean"),
                F.col(f"md_{k}").alias("median"),
                F.col(f"sd_{k}").alias("std"),
                fill[k].cast("double").alias("fill_value"),
            )
            for k in variants
        ],
    )


# ---------------------------------------------------------------- validity funnel


def normalize(orders: DataFrame) -> DataFrame:
    """Region stripped with aliases folded, membership lower-cased, channel stripped and
    lower-cased."""
    region = normalize_text("region")
    for alias, canon in REGION_ALIASES.items():
        region = F.when(region == F.lit(alias), F.lit(canon)).otherwise(region)
    return orders.withColumns(
        {
            "region": region,
            "membership": F.lower("membership"),
            "channel": normalize_text("channel", lower=True),
        }
    )


def funnel_rule(age_min: float = 10, age_max: float = 80, qty_max: int = 10):
    """The first rule each row fails, or NULL when it passes the row rules."""
    return (
        F.when(F.col("amount").isNull() | F.col("customer_age").isNull(), F.lit("missing"))
        .when(~((F.col("customer_age") > age_min) & (F.col("customer_age") < age_max)), F.lit("age_range"))
        .when(F.col("quantity") > qty_max, F.lit("quantity"))
    )


@dataclass
class Funnel:
    counts: DataFrame
    kept: DataFrame
    path: str


def filter_funnel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> Funnel:
    """Normalize, then charge each dropped row to the first rule it fails (missing,
    age_range, quantity, then duplicate copies among the rest); write the kept rows.

    One shuffle: rows are grouped by all columns plus their rule, which yields both the
    rule counts and the surplus copies of surviving rows. The counts are observed while the
    kept rows are written, so the funnel is a single job.
    """
    path = output_dir or work_path(spark, "orders_valid")
    normalized = normalize(read_orders(spark, tables_dir))
    cols = normalized.columns
    labeled = normalized.withColumn("_rule", funnel_rule())
    groups = labeled.groupBy(*cols, "_rule").agg(F.count(F.lit(1)).alias("_n"))
    funnel = Observation("orders_funnel")
    watched = groups.observe(
        funnel,
        *[F.sum(F.when(F.col("_rule") == r, F.col("_n")).otherwise(0)).alias(r) for r in FUNNEL_RULES[:3]],
        F.sum(F.when(F.col("_rule").isNull(), F.col("_n") - 1).otherwise(0)).alias("duplicate"),
        F.count_if(F.col("_rule").isNull()).alias("kept"),
    )
    watched.where(F.col("_rule").isNull()).select(*cols).write.mode("overwrite").parquet(path)
    got = observed(funnel, normalized)
    counts = spark.createDataFrame(
        [(i + 1, r, int(got.get(r) or 0)) for i, r in enumerate(FUNNEL_RULES)],
        "position int, rule string, n_rows bigint",
    )
    return Funnel(counts=counts, kept=spark.read.parquet(path), path=path)


def funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_funnel(spark, tables_dir).counts


def valid_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_funnel(spark, tables_dir).kept


def add_amount_features(df: DataFrame) -> DataFrame:
    """amount_log = ln(1 + amount), is_premium (gold, vip), amount_class high/mid/low."""
    return df.withColumns(
        {
            "amount_log": F.log1p("amount"),
            "is_premium": F.coalesce(F.col("membership").isin(*PREMIUM_LEVELS), F.lit(False)).cast("int"),
            "amount_class": features.bucketize("amount", [(100000, "high"), (30000, "mid")], "low"),
        }
    )


def amount_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return add_amount_features(valid_orders(spark, tables_dir)).select(
        "order_id", "amount_log", "is_premium", "amount_class"
    )


def encode_columns():
    return [
        features.ordinal_encode("membership", MEMBERSHIP_ORDER).alias("membership_ord"),
        *features.one_hot("region", REGION_LEVELS, "region"),
        *features.one_hot("channel", CHANNEL_LEVELS, "ch"),
        *features.one_hot("category", CATEGORY_LEVELS, "cat"),
    ]


def encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_orders(spark, tables_dir).select("order_id", *encode_columns())


SCALE_COLUMNS = ["customer_age", "amount", "quantity"]


def robust_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    scaled = features.robust_scale(valid_orders(spark, tables_dir), SCALE_COLUMNS)
    return scaled.select("order_id", *[F.col(f"{c}_scaled").cast("double") for c in SCALE_COLUMNS])


def preprocess_frame(valid: DataFrame) -> DataFrame:
    """Valid rows -> amount features -> encodings -> robust scaling (all columns kept)."""
    featured = add_amount_features(valid)
    encoded = featured.select("*", *encode_columns())
    return features.robust_scale(encoded, SCALE_COLUMNS)


def preprocess(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready orders: funnel, amount features, encodings and robust-scaled numbers."""
    return preprocess_frame(valid_orders(spark, tables_dir))


def shape_summary(df: DataFrame, name: str) -> DataFrame:
    """(table, metric, value) rows: row and column counts, columns of each type, missing cells,
    the five columns that miss most, and mean and std of the numeric columns."""
    nums = profile.numeric_columns(df)
    types = Counter(kind for _, kind in df.dtypes)
    agg = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.array_sort(F.array(*[F.struct((-F.count_if(F.col(c).isNull())).alias("n"), F.lit(c).alias("c")) for c in df.columns])).alias("_gaps"),
        *[F.avg(F.col(c).cast("double")).alias(f"_mu_{c}") for c in nums],
        *[F.stddev_samp(F.col(c).cast("double")).alias(f"_sd_{c}") for c in nums],
    )
    missing = F.aggregate("_gaps", F.lit(0).cast("long"), lambda total, gap: total + gap["n"])
    structs = [
        F.struct(F.lit(name).alias("table"), F.lit("rows").alias("metric"), F.col("_rows").cast("double").alias("value")),
        F.struct(F.lit(name).alias("table"), F.lit("columns").alias("metric"), F.lit(float(len(df.columns))).alias("value")),
        F.struct(F.lit(name).alias("table"), F.lit("missing_cells").alias("metric"), (-missing).cast("double").alias("value")),
    ]
    for kind, n in sorted(types.items()):
        structs.append(F.struct(F.lit(name).alias("table"), F.lit(f"columns:{kind}").alias("metric"), F.lit(float(n)).alias("value")))
    for i in range(min(5, len(df.columns))):
        gap = F.col("_gaps")[i]
        structs.append(F.struct(F.lit(name).alias("table"), F.concat(F.lit("missing:"), gap["c"]).alias("metric"), (-gap["n"]).cast("double").alias("value")))
    for c in nums:
        structs.append(F.struct(F.lit(name).alias("table"), F.lit(f"mean:{c}").alias("metric"), F.col(f"_mu_{c}").alias("value")))
        structs.append(F.struct(F.lit(name).alias("table"), F.lit(f"std:{c}").alias("metric"), F.col(f"_sd_{c}").alias("value")))
    return profile.long_form(agg, structs)


def preprocess_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Before-and-after summary of preprocessing: shapes, missing cells, removed share, new columns
    and the moments of every numeric column of the raw and the processed orders."""
    raw = read_orders(spark, tables_dir)
    processed = preprocess(spark, tables_dir)
    both = shape_summary(raw, "raw").unionByName(shape_summary(processed, "processed"))
    rows = both.where(F.col("metric") == "rows").groupBy().pivot("table", ["raw", "processed"]).agg(F.first("value"))
    removed = rows.select(
        F.lit("change").alias("table"),
        F.lit("removed_pct").alias("metric"),
        (F.lit(100.0) * safe_divide(F.col("raw") - F.col("processed"), F.col("raw"))).alias("value"),
    )
    added = [f"new_column:{c}" for c in processed.columns if c not in raw.columns]
    new = spark.range(1).select(F.lit("change").alias("table"), F.explode(F.array(*map(F.lit, added))).alias("metric"), F.lit(1.0).alias("value"))
    return both.unionByName(removed).unionByName(new)


def seed_stability(spark: SparkSession, tables_dir: str, seeds: tuple[int, int] = (42, 7)) -> DataFrame:
    """Bootstrap the raw orders under two seeds, preprocess each resample and compare rows,
    means, stds, premium rate and amount-class shares side by side.

    The funnel drops duplicate rows, so bootstrap copies are removed again: each processed
    resample keeps only about 63% of the distinct input rows.
    """
    raw = read_orders(spark, tables_dir)
    summaries = []
    for seed in seeds:
        boot = sampling.bootstrap_sample(raw, seed=seed, frac=1.0)
        processed = preprocess_frame(_funnel_kept(boot))
        stats = processed.agg(
            F.count(F.lit(1)).cast("double").alias("rows"),
            F.avg("amount").alias("mean_amount"),
            F.stddev_samp("amount").alias("std_amount"),
            F.avg("customer_age").alias("mean_age"),
            F.stddev_samp("customer_age").alias("std_age"),
            F.avg("is_premium").alias("premium_rate"),
            *[
                F.avg((F.col("amount_class") == cls).cast("double")).alias(f"share_{cls}")
                for cls in ("high", "mid", "low")
            ],
        )
        metrics = [c for c in stats.columns]
        summaries.append(
            profile.long_form(stats, [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(f"seed_{seed}")) for m in metrics])
        )
    a, b = summaries
    ka, kb = f"seed_{seeds[0]}", f"seed_{seeds[1]}"
    return a.join(b, "metric", "full").withColumn("abs_diff", F.abs(F.col(ka) - F.col(kb)))


def _funnel_kept(orders: DataFrame) -> DataFrame:
    normalized = normalize(orders)
    return normalized.where(funnel_rule().isNull()).dropDuplicates()


# ---------------------------------------------------------------- sampling and I/O


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 1000, seed: int = 42) -> DataFrame:
    return sampling.sample_rows(read_orders(spark, tables_dir), n=n, seed=seed)


def channel_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """5 % of the app orders and 1 % of the web orders, with a seed for each."""
    channel = normalize_text("channel", lower=True)
    return sampling.sample_by_group(read_orders(spark, tables_dir), channel, {"app": ("0.05", 3), "web": ("0.01", 4)})


def bootstrap_sample(spark: SparkSession, tables_dir: str, frac: float = 1.0, seed: int = 42) -> DataFrame:
    return sampling.bootstrap_sample(read_orders(spark, tables_dir), seed=seed, frac=frac)


def roundtrip_check(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the valid orders as a CSV folder with a header, read it back, compare."""
    path = output_dir or work_path(spark, "orders_csv")
    valid = valid_orders(spark, tables_dir)
    return files.csv_roundtrip(valid, os.path.join(path, "valid_orders"))


# Reference SQL (DuckDB dialect) for testing the Spark plans.
MISSING_BY_CHANNEL_SQL = """
WITH per AS (
  SELECT channel, count(*) AS n_rows, count(*) FILTER (WHERE amount IS NULL) AS n_missing
  FROM shop_orders GROUP BY channel
)
SELECT channel, n_rows, n_missing,
       round_even(100.0 * n_rows / (SELECT sum(n_rows) FROM per) * 100, 0) / 100 AS pct_of_rows,
       round_even(100.0 * n_missing / nullif((SELECT sum(n_missing) FROM per), 0) * 100, 0) / 100 AS pct_of_missing
FROM per
"""

DESCRIBE_SQL = """
SELECT * FROM (
""" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS std,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50,
       quantile_cont({c}, 0.75) AS q75, CAST(max({c}) AS DOUBLE) AS max FROM shop_orders"""
    for c in NUMERIC_COLUMNS
) + ")"

IQR_OUTLIERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       (SELECT count(*) FROM shop_orders WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS n_outliers,
       round_even(100.0 * (SELECT count(*) FROM shop_orders WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1))
                  / (SELECT count({c}) FROM shop_orders) * 100, 0) / 100 AS outlier_pct
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.75) AS q3 FROM shop_orders)"""
    for c in NUMERIC_COLUMNS
)

DUPLICATE_REPORT_SQL = """
SELECT order_id, count(*) AS n_copies FROM shop_orders
GROUP BY order_id, customer_age, region, membership, channel, category, price, quantity, amount,
         return_amount, ordered_at
HAVING count(*) >= 2
"""

MISSING_SUMMARY_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS n_missing,
       round_even(100.0 * count(*) FILTER (WHERE {c} IS NULL) / count(*) * 100, 0) / 100 AS missing_pct
FROM shop_orders HAVING count(*) FILTER (WHERE {c} IS NULL) > 0"""
    for c in [
        "order_id", "customer_age", "region", "membership", "channel", "category", "price", "quantity", "amount",
        "return_amount", "ordered_at",
    ]
)

# The funnel: normalized rows, their first failed rule, and the kept (distinct) rows.
FUNNEL_CTE = r"""
norm AS (
  SELECT order_id, customer_age,
         CASE WHEN regexp_replace(region, '^\s+|\s+$', '', 'g') = 'Capital City' THEN 'Capital'
              ELSE regexp_replace(region, '^\s+|\s+$', '', 'g') END AS region,
         lower(membership) AS membership,
         lower(regexp_replace(channel, '^\s+|\s+$', '', 'g')) AS channel,
         category, price, quantity, amount, return_amount, ordered_at
  FROM shop_orders
),
ruled AS (
  SELECT *, CASE WHEN amount IS NULL OR customer_age IS NULL THEN 'missing'
                 WHEN NOT (customer_age > 10 AND customer_age < 80) THEN 'age_range'
                 WHEN quantity > 10 THEN 'quantity' END AS rule
  FROM norm
),
kept AS (
  SELECT DISTINCT order_id, customer_age, region, membership, channel, category, price, quantity, amount,
         return_amount, ordered_at
  FROM ruled WHERE rule IS NULL
)
"""

FILTER_FUNNEL_SQL = "WITH " + FUNNEL_CTE + """
SELECT 1 AS position, 'missing' AS rule, count(*) FILTER (WHERE rule = 'missing') AS n_rows FROM ruled
UNION ALL SELECT 2, 'age_range', count(*) FILTER (WHERE rule = 'age_range') FROM ruled
UNION ALL SELECT 3, 'quantity', count(*) FILTER (WHERE rule = 'quantity') FROM ruled
UNION ALL SELECT 4, 'duplicate', (SELECT count(*) FROM ruled WHERE rule IS NULL) - (SELECT count(*) FROM kept)
UNION ALL SELECT 5, 'kept', (SELECT count(*) FROM kept)
"""

AMOUNT_FEATURES_SQL = "WITH " + FUNNEL_CTE + """
SELECT order_id, ln(1 + amount) AS amount_log,
       CASE WHEN membership IN ('gold', 'vip') THEN 1 ELSE 0 END AS is_premium,
       CASE WHEN amount >= 100000 THEN 'high' WHEN amount >= 30000 THEN 'mid' ELSE 'low' END AS amount_class
FROM kept
"""

ENCODE_SQL = "WITH " + FUNNEL_CTE + """
SELECT order_id,
       CAST(CASE membership WHEN 'basic' THEN 1 WHEN 'silver' THEN 2 WHEN 'gold' THEN 3 WHEN 'vip' THEN 4 END AS INTEGER)
         AS membership_ord,
""" + ",\n".join(
    [f"       CAST(coalesce(region = '{v}', false) AS INTEGER) AS region_{v.lower()}" for v in REGION_LEVELS]
    + [f"       CAST(coalesce(channel = '{v}', false) AS INTEGER) AS ch_{v}" for v in CHANNEL_LEVELS]
    + [f"       CAST(coalesce(category = '{v}', false) AS INTEGER) AS cat_{v}" for v in CATEGORY_LEVELS]
) + "\nFROM kept"

ROBUST_SCALE_SQL = "WITH " + FUNNEL_CTE + ",\nq AS (SELECT " + ", ".join(
    f"quantile_cont({c}, 0.25) AS q1_{c}, quantile_cont({c}, 0.5) AS md_{c}, quantile_cont({c}, 0.75) AS q3_{c}"
    for c in ["customer_age", "amount", "quantity"]
) + " FROM kept)\nSELECT order_id, " + ", ".join(
    f"({c} - md_{c}) / CASE WHEN q3_{c} = q1_{c} THEN 1 ELSE q3_{c} - q1_{c} END AS {c}_scaled"
    for c in ["customer_age", "amount", "quantity"]
) + "\nFROM kept, q"

CLEANING_SQL = """
WITH s AS (
  SELECT quantile_cont(CASE WHEN customer_age BETWEEN 1 AND 110 THEN customer_age END, 0.5) AS age_med,
         quantile_cont(quantity, 0.25) AS qq1, quantile_cont(quantity, 0.75) AS qq3,
         quantile_cont(amount, 0.25) AS aq1, quantile_cont(amount, 0.75) AS aq3
  FROM shop_orders
),
qm AS (
  SELECT quantile_cont(quantity, 0.5) AS q_med FROM shop_orders, s
  WHERE NOT coalesce(quantity < qq1 - 1.5 * (qq3 - qq1) OR quantity > qq3 + 1.5 * (qq3 - qq1), false)
),
ch AS (SELECT channel, quantile_cont(amount, 0.5) AS ch_med FROM shop_orders GROUP BY channel),
cat AS (SELECT category, quantile_cont(price, 0.5) AS cat_med FROM shop_orders GROUP BY category)
SELECT o.order_id,
       CAST(trunc(coalesce(CASE WHEN o.customer_age BETWEEN 1 AND 110 THEN o.customer_age END, s.age_med)) AS BIGINT)
         AS customer_age,
       o.region, o.membership, o.channel, o.category,
       coalesce(o.price, cat.cat_med) AS price,
       CASE WHEN coalesce(o.quantity < qq1 - 1.5 * (qq3 - qq1) OR o.quantity > qq3 + 1.5 * (qq3 - qq1), false)
            THEN CAST(trunc(qm.q_med) AS BIGINT) ELSE o.quantity END AS quantity,
       coalesce(o.amount, ch.ch_med) AS amount,
       o.return_amount, o.ordered_at,
       CAST(coalesce(o.amount < aq1 - 1.5 * (aq3 - aq1) OR o.amount > aq3 + 1.5 * (aq3 - aq1), false) AS INTEGER)
         AS amount_outlier
FROM shop_orders o CROSS JOIN s CROSS JOIN qm
LEFT JOIN ch ON o.channel = ch.channel LEFT JOIN cat ON o.category = cat.category
"""

IMPUTATION_COMPARE_SQL = """
WITH g AS (SELECT quantile_cont(amount, 0.5) AS med, avg(amount) AS mu FROM shop_orders),
ch AS (SELECT channel, quantile_cont(amount, 0.5) AS ch_med FROM shop_orders GROUP BY channel),
v AS (
  SELECT o.amount AS a_none, coalesce(o.amount, g.med) AS a_med, coalesce(o.amount, g.mu) AS a_mean,
         coalesce(o.amount, ch.ch_med) AS a_ch
  FROM shop_orders o CROSS JOIN g LEFT JOIN ch ON o.channel = ch.channel
)
SELECT 'none' AS strategy, count(*) FILTER (WHERE a_none IS NULL) AS n_missing, avg(a_none) AS mean,
       quantile_cont(a_none, 0.5) AS median, stddev_samp(a_none) AS std, CAST(NULL AS DOUBLE) AS fill_value FROM v
UNION ALL SELECT 'global_median', count(*) FILTER (WHERE a_med IS NULL), avg(a_med), quantile_cont(a_med, 0.5),
       stddev_samp(a_med), (SELECT med FROM g) FROM v
UNION ALL SELECT 'global_mean', count(*) FILTER (WHERE a_mean IS NULL), avg(a_mean), quantile_cont(a_mean, 0.5),
       stddev_samp(a_mean), (SELECT mu FROM g) FROM v
UNION ALL SELECT 'channel_median', count(*) FILTER (WHERE a_ch IS NULL), avg(a_ch), quantile_cont(a_ch, 0.5),
       stddev_samp(a_ch), NULL FROM v
"""
