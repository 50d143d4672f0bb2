"""Visits and journeys: who came for how long, and where they left on the way to the checkout."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyframe.functions import fraction_pct
from tallyframe.operators.quantiles import grouped_quantiles
from tallyframe.plans import access, weblog
from tallyframe.session import materialize, work_path

MAX_PAUSE_SECONDS = 30 * 60
CHECKOUT_STEPS = ["home", "list", "detail", "cart", "checkout"]


def visits_of(lines: DataFrame, max_pause: int = MAX_PAUSE_SECONDS) -> DataFrame:
    """One row for each visit: a client's requests with no pause of more than ``max_pause`` seconds.

    Two requests in one time slot as long as the longest pause are always in one visit. So
    requests are first combined by client and slot, and only slots are put in order: a crawler
    with a large share of the log is no large group.
    """
    micros = F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', ts)")
    slot = F.floor(micros / (max_pause * 1e6))
    slots = lines.groupBy("ip", slot.alias("slot")).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("n_requests"),
        F.count_if(F.col("status") >= 400).alias("n_errors"),
        F.sum("size").alias("total_bytes"),
        F.min(F.struct("ts", "line_id", "path")).alias("first"),
        F.max(F.struct("ts", "line_id", "path")).alias("last"),
    )
    in_order = Window.partitionBy("ip").orderBy("slot")
    resumes = F.col("started_at") <= F.lag("ended_at").over(in_order) + F.make_dt_interval(secs=F.lit(max_pause))
    starts = slots.withColumn("starts", F.when(resumes, 0).otherwise(1))
    numbered = starts.withColumn("visit_no", F.sum("starts").over(in_order))
    return numbered.groupBy("ip", "visit_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        *[F.sum(c).alias(c) for c in ("n_requests", "n_errors", "total_bytes")],
        F.min("first")["path"].alias("entry_path"),
        F.max("last")["path"].alias("exit_path"),
    )


def visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return visits_of(access.good_lines(spark, tables_dir))


@dataclass
class CheckoutFunnel:
    """``steps`` is the funnel; ``last_steps`` has the last step that each session reached."""

    steps: DataFrame
    last_steps: DataFrame
    path: str


def checkout_funnel(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> CheckoutFunnel:
    """How many sessions reach each step from the home page to the checkout, and how soon.

    A session reaches a step with its first request for that page after the request that reached
    the step before; failed requests don't count. Each step is a minimum over the session, so a
    repeated row changes nothing and a very long session is never put in order.
    """
    path = output_dir or work_path(spark, "checkout_funnel")
    log = weblog.read_log(spark, tables_dir).where("status_code < 400")
    hits = log.where(F.col("page").isin(CHECKOUT_STEPS)).select("session_id", "page", F.struct("ts", "log_id").alias("at"))
    first = hits.where(F.col("page") == CHECKOUT_STEPS[0]).groupBy("session_id").agg(F.min("at").alias("at"))
    steps = [materialize(first.select("session_id", F.lit(1).alias("step"), "at", F.lit(None).cast("double").alias("seconds")), spark, "funnel_step")]
    for step, page in enumerate(CHECKOUT_STEPS[1:], 2):
        before = steps[-1].select("session_id", F.col("at").alias("before"))
        later = hits.where(F.col("page") == page).join(before, "session_id").where("at > before")
        reached = later.groupBy("session_id").agg(F.min("at").alias("at"), F.first("before").alias("before"))
        seconds = F.expr("timestampdiff(MICROSECOND, before.ts, at.ts)") / 1e6
        steps.append(materialize(reached.select("session_id", F.lit(step).alias("step"), "at", seconds.alias("seconds")), spark, "funnel_step"))

    reached = reduce(DataFrame.unionByName, steps)
    last_steps = reached.groupBy("session_id").agg(F.max("step").alias("last_step"))
    last_steps.write.mode("error").parquet(path)

    counts = reached.groupBy("step").agg(F.count("*").alias("n"))
    medians = grouped_quantiles(reached, ["step"], "seconds", [0.5]).select("step", F.col("quantiles")[0].alias("median_seconds"))
    pages = spark.createDataFrame(list(enumerate(CHECKOUT_STEPS, 1)), "step int, page string")
    by_step = pages.join(counts, "step", "left").join(medians, "step", "left").withColumn("n_sessions", F.coalesce("n", F.lit(0)))
    # Five rows, so one window over all of them is no bottleneck.
    in_order = Window.orderBy("step")
    funnel = by_step.select(
        "step",
        "page",
        "n_sessions",
        fraction_pct("n_sessions", F.first("n_sessions").over(in_order), 1).alias("pct_of_first"),
        fraction_pct("n_sessions", F.lag("n_sessions").over(in_order), 1).alias("pct_of_previous"),
        "median_seconds",
    )
    return CheckoutFunnel(funnel, spark.read.parquet(path), path)


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return checkout_funnel(spark, tables_dir).steps


# ---------------------------------------------------------------- reference SQL

VISITS_SQL = r"""
WITH m AS (SELECT line_id, regexp_extract(raw, '(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)',
    ['ip', 'ts', 'method', 'path', 'status', 'size']) AS f FROM access_lines),
p AS (SELECT line_id, f.ip, f.path, try_strptime(f.ts, '%d/%b/%Y:%H:%M:%S') AS ts, try_cast(f.status AS int) AS status,
    try_cast(f.size AS bigint) AS size FROM m WHERE f.ip <> ''),
g AS (SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY ip ORDER BY ts, line_id) + INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS starts
  FROM p WHERE ts IS NOT NULL AND status IS NOT NULL AND size IS NOT NULL),
v AS (SELECT *, sum(starts) OVER (PARTITION BY ip ORDER BY ts, line_id)::bigint AS visit_no FROM g)
SELECT ip, visit_no, min(ts), max(ts), count(*), count(*) FILTER (status >= 400), sum(size)::bigint,
  first(path ORDER BY ts, line_id), last(path ORDER BY ts, line_id) FROM v GROUP BY 1, 2
"""

CONVERSION_FUNNEL_SQL = """
WITH l AS (SELECT session_id, page, ts, log_id, (ts, log_id) AS place FROM weblog WHERE status_code < 400),
s1 AS (SELECT session_id, min(place) AS place, NULL::double AS d FROM l WHERE page = 'home' GROUP BY 1),
""" + "".join(
    f"""s{k} AS (SELECT l.session_id, min(l.place) AS place, any_value(s.place) AS b FROM l JOIN s{k - 1} s ON s.session_id = l.session_id
  WHERE page = '{page}' AND l.place > s.place GROUP BY 1),
"""
    for k, page in enumerate(CHECKOUT_STEPS[1:], 2)
) + """c AS (SELECT 1 AS step, 'home' AS page, (SELECT count(*) FROM s1) AS n, NULL::double AS m
""" + "".join(
    f"""  UNION ALL SELECT {k}, '{page}', (SELECT count(*) FROM s{k}),
    (SELECT quantile_cont((epoch_us(place[1]) - epoch_us(b[1])) / 1e6, 0.5) FROM s{k})
"""
    for k, page in enumerate(CHECKOUT_STEPS[1:], 2)
) + """)
SELECT step, page, n, round_even(100.0 * n / nullif(first(n) OVER w, 0), 1), round_even(100.0 * n / nullif(lag(n) OVER w, 0), 1), m
FROM c WINDOW w AS (ORDER BY step)
"""
