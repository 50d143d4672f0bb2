"""League statistics from stored web pages and JSON payloads: table extraction, a quick
quality scan, attendance pairing, the four-way team join and attendance correlations.

Pages, payloads and teams all grow with the number of leagues, and repetitive pages take far
more memory than their compressed files suggest. So no side of these joins is broadcast, which
would gather it in the driver.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import PLAIN_NUMBER, round_half_even, safe_divide, strip_unicode
from tallyframe.operators import stats
from tallyframe.session import materialize, read_table, work_path
from tallyframe.sources.html_tables import table_cells

# kind and league id from a statistics page path: .../<kind>/league/<id>
PAGE_URL = r"^[a-zA-Z]+://[^/]+/([^/?#]+)/league/([0-9]+)"
CROWD_SCHEMA = "categories string, data array<struct<data array<bigint>>>"
INTEGER = r"^[+-]?[0-9]+$"
RECORD = r"^[0-9]+-[0-9]+-[0-9]+$"


def page_kind(url: Column) -> Column:
    return F.regexp_extract(url, PAGE_URL, 1)


def page_league(url: Column) -> Column:
    return F.regexp_extract(url, PAGE_URL, 2).try_cast("bigint")


def table_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every cell of every stored page's statistics table (refetches included)."""
    return table_cells(read_table(spark, tables_dir, "team_pages"))


def latest_pages(pages: DataFrame) -> DataFrame:
    """The latest fetch of each url (ties to the larger page id), without a window: the
    winning page id per url is one aggregate, then a semi join keeps those pages."""
    latest = pages.groupBy("url").agg(F.max(F.struct("fetched_at", "page_id")).alias("_m")).select(
        F.col("_m.page_id").alias("page_id")
    )
    return pages.join(latest.hint("merge"), "page_id", "left_semi")


# ---------------------------------------------------------------- crowd payloads


@dataclass
class CrowdResult:
    pairs: DataFrame
    rejects: DataFrame


def crowd_pairs(payloads: DataFrame) -> CrowdResult:
    """Pair comma-separated team names with the counts at the same position. Payloads
    that are not such JSON or whose lists differ in length go to ``rejects``."""
    parsed = payloads.select(
        "payload_id",
        F.regexp_extract("url", r"[?&]league=([0-9]+)", 1).try_cast("bigint").alias("league_id"),
        F.from_json("body", CROWD_SCHEMA).alias("_j"),
        F.schema_of_variant(F.try_variant_get(F.try_parse_json("body"), "$.categories", "variant")).alias("_kind"),
    ).select(
        "payload_id",
        "league_id",
        F.split(F.col("_j.categories"), ",").alias("_names"),
        F.try_element_at(F.col("_j.data"), F.lit(1)).getField("data").alias("_counts"),
        "_kind",
    )
    ok = (
        F.col("_names").isNotNull()
        & F.col("_counts").isNotNull()
        & (F.size("_names") == F.size("_counts"))
        & (F.col("_kind") == "STRING")
        & ~F.exists("_counts", lambda count: count.isNull())
    )
    flagged = parsed.withColumn("_ok", F.coalesce(ok, F.lit(False)))
    pairs = flagged.where("_ok").select(
        "payload_id",
        "league_id",
        F.posexplode(F.arrays_zip("_names", "_counts")).alias("_pos", "_pair"),
    ).select(
        "payload_id",
        "league_id",
        (F.col("_pos") + 1).cast("int").alias("position"),
        strip_unicode(F.col("_pair._names")).alias("team"),
        F.col("_pair._counts").cast("bigint").alias("total_attendance"),
    )
    rejects = flagged.where(~F.col("_ok")).select("payload_id")
    return CrowdResult(pairs=pairs, rejects=rejects)


def crowd_extract_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> CrowdResult:
    """Pair names with counts and write the rejected payload ids."""
    out = output_dir or work_path(spark, "team_crowd")
    result = crowd_pairs(read_table(spark, tables_dir, "crowd_feed"))
    result.rejects.write.mode("overwrite").parquet(os.path.join(out, "rejects"))
    return CrowdResult(pairs=result.pairs, rejects=spark.read.parquet(os.path.join(out, "rejects")))


def crowd_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    return crowd_extract_run(spark, tables_dir).pairs


# ---------------------------------------------------------------- the joined team table


def _cell(col_no: int | None = None, header: str | None = None) -> Column:
    cond = (F.col("col_no") == col_no) if col_no is not None else (F.col("header") == header)
    return F.max(F.when(cond, F.col("value")))


def _int(c: Column) -> Column:
    return F.when(c.rlike(INTEGER), c.try_cast("bigint"))


def _num(c: Column) -> Column:
    return F.when(c.rlike(PLAIN_NUMBER), c.try_cast("double"))


def _record_sum(c: Column) -> Column:
    """Sum of the three integers of a W-D-L record, NULL unless it is one."""
    parts = F.split(c, "-")
    return F.when(
        c.rlike(RECORD),
        F.aggregate(parts, F.lit(0).cast("bigint"), lambda acc, x: acc + x.try_cast("bigint")),
    )


@dataclass
class TeamTable:
    teams: DataFrame
    dropped: DataFrame
    path: str


def joined_teams(standings: DataFrame, batting: DataFrame, pitching: DataFrame, crowd: DataFrame) -> DataFrame:
    """The four tables joined on (league_id, team), with the mean attendance of a home game."""
    return (
        standings.join(batting.hint("merge"), ["league_id", "team"])
        .join(pitching.hint("merge"), ["league_id", "team"])
        .join(crowd.hint("merge"), ["league_id", "team"])
        .withColumn(
            "avg_attendance",
            round_half_even(safe_divide(F.col("total_attendance"), F.col("home_games")), 0),
        )
        .select(
            "league_id", "team", "games", "wins", "losses", "draws", "win_pct", "home_games",
            "avg", "ops", "era", "total_attendance", "avg_attendance",
        )
    )


def team_attendance_run(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> TeamTable:
    """Standings, batting, pitching and attendance joined on (league_id, team).

    Cells are pivoted per table row with conditional aggregates (no driver-side level
    list); rows whose needed cells are blank or not numbers are written to ``dropped``.
    """
    out = output_dir or work_path(spark, "team_attendance")
    pages = latest_pages(read_table(spark, tables_dir, "team_pages"))
    meta = pages.select("page_id", page_kind(F.col("url")).alias("kind"), page_league(F.col("url")).alias("league_id"))
    cells = table_cells(pages).join(meta.hint("merge"), "page_id")
    rows = cells.groupBy("kind", "league_id", "page_id", "row_no").agg(
        _cell(col_no=2).alias("team"),
        _cell(col_no=3).alias("c3"),
        _cell(col_no=4).alias("c4"),
        _cell(col_no=5).alias("c5"),
        _cell(col_no=6).alias("c6"),
        _cell(col_no=7).alias("c7"),
        _cell(col_no=11).alias("c11"),
        _cell(header="AVG").alias("avg_text"),
        _cell(header="OPS").alias("ops_text"),
        _cell(header="ERA").alias("era_text"),
    )
    typed = rows.select(
        "kind",
        "league_id",
        "page_id",
        "row_no",
        "team",
        _int(F.col("c3")).alias("games"),
        _int(F.col("c4")).alias("wins"),
        _int(F.col("c5")).alias("losses"),
        _int(F.col("c6")).alias("draws"),
        _num(F.col("c7")).alias("win_pct"),
        _record_sum(F.col("c11")).alias("home_games"),
        _num(F.col("avg_text")).alias("avg"),
        _num(F.col("ops_text")).alias("ops"),
        _num(F.col("era_text")).alias("era"),
    )
    needed = {
        "standings": ["games", "wins", "losses", "draws", "win_pct", "home_games"],
        "batting": ["avg", "ops"],
        "pitching": ["era"],
    }
    good = None
    for kind, cols in needed.items():
        cond = (F.col("kind") == kind) & (F.col("team") != "") & F.col("team").isNotNull()
        for c in cols:
            cond = cond & F.col(c).isNotNull()
        good = cond if good is None else (good | cond)
    # One row per table row, written once: the dropped rows and the three table kinds of the
    # join all read it, so each page is parsed once.
    flagged = materialize(typed.withColumn("_good", F.coalesce(good, F.lit(False))), spark, "team_rows")
    flagged.where(~F.col("_good")).drop("_good").write.mode("overwrite").parquet(os.path.join(out, "dropped"))
    ok = flagged.where("_good")
    standings = ok.where(F.col("kind") == "standings").select("league_id", "team", *needed["standings"])
    batting = ok.where(F.col("kind") == "batting").select("league_id", "team", "avg", "ops")
    pitching = ok.where(F.col("kind") == "pitching").select("league_id", "team", "era")
    crowd_latest = latest_pages(
        read_table(spark, tables_dir, "crowd_feed").withColumnRenamed("payload_id", "page_id")
    ).withColumnRenamed("page_id", "payload_id")
    crowd = crowd_pairs(crowd_latest).pairs.select("league_id", "team", "total_attendance")
    teams = joined_teams(standings, batting, pitching, crowd)
    teams.write.mode("overwrite").parquet(os.path.join(out, "teams"))
    return TeamTable(
        teams=spark.read.parquet(os.path.join(out, "teams")),
        dropped=spark.read.parquet(os.path.join(out, "dropped")),
        path=out,
    )


def team_attendance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return team_attendance_run(spark, tables_dir).teams


CORRELATION_FEATURES = ["win_pct", "era", "ops"]


def team_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    teams = team_attendance(spark, tables_dir)
    agg = teams.agg(
        *[stats.pearson(f, "avg_attendance").alias(f"r_{f}") for f in CORRELATION_FEATURES],
        *[stats.pair_count(f, "avg_attendance").alias(f"n_{f}") for f in CORRELATION_FEATURES],
    )
    return agg.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(f).alias("feature"),
                        F.when(F.col(f"n_{f}") >= 2, F.col(f"r_{f}")).alias("r"),
                        F.col(f"n_{f}").cast("long").alias("n"),
                    )
                    for f in CORRELATION_FEATURES
                ]
            )
        )
    )


def quick_eda(spark: SparkSession, tables_dir: str, threshold: float = 0.8) -> DataFrame:
    """Per (kind, header): cells, blank cells, share of numeric-looking non-empty values,
    and the duplicate body rows of that kind's pages."""
    pages = read_table(spark, tables_dir, "team_pages")
    meta = pages.select("page_id", page_kind(F.col("url")).alias("kind"))
    # The pages are parsed once; both summaries read the written cells.
    cells = materialize(table_cells(pages).join(meta, "page_id"), spark, "team_cells")
    no_commas = F.regexp_replace("value", ",", "")
    one_dot_removed = F.regexp_replace(no_commas, r"^([^.]*)\.", "$1")
    numeric = one_dot_removed.rlike(r"^[0-9]+$")
    per_header = cells.groupBy("kind", "header").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_if(F.col("value") == "").alias("n_blank"),
        F.count_if((F.col("value") != "") & numeric).alias("_num"),
        F.count_if(F.col("value") != "").alias("_nonempty"),
    )
    rows = cells.groupBy("kind", "page_id", "row_no").agg(
        F.array_sort(F.collect_list(F.struct("col_no", "value"))).alias("_cells")
    )
    dups = (
        rows.groupBy("kind", "page_id", "_cells")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("kind")
        .agg(F.sum(F.col("_n") - 1).cast("long").alias("n_duplicate_rows"))
    )
    share = safe_divide("_num", "_nonempty")
    return per_header.join(dups, "kind", "left").select(
        "kind",
        "header",
        "n_values",
        "n_blank",
        share.alias("numeric_share"),
        F.coalesce(share > threshold, F.lit(False)).alias("numeric_like"),
        F.coalesce("n_duplicate_rows", F.lit(0)).cast("long").alias("n_duplicate_rows"),
    )


# Reference SQL (DuckDB dialect) for testing the Spark plan.
CROWD_EXTRACT_SQL = r"""
WITH p AS (
  SELECT payload_id, TRY_CAST(regexp_extract(url, '[?&]league=([0-9]+)', 1) AS BIGINT) AS league_id,
         string_split(json_extract_string(body, '$.categories'), ',') AS names,
         TRY_CAST(json_extract(body, '$.data[0].data') AS BIGINT[]) AS counts
  FROM crowd_feed WHERE json_valid(body)
),
ok AS (SELECT * FROM p WHERE names IS NOT NULL AND counts IS NOT NULL AND len(names) = len(counts)),
pos AS (SELECT payload_id, league_id, names, counts, unnest(generate_series(1, len(names))) AS i FROM ok)
SELECT payload_id, league_id, CAST(i AS INTEGER) AS position, regexp_replace(names[i], '^\s+|\s+$', '', 'g') AS team,
       counts[i] AS total_attendance
FROM pos
"""
