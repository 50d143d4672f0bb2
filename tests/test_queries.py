"""Whole jobs over the shared test tables: reference SQL where a result can be stated in
SQL, laws and brute-force checks otherwise, and a run of every job over the odd tables
(NULLs, repeated rows, repeated keys)."""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from tallyframe.plans import (
    access,
    bike,
    cafe,
    orders,
    sales_table,
    survey,
    team,
    weblog,
)

REFERENCE_QUERIES = [
    (cafe.monthly_revenue_job, cafe.MONTHLY_REVENUE_SQL),
    (cafe.sales_repair, cafe.SALES_REPAIR_SQL),
    (cafe.weekday_revenue_job, cafe.WEEKDAY_REVENUE_SQL),
    (cafe.item_sales_job, cafe.ITEM_SALES_SQL),
    (cafe.top_month_location, cafe.TOP_MONTH_LOCATION_SQL),
    (cafe.decision_log_job, cafe.DECISION_LOG_SQL),
    (cafe.mismatch_repair, cafe.MISMATCH_REPAIR_SQL),
    (cafe.price_dependency_job, cafe.PRICE_DEPENDENCY_SQL),
    (cafe.product_rule_check_job, cafe.PRODUCT_RULE_CHECK_SQL),
    (cafe.domain_check_job, cafe.DOMAIN_CHECK_SQL),
    (cafe.datetime_like_job, cafe.DATETIME_LIKE_SQL),
    (cafe.stage_missing_job, cafe.STAGE_MISSING_SQL),
    (weblog.latency_by_page, weblog.LATENCY_BY_PAGE_SQL),
    (weblog.errors_by_page, weblog.ERRORS_BY_PAGE_SQL),
    (weblog.byte_share_by_device, weblog.BYTE_SHARE_BY_DEVICE_SQL),
    (weblog.top_users, weblog.TOP_USERS_SQL),
    (orders.missing_by_channel, orders.MISSING_BY_CHANNEL_SQL),
    (survey.drink_shares, survey.DRINK_SHARES_SQL),
    (access.daily_counts, access.DAILY_COUNTS_SQL),
    (access.error_breakdown, access.ERROR_BREAKDOWN_SQL),
    (access.top_error_clients, access.TOP_ERROR_CLIENTS_SQL),
    (access.peak_hour_per_day, access.PEAK_HOUR_PER_DAY_SQL),
    (access.date_hour_heatmap, access.DATE_HOUR_HEATMAP_SQL),
    (orders.describe, orders.DESCRIBE_SQL),
    (orders.iqr_outliers, orders.IQR_OUTLIERS_SQL),
    (orders.duplicate_report, orders.DUPLICATE_REPORT_SQL),
    (survey.moment_summary, survey.MOMENT_SUMMARY_SQL),
    (survey.salary_stats, survey.SALARY_STATS_SQL),
    (survey.class_iqr_filter, survey.CLASS_IQR_FILTER_SQL),
    (survey.sigma_coverage, survey.SIGMA_COVERAGE_SQL),
    (survey.modes, survey.MODES_SQL),
    (weblog.missing_latency_by_hour, weblog.MISSING_LATENCY_BY_HOUR_SQL),
    (weblog.device_shares, weblog.DEVICE_SHARES_SQL),
    (weblog.error_rate_by_path_hour, weblog.ERROR_RATE_BY_PATH_HOUR_SQL),
    (weblog.latency_boxplot, weblog.LATENCY_BOXPLOT_SQL),
    (weblog.latency_histogram, weblog.LATENCY_HISTOGRAM_SQL),
    (weblog.cleaning, weblog.CLEANING_SQL),
    (orders.missing_summary, orders.MISSING_SUMMARY_SQL),
    (orders.funnel_counts, orders.FILTER_FUNNEL_SQL),
    (orders.amount_features, orders.AMOUNT_FEATURES_SQL),
    (orders.encode, orders.ENCODE_SQL),
    (orders.robust_scale, orders.ROBUST_SCALE_SQL),
    (orders.cleaning, orders.CLEANING_SQL),
    (orders.imputation_compare, orders.IMPUTATION_COMPARE_SQL),
    (survey.correlation_matrix, survey.CORRELATION_MATRIX_SQL),
    (survey.study_regression, survey.STUDY_REGRESSION_SQL),
    (bike.rental_trend, bike.RENTAL_TREND_SQL),
    (bike.first_look, bike.FIRST_LOOK_SQL),
    (access.parse, access.LOG_PARSE_SQL),
    (access.report, access.LOG_REPORT_SQL),
    (access.hourly_counts, access.HOURLY_COUNTS_SQL),
    (weblog.report, weblog.REPORT_SQL),
    (weblog.latency_kde, weblog.LATENCY_KDE_SQL),
    (weblog.arrival_delay, weblog.ARRIVAL_DELAY_SQL),
    (team.crowd_extract, team.CROWD_EXTRACT_SQL),
    (cafe.quality_report_job, cafe.QUALITY_REPORT_SQL),
    (cafe.category_shares, cafe.CATEGORY_SHARES_SQL),
]


@pytest.mark.parametrize("job,sql", REFERENCE_QUERIES, ids=[j.__name__ + "@" + j.__module__.split(".")[-1] for j, _ in REFERENCE_QUERIES])
def test_matches_reference_sql(spark, sf001, job, sql):
    same_rows(job(spark, sf001).collect(), duck(sf001, sql), rel=1e-9)


def test_approx_distinct_users_within_5_percent(spark, sf001):
    exact = {r[0]: (r[1], r[2]) for r in duck(sf001, weblog.APPROX_DISTINCT_USERS_EXACT_SQL)}
    for r in weblog.approx_distinct_users(spark, sf001).collect():
        n, users = exact[r.date]
        assert r.n_requests == n and abs(r.approx_users - users) <= 0.05 * users


def test_approx_latency_quantiles_rank_error(spark, sf001):
    log = weblog.read_log(spark, sf001).toPandas().dropna(subset=["page", "response_ms"])
    for r in weblog.approx_latency_quantiles(spark, sf001).collect():
        xs = sorted(log.loc[log["page"] == r.page, "response_ms"].astype(float))
        assert r.n == len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = sum(1 for x in xs if x < v)
            hi = sum(1 for x in xs if x <= v)
            assert lo - 0.01 * len(xs) - 1 <= q * len(xs) <= hi + 0.01 * len(xs) + 1


def test_cafe_log_and_kpi_laws(spark, sf001):
    out = cafe.run_pipeline(spark, sf001)
    log = {r.position: r for r in out.log.collect()}
    assert sorted(log) == list(range(1, 14))
    assert all(r["count"] > 0 for r in log.values())
    assert out.ingest_rows == out.final_rows
    clean = out.cleaned
    nulls = clean.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in clean.columns]).collect()[0].asDict()
    assert {k for k, v in nulls.items() if v} <= {"transaction_date", "order_month", "order_weekday"}
    assert nulls["transaction_date"] == log[13]["count"]
    m = out.monthly.agg(F.sum("n_orders")).collect()[0][0]
    w = out.weekday.agg(F.sum("n_orders")).collect()[0][0]
    assert m == w == out.final_rows - log[13]["count"]


def test_funnel_counts_add_up(spark, sf001):
    f = orders.filter_funnel(spark, sf001)
    counts = {r.rule: r.n_rows for r in f.counts.collect()}
    total = orders.read_orders(spark, sf001).count()
    assert sum(counts.values()) == total
    assert counts["kept"] == f.kept.count()
    assert f.kept.count() == f.kept.distinct().count()


def test_robust_scaled_medians_are_zero(spark, sf001):
    scaled = orders.robust_scale(spark, sf001)
    meds = scaled.agg(*[F.median(c).alias(c) for c in scaled.columns if c.endswith("_scaled")]).collect()[0]
    assert all(abs(v) < 1e-12 for v in meds)


def test_weblog_report_equals_parts(spark, sf001):
    rep = {(r.section, r.label, r.metric): r.value for r in weblog.report(spark, sf001).collect()}
    for r in weblog.latency_by_page(spark, sf001).collect():
        for m in ("mean_ms", "median_ms", "std_ms"):
            assert rep[("latency", r.page, m)] == r[m]
    for r in weblog.byte_share_by_device(spark, sf001).collect():
        assert rep[("byte_share", r.device, "share_pct")] == r.share_pct
    errs = {r.page: r.n_errors for r in weblog.errors_by_page(spark, sf001).collect()}
    assert {k[1]: v for k, v in rep.items() if k[0] == "errors"} == errs


def test_weblog_cleaning_against_pandas(spark, sf001):
    got = weblog.cleaning(spark, sf001).toPandas().sort_values("log_id").reset_index(drop=True)
    raw = weblog.read_log(spark, sf001).toPandas().drop_duplicates()
    raw["device"] = raw["device"].str.strip().str.lower()
    raw["hour"] = raw["hour"].where(raw["hour"].between(0, 23))
    ms = raw["response_ms"].astype("float64")
    ms = ms.fillna(ms.median())
    q1, q3 = ms.quantile(0.25), ms.quantile(0.75)
    raw["response_ms"] = ms.clip(upper=q3 + 1.5 * (q3 - q1))
    raw = raw.sort_values("log_id").reset_index(drop=True)
    assert got["log_id"].is_unique
    assert list(got["log_id"]) == list(raw["log_id"])
    assert (got["device"].fillna("~") == raw["device"].fillna("~")).all()
    assert (got["response_ms"] - raw["response_ms"]).abs().max() < 1e-9


def test_access_hourly_counts_laws(spark, sf001):
    hours = access.hourly_counts(spark, sf001).orderBy("hour_start").collect()
    steps = {(b.hour_start - a.hour_start).total_seconds() for a, b in zip(hours, hours[1:])}
    assert steps == {3600.0}
    assert sum(h.n_requests for h in hours) == access.good_lines(spark, sf001).count()


def test_ttest_against_numpy(spark, sf001):
    row = survey.weekday_weekend_ttest(spark, sf001).collect()[0]
    s = survey.read_survey(spark, sf001).select("spend_day", "daily_spend").toPandas().dropna(subset=["daily_spend"])
    wk = s["spend_day"].isin(["Saturday", "Sunday"])
    a, b = s.loc[~wk, "daily_spend"], s.loc[wk, "daily_spend"]
    sp2 = ((len(a) - 1) * a.var() + (len(b) - 1) * b.var()) / (len(a) + len(b) - 2)
    t = (a.mean() - b.mean()) / math.sqrt(sp2 * (1 / len(a) + 1 / len(b)))
    assert math.isclose(row.t_stat, t, rel_tol=1e-9)
    assert 0.0 <= row.p_value <= 1.0


def test_ztest_against_python(spark, sf001):
    row = survey.proportion_ztest(spark, sf001).collect()[0]
    t = pd.read_parquet(f"{sf001}/ab_trials.parquet").dropna(subset=["arm"])
    per = t.groupby("user_id").agg(arms=("arm", "nunique"), arm=("arm", "first"), conv=("converted", "max"))
    per = per[per["arms"] == 1]
    n_a, n_b = (per["arm"] == "A").sum(), (per["arm"] == "B").sum()
    c_a = ((per["arm"] == "A") & (per["conv"] == 1)).sum()
    c_b = ((per["arm"] == "B") & (per["conv"] == 1)).sum()
    assert (row.n_a, row.n_b, row.conv_a, row.conv_b) == (n_a, n_b, c_a, c_b)
    p = (c_a + c_b) / (n_a + n_b)
    z = (c_a / n_a - c_b / n_b) / math.sqrt(p * (1 - p) * (1 / n_a + 1 / n_b))
    assert math.isclose(row.z_stat, z, rel_tol=1e-9)


def test_sample_rows_exact(spark, sf001):
    assert orders.sample_rows(spark, sf001).count() == 1000
    n = orders.read_orders(spark, sf001).count()
    assert orders.bootstrap_sample(spark, sf001).count() == n


def _regex_table_cells(html: str):
    """Brute-force extraction for the stored pages' markup, independent of the parser."""
    import html as htmllib
    import re

    m = re.search(r"<table[^>]*class='[^']*\btData\b[^']*'[^>]*>(.*?)</table>", html, re.S)
    if not m:
        return []

    def text(cell):
        cell = re.sub(r"<br\s*/?>", " ", cell)
        cell = re.sub(r"<[^>]+>", "", cell)
        return " ".join(htmllib.unescape(cell).split())

    body = m.group(1)
    head = re.search(r"<thead>(.*?)</thead>", body, re.S).group(1)
    headers = [text(c) for c in re.findall(r"<th[^>]*>(.*?)</th>", head, re.S)]
    rows = re.findall(r"<tr[^>]*>(.*?)</tr>", re.search(r"<tbody>(.*?)</tbody>", body, re.S).group(1), re.S)
    out, row_no = [], 0
    for r in rows:
        cells = [text(c) for c in re.findall(r"<td[^>]*>(.*?)</td>", r, re.S)]
        if len(cells) != len(headers):
            continue
        row_no += 1
        out += [(row_no, i + 1, h, v) for i, (h, v) in enumerate(zip(headers, cells))]
    return out


def test_table_extract_against_regex(spark, sf001):
    pages = pd.read_parquet(f"{sf001}/team_pages.parquet")
    want = sorted(
        (int(pid), *cell) for pid, html in zip(pages["page_id"], pages["html"]) for cell in _regex_table_cells(html)
    )
    got = sorted(tuple(r) for r in team.table_extract(spark, sf001).collect())
    assert got == want


def test_team_attendance_against_pandas(spark, sf001):
    import re

    pages = pd.read_parquet(f"{sf001}/team_pages.parquet")
    pages = pages.sort_values(["fetched_at", "page_id"]).groupby("url").tail(1)
    recs = []
    for url, html in zip(pages["url"], pages["html"]):
        kind, league = re.match(r"^[a-zA-Z]+://[^/]+/([^/?#]+)/league/([0-9]+)", url).groups()
        rows = {}
        for row_no, col_no, header, value in _regex_table_cells(html):
            rows.setdefault(row_no, {})[(col_no, header)] = value
        for cells in rows.values():
            by_col = {c: v for (c, _), v in cells.items()}
            by_head = {h: v for (_, h), v in cells.items()}
            recs.append((kind, int(league), by_col, by_head))

    def num(v):
        return float(v) if v is not None and re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", v) else None

    def integer(v):
        return int(v) if v is not None and re.fullmatch(r"[+-]?[0-9]+", v) else None

    standings, batting, pitching = {}, {}, {}
    for kind, league, by_col, by_head in recs:
        team_name = by_col.get(2)
        if not team_name:
            continue
        if kind == "standings":
            rec = by_col.get(11)
            home = sum(int(x) for x in rec.split("-")) if rec and re.fullmatch(r"[0-9]+-[0-9]+-[0-9]+", rec) else None
            vals = [integer(by_col.get(3)), integer(by_col.get(4)), integer(by_col.get(5)), integer(by_col.get(6)),
                    num(by_col.get(7)), home]
            if all(v is not None for v in vals):
                standings[(league, team_name)] = vals
        elif kind == "batting":
            vals = [num(by_head.get("AVG")), num(by_head.get("OPS"))]
            if all(v is not None for v in vals):
                batting[(league, team_name)] = vals
        elif kind == "pitching":
            if num(by_head.get("ERA")) is not None:
                pitching[(league, team_name)] = [num(by_head.get("ERA"))]
    crowd = {(r.league_id, r.team): r.total_attendance for r in team.crowd_extract(spark, sf001).collect()}
    want = []
    for key in standings.keys() & batting.keys() & pitching.keys() & crowd.keys():
        g, w, l, d, pct, home = standings[key]
        total = crowd[key]
        avg_att = None if home == 0 else float(round(total / home))
        want.append((key[0], key[1], g, w, l, d, pct, home, *batting[key], *pitching[key], total, avg_att))
    got = [tuple(r) for r in team.team_attendance(spark, sf001).collect()]
    same_rows(got, want)


@pytest.mark.parametrize("job,sql", REFERENCE_QUERIES, ids=[j.__name__ + "@" + j.__module__.split(".")[-1] for j, _ in REFERENCE_QUERIES])
def test_matches_reference_sql_on_odd_tables(spark, odd_dir, job, sql):
    same_rows(job(spark, odd_dir).collect(), duck(odd_dir, sql), rel=1e-9)


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, tmp_path_factory):
    """The smallest tables with every row removed: same schemas, no data."""
    import os

    out = str(tmp_path_factory.mktemp("empty"))
    src = os.path.join(data_root, "sf0.001")
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            spark.read.parquet(os.path.join(src, f)).limit(0).write.parquet(os.path.join(out, f))
    return out
