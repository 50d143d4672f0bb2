"""Sales table, error analysis, outlier orders and till checks: against reference SQL, and
against independent calculations where SQL can't state the result."""

from __future__ import annotations

import os
from collections import Counter

import pandas as pd
import pytest

from conftest import duck, same_rows
from tallyframe.operators import stats
from tallyframe.plans import error_analysis, order_outliers, orders, sales_table, till_checks

JOBS = [
    (sales_table.sales_table, sales_table.SALES_TABLE_SQL),
    (sales_table.repeat_buyers, sales_table.REPEAT_BUYERS_SQL),
    (error_analysis.error_sessions, error_analysis.ERROR_SESSIONS_SQL),
    (order_outliers.outlier_impact, order_outliers.OUTLIER_IMPACT_SQL),
    (order_outliers.amount_log_histogram, order_outliers.AMOUNT_LOG_HISTOGRAM_SQL),
    (till_checks.suspect_rows, till_checks.SUSPECT_ROWS_SQL),
    (till_checks.date_formats, till_checks.DATE_FORMATS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    same_rows(job(spark, tables_dir).collect(), duck(tables_dir, sql))


def test_error_factors(spark, sf001):
    log = pd.DataFrame(duck(sf001, "SELECT DISTINCT * FROM weblog")).set_axis([d[0] for d in duck(sf001, "DESCRIBE weblog")], axis=1)
    log["device"] = log["device"].str.strip().str.lower()
    log["hour"] = log["hour"].where(log["hour"].between(0, 23))
    for r in error_analysis.error_factors(spark, sf001).collect():
        seen = pd.crosstab(log[r.factor], log["status_code"] >= 400).to_numpy(float)
        expected = seen.sum(1, keepdims=True) * seen.sum(0) / seen.sum()
        assert (r.n, r.n_levels, r.df) == (seen.sum(), len(seen), len(seen) - 1)
        assert r.chi2 == pytest.approx(((seen - expected) ** 2 / expected).sum())
        assert r.p_value == pytest.approx(stats.chi2_upper_p(r.chi2, r.df)) and r.cramers_v == pytest.approx((r.chi2 / r.n) ** 0.5)


def test_chi_square_tail_against_tables():
    # The 5 % and 1 % points of the published tables.
    for df, five, one in [(1, 3.841459, 6.634897), (2, 5.991465, 9.210340), (5, 11.070498, 15.086272), (10, 18.307038, 23.209251), (23, 35.172462, 41.638398)]:
        assert stats.chi2_upper_p(five, df) == pytest.approx(0.05, rel=1e-5)
        assert stats.chi2_upper_p(one, df) == pytest.approx(0.01, rel=1e-5)


def test_channel_sample(spark, sf001):
    rows = Counter(map(str, orders.read_orders(spark, sf001).collect()))
    drawn = orders.channel_sample(spark, sf001).collect()
    assert not Counter(map(str, drawn)) - rows
    assert Counter(map(str, orders.channel_sample(spark, sf001).collect())) == Counter(map(str, drawn))
    sizes = Counter(r.channel.strip().lower() for r in drawn)
    every = Counter(c.strip().lower() for (c,) in duck(sf001, "SELECT channel FROM shop_orders WHERE channel IS NOT NULL"))
    assert sizes == {"app": round(every["app"] * 5 / 100), "web": round(every["web"] / 100)}


def test_preprocess_report_describes_both_tables(spark, sf001):
    found = {(r.table, r.metric): r.value for r in orders.preprocess_report(spark, sf001).collect()}
    raw = pd.read_parquet(os.path.join(sf001, "shop_orders.parquet"))
    done = orders.preprocess(spark, sf001).toPandas()
    for name, table in (("raw", raw), ("processed", done)):
        gaps = table.isna().sum()
        assert found[name, "rows"] == len(table) and found[name, "columns"] == len(table.columns)
        assert found[name, "missing_cells"] == gaps.sum()
        most = {m.removeprefix("missing:"): v for (t, m), v in found.items() if t == name and m.startswith("missing:")}
        assert sorted(most.values()) == sorted(gaps.nlargest(5)) and all(gaps[c] == n for c, n in most.items())
        assert sum(v for (t, m), v in found.items() if t == name and m.startswith("columns:")) == len(table.columns)
        assert found[name, "mean:amount"] == pytest.approx(table["amount"].mean())
    assert {m for t, m in found if m.startswith("new_column:")} == {f"new_column:{c}" for c in done.columns if c not in raw.columns}
    assert found["change", "removed_pct"] == pytest.approx(100 * (len(raw) - len(done)) / len(raw))
