"""Operators checked against brute-force Python on small inputs built here."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from tallyframe.operators import profile, sampling, stats
from tallyframe.plans.team import crowd_pairs
from tallyframe.sources.access_log import complete, parse_lines
from tallyframe.sources.html_tables import extract_table


def test_sample_rows_exact_size_and_stable_under_repartition(spark):
    rows = [(i % 7, f"v{i % 5}") for i in range(200)]  # many repeated rows
    df = spark.createDataFrame(rows, "a int, b string")
    s1 = sorted(sampling.sample_rows(df, 50, seed=3).collect())
    s2 = sorted(sampling.sample_rows(df.repartition(5), 50, seed=3).collect())
    assert len(s1) == 50 and s1 == s2
    from collections import Counter

    have, took = Counter(map(tuple, rows)), Counter(map(tuple, s1))
    assert all(took[k] <= have[k] for k in took)
    assert sampling.sample_rows(df, 1000, seed=3).count() == 200


def test_bootstrap_size_and_membership(spark):
    df = spark.createDataFrame([(i, i * 2) for i in range(101)], "a int, b int")
    boot = sampling.bootstrap_sample(df, seed=42, frac=1.0)
    rows = boot.collect()
    assert len(rows) == 101
    assert all(r.b == 2 * r.a for r in rows)
    again = sorted(sampling.bootstrap_sample(df.repartition(3), seed=42, frac=1.0).collect())
    assert sorted(rows) == again


def test_indexed_rows_dense(spark):
    df = spark.createDataFrame([(i % 3,) for i in range(30)], "a int")
    idx = sorted(r._row_index for r in sampling.indexed_rows(df).collect())
    assert idx == list(range(30))


def test_histogram_matches_numpy(spark):
    rng = random.Random(1)
    xs = [rng.expovariate(0.01) for _ in range(500)] + [None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = stats.equal_width_histogram(df, "x", 30).orderBy("bin").collect()
    counts, _ = np.histogram([x for x in xs if x is not None], bins=30)
    assert [r.n for r in got] == list(counts)


def test_histogram_constant_column(spark):
    df = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    got = stats.equal_width_histogram(df, "x", 30).collect()
    assert len(got) == 1 and got[0].n == 2


def test_kde_matches_brute_force(spark):
    xs = [1.0, 2.0, 2.0, 3.5, 7.0, 9.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = stats.gaussian_kde_grid(df, "x", 5).orderBy("point_no").collect()
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** (-0.2)
    for r in got:
        want = sum(math.exp(-0.5 * ((r.x - xi) / h) ** 2) for xi in xs) / (n * h * math.sqrt(2 * math.pi))
        assert math.isclose(r.density, want, rel_tol=1e-9)


def test_p_values():
    assert math.isclose(stats.t_two_sided_p(2.0, 10.0), 0.07338803477074, rel_tol=1e-9)
    assert math.isclose(stats.normal_two_sided_p(1.959963984540054), 0.05, rel_tol=1e-9)
    assert math.isclose(stats.t_two_sided_p(0.0, 5.0), 1.0)


def test_correlation_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.1, 5.0), (3.0, 5.9, 5.0)], "a double, b double, c double")
    rows = {(r.var_x, r.var_y): r for r in stats.correlation_matrix(df, ["a", "b", "c"]).collect()}
    assert math.isclose(rows[("a", "b")].r, float(np.corrcoef([1, 2, 3], [2, 4.1, 5.9])[0, 1]))
    assert rows[("a", "c")].r is None and rows[("a", "a")].r == 1.0


def test_skew_is_bias_adjusted(spark):
    xs = [1.0, 2.0, 2.0, 3.0, 10.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    row = stats.moment_summary(df, ["x"]).collect()[0]
    n = len(xs)
    m = sum(xs) / n
    m2 = sum((x - m) ** 2 for x in xs) / n
    m3 = sum((x - m) ** 3 for x in xs) / n
    want = math.sqrt(n * (n - 1)) / (n - 2) * m3 / m2**1.5
    assert math.isclose(row.skew, want, rel_tol=1e-9)


def test_duplicate_row_count_null_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a")], "a int, b string")
    row = profile.duplicate_row_count(df).collect()[0]
    assert (row.n_rows, row.n_duplicate_rows) == (3, 1)


def test_extract_table_rules():
    # Made-up page for the test: a decoy table first, an entity, a line break, padded and
    # blank cells, and a short trailing note row that must be skipped.
    html = (
        "<table class='tNotice'><tr><td>note</td></tr></table>"
        "<table class='x tData'><thead><tr><th> 순위 </th><th>Team</th><th>W</th></tr></thead>"
        "<tbody><tr><td>1</td><td>Ember &amp; Co<br>Tides</td><td>  12 </td></tr>"
        "<tr><td>2</td><td> </td><td>9</td></tr>"
        "<tr><td colspan='3'>Note</td></tr></tbody></table>"
    )
    got = extract_table(html, "tData")
    assert got[:3] == [(1, 1, "순위", "1"), (1, 2, "Team", "Ember & Co Tides"), (1, 3, "W", "12")]
    assert got[4] == (2, 2, "Team", "")
    assert len(got) == 6
    assert extract_table("<p>no table</p>", "tData") == []


def test_access_lines_parse_and_reject(spark):
    # Made-up log lines for the test, including junk, a null and a bad month.
    lines = [
        (1, '10.0.0.7 - - [03/Mar/2025:14:05:09] "GET /a?b=c HTTP/1.1" 404 512 "-" "agent"'),
        (2, '1.2.3.4 - - [03/Mar/2025:14:05:09] "GET /x HTTP/1.1" 200 -'),
        (3, "-"),
        (4, None),
        (5, '1.2.3.4 - - [03/Foo/2025:14:05:09] "POST /y HTTP/1.1" 500 7'),
    ]
    df = spark.createDataFrame(lines, "line_id bigint, raw string")
    parsed = {r.line_id: r for r in parse_lines(df).collect()}
    assert parsed[1].ip == "10.0.0.7" and parsed[1].status == 404 and parsed[1].size == 512
    assert parsed[1].hour == 14 and parsed[1].weekday == "Monday"
    assert parsed[2].ip is None and parsed[3].ip is None and parsed[4].ip is None
    assert parsed[5].ip == "1.2.3.4" and parsed[5].ts is None
    good = parse_lines(df).where(complete()).count()
    assert good == 1


def test_crowd_pairs_rejects_mismatch(spark):
    # Made-up payloads for the test.
    rows = [
        (1, "https://x.test/api?league=3", '{"categories": "A, B", "data": [{"data": [5, 6]}]}'),
        (2, "https://x.test/api?league=4", '{"categories": "A,B,C", "data": [{"data": [5, 6]}]}'),
        (3, "https://x.test/api?league=5", "not json"),
    ]
    df = spark.createDataFrame(rows, "payload_id bigint, url string, body string")
    res = crowd_pairs(df)
    got = sorted(res.pairs.collect())
    assert [(r.payload_id, r.league_id, r.position, r.team, r.total_attendance) for r in got] == [
        (1, 3, 1, "A", 5),
        (1, 3, 2, "B", 6),
    ]
    assert sorted(r.payload_id for r in res.rejects.collect()) == [2, 3]


def test_value_shares_sum_to_100(spark):
    from tallyframe.operators.aggregate import value_shares

    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "k string")
    got = {r.k: (r.n, r.share_pct) for r in value_shares(df, "k", 1).collect()}
    assert got == {"a": (2, 66.7), "b": (1, 33.3)}
    assert F is not None


def test_sample_rows_large_n_band_path(spark, monkeypatch):
    from tallyframe.operators import sampling as smp

    monkeypatch.setattr(smp, "_TOP_K_LIMIT", 10)
    df = spark.createDataFrame([(i % 50, i % 3) for i in range(2000)], "a int, b int")
    big = smp.sample_rows(df, 700, seed=11)
    small_path = df.sparkSession.createDataFrame(
        smp.indexed_rows(df)
        .withColumn("_key", F.xxhash64(F.lit(11), F.col("_row_index")))
        .orderBy("_key", "_row_index")
        .limit(700)
        .select("a", "b")
        .collect(),
        "a int, b int",
    )
    assert big.count() == 700
    assert sorted(big.collect()) == sorted(small_path.collect())


def test_distinct_counts_treat_negative_zero_as_zero(spark):
    df = spark.createDataFrame([(0.0, "a"), (-0.0, "a"), (1.5, None)], "x double, s string")
    got = {r.column_name: r.n_distinct for r in profile.distinct_counts(df, ["x", "s"]).collect()}
    assert got == {"x": 2, "s": 1}


def test_explore_columns_branches(spark):
    from collections import Counter

    rows = [(f"id{i}", ["a", "b", None][i % 3], float(i % 25), f"w{i % 30}") for i in range(90)]
    df = spark.createDataFrame(rows, "id string, small string, num double, wide string")
    out = profile.explore_columns(df, max_unique_show=20, n_leading=10).collect()
    by = {}
    for r in out:
        by.setdefault((r.column_name, r.section), []).append(r)
    small = {r.label: r.n for r in by[("small", "value_count")]}
    assert small == {"a": 30, "b": 30, None: 30}
    stats_rows = {r.label: r.value for r in by[("num", "summary")]}
    assert stats_rows["count"] == 90 and stats_rows["max"] == 24.0
    wide = by[("wide", "leading_value")]
    counts = Counter(r[3] for r in rows)
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert sorted((r.label, r.n) for r in wide) == sorted(top)
    assert len(by[("id", "leading_value")]) == 10


def test_group_transform_and_reindex(spark):
    from tallyframe.operators.aggregate import count_pivot, group_transform, reindex_order

    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("b", 5.0), (None, 7.0)], "k string, x double")
    got = {(r.k, r.x): r.x_median for r in group_transform(df, ["k"], "x", "median").collect()}
    assert got[("a", 1.0)] == 2.0 and got[("b", 5.0)] == 5.0 and got[(None, 7.0)] is None
    days = spark.createDataFrame([("Tuesday", 3), ("Monday", 1), ("Funday", 9)], "day string, n int")
    rows = reindex_order(days, "day", ["Monday", "Tuesday", "Wednesday"]).collect()
    assert [(r.position, r.day, r.n) for r in rows] == [(1, "Monday", 1), (2, "Tuesday", 3), (3, "Wednesday", None)]
    cells = spark.createDataFrame([("d1", 0), ("d1", 0), ("d2", 5)], "d string, h int")
    piv = {r.d: (r["0"], r["5"], r["7"]) for r in count_pivot(cells, "d", "h", [0, 5, 7]).collect()}
    assert piv == {"d1": (2, 0, 0), "d2": (0, 1, 0)}


def test_indexed_rows_hot_group_is_expanded_in_chunks(spark, monkeypatch):
    from tallyframe.operators import sampling as smp

    monkeypatch.setattr(smp, "_CHUNK", 7)
    rows = [(0, "hot")] * 100 + [(i, f"v{i}") for i in range(1, 201)]  # a third of the rows identical
    df = spark.createDataFrame(rows, "a int, b string").repartition(4)
    idx = smp.indexed_rows(df).collect()
    assert sorted(r._row_index for r in idx) == list(range(300))
    assert sum(1 for r in idx if r.b == "hot") == 100
    sample = smp.sample_rows(df, 150, seed=5).collect()
    assert len(sample) == 150 and sum(1 for r in sample if r.b == "hot") <= 100


def test_distributions_on_degenerate_columns(spark):
    for rows in ([(5.0,)], [(5.0,), (5.0,)]):
        df = spark.createDataFrame(rows, "x double")
        kde = stats.gaussian_kde_grid(df, "x", 3).collect()
        assert len(kde) == 3 and all(r.density is None for r in kde)
        assert [r.n for r in stats.equal_width_histogram(df, "x", 3).collect()] == [len(rows)]
    empty = spark.createDataFrame([(None,)], "x double")
    assert stats.gaussian_kde_grid(empty, "x", 3).count() == 0
