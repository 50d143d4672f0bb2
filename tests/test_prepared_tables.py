"""Prepared orders, team tables, the sales table and de-duplicated logs against calculations in
plain pandas."""

from __future__ import annotations

import os
import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import sampling
from tallyframe.operators.duplicates import drop_repeated_rows
from tallyframe.plans import orders, sales_table, team
from tallyframe.sources.access_log import parse_lines
from tallyframe.sources.html_tables import table_cells


def _valid(raw: pd.DataFrame) -> pd.DataFrame:
    rows = raw.assign(
        region=raw["region"].str.strip().replace("Capital City", "Capital"),
        membership=raw["membership"].str.lower(),
        channel=raw["channel"].str.strip().str.lower(),
    )
    rows = rows[rows["amount"].notna() & rows["customer_age"].between(10, 80, inclusive="neither")]
    return rows[~(rows["quantity"] > 10)].drop_duplicates()


def _prepared(raw: pd.DataFrame) -> pd.DataFrame:
    rows = _valid(raw).copy()
    rows["amount_log"] = np.log1p(rows["amount"])
    rows["is_premium"] = rows["membership"].isin(["gold", "vip"]).astype(int)
    rows["amount_class"] = np.select([rows["amount"] >= 100000, rows["amount"] >= 30000], ["high", "mid"], "low")
    rows["membership_ord"] = rows["membership"].map({"basic": 1, "silver": 2, "gold": 3, "vip": 4})
    for column, prefix in (("region", "region"), ("channel", "ch"), ("category", "cat")):
        for level in rows[column].dropna().unique():
            rows[f"{prefix}_{level.lower()}"] = (rows[column] == level).astype(int)
    for column in ("customer_age", "amount", "quantity"):
        low, middle, high = rows[column].quantile([0.25, 0.5, 0.75])
        rows[f"{column}_scaled"] = (rows[column] - middle) / ((high - low) or 1)
    return rows


def test_preprocessed_orders(spark, sf001):
    want = _prepared(pd.read_parquet(os.path.join(sf001, "shop_orders.parquet")))
    got = orders.preprocess(spark, sf001).toPandas()
    assert set(want.columns) <= set(got.columns)
    order = ["order_id", "amount", "quantity", "customer_age"]
    pd.testing.assert_frame_equal(
        got[want.columns].sort_values(order, ignore_index=True), want.sort_values(order, ignore_index=True), check_dtype=False
    )


def test_seed_stability(spark, sf001):
    found = {r.metric: r for r in orders.seed_stability(spark, sf001, seeds=(42, 7)).collect()}
    for seed in (42, 7):
        rows = _prepared(sampling.bootstrap_sample(orders.read_orders(spark, sf001), seed=seed, frac=1.0).toPandas())
        want = {
            "rows": len(rows),
            "mean_amount": rows["amount"].mean(),
            "std_amount": rows["amount"].std(),
            "mean_age": rows["customer_age"].mean(),
            "std_age": rows["customer_age"].std(),
            "premium_rate": rows["is_premium"].mean(),
            **{f"share_{c}": (rows["amount_class"] == c).mean() for c in ("high", "mid", "low")},
        }
        assert {m: r[f"seed_{seed}"] for m, r in found.items()} == pytest.approx(want)
    assert all(r.abs_diff == pytest.approx(abs(r.seed_42 - r.seed_7)) for r in found.values())


def test_team_columns(spark, sf001):
    cells = team.table_extract(spark, sf001).toPandas()
    urls = pd.read_parquet(os.path.join(sf001, "team_pages.parquet")).set_index("page_id")["url"]
    kinds = {r.page_id: r.kind for r in spark.createDataFrame(urls.reset_index()).select("page_id", team.page_kind("url").alias("kind")).collect()}
    cells["kind"] = cells["page_id"].map(kinds)
    repeats = Counter()
    for (kind, _), page in cells.groupby(["kind", "page_id"]):
        rows = [tuple(r.sort_values("col_no")["value"]) for _, r in page.groupby("row_no")]
        repeats[kind] += len(rows) - len(set(rows))
    found = {(r.kind, r.header): r for r in team.quick_eda(spark, sf001).collect()}
    assert len(found) == cells.groupby(["kind", "header"]).ngroups
    for key, part in cells.groupby(["kind", "header"]):
        filled = [v for v in part["value"] if v]
        numbers = [v for v in filled if re.fullmatch("[0-9]+", v.replace(",", "").replace(".", "", 1))]
        row = found[key]
        assert (row.n_values, row.n_blank, row.n_duplicate_rows) == (len(part), len(part) - len(filled), repeats[key[0]])
        share = len(numbers) / len(filled) if filled else None
        assert row.numeric_share == pytest.approx(share) and row.numeric_like == bool(share and share > 0.8)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_table_counts_and_quarantine(spark, data_root, folder):
    out = sales_table.write_sales_table(spark, os.path.join(data_root, folder))
    purchases, members, products = (pd.read_parquet(os.path.join(data_root, folder, f"{t}.parquet")) for t in ("purchases", "members", "products"))
    members, products = (t.drop_duplicates() for t in (members, products))
    member_rows, product_rows = members["customer_id"].value_counts(), products["product_id"].value_counts()
    assert out.n_without_member == (~purchases["customer_id"].isin(member_rows.index[member_rows == 1])).sum()
    assert out.n_without_product == (~purchases["product_id"].isin(product_rows.index[product_rows == 1])).sum()
    conflicts = Counter(members["customer_id"][members["customer_id"].isin(member_rows.index[member_rows > 1])])
    assert Counter(r.customer_id for r in out.conflicting_members.collect()) == conflicts


@pytest.mark.parametrize("limit", [0, 1000])
def test_repeated_rows_leave_one(spark, limit):
    rows = [(1, "a", None), (1, "a", None), (1, None, "a"), (2, "b", "c"), (None, None, None), (None, None, None)] + [(3, "x", "y")] * 50
    df = spark.createDataFrame(rows, "n int, s string, t string")
    assert Counter(map(tuple, drop_repeated_rows(df, limit).collect())) == Counter(set(rows))
    assert drop_repeated_rows(df.where("n = 2"), limit).count() == 1 and drop_repeated_rows(df.where("n = 9"), limit).count() == 0


def test_log_fields_cut_by_position(spark):
    # Made-up lines; the regular expression says what each field is.
    pattern = re.compile(r'(\d+\.\d+\.\d+\.\d+) - - \[([^\]]+)\] "(\w+) (\S+)[^"]*" (\d+) (\d+)', re.ASCII)
    lines = [
        '1.2.3.4 - - [10/Mar/2025:14:05:06] "GET /a HTTP/1.1" 200 5',
        'x 1.2.3.4 - - [10/Mar/2025:14:05:06] "GET /a"b HTTP/1.1" 404 77 "agent" 1 2',
        '1.2.3.4 - - [10/Mar/2025:14:05:06] "POST /only" 200 5 tail',
        '1.2.3.4 - - [10/Mar/2025:14:05:06] "GET /tab\tHTTP é/1.1" 500 0',
        '11.2.3.4.5 - - [10/Mar/2025:14:05:06] "GET /[x]?q="" 301 12',
        '1.2.3.4 - - [bad time] "GET  /two-spaces" 200 5', "no log line", "", None,
    ]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id int, raw string")
    for row in parse_lines(df).collect():
        match = pattern.search(lines[row.line_id] or "")
        want = (match[1], match[3], match[4], int(match[5]), int(match[6])) if match else (None,) * 5
        assert (row.ip, row.method, row.path, row.status, row.size) == want
        assert (row.ts is not None) == bool(match and match[2].startswith("10/Mar"))


def test_team_pages_of_one_file_are_parsed_by_several_tasks(spark):
    # Pages made up for this test.
    html = "<table class='tData'><thead><tr><th>A</th></tr></thead><tbody><tr><td>1</td></tr></tbody></table>"
    pages = spark.createDataFrame([(i, html) for i in range(100)], "page_id long, html string").coalesce(1)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        parsed = table_cells(pages).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted(r.page_id for r in parsed) == list(range(100))
    assert len({r.task for r in parsed}) > 1


def test_latest_pages_are_not_gathered_in_the_driver(spark, capsys):
    # Fetches made up for this test: the second url was fetched twice.
    rows = [(1, "a", "2025-01-01"), (2, "b", "2025-01-01"), (3, "b", "2025-01-02")]
    latest = team.latest_pages(spark.createDataFrame(rows, "page_id long, url string, fetched_at string"))
    assert sorted(r.page_id for r in latest.collect()) == [1, 3]
    latest.explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_joined_teams_are_not_gathered_in_the_driver(spark, capsys):
    # Figures made up for this test.
    tables = [
        spark.createDataFrame([(1, "A", *[4] * len(columns.split(",")))], f"league_id long, team string, {columns}")
        for columns in (
            "games long, wins long, losses long, draws long, win_pct long, home_games long",
            "avg long, ops long", "era long", "total_attendance long",
        )
    ]
    joined = team.joined_teams(*tables)
    assert [(r.team, r.avg_attendance) for r in joined.collect()] == [("A", 1)]
    joined.explain()
    assert "Broadcast" not in capsys.readouterr().out
