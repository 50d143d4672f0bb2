"""Learned features, typed CSV files, inferred date formats and density curves by group."""

from __future__ import annotations

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from conftest import duck, same_rows
from tallyframe.functions import parse_iso_date, to_number
from tallyframe.operators import date_formats, features, stats
from tallyframe.plans import order_dates, order_features, orders, till_checks, weblog
from tallyframe.sources import files


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_features_match_reference_sql(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    same_rows(order_features.fitted_features(spark, tables_dir).collect(), duck(tables_dir, order_features.FITTED_FEATURES_SQL))


def test_features_do_not_depend_on_other_new_orders(spark, sf001):
    valid = orders.valid_orders(spark, sf001)
    fresh = valid.where("ordered_at >= '2025-06-01'").limit(1).withColumn("region", F.lit("Atlantis"))
    got = order_features.fit_and_prepare(valid.where("ordered_at < '2025-06-01'").unionByName(fresh)).features.collect()
    assert len(got) == 1 and got[0]["unseen"] == "region" and sum(got[0]["region_onehot"]) == 0
    same = order_features.fit_and_prepare(valid).features.where(F.col("order_id") == got[0]["order_id"]).first()
    assert same[2:4] == got[0][2:4] and same[5:] == got[0][5:]


def test_too_many_levels_name_the_column(spark):
    rows = spark.createDataFrame([(str(i), "a", float(i)) for i in range(30)], "code string, kind string, x double")
    with pytest.raises(ValueError, match="code has 30 levels"):
        features.learn_features(rows, ["kind", "code"], ["x"], max_levels=29)
    assert features.learn_features(rows, ["kind", "code"], ["x"], max_levels=30).count() == 3


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "kind string, x double")
    columns = features.learned_columns(features.learn_features(none, ["kind"], ["x"]), ["kind"], ["x"])
    got = spark.createDataFrame([("a", 1.0), (None, None)], none.schema).select(*columns).collect()
    assert [tuple(r) for r in got] == [([], "kind", None), ([], None, None)]


def test_typed_csv_sets_bad_rows_aside(spark, tmp_path):
    # A made-up export with a wrong number, an impossible date, a short line and a long one.
    lines = ['id,n,day,note', '1,2.5,2025-01-31," a, ""b"" "', '2,two,2025-02-30,', '3,,,"x\ny"', '4,1', '5,1,2025-01-01,z,extra']
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "part.csv").write_text("\n".join(lines) + "\n")
    columns = {"id": None, "n": to_number("n"), "day": parse_iso_date("day"), "note": None}
    loaded = files.load_typed_csv(spark, str(tmp_path / "in"), columns, str(tmp_path / "out"), multi_line=True)
    assert (loaded.n_good, loaded.n_bad) == (2, 3) == (loaded.good.count(), loaded.quarantine.count())
    rows = {r["id"]: r for r in loaded.rows.collect()}
    assert rows["1"]["note"] == ' a, "b" ' and rows["3"]["note"] == "x\ny" and rows["1"]["bad_columns"] is None
    assert {k: r["bad_columns"] for k, r in rows.items() if r["bad_columns"]} == {"2": "n,day", "4": "*", "5": "*"}
    bad = loaded.quarantine.where("id = '2'").first()
    assert (bad["n"], bad["day"]) == ("two", "2025-02-30")


def test_till_records_survive_csv(spark, tmp_path, data_root):
    tables_dir = os.path.join(data_root, "odd")
    raw = till_checks.cafe.read_raw(spark, tables_dir)
    files.write_csv(raw, str(tmp_path / "csv"))
    loaded = till_checks.load_csv(spark, str(tmp_path / "csv"), str(tmp_path / "out"))
    same_rows(loaded.rows.collect(), duck(tables_dir, till_checks.LOAD_CSV_SQL))
    assert loaded.n_good + loaded.n_bad == raw.count() and loaded.n_bad > 0


def test_date_formats_by_source(spark):
    texts = {
        "day first": ["01/02/2025 10:00", "13/02/2025 09:30"],
        "month first": ["01/02/2025 10:00", "02/28/2025 00:00", "02/30/2025 00:00"],
        "iso": ["2025-02-01", " 2025-02-02", "2025-02-03\n", None],
        "unclear": ["01/02/2025 10:00"],
        "unreadable": ["yesterday", "2025-02-30"],
    }
    table = spark.createDataFrame([(s, t) for s, ts in texts.items() for t in ts], "product_id string, date_text string")
    read = order_dates.read_dates(table)
    assert {tuple(r) for r in read.ambiguous.collect()} == {("unclear", 1), ("unreadable", 2)}
    got = {(r["product_id"], r["date_text"]): r["parsed_at"] for r in read.rows.collect()}
    assert got["day first", "01/02/2025 10:00"] == datetime(2025, 2, 1, 10)
    assert got["month first", "01/02/2025 10:00"] == datetime(2025, 1, 2, 10)
    assert got["iso", "2025-02-01"] == datetime(2025, 2, 1)
    assert [k for k, v in got.items() if v] == [k for k in got if k[0] in ("day first", "month first", "iso") and k[1] in ("01/02/2025 10:00", "13/02/2025 09:30", "02/28/2025 00:00", "2025-02-01")]
    full = spark.range(1).select(date_formats.read_time(F.lit("31.12.2025 23:59:58"), "dd.MM.yyyy HH:mm:ss")).first()[0]
    assert full == datetime(2025, 12, 31, 23, 59, 58)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_density_is_close_to_the_plain_sum(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    want = {r[:3]: r for r in duck(tables_dir, weblog.CLEANING_DENSITY_SQL)}
    top: dict = {}
    for (stage, device, _), r in want.items():
        top[stage, device] = max(top.get((stage, device), 0), r[4])
    got = weblog.cleaning_density(spark, tables_dir).collect()
    assert {tuple(r[:3]) for r in got} == set(want) and len(got) == len(want)
    for r in got:
        assert r["x"] == pytest.approx(want[tuple(r[:3])][3])
        assert abs(r["density"] - want[tuple(r[:3])][4]) <= 0.002 * top[r["stage"], r["device"]]


def test_density_without_spread(spark):
    values = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 2.0)], "g string, x double")
    widths = spark.createDataFrame([("a", 0.0)], "g string, bandwidth double")
    got = stats.density_curves(values, ["g"], "x", widths, 1.0, 2.0, 3).collect()
    assert len(got) == 6 and all(r["density"] is None for r in got)
    assert sorted({r["x"] for r in got}) == [1.0, 1.5, 2.0]
