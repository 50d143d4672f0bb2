"""Purchase spread, cohorts, visits, the checkout funnel and weather effects."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from conftest import duck, same_rows
from tallyframe.functions import exact_quantiles
from tallyframe.operators.quantiles import grouped_quantiles
from tallyframe.plans import bike, journeys, purchases

JOBS = [
    (purchases.amount_quantiles, purchases.AMOUNT_QUANTILES_SQL),
    (purchases.cohort_retention, purchases.COHORT_RETENTION_SQL),
    (journeys.visits, journeys.VISITS_SQL),
    (journeys.conversion_funnel, journeys.CONVERSION_FUNNEL_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_matches_reference_sql(spark, data_root, folder, job, sql):
    tables_dir = os.path.join(data_root, folder)
    same_rows(job(spark, tables_dir).collect(), duck(tables_dir, sql))


def test_grouped_quantiles_equal_percentile(spark):
    rng = random.Random(3)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    groups = {
        "ties": [float(rng.randint(0, 50)) for _ in range(997)] + [None],
        "distinct": [rng.gauss(0, 1) for _ in range(3000)],
        "far apart": [-1e308, 1e308, 5e-324, -0.0, 0.0] + [10.0**k for k in range(-300, 300, 20)],
        "one": [7.0],
        None: [2.0, 2.0, 3.0],
        "none": [None, float("nan")],
    }
    df = spark.createDataFrame([(g, x) for g, xs in groups.items() for x in xs], "g string, x double").repartition(5)
    want = df.where("x is not null and not isnan(x)").groupBy("g").agg(exact_quantiles("x", probs).alias("q")).collect()
    # Values of all magnitudes take many passes with few bins.
    for bins, part in ((7, df.where("g is null or g <> 'far apart'")), (4096, df)):
        got = {r["g"]: r for r in grouped_quantiles(part, ["g"], "x", probs, bins).collect()}
        assert set(got) == {r["g"] for r in part.where("x is not null and not isnan(x)").select("g").collect()}
        for r in want:
            if r["g"] in got:
                assert got[r["g"]]["quantiles"] == pytest.approx(r["q"], rel=1e-12, abs=1e-300)
        assert got["ties"]["n"] == 997
    assert grouped_quantiles(df.where("false"), ["g"], "x", probs).count() == 0


def test_visits_split_after_the_pause_only(spark):
    start = datetime(2025, 3, 3, 23, 50)
    minutes = [0, 30, 60.02, 61, 92, 92]  # 30 minutes exactly, then pauses just over it
    rows = [("a", start + timedelta(minutes=m), i, f"/{i}", 200, 1) for i, m in enumerate(minutes)]
    lines = spark.createDataFrame(rows, "ip string, ts timestamp_ntz, line_id long, path string, status int, size long")
    got = [(r["visit_no"], r["n_requests"], r["entry_path"], r["exit_path"]) for r in journeys.visits_of(lines).orderBy("visit_no").collect()]
    assert got == [(1, 2, "/0", "/1"), (2, 2, "/2", "/3"), (3, 2, "/4", "/5")]


def test_last_steps(spark, sf001):
    funnel = journeys.checkout_funnel(spark, sf001)
    last = {r["last_step"]: r["count"] for r in funnel.last_steps.groupBy("last_step").count().collect()}
    steps = [r["n_sessions"] for r in funnel.steps.orderBy("step").collect()]
    assert steps == [sum(n for s, n in last.items() if s >= k) for k in range(1, 6)]
    assert steps[0] > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weather_effects_equal_least_squares(spark, data_root, folder):
    rows = {(r[0].strip(), *r[1:]) for r in duck(os.path.join(data_root, folder), "SELECT * FROM bike_days")}
    stations: dict = {}
    for area, _, rentals, temp, rain in rows:
        if rentals is not None and temp is not None and temp < 60:
            stations.setdefault(area, []).append((rentals, temp, rain))
    got = {r["station_area"]: r for r in bike.weather_effect(spark, os.path.join(data_root, folder)).collect()}
    assert set(got) == set(stations)
    for area, days in stations.items():
        y, x = np.array([d[0] for d in days]), np.array([[1, d[1], d[2]] for d in days])
        fit = got[area]
        assert fit["n_days"] == len(days)
        if np.linalg.matrix_rank(x) < 3:
            assert fit["intercept"] is fit["temp_effect"] is fit["r2"] is None
            continue
        best = np.linalg.lstsq(x, y)[0]
        assert [fit["intercept"], fit["temp_effect"], fit["rain_effect"]] == pytest.approx(best.tolist(), rel=1e-6, abs=1e-6)
        assert fit["r2"] == pytest.approx(1 - ((y - x @ best) ** 2).sum() / ((y - y.mean()) ** 2).sum(), abs=1e-9)
