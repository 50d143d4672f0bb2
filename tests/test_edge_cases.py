"""Cases at the edge of what each job promises, on small tables built here."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tallyframe.operators import sampling, stats
from tallyframe.plans import access, orders, survey, team, weblog
from tallyframe.session import observed
from tallyframe.streaming import traffic


@pytest.fixture
def partitions(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    yield lambda n: spark.conf.set("spark.sql.shuffle.partitions", str(n))
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_samples_depend_on_seed_and_rows_only(spark, sf001, partitions):
    raw = orders.read_orders(spark, sf001).select("order_id", "amount")
    drawn = []
    for n, rows in ((8, raw), (64, raw.repartition(3)), (200, raw)):
        partitions(n)
        sample = sampling.sample_rows(rows, 100, 42)
        boot = sampling.bootstrap_sample(rows, 42, 0.2)
        means = sampling.repeated_sample_means(rows, "amount", [5, 20], 4, 42)
        drawn.append([sorted(map(str, x.collect())) for x in (sample, boot, means)])
    assert drawn[0] == drawn[1] == drawn[2]


def test_sample_means(spark):
    rows = spark.range(50).select(F.col("id").cast("double").alias("x"))
    got = sampling.repeated_sample_means(rows, "x", [10, 49, 50, 80], 20, 1).collect()
    assert len(got) == 80
    assert {r["sample_mean"] for r in got if r["sample_size"] >= 50} == {24.5}
    small = [r["sample_mean"] for r in got if r["sample_size"] == 10]
    assert len(set(small)) > 15 and abs(sum(small) / 20 - 24.5) < 5
    assert all(abs(r["sample_mean"] * 49 - (1225 - round(1225 - r["sample_mean"] * 49))) < 1e-6 for r in got if r["sample_size"] == 49)


def test_seed_stability_and_sample_means_jobs(spark, sf001):
    assert orders.seed_stability(spark, sf001).count() > 0
    assert survey.sample_means(spark, sf001).count() > 0


def test_histogram_counts_match_reported_edges(spark):
    values = [0.0, 23.0, 46.0, *(i * 46 / 30 for i in range(31))]
    bins = stats.equal_width_histogram(spark.createDataFrame([(v,) for v in values], "x double"), "x", 30).collect()
    for b in bins:
        last = b["bin"] == 30
        assert b["n"] == sum(b["bin_lo"] <= v and (v < b["bin_hi"] or last) for v in values)


def test_crowd_payloads_of_another_shape_are_rejected(spark):
    bodies = [
        '{"categories": "A,B", "data": [{"data": [5, 6]}]}',
        '{"categories": "A,B", "data": [{"data": [5, null]}]}',
        '{"categories": ["A", "B"], "data": [{"data": [5, 6]}]}',
        "not json",
        None,
    ]
    feed = spark.createDataFrame([(i, "http://x?league=1", b) for i, b in enumerate(bodies)], "payload_id long, url string, body string")
    found = team.crowd_pairs(feed)
    assert {(r["payload_id"], r["team"]) for r in found.pairs.collect()} == {(0, "A"), (0, "B")}
    assert sorted(r["payload_id"] for r in found.rejects.collect()) == [1, 2, 3, 4]


def test_rows_exactly_six_hours_late_count(spark, tmp_path):
    fields = [f.split()[0] for f in traffic.WEBLOG_SCHEMA.split(",")]
    noon = dt.datetime(2025, 4, 1, 12)

    def land(log_id, ts):
        row = {"log_id": log_id, "ts": ts, "page": "home", "status_code": 200}
        table = spark.createDataFrame([tuple(row.get(f) for f in fields)], traffic.WEBLOG_SCHEMA)
        table.write.mode("append").parquet(str(tmp_path / "in"))
        stream = traffic.page_hour_error_counts(traffic.read_stream(spark, str(tmp_path / "in"), traffic.WEBLOG_SCHEMA))
        traffic.start_upsert(stream, str(tmp_path / "out"), str(tmp_path / "ckpt"), state_partitions=2).awaitTermination()

    land(1, noon)
    land(2, noon - dt.timedelta(hours=6))
    result = traffic.current_result(spark, str(tmp_path / "out"), ["page", "hour_start"], ["n_requests", "n_errors"])
    assert result.agg(F.sum("n_requests")).first()[0] == 2


def test_error_share_without_errors_is_zero(spark):
    counts = spark.createDataFrame([("status", "200", 5), ("path", "/", 5)], "kind string, label string, n long")
    shares = access.report_frame(counts).where("section = 'error_share'").collect()
    assert [r["value"] for r in shares] == [0.0]


def test_missing_metrics_are_an_error_unless_the_input_is_empty(spark):
    class Broken:
        @property
        def get(self):
            raise OSError("lost")

    assert observed(Broken(), spark.range(0)) == {}
    with pytest.raises(OSError):
        observed(Broken(), spark.range(3))


def test_t_p_values():
    assert stats.t_two_sided_p(1, 1) == pytest.approx(0.5, rel=1e-12)
    assert stats.t_two_sided_p(2, 2) == pytest.approx(1 - 2 / math.sqrt(6), rel=1e-12)
    assert stats.t_two_sided_p(1.96, 1e10) == pytest.approx(stats.normal_two_sided_p(1.96), rel=1e-8)
    assert stats.t_two_sided_p(3, 999) == pytest.approx(stats.t_two_sided_p(3, 1001), rel=1e-4)


def test_arrival_delay_ignores_the_session_time_zone(spark):
    row = (dt.datetime(2025, 3, 9, 1, 30), dt.datetime(2025, 3, 9, 2, 50))
    table = spark.createDataFrame([row], "ts timestamp_ntz, received_at timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert table.select(weblog.delay_seconds()).first()[0] == 4800.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_roundtrip_keeps_every_valid_order(spark, sf001):
    row = orders.roundtrip_check(spark, sf001).first().asDict()
    assert all(v is True for v in row.values() if isinstance(v, bool)) and any(isinstance(v, bool) for v in row.values())


def test_team_correlations_match_a_direct_calculation(spark, sf001):
    table = team.team_attendance(spark, sf001).toPandas()
    for r in team.team_correlations(spark, sf001).collect():
        pairs = table[[r["feature"], "avg_attendance"]].dropna().astype(float)
        assert r["n"] == len(pairs) > 2
        assert r["r"] == pytest.approx(pairs.corr().iloc[0, 1], abs=1e-9)
