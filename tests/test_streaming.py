"""The streaming traffic counts on a small stream built here: batches land one after the
other, the query restarts from its checkpoint each time, and the result after each landing
equals the batch count over everything landed so far; snapshots do not change it."""

from __future__ import annotations

import os

from tallyframe.streaming import traffic


def _land(spark, folder, lines):
    spark.createDataFrame(lines, traffic.ACCESS_LINE_SCHEMA).write.mode("append").parquet(folder)


def test_hourly_counts_survive_restarts_and_snapshots(spark, tmp_path):
    landing, out, ckpt = (str(tmp_path / p) for p in ("landing", "out", "ckpt"))
    # Made-up access-log lines for the test; the second batch adds a late line to the
    # first hour, and a junk line that must count nowhere.
    first = [
        (1, '1.2.3.4 - - [03/Mar/2025:10:05:00] "GET /a HTTP/1.1" 200 10'),
        (2, '1.2.3.4 - - [03/Mar/2025:11:15:00] "GET /b HTTP/1.1" 404 10'),
    ]
    second = [
        (3, '5.6.7.8 - - [03/Mar/2025:10:59:59] "GET /a HTTP/1.1" 500 10'),
        (4, "-"),
        (5, '5.6.7.8 - - [03/Mar/2025:12:00:00] "GET /c HTTP/1.1" 200 10'),
    ]
    keys, values = ["hour_start"], ["n_requests", "n_errors"]

    def run():
        lines = traffic.read_stream(spark, landing, traffic.ACCESS_LINE_SCHEMA)
        traffic.start_upsert(traffic.hourly_access_counts(lines), out, ckpt).awaitTermination()
        return {str(r.hour_start): (r.n_requests, r.n_errors) for r in traffic.current_result(spark, out, keys, values).collect()}

    _land(spark, landing, first)
    assert run() == {"2025-03-03 10:00:00": (1, 0), "2025-03-03 11:00:00": (1, 1)}
    assert traffic.snapshot(spark, out, keys, values) is not None
    _land(spark, landing, second)
    want = {"2025-03-03 10:00:00": (2, 1), "2025-03-03 11:00:00": (1, 1), "2025-03-03 12:00:00": (1, 0)}
    assert run() == want
    traffic.snapshot(spark, out, keys, values)
    assert {str(r.hour_start): (r.n_requests, r.n_errors) for r in traffic.current_result(spark, out, keys, values).collect()} == want
    # A restart with nothing new changes nothing.
    assert run() == want
    assert os.path.isdir(os.path.join(out, "snapshots"))
