"""Events merged over all feeds, revenue, incidents and repeated ingest runs,
against plain Python over the same tables."""

import collections
import datetime as dt
import math

import pytest

import expected
import model
from conftest import data_dir
from emberlake.operators import metrics as M
from emberlake.plans import event_jobs
from emberlake.sources.tables import read_table


def deliveries(folder):
    """(arrival, feed, key, envelope) of every valid event in any feed."""
    for at, r in expected.routed(folder).items():
        if r["outcome"] == "accepted":
            yield r["log_time"], 0, at, r["obj"]
    for batch, received, records in expected.rows(folder, "select batch_id, received_at, records from '{dir}/ingest_batches.parquet'"):
        for name, items in (records or {}).items():
            for i, record in enumerate(items or []):
                _, value, error = model.decode_base64(record["value"])
                outcome, _, obj = model.route(value, error)
                if outcome == "accepted":
                    yield expected.naive(received), 1, (batch, name, i), obj
    for path, number, line, dropped in expected.rows(folder, "select distinct file_path, line_number, line, dropped_at from '{dir}/json_drops.parquet'"):
        line = (line.removeprefix("﻿") if number == 1 else line).removesuffix("\r")
        try:
            outcome, _, obj = model.route(model.parse_json(line))
        except ValueError:
            continue
        if outcome == "accepted":
            yield expected.naive(dropped), 2, (path, number), obj


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_event_store_and_net_revenue(spark, folder):
    events = collections.defaultdict(list)
    for arrived, feed, key, obj in deliveries(folder):
        events[obj["event_id"]].append((arrived, feed, key, obj))
    want, revenue = {}, collections.defaultdict(lambda: [0.0, 0.0, 0.0])
    for event_id, copies in events.items():
        arrived, feed, _, obj = min(copies, key=lambda c: c[:3])
        when = model.instant(obj["occurred_at"])
        want[event_id] = (obj["event_type"], obj.get("source"), when, ("log", "batch", "drop")[feed], arrived, len(copies), len({c[1] for c in copies}))
        amount, kinds = model.amount(obj.get("payload")), ["transaction", "refund", "chargeback"]
        if obj["event_type"] in kinds and amount is not None:
            currency = (model.currency(obj["payload"]) or "").strip(" ").upper() or None
            kind = kinds.index(obj["event_type"])
            revenue[when.date(), currency][kind] += abs(amount) if kind else amount
    got = event_jobs.unified_event_store(spark, data_dir(folder)).collect()
    assert {r.event_id: tuple(r)[1:] for r in got} == want and len(got) == len(want)
    assert {w[-1] for w in want.values()} >= {1}
    got = {(r.report_date, r.currency): r for r in event_jobs.net_revenue_daily(spark, data_dir(folder)).collect()}
    assert got.keys() == revenue.keys()
    for key, (gross, refunded, charged_back) in revenue.items():
        assert list(got[key])[2:] == pytest.approx([gross, refunded, charged_back, gross - refunded - charged_back])


def test_incidents(spark):
    """Made-up hourly values: a run with a missing hour, one at the threshold, one still open."""
    start = dt.datetime(2025, 1, 1)
    hour = lambda h: start + dt.timedelta(hours=h)
    kpis = [("lag", hour(h), v) for h, v in {0: 1.0, 1: 5.0, 3: 9.0, 4: 2.0, 5: 4.0, 6: 1.0, 8: 7.0, 9: 6.0}.items()]
    kpis += [("errors", hour(0), 50.0), ("unwatched", hour(0), 99.0)]
    limits = spark.createDataFrame([("lag", 4.0, 8.0, "api"), ("errors", 10.0, None, "quality")], "kpi string, warning double, critical double, source string")
    raised = [("a", 1), ("b", 3), ("b", 3), ("c", 4), ("d", 12), ("d", 13), ("e", None)]
    alerts = [(i, "api", None if h is None else f"{hour(h):%Y-%m-%dt%H:%M:%S}z") for i, h in raised]
    got = M.incident_windows(
        spark.createDataFrame(kpis, "kpi string, window_start timestamp, value double"), limits,
        spark.createDataFrame(alerts, "alert_id string, source string, timestamp string"),
    )
    assert {tuple(r) for r in got.collect()} == {
        ("lag", hour(1), hour(4), 2, 9.0, "critical", 2), ("lag", hour(5), hour(6), 1, 4.0, "warning", 0),
        ("lag", hour(8), None, 2, 7.0, "warning", 1), ("errors", hour(0), None, 1, 50.0, "warning", 0),
    }


def test_incidents_of_the_log_and_compliance(spark):
    for r in event_jobs.ingest_incident_windows(spark, data_dir("sf0.01")).collect():
        assert r.ended_at is None or r.ended_at > r.started_at
    limits = {k: (w, c) for k, w, c in expected.rows("odd", "select kpi, warning, critical from '{dir}/kpi_thresholds.parquet'")}
    days = collections.defaultdict(list)
    for sk, value in expected.rows("odd", "select sk, value from '{dir}/metric_points.parquet' where pk = 'metrics' and value is not null"):
        kpi, at = sk.split("#")[:2]
        if kpi in limits and not math.isnan(value):
            days[kpi, dt.date.fromisoformat(at[:10])].append(value)
    want = {}
    for (kpi, day), values in days.items():
        warning, critical = limits[kpi]
        over = sum(v >= warning for v in values)
        want[kpi, day] = (len(values), over, None if critical is None else sum(v >= critical for v in values), 100 * (len(values) - over) / len(values))
    got = event_jobs.sla_compliance_report(spark, data_dir("odd")).collect()
    assert {(r.kpi, r.report_date): tuple(r)[2:] for r in got} == want
