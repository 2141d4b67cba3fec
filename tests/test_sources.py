"""Ingest batches, partner CSV drops, relational polls and the metric store,
checked against brute-force computations in Python."""

import collections
import csv
import datetime as dt
import decimal
import io
import json
import math

import pytest
from pyspark.sql import functions as F

import expected
import model
from conftest import data_dir
from emberlake.plans import source_jobs

FOLDER = "odd"


def batch_records(folder):
    out = []
    for batch_id, received_at, records in expected.rows(folder, "select batch_id, received_at, records from '{dir}/ingest_batches.parquet'"):
        for tp, recs in (records or {}).items():
            for pos, rec in enumerate(recs or []):
                out.append((batch_id, expected.naive(received_at), tp, pos, rec))
    return out


def partner_expected(folder):
    files = collections.defaultdict(list)
    for path, num, line in expected.rows(folder, "select file_path, line_number, line from '{dir}/partner_csv_lines.parquet'"):
        files[path].append((num, line))
    loaded, audit = {}, {}
    import re

    for path, lines in files.items():
        lines.sort()
        if not path.endswith(".csv"):
            audit[path] = (False, 0, 0, None, False)
            continue
        header = [h.strip().lower() for h in next(csv.reader([lines[0][1]]))] if lines and lines[0][0] == 1 else []
        rows, bad = [], []
        for num, line in lines:
            if num == 1 or line == "":
                continue
            try:
                fields = next(csv.reader(io.StringIO(line), strict=True))
            except csv.Error:
                fields = None
            rec = dict(zip(header, fields)) if fields is not None else {}
            amount = rec.get("amount", "")
            ts = rec.get("txn_time", "")
            ok = fields is not None and len(fields) == 7
            ok = ok and (amount == "" or re.fullmatch(r"-?([0-9]{1,3}(,[0-9]{3})+|[0-9]+)(\.[0-9]+)?", amount) is not None)
            try:
                ok = ok and dt.datetime.strptime(ts, "%Y-%m-%d %H:%M:%S") is not None and re.fullmatch(r"\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}", ts) is not None
            except ValueError:
                ok = False
            (rows if ok else bad).append((num, rec))
        audit[path] = (True, len(rows) + len(bad), len(bad), min((n for n, _ in bad), default=None), not bad)
        if not bad:
            for num, rec in rows:
                loaded[(path, num)] = (
                    rec["partner_ref"] or None,
                    rec["customer_email"] or None,
                    decimal.Decimal(rec["amount"].replace(",", "")).quantize(decimal.Decimal("0.01")) if rec["amount"] else None,
                    rec["memo"] or None,
                )
    return loaded, audit


def test_partner_csv(spark):
    loaded, audit = partner_expected(FOLDER)
    got = {(r.file_path, r.line_number): (r.partner_ref, r.customer_email, r.amount, r.memo) for r in source_jobs.partner_csv_ingest(spark, data_dir(FOLDER)).collect()}
    assert got == loaded
    got = {r.file_path: (r.is_csv, r.data_rows, r.malformed_rows, r.first_bad_line, r.loaded) for r in source_jobs.partner_file_audit(spark, data_dir(FOLDER)).collect()}
    assert got == audit


def test_partner_csv_field_splitting(spark):
    from pyspark.sql import functions as F

    from emberlake.operators.partner_csv import csv_fields

    # Made-up CSV lines covering quoting rules.
    lines = ['a,"b,c",d', '"x ""q"" y",,z', ',lead', 'open,"quote', 'a"b,c', '"1,234.50",USD']
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, line string")
    got = [r.f for r in df.select(csv_fields(F.col("line")).alias("f")).orderBy("i").collect()]
    assert got[0] == ["a", "b,c", "d"]
    assert got[1] == ['x "q" y', "", "z"]
    assert got[2] == ["", "lead"]
    assert got[3] is None and got[4] is None
    assert got[5] == ["1,234.50", "USD"]


def test_order_reports(spark):
    orders = expected.rows(FOLDER, "select status, currency, order_total, created_at from '{dir}/shop_orders.parquet'")
    totals = collections.defaultdict(lambda: [0, None, 0])
    revenue = collections.defaultdict(lambda: [0, None])
    for status, cur, total, created in orders:
        s = status.strip().lower()
        t = totals[(s, cur)]
        t[0] += 1
        t[2] += total is None
        if total is not None:
            t[1] = (t[1] or 0) + total
        if s != "cancelled":
            r = revenue[(expected.naive(created).date(), cur)]
            r[0] += 1
            if total is not None:
                r[1] = (r[1] or 0) + total
    got = {(r.status, r.currency): (r.orders, r.total_amount, r.null_totals) for r in source_jobs.order_status_totals(spark, data_dir(FOLDER)).collect()}
    assert got == {k: tuple(v) for k, v in totals.items()}
    got = {(r.order_date, r.currency): (r.orders, r.revenue) for r in source_jobs.order_daily_revenue(spark, data_dir(FOLDER)).collect()}
    assert got == {k: tuple(v) for k, v in revenue.items()}


@pytest.mark.parametrize("after", ["2025-02-15 00:00:00", "2025-03-31 00:00:00", None])
def test_order_increment(spark, after):
    rows = expected.rows(FOLDER, "select order_id, updated_at from '{dir}/shop_orders.parquet'")
    cursors = [expected.naive(u) for _, u in rows if u is not None]
    high = max(cursors)
    lo = dt.datetime.fromisoformat(after) if after else None
    want = {oid for oid, u in rows if u is not None and (lo is None or expected.naive(u) > lo) and expected.naive(u) <= high}
    got = {r.order_id for r in source_jobs.jdbc_order_increment(spark, data_dir(FOLDER), after).collect()}
    assert got == want


def test_lookback_and_customer_increment(spark):
    rows = expected.rows(FOLDER, "select order_id, updated_at from '{dir}/shop_orders.parquet'")
    lo = dt.datetime(2025, 2, 15) - dt.timedelta(minutes=10)
    want = {oid for oid, u in rows if u is not None and expected.naive(u) > lo}
    assert {r.order_id for r in source_jobs.jdbc_order_lookback_increment(spark, data_dir(FOLDER)).collect()} == want
    rows = expected.rows(FOLDER, "select customer_id, updated_at from '{dir}/crm_customers.parquet'")
    lo = dt.datetime(2025, 3, 1)
    want = {cid for cid, u in rows if u is not None and expected.naive(u) > lo}
    assert {r.customer_id for r in source_jobs.jdbc_customer_increment(spark, data_dir(FOLDER)).collect()} == want


def metric_rows(folder):
    return expected.rows(folder, "select pk, sk, value, timestamp, unit from '{dir}/metric_points.parquet'")


def parse_sk(sk):
    kpi, rest = sk.split("#", 1)
    stamp = rest.split("#")[0]
    worker = sk.rsplit("#", 1)[-1]
    return kpi, model.instant(stamp) if model.DATETIME.match(stamp) else None, worker


def test_latest_points_and_normalize(spark):
    best = {}
    for pk, sk, value, ts, unit in metric_rows(FOLDER):
        if pk != "metrics":
            continue
        kpi, t, worker = parse_sk(sk)
        rank = (t is not None, t or dt.datetime.min, sk)
        if (kpi, worker) not in best or rank > best[(kpi, worker)][0]:
            best[(kpi, worker)] = (rank, sk)
    got = {(r.kpi, r.worker): r.sk for r in source_jobs.latest_metric_points(spark, data_dir(FOLDER)).collect()}
    assert got == {k: v[1] for k, v in best.items()}
    got = {r.sk: (r.kpi, r.value, r.timestamp, r.unit) for r in source_jobs.metric_point_normalize(spark, data_dir(FOLDER)).collect()}
    for pk, sk, value, ts, unit in metric_rows(FOLDER):
        if pk != "metrics":
            continue
        v = 0.0 if value is None else value
        g = got[sk]
        assert g[0] == sk and (math.isnan(g[1]) if math.isnan(v) else g[1] == v)
        assert g[2] == (ts if ts is not None else "2025-04-01T00:00:00Z") and g[3] == (unit or None)


def test_metrics_feed_order(spark):
    items = sorted((sk for pk, sk, *_ in metric_rows(FOLDER) if pk == "metrics"), reverse=True)[:10]
    got = [(r.position, r.kpi) for r in source_jobs.metrics_feed(spark, data_dir(FOLDER)).orderBy("position").collect()]
    assert got == [(i + 1, sk) for i, sk in enumerate(items)]


def test_anomaly_flags(spark):
    series = collections.defaultdict(list)
    for pk, sk, value, ts, unit in metric_rows(FOLDER):
        if pk == "metrics" and value is not None and not math.isnan(value):
            kpi, t, worker = parse_sk(sk)
            series[(kpi, worker)].append(((t is not None, t or dt.datetime.min), sk, value))
    want = {}
    for points in series.values():
        points.sort(key=lambda p: (p[0][0], p[0][1], p[1]))
        for i, (_, sk, v) in enumerate(points):
            prev = [p[2] for p in points[max(0, i - 24):i]]
            mean = sum(prev) / len(prev) if prev else None
            sd = math.sqrt(sum((x - mean) ** 2 for x in prev) / (len(prev) - 1)) if len(prev) > 1 else None
            want[sk] = bool(sd and sd > 0 and abs(v - mean) > 3 * sd)
    got = {r.sk: r.is_anomaly for r in source_jobs.kpi_anomaly_flags(spark, data_dir(FOLDER)).collect()}
    assert got == want
    from emberlake.operators.metrics import anomaly_flags

    items = spark.read.parquet(f"{data_dir(FOLDER)}/metric_points.parquet")
    chunked = {r.sk: r.is_anomaly for r in anomaly_flags(items, chunk_rows=40).collect()}
    assert chunked == want


def test_sla_alerts(spark):
    from emberlake.operators.metrics import sla_alerts

    # Made-up metric points and thresholds around the breach levels.
    items = spark.createDataFrame(
        [
            ("metrics", "lag.ms#2025-01-01T00:00:00Z#w1", 150.0, None, "ms"),
            ("metrics", "lag.ms#2025-01-01T01:00:00Z#w1", 100.0, None, "ms"),
            ("metrics", "lag.ms#2025-01-01T02:00:00Z#w1", 99.0, None, "ms"),
            ("metrics", "lag.ms#2025-01-01T03:00:00Z#w1", float("nan"), None, "ms"),
            ("metrics", "size.count#2025-01-01T00:00:00Z#w1", 1e9, None, "count"),
            ("metrics", "other#2025-01-01T00:00:00Z#w1", 1e9, None, "count"),
        ],
        "pk string, sk string, value double, timestamp string, unit string",
    )
    thresholds = spark.createDataFrame([("lag.ms", 100.0, 150.0, "ingestion"), ("size.count", 10.0, None, "quality")], "kpi string, warning double, critical double, source string")
    got = {r.sk: (r.severity, r.threshold) for r in sla_alerts(items, thresholds).collect()}
    assert got == {
        "lag.ms#2025-01-01T00:00:00Z#w1": ("critical", 150.0),
        "lag.ms#2025-01-01T01:00:00Z#w1": ("warning", 100.0),
        "size.count#2025-01-01T00:00:00Z#w1": ("warning", 10.0),
    }
    again = {r.sk: r.alert_id for r in sla_alerts(items, thresholds).collect()}
    assert again == {r.sk: r.alert_id for r in sla_alerts(items, thresholds).collect()}


def test_alerts_feed(spark):
    rows = set(expected.rows(FOLDER, "select alert_id, severity, message, timestamp, source from '{dir}/alert_log.parquet'"))
    parsed = []
    for aid, sev, msg, ts, src in rows:
        s = sev.strip().lower()
        t = model.instant(ts) if ts else None
        parsed.append((t, aid, "warning" if s == "warn" else s))
    parsed.sort(key=lambda p: (p[0] is None, -(p[0].timestamp()) if p[0] else 0, p[1]))
    got = [(r.position, r.alert_id, r.severity, r.alert_time) for r in source_jobs.alerts_feed(spark, data_dir(FOLDER)).orderBy("position").collect()]
    assert got == [(i + 1, a, s, t) for i, (t, a, s) in enumerate(parsed[:20])]


def test_trailing_stats_across_chunks(spark):
    import random

    from emberlake.operators.series import trailing_stats

    rng = random.Random(3)
    # Made-up series: a long one cut into many small chunks, a short one, and NULL times first.
    rows = [("a", i, float(rng.randint(0, 100))) for i in range(500)]
    rows += [("b", i, float(i)) for i in range(5)] + [("c", None, 1.0), ("c", None, 2.0), ("c", 1, 5.0)]
    df = spark.createDataFrame(rows, "s string, t long, v double").withColumn("k", F.concat_ws("-", "s", F.coalesce(F.col("t").cast("string"), F.lit("n")), F.col("v").cast("string")))
    got = {(r.s, r.k): (r.trailing_mean, r.trailing_stddev) for r in trailing_stats(df, ["s"], ["t", "k"], "v", 24, chunk_rows=37).collect()}
    for s in ("a", "b", "c"):
        pts = sorted(((t, f"{s}-{'n' if t is None else t}-{v}", v) for x, t, v in rows if x == s), key=lambda p: (p[0] is not None, p[0] or 0, p[1]))
        for i, (_, k, _) in enumerate(pts):
            prev = [p[2] for p in pts[max(0, i - 24):i]]
            mean = sum(prev) / len(prev) if prev else None
            sd = math.sqrt(sum((x - mean) ** 2 for x in prev) / (len(prev) - 1)) if len(prev) > 1 else None
            gm, gs = got[(s, k)]
            assert (gm is None) == (mean is None) and (gm is None or math.isclose(gm, mean, abs_tol=1e-9))
            assert (gs is None) == (sd is None) and (gs is None or math.isclose(gs, sd, abs_tol=1e-9))


def test_partner_customer_match(spark):
    emails = {e.strip(" ").lower() for (e,) in expected.rows("odd", "select email from '{dir}/crm_customers.parquet' where email is not null")}
    want = collections.defaultdict(lambda: [0, 0, 0])
    for r in source_jobs.partner_csv_ingest(spark, data_dir("odd")).collect():
        email = (r.customer_email or "").strip(" ").lower()
        found = email != "" and email in emails
        counts = want[r.file_path.split("/")[1]]
        counts[0] += 1
        counts[1 if found else 2] += 1
    got = {r.partner: [r.rows, r.matched_rows, r.unmatched_rows] for r in source_jobs.partner_customer_match(spark, data_dir("odd")).collect()}
    assert want and got == want


def test_log_is_dealt_out_where_the_session_says_so(spark):
    from emberlake.plans import log_jobs

    def totals():
        log = log_jobs.read_log(spark, data_dir(FOLDER))
        return log.rdd.getNumPartitions(), sorted(map(repr, log_jobs.record_routing(spark, data_dir(FOLDER)).collect()))

    before = totals()
    spark.conf.set("emberlake.log.partitions", "6")
    try:
        after = totals()
    finally:
        spark.conf.unset("emberlake.log.partitions")
    assert after == (6, before[1]) and before[0] < 6
