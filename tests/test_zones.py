"""Zone maintenance invariants: reruns change nothing, other dates survive,
emptied dates are cleared, repairs equal a full recompute."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import expected
from conftest import data_dir
from emberlake.operators.gold import daily_currency_totals
from emberlake.operators.silver import silver_zone_rows
from emberlake.plans import zone_jobs
from emberlake.session import run_folder
from emberlake.sinks import layouts as Z
from emberlake.sinks.zones import read_zone

FOLDER = "sf0.001"


def srt(items):
    """Sort tuples that may hold NULLs (NULL first)."""
    return sorted(items, key=lambda t: tuple((x is not None, x) for x in t))


def rows(df, *cols):
    return srt(tuple(r) for r in df.select(*cols).collect())


def test_nightly_gold_replaces_one_date(spark):
    log = spark.read.parquet(f"{data_dir(FOLDER)}/log_records.parquet")
    root = run_folder(spark, "test-nightly")
    paths = zone_jobs.build_zones(spark, log, root, zones=("silver", "gold"))
    before = read_zone(spark, paths["gold"], Z.GOLD_SCHEMA)
    before_rows = rows(before, "report_date", "currency", "total_amount", "unique_transactions")
    dates = sorted({r[0] for r in before_rows})
    target = dates[len(dates) // 2]
    # Remove the target date's silver rows: the nightly run must clear its gold.
    silver = read_zone(spark, paths["silver"], Z.SILVER_SCHEMA).filter(F.col("event_date") != F.lit(target))
    pruned = f"{root}/silver_pruned"
    silver.write.partitionBy("event_date").parquet(pruned)
    processing = (target + dt.timedelta(days=1)).isoformat()
    zone_jobs.nightly_gold(spark, pruned, paths["gold"], processing)
    after = rows(read_zone(spark, paths["gold"], Z.GOLD_SCHEMA), "report_date", "currency", "total_amount", "unique_transactions")
    assert [r for r in after if r[0] == target] == []
    assert [r for r in after if r[0] != target] == [r for r in before_rows if r[0] != target]
    zone_jobs.nightly_gold(spark, paths["silver"], paths["gold"], processing)
    again = rows(read_zone(spark, paths["gold"], Z.GOLD_SCHEMA), "report_date", "currency", "total_amount", "unique_transactions")
    assert again == before_rows


def test_daily_gold_job_matches_totals(spark):
    got = rows(zone_jobs.daily_currency_gold(spark, data_dir("sf0.01"), "2025-02-16"), "report_date", "currency", "unique_transactions")
    want = srt((d, c, n) for (d, c), (_, n) in expected.gold(expected.silver("sf0.01").values()).items() if d == dt.date(2025, 2, 15))
    assert got == want
    assert zone_jobs.daily_currency_gold(spark, data_dir("sf0.01"), "2025-04-02").count() == 0


def test_backfill_keeps_other_dates_and_is_repeatable(spark):
    log = spark.read.parquet(f"{data_dir(FOLDER)}/log_records.parquet")
    root = run_folder(spark, "test-backfill")
    paths = zone_jobs.build_zones(spark, log, root, zones=("bronze", "silver"))
    cols = ["topic", "partition", "offset", "amount", "currency", "event_date"]
    before = rows(read_zone(spark, paths["silver"], Z.SILVER_SCHEMA), *cols)
    zone_jobs.backfill_silver(spark, paths["bronze"], paths["silver"], "2025-01-10", "2025-01-17")
    zone_jobs.backfill_silver(spark, paths["bronze"], paths["silver"], "2025-01-10", "2025-01-17")
    after = rows(read_zone(spark, paths["silver"], Z.SILVER_SCHEMA), *cols)
    assert after == before


def test_backfill_job_matches_silver(spark):
    got = {(r.topic, r.partition, r.offset): (r.amount, r.currency) for r in zone_jobs.backfill_silver_dates(spark, data_dir("sf0.01")).collect()}
    lo, hi = dt.datetime(2025, 1, 10), dt.datetime(2025, 1, 17)
    want = {k: (v["amount"], v["currency"]) for k, v in expected.silver("sf0.01").items() if lo <= v["occurred_at"] < hi}
    assert got == want


def test_missing_dates_repair(spark):
    log = spark.read.parquet(f"{data_dir(FOLDER)}/log_records.parquet")
    root = run_folder(spark, "test-missing")
    paths = zone_jobs.build_zones(spark, log, root, zones=("bronze",))
    full = silver_zone_rows(log)
    full.filter(~F.col("event_date").isin("2025-01-10", "2025-01-20")).write.partitionBy("event_date").parquet(f"{root}/silver")
    result = {r.missing_date: r.restored_rows for r in zone_jobs.repair_missing_dates(spark, paths["bronze"], f"{root}/silver", "2025-01-01", "2025-02-01").collect()}
    counts = {r[0]: r[1] for r in full.groupBy("event_date").count().collect()}
    present = {d for d in counts if dt.date(2025, 1, 1) <= d < dt.date(2025, 2, 1)}
    calendar = {dt.date(2025, 1, 1) + dt.timedelta(days=i) for i in range(31)}
    assert result == {d: counts.get(d, 0) for d in (calendar - present) | {dt.date(2025, 1, 10), dt.date(2025, 1, 20)} if d in counts or d not in present}
    again = zone_jobs.repair_missing_dates(spark, paths["bronze"], f"{root}/silver", "2025-01-01", "2025-02-01")
    assert {r.missing_date for r in again.collect()} == calendar - set(counts)


def test_late_data_reconcile_equals_full_recompute(spark):
    log = spark.read.parquet(f"{data_dir('sf0.01')}/log_records.parquet")
    got = rows(zone_jobs.late_data_gold_reconcile(spark, data_dir("sf0.01"), "2025-03-01 00:00:00"), "report_date", "currency", "unique_transactions")
    since = dt.datetime(2025, 3, 1)
    silver = expected.silver("sf0.01")
    affected = {v["occurred_at"].date() for v in silver.values() if v["log_time"] > since}
    want = srt((d, c, n) for (d, c), (_, n) in expected.gold(silver.values()).items() if d in affected)
    assert got == want
    assert log.count() > 0


def test_dead_letter_replay_is_repeatable(spark):
    got = {(r.topic, r.partition, r.offset): (r.recovered, r.error_code) for r in zone_jobs.dead_letter_replay(spark, data_dir("odd")).collect()}
    import model

    want = {}
    for k, v in expected.routed("odd").items():
        if v["outcome"] == "accepted":
            continue
        text, val, err = model.decode_bytes(v["value"])
        outcome, code, _ = model.route(val, err, numeric_id=True)
        want[k] = (outcome == "accepted", code)
    assert got == want


def test_catalog_registration_counts(spark):
    got = {r.database: r.row_count for r in zone_jobs.register_zone_catalog(spark, data_dir(FOLDER)).collect()}
    accepted = sum(1 for v in expected.routed(FOLDER).values() if v["outcome"] == "accepted")
    silver = expected.silver(FOLDER)
    assert got == {"bronze": accepted, "silver": len(silver), "gold": len(expected.gold(silver.values()))}


def test_serving_view_binds_parameters_and_refreshes(spark):
    log = spark.read.parquet(f"{data_dir(FOLDER)}/log_records.parquet")
    root = run_folder(spark, "test-serving")
    paths = zone_jobs.build_zones(spark, log, root, zones=("silver", "gold"))
    zone_jobs.register_gold_view(spark, paths["gold"])
    all_rows = zone_jobs.gold_range(spark, "2025-01-01", "2025-05-01").count()
    assert all_rows == read_zone(spark, paths["gold"], Z.GOLD_SCHEMA).count()
    assert zone_jobs.gold_range(spark, "2025-01-01", "2025-05-01", "x' OR '1'='1").count() == 0
    eur = zone_jobs.gold_range(spark, "2025-01-01", "2025-05-01", "EUR").collect()
    assert eur and all(r.currency == "EUR" for r in eur)
    day = eur[0].report_date.isoformat()
    from emberlake.sinks.zones import replace_dates

    other = next(r.report_date for r in eur if r.report_date != eur[0].report_date)
    one_row = spark.createDataFrame([("EUR", 7.0, 1, other)], "currency string, total_amount double, unique_transactions long, report_date date")
    one_row = one_row.select(*[F.col(f.name).cast(f.dataType) for f in Z.GOLD_SCHEMA.fields])
    replace_dates(one_row, paths["gold"], Z.GOLD_SCHEMA, "report_date", [day, other.isoformat()])

    def served(date):
        found = zone_jobs.gold_range(spark, date.isoformat(), (date + dt.timedelta(days=1)).isoformat()).collect()
        return [(r.currency, r.total_amount) for r in found]

    assert served(eur[0].report_date) == []
    assert served(other) == [("EUR", 7.0)]


def test_nightly_gold_reruns_and_leaves_other_dates(spark):
    log = spark.read.parquet(f"{data_dir(FOLDER)}/log_records.parquet")
    paths = zone_jobs.build_zones(spark, log, run_folder(spark, "test-nightly"), zones=("silver", "gold"))

    def gold():
        return sorted(map(repr, read_zone(spark, paths["gold"], Z.GOLD_SCHEMA).select(F.struct("report_date", "currency", "unique_transactions")).collect()))

    before = gold()
    for _ in range(2):
        zone_jobs.nightly_gold(spark, paths["silver"], paths["gold"], "2025-02-16")
        assert gold() == before


def test_lenient_parse_flags_only_text_that_is_not_json(spark):
    # Made-up values: a bare date as time, a number as payload, broken text.
    values = ['{"event_id":5,"occurred_at":"2025-01-02","payload":1}', '{"event_id":"a","occurred_at":"soon"}', '{"event_id":', None]
    log = spark.createDataFrame([("t", 0, i, v) for i, v in enumerate(values)], "topic string, partition int, offset long, value string")
    got = {r.offset: (r.event_id, r.occurred_at, r.corrupt) for r in zone_jobs.lenient_parse(log).collect()}
    assert got == {0: ("5", dt.datetime(2025, 1, 2), False), 1: ("a", None, False), 2: (None, None, True)}


def test_kpi_items_are_unique_and_follow_the_kpis(spark):
    kpis = {(r.kpi, r.window_start): r.value for r in zone_jobs.hourly_ingest_kpis(spark, data_dir(FOLDER)).collect()}
    items = zone_jobs.kpi_metric_items(spark, data_dir(FOLDER)).collect()
    got = {}
    for r in items:
        kpi, stamp, worker = r.sk.split("#")
        assert (r.pk, worker, r.timestamp) == ("metrics", "batch", stamp)
        assert r.unit == kpi.rsplit(".", 1)[1]
        got[kpi, dt.datetime.strptime(stamp, "%Y-%m-%dT%H:%M:%SZ")] = r.value
    assert len(got) == len(items) and got == pytest.approx(kpis)


def test_failed_sql_reports_its_error(spark):
    row = zone_jobs.adhoc_sql(spark, "SELECT no_such_column").first()
    assert row.status == "FAILED" and "no_such_column" in row.error


def test_adhoc_sql_deadline_and_page(spark):
    page = zone_jobs.adhoc_sql(spark, "SELECT id, CAST(NULL AS STRING) AS n FROM range(5)", max_rows=3).collect()
    assert [r.cells for r in page] == [["0", ""], ["1", ""], ["2", ""]] and page[0].status == "SUCCEEDED"
    slow = "SELECT sum(id % 7) FROM range(0, 200000000000)"
    import time

    start = time.time()
    cancelled = zone_jobs.adhoc_sql(spark, slow, deadline_seconds=2).collect()
    assert time.time() - start < 30
    assert cancelled[0].status == "CANCELLED" and cancelled[0].cells is None
    import pytest

    with pytest.raises(ValueError):
        zone_jobs.adhoc_sql(spark, "   ")


def test_result_stringify_and_publish(spark):
    page = zone_jobs.result_stringify(spark, data_dir(FOLDER)).orderBy("position").collect()
    gold = sorted(expected.gold(expected.silver(FOLDER).values()).items(), key=lambda kv: (kv[0][0], kv[0][1] is not None, kv[0][1] or ""))
    assert [(r.report_date, r.currency, r.unique_transactions) for r in page] == [
        (d.isoformat(), c or "", str(n)) for (d, c), (_, n) in gold[:100]
    ]
    import json

    for r in zone_jobs.publish_curated_gold(spark, data_dir(FOLDER)).collect():
        value = json.loads(r.value)
        assert set(value) == {"currency", "total_amount", "unique_transactions", "report_date"}
        assert r.message_key == f"{r.report_date.isoformat()}/{r.currency or ''}"


def test_mirror_upsert_replay_changes_nothing(spark):
    from emberlake.operators.relational import merge_increments

    # Made-up order changes applied in two increments, then replayed.
    changes = spark.createDataFrame(
        [
            (1, "placed", dt.datetime(2025, 1, 1), 0),
            (1, "paid", dt.datetime(2025, 1, 2), 1),
            (2, "placed", dt.datetime(2025, 1, 1), 0),
            (3, "placed", None, 1),
        ],
        "order_id long, status string, updated_at timestamp, seq long",
    )
    first = merge_increments(None, changes)
    again = merge_increments(first, changes)
    assert rows(first, "order_id", "status") == [(1, "paid"), (2, "placed")]
    assert rows(again, "order_id", "status") == rows(first, "order_id", "status")


def test_mirror_resumes_after_last_applied_increment(spark):
    from emberlake.plans.source_jobs import upsert_mirror

    # Made-up increments: order 1 changes three times, order 2 once, order 3 has no cursor.
    rows = [
        (1, "placed", dt.datetime(2025, 1, 1), 0),
        (2, "placed", dt.datetime(2025, 1, 1), 0),
        (1, "paid", dt.datetime(2025, 1, 2), 1),
        (3, "placed", None, 1),
        (1, "shipped", dt.datetime(2025, 1, 3), 2),
        (1, "shipped", dt.datetime(2025, 1, 3), 3),
    ]
    feed = spark.createDataFrame(rows, "order_id long, status string, updated_at timestamp, seq long")
    root = run_folder(spark, "test-mirror")
    upsert_mirror(spark, root, feed.filter("seq < 2"), group_size=1)
    resumed = upsert_mirror(spark, root, feed, group_size=1)
    assert rows_of(resumed) == [(1, "shipped"), (2, "placed")]
    versions = spark.read.parquet(f"{root}/state").count()
    assert versions == 4
    replay = upsert_mirror(spark, root, feed.withColumn("seq", F.col("seq") + 4), group_size=2)
    assert rows_of(replay) == rows_of(resumed)


def rows_of(df):
    return sorted((r.order_id, r.status) for r in df.collect())
