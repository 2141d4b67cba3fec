"""Gold revised night after night, against a plain run of every night."""

import datetime as dt

import pytest

import expected
from conftest import data_dir
from emberlake.operators.silver import silver_zone_rows
from emberlake.plans import zone_jobs
from emberlake.session import prepare_session, run_folder
from emberlake.sinks import layouts as Z
from emberlake.sinks.zones import read_zone


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_every_night_revises_what_rows_entered(spark, folder):
    silver = list(expected.silver(folder).values())
    enters = lambda r: max(r["log_time"], r["occurred_at"]).date() + dt.timedelta(days=1)
    want, last = {}, {}
    for night in sorted({enters(r) for r in silver}):
        touched = {(r["occurred_at"].date(), r["currency"]) for r in silver if enters(r) == night}
        totals = expected.gold(r for r in silver if enters(r) <= night and (r["occurred_at"].date(), r["currency"]) in touched)
        for key, (amount, n) in totals.items():
            last[key] = (last.get(key, (0,))[0] + 1, pytest.approx(amount), n)
            want[night, *key] = last[key]
    prepare_session(spark)
    log, root = spark.read.parquet(f"{data_dir(folder)}/log_records.parquet"), run_folder(spark, "test-gold-cycle")
    for _ in range(2):  # running the nights again changes nothing
        rows = zone_jobs.store_gold_revisions(spark, silver_zone_rows(log), root).collect()
        got = {(r.run_date, r.report_date, r.currency): (r.revision, r.total_amount, r.unique_transactions) for r in rows}
        assert got == want and len(rows) == len(want)
    gold = {(r.report_date, r.currency): (r.total_amount, r.unique_transactions) for r in read_zone(spark, f"{root}/gold", Z.GOLD_SCHEMA).collect()}
    assert gold == {key: found[1:] for key, found in last.items()}
    assert gold == {key: (pytest.approx(a), n) for key, (a, n) in expected.gold(silver).items()}
