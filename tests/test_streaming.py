"""Streams equal batch results, survive restarts and retried batches, and
handle copies that arrive in later micro-batches."""

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

import expected
from conftest import data_dir
from emberlake.operators.gold import daily_currency_totals
from emberlake.session import local_path, run_folder
from emberlake.streaming import drops as D

FOLDER = "sf0.001"


def split_log(spark, folder, parts):
    """Write the log as ``parts`` files in log-time order, plus a file that
    repeats the first rows exactly (an overlapping export)."""
    table = pq.read_table(f"{data_dir(folder)}/log_records.parquet").sort_by("log_time")
    root = local_path(run_folder(spark, "test-split")) + "/log"
    import os

    os.makedirs(root)
    step = (table.num_rows + parts - 1) // parts
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), f"{root}/part-{i:03d}.parquet")
    pq.write_table(table.slice(0, 50), f"{root}/part-{parts:03d}-copies.parquet")
    return root, table


def test_event_dedupe_rule_over_ordered_batches(spark):
    # Made-up copies of one event at 0 h, 23 h, 30 h and 50 h, in two batches.
    base = dt.datetime(2025, 1, 1)
    rows = [("t", 0, i, "evt-a", base + dt.timedelta(hours=h)) for i, h in enumerate([0, 23, 30, 50])]
    rows.append(("t", 1, 9, "evt-b", base + dt.timedelta(hours=1)))
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, event_id string, log_time timestamp")
    root = run_folder(spark, "test-dedupe")
    writer = D.EventDedupeWriter(root, f"{root}/checkpoint")
    writer(df.filter(F.col("log_time") < base + dt.timedelta(hours=24)), 0)
    writer(df.filter(F.col("log_time") >= base + dt.timedelta(hours=24)), 1)
    kept = {r.offset for r in spark.read.parquet(f"{root}/kept").collect()}
    assert {0, 9} <= kept and 1 not in kept
    assert len(kept & {2, 3}) == 1  # whichever is kept, the other is within a day of it


def test_event_dedupe_measures_against_the_last_kept_copy(spark):
    """Made-up copies of some events, in one batch and in several, retried once."""
    base, hours = dt.datetime(2025, 1, 1, 7), {"a": [0, 100, 101], "b": [3, 20, 26, 52, 75, 76, 200], "c": [5] * 40, "d": list(range(0, 150, 3))}
    rows = [("t", 0, i, e, base + dt.timedelta(hours=h)) for i, (e, h) in enumerate((e, h) for e, hs in hours.items() for h in hs)]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, event_id string, log_time timestamp")
    for edges in ([0, 999], [0, 30, 60, 101, 999]):
        root = run_folder(spark, "test-dedupe-last")
        writer = D.EventDedupeWriter(root, f"{root}/checkpoint")
        for i, (a, b) in enumerate(zip(edges, edges[1:])):
            for _ in range(2):
                writer(df.filter(F.col("log_time").between(base + dt.timedelta(hours=a), base + dt.timedelta(hours=b, seconds=-1))), i)
        kept = {r.offset for r in spark.read.parquet(f"{root}/kept").collect()}
        assert {h for i, h in enumerate(hours["a"]) if i in kept} == {0, 100}
        last = {}
        for _, _, offset, event, at in rows:
            since = at - last[event] if event in last else dt.timedelta(days=9)
            assert offset in kept if since >= dt.timedelta(hours=48) else offset not in kept or since >= dt.timedelta(hours=24)
            if offset in kept:
                last[event] = at
