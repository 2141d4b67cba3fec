"""What validating and storing many records must not cost."""

import datetime as dt

from pyspark.sql import functions as F

from emberlake.functions import envelope as E
from emberlake.plans import zone_jobs
from emberlake.session import prepare_session
from emberlake.sinks.zones import write_partitioned


def test_no_method_is_too_long_for_the_jvm_to_compile(spark):
    prepare_session(spark)
    assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000


def test_times_are_read_with_one_pattern(spark):
    times = {
        "2025-01-01T10:00:00Z": "2025-01-01 10:00:00",
        "2025-01-01t10:00:00.5z": "2025-01-01 10:00:00.5",
        "2025-01-01T10:00:00+23:30": "2024-12-31 10:30:00",
        "2025-01-01T10:00:00-05:30": "2025-01-01 15:30:00",
        "2025-02-30T10:00:00Z": None,
        "2025-01-01T10:00:00": None,
        "Z": None,
    }
    instant = E.utc_instant(F.col("t"))
    found = spark.createDataFrame([(t,) for t in times], "t string").select("t", instant.cast("string")).collect()
    assert {t: at for t, at in found} == times
    assert "regexp" not in str(instant).lower()


def test_flat_payloads_are_parsed_once(spark):
    texts = {
        '{"payload":{"a":1.50,"b":true,"c":null,"d":"x 1"}}': {"a": "1.50", "b": "true", "c": None, "d": "x 1"},
        '{"payload":{"a":{"b":1.50},"n":2.0}}': {"a": '{"b":1.5}', "n": "2.0"},
        '{"payload":{"a":"{[","n":1e3}}': {"a": "{[", "n": "1e3"},
        '{"payload":{}}': {},
        '{"payload":3,"x":{"a":1}}': None,
    }
    payload = E.payload_text_map(F.col("t"))
    found = spark.createDataFrame([(t,) for t in texts], "t string").select("t", payload).collect()
    assert {t: fields for t, fields in found} == texts
    assert "transform_values" in str(payload)


def test_columns_that_follow_from_others_are_added_after_the_shuffle(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "n int, day string")
    write_partitioned(rows, str(tmp_path), ["day"], finish=lambda dealt: dealt.withColumn("double", F.col("n") * 2))
    assert sorted(map(tuple, spark.read.parquet(str(tmp_path)).select("day", "n", "double").collect())) == [("a", 1, 2), ("b", 2, 4)]


def test_bronze_is_shuffled_without_its_payload_maps(spark, tmp_path, monkeypatch):
    shuffled = []
    write = zone_jobs.write_partitioned
    monkeypatch.setattr(zone_jobs, "write_partitioned", lambda rows, *a, **k: shuffled.append(rows.columns) or write(rows, *a, **k))
    value = b'{"event_id":"e","event_type":"x","occurred_at":"2025-01-01T00:00:00Z","payload":{"a":1.50}}'
    log = spark.createDataFrame(
        [("t", 0, 1, None, bytearray(value), dt.datetime(2025, 1, 1))] * 2,
        "topic string, partition int, offset long, key binary, value binary, log_time timestamp",
    )
    prepare_session(spark)
    paths = zone_jobs.build_zones(spark, log, str(tmp_path), zones=("bronze",))
    assert [r.payload for r in spark.read.parquet(paths["bronze"]).collect()] == [{"a": "1.50"}]
    assert "payload" not in shuffled[0]
