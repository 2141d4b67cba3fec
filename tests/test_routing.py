"""Strict decoding and validation of record values, checked record by record
against the plain-Python model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

import expected
import model
from conftest import data_dir
from emberlake.functions import envelope as E
from emberlake.functions.envelope import payload_text_map
from emberlake.operators import log_reports as R
from emberlake.operators.routing import classify_records
from emberlake.plans import log_jobs
from emberlake.session import prepare_session

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_record_routing_matches_model(spark, folder):
    got = {(r.topic, r.partition, r.offset): (r.outcome, r.error_code) for r in log_jobs.record_routing(spark, data_dir(folder)).collect()}
    want = {k: (v["outcome"], v["error_code"]) for k, v in expected.routed(folder).items()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_input_equals_accepted_plus_invalid_plus_undecodable(spark, folder):
    routed = log_jobs.record_routing(spark, data_dir(folder))
    counts = {r.outcome: r["count"] for r in routed.groupBy("outcome").count().collect()}
    distinct = spark.read.parquet(f"{data_dir(folder)}/log_records.parquet").select("topic", "partition", "offset").distinct().count()
    assert sum(counts.values()) == distinct
    assert set(counts) <= {"accepted", "invalid", "undecodable"}


@pytest.mark.parametrize("folder", FOLDERS)
def test_silver_matches_model(spark, folder):
    got = {
        (r.topic, r.partition, r.offset): (r.event_id, r.event_type, r.occurred_at, r.amount, r.currency)
        for r in log_jobs.silver_transactions(spark, data_dir(folder)).collect()
    }
    want = {
        k: (v["event_id"], v["event_type"], v["occurred_at"], v["amount"], v["currency"])
        for k, v in expected.silver(folder).items()
    }
    assert got == want


def test_required_fields_and_violations_match_model(spark):
    folder = "sf0.01"
    routed = expected.routed(folder)
    missing = {(r.topic, r.partition, r.offset): r.missing_fields for r in log_jobs.required_field_check(spark, data_dir(folder)).collect()}
    want_missing = {}
    want_violations = {}
    for k, rec in routed.items():
        obj = rec["decoded"]
        if rec["is_decoded"] and isinstance(obj, dict):
            absent = [f for f in model.REQUIRED if f not in obj]
            want_missing[k] = ",".join(absent) or None
            if not absent:
                want_violations[k] = model.violations(obj)
    assert missing == want_missing
    got = {(r.topic, r.partition, r.offset): (list(r.violations), r.valid) for r in log_jobs.envelope_validation(spark, data_dir(folder)).collect()}
    assert got == {k: (v, not v) for k, v in want_violations.items()}


def test_dead_letters_match_model(spark):
    folder = "odd"
    got = {(r.topic, r.partition, r.offset): (r.error_code, bytes(r.value) if r.value is not None else None)
           for r in log_jobs.dead_letter_rows(spark, data_dir(folder)).collect()}
    want = {k: (v["error_code"], v["value"]) for k, v in expected.routed(folder).items() if v["outcome"] != "accepted"}
    assert got == want


# Made-up envelopes for the edge cases, one change each from a valid one.
VALID = '{"event_id":"evt-1","event_type":"transaction","occurred_at":"2024-01-01T00:00:00Z","payload":{"amount":10,"currency":"USD"},"source":"pos"}'
EDGE_CASES = [
    (VALID, "accepted", None),
    (VALID[:-1] + ',"trace_id":"x"}', "accepted", None),
    (None, "undecodable", "missing payload"),
    ("", "undecodable", "decode_error"),
    (VALID[:40], "undecodable", "decode_error"),
    (VALID.replace('"', "'"), "undecodable", "decode_error"),
    (VALID + " trailing", "undecodable", "decode_error"),
    (VALID + "}", "undecodable", "decode_error"),
    ('{"a": NaN}', "undecodable", "decode_error"),
    ("[1]", "invalid", "schema_error"),
    ("42", "invalid", "schema_error"),
    ("null", "invalid", "schema_error"),
    ('"text"', "invalid", "schema_error"),
    ("{}", "invalid", "missing_fields"),
    (VALID.replace('"evt-1"', "7"), "invalid", "schema_error"),
    (VALID.replace('"evt-1"', "null"), "invalid", "schema_error"),
    (VALID.replace("2024-01-01T00:00:00Z", "2024-01-01"), "invalid", "schema_error"),
    (VALID.replace("2024-01-01T00:00:00Z", "2024-02-30T00:00:00Z"), "invalid", "schema_error"),
    (VALID.replace("2024-01-01T00:00:00Z", "1704067200"), "invalid", "schema_error"),
    (VALID.replace("2024-01-01T00:00:00Z", "2024-01-01t00:00:00z"), "accepted", None),
    (VALID.replace("2024-01-01T00:00:00Z", "2024-01-01T23:30:00-02:00"), "accepted", None),
    (VALID.replace('{"amount":10,"currency":"USD"}', "[1]"), "invalid", "schema_error"),
    (VALID.replace('{"amount":10,"currency":"USD"}', "null"), "invalid", "schema_error"),
    (VALID.replace('"pos"', "null"), "invalid", "schema_error"),
    (VALID.replace(',"source":"pos"', ""), "accepted", None),
]


def test_edge_cases(spark):
    df = spark.createDataFrame(
        [("t", 0, i, None if v is None else v.encode(), dt.datetime(2024, 1, 2)) for i, (v, _, _) in enumerate(EDGE_CASES)],
        "topic string, partition int, offset long, value binary, log_time timestamp",
    )
    got = {r.offset: (r.outcome, r.error_code) for r in classify_records(df).select("offset", "outcome", "error_code").collect()}
    assert got == {i: (o, c) for i, (_, o, c) in enumerate(EDGE_CASES)}


def test_offset_event_belongs_to_its_utc_date(spark):
    text = VALID.replace("2024-01-01T00:00:00Z", "2024-01-01T23:30:00-02:00")
    df = spark.createDataFrame([("t", 0, 1, text.encode(), dt.datetime(2024, 1, 3))], "topic string, partition int, offset long, value binary, log_time timestamp")
    row = classify_records(df).select(F.to_date("occurred_at").alias("d")).first()
    assert row.d == dt.date(2024, 1, 2)


def test_amount_and_currency_rules(spark):
    # Made-up payloads covering the silver typing rules.
    payloads = [
        ('{"amount":"12.50","currency":"usd"}', 12.5, "usd"),
        ('{"amount":"n/a","currency":"USD"}', None, None),
        ('{"amount":-3,"currency":""}', -3.0, None),
        ('{"amount":0,"currency":" EUR"}', 0.0, " EUR"),
        ('{"amount":true,"currency":"USD"}', None, None),
        ('{"amount":null,"currency":"USD"}', None, None),
        ('{"currency":"USD"}', None, None),
        ('{"amount":1e9,"currency":null}', 1e9, None),
    ]
    from emberlake.operators.silver import silver_rows

    rows = [
        ("t", 0, i, VALID.replace('{"amount":10,"currency":"USD"}', p).encode(), dt.datetime(2024, 1, 2))
        for i, (p, _, _) in enumerate(payloads)
    ]
    df = spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, log_time timestamp")
    got = {r.offset: (r.amount, r.currency) for r in silver_rows(classify_records(df)).collect()}
    assert got == {i: (a, c) for i, (_, a, c) in enumerate(payloads) if a is not None}


def test_parse_happens_once_and_no_python_in_plan(spark):
    plan = R.record_routing(spark.read.parquet(f"{data_dir('sf0.01')}/log_records.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("parseJson") == 1


def test_numeric_id_contract(spark):
    text = VALID.replace('"evt-1"', "123")
    df = spark.createDataFrame([("t", 0, 1, text.encode(), dt.datetime(2024, 1, 3))], "topic string, partition int, offset long, value binary, log_time timestamp")
    row = classify_records(df, contract=E.EnvelopeContract(numeric_event_id=True)).select("outcome", "event_id").first()
    assert (row.outcome, row.event_id) == ("accepted", "123")


def test_payload_values_keep_their_spelling(spark):
    # Made-up envelopes: numbers in unusual spellings, also inside strings and nested values.
    prepare_session(spark)
    text = (
        '{"event_id":"e 7","payload":{"a":12.50,"b":-1e3,"c":1000000000.0,"d":"4.20 \\"5\\" \\\\","e":true,"f":null,'
        '"g":{"h":[1,"2"]},"i":22430.0,"j2":123456789012345678901234567890},"n":3}'
    )
    row = spark.createDataFrame([(text,), ('{"event_id":"e"}',)], "t string").select(payload_text_map(F.col("t")).alias("p")).collect()
    assert row[0].p == {
        "a": "12.50", "b": "-1e3", "c": "1000000000.0", "d": '4.20 "5" \\', "e": "true", "f": None,
        "g": '{"h":[1,"2"]}', "i": "22430.0", "j2": "123456789012345678901234567890",
    }
    assert row[1].p is None


def test_objects_may_repeat_a_key(spark):
    prepare_session(spark)
    text = VALID[:-1] + ',"source":"web"}'
    got = classify_records(spark.createDataFrame([(text,)], "value string"), encoding="text").select("outcome", "source").first()
    assert tuple(got) == ("accepted", "web")
