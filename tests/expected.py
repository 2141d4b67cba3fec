"""Expected results computed record by record in plain Python from the raw
tables (read with DuckDB), using the rules in ``model``."""

from __future__ import annotations

import collections
import datetime as dt
import functools
import json

import duckdb

import model
from conftest import data_dir


def rows(folder: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    return con.execute(sql.replace("{dir}", data_dir(folder))).fetchall()


def naive(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) if ts is not None and ts.tzinfo else ts


@functools.lru_cache(maxsize=None)
def routed(folder: str):
    """{(topic, partition, offset): record dict} over distinct records."""
    out = {}
    for topic, part, off, key, value, log_time in rows(
        folder, "select distinct topic, partition, \"offset\", key, value, log_time from '{dir}/log_records.parquet'"
    ):
        text, val, err = model.decode_bytes(value)
        outcome, code, obj = model.route(val, err)
        rec = {
            "key": key, "value": value, "log_time": naive(log_time), "outcome": outcome, "error_code": code,
            "decoded": val if err is None else None, "is_decoded": err is None, "obj": obj,
        }
        out[(topic, part, off)] = rec
    return out


@functools.lru_cache(maxsize=None)
def silver(folder: str):
    out = {}
    for coords, rec in routed(folder).items():
        obj = rec["obj"]
        if rec["outcome"] != "accepted" or obj["event_type"] != "transaction":
            continue
        amount = model.amount(obj.get("payload"))
        if amount is None:
            continue
        payload = obj.get("payload") if isinstance(obj.get("payload"), dict) else {}
        ref = payload.get("customer_id")
        out[coords] = {
            "event_id": obj["event_id"], "event_type": obj["event_type"], "occurred_at": model.instant(obj["occurred_at"]),
            "amount": amount, "currency": model.currency(payload), "customer_ref": ref if isinstance(ref, str) else None,
            "log_time": rec["log_time"],
        }
    return out


def gold(silver_rows) -> dict:
    groups = collections.defaultdict(lambda: [0.0, set()])
    for r in silver_rows:
        g = groups[(r["occurred_at"].date(), r["currency"])]
        g[0] += r["amount"]
        g[1].add(r["event_id"])
    return {k: (v[0], len(v[1])) for k, v in groups.items()}


def json_dumps(value) -> str:
    return json.dumps(value, separators=(",", ":"))
