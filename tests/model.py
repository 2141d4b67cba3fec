"""A small plain-Python model of the envelope rules, used to check the Spark
expressions record by record on small inputs."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import math
import re

REQUIRED = ("event_id", "event_type", "occurred_at")
DATETIME = re.compile(
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[Tt][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?([Zz]|[+-][0-9]{2}:[0-9]{2})\Z"
)
PLAIN_DECIMAL = re.compile(r"^-?[0-9]+(\.[0-9]+)?\Z")


def _reject_constant(name):
    raise ValueError(name)


def parse_json(text: str):
    """Strict RFC 8259 parse; raises ValueError on anything else."""
    return json.loads(text, parse_constant=_reject_constant)


def instant(text):
    if not isinstance(text, str) or not DATETIME.match(text):
        return None
    s = text.upper()
    date, rest = s.split("T")
    if rest.endswith("Z"):
        clock, off = rest[:-1], "+00:00"
    else:
        clock, off = rest[:-6], rest[-6:]
    if "." in clock:
        clock, frac = clock.split(".")
        frac = (frac + "000000")[:6]
    else:
        frac = "000000"
    try:
        base = dt.datetime.fromisoformat(f"{date}T{clock}.{frac}{off}")
    except ValueError:
        return None
    return base.astimezone(dt.timezone.utc).replace(tzinfo=None)


def decode_bytes(raw: bytes | None):
    """(text, value, error): error is None when decoded."""
    if raw is None:
        return None, None, "missing payload"
    try:
        text = raw.decode("utf-8")
        return text, parse_json(text), None
    except (UnicodeDecodeError, ValueError):
        return None, None, "decode_error"


def decode_base64(text: str | None):
    if text is None:
        return None, None, "missing payload"
    cleaned = re.sub(r"[^A-Za-z0-9+/=]", "", text)
    try:
        raw = base64.b64decode(cleaned, validate=True)
    except (binascii.Error, ValueError):
        return None, None, "decode_error"
    return decode_bytes(raw)


def violations(obj: dict, numeric_id: bool = False):
    out = []
    ev = obj["event_id"]
    id_ok = isinstance(ev, str) or (numeric_id and isinstance(ev, int) and not isinstance(ev, bool))
    if not id_ok:
        out.append("event_id")
    if not isinstance(obj["event_type"], str):
        out.append("event_type")
    if instant(obj["occurred_at"]) is None:
        out.append("occurred_at")
    if "payload" in obj and not isinstance(obj["payload"], dict):
        out.append("payload")
    if "source" in obj and not isinstance(obj["source"], str):
        out.append("source")
    return out


def route(value, error=None, numeric_id: bool = False):
    """(outcome, error_code, obj) for a decoded value or a decode error."""
    if error is not None:
        return "undecodable", error, None
    if not isinstance(value, dict):
        return "invalid", "schema_error", None
    if any(k not in value for k in REQUIRED):
        return "invalid", "missing_fields", None
    if violations(value, numeric_id):
        return "invalid", "schema_error", None
    return "accepted", None, value


def amount(payload):
    if not isinstance(payload, dict) or "amount" not in payload:
        return None
    a = payload["amount"]
    if isinstance(a, bool):
        return None
    if isinstance(a, (int, float)):
        return float(a)
    if isinstance(a, str) and PLAIN_DECIMAL.match(a):
        return float(a)
    return None


def currency(payload):
    c = payload.get("currency") if isinstance(payload, dict) else None
    return c if isinstance(c, str) and c != "" else None


def is_finite(x):
    return x is not None and not math.isnan(x) and not math.isinf(x)
