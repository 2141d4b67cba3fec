"""Decode, validate and route every record of a log or batch.

``classify_records`` adds, from one parse of each value, the outcome of strict
validation plus the envelope fields later stages need.  Outcomes:

* ``accepted``: a valid envelope; goes to bronze (and landing).
* ``invalid``: decoded JSON that breaks the contract; landed, and failed.
* ``undecodable``: no value, or bytes that are not UTF-8 JSON; failed only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, VariantType

from emberlake.functions import envelope as E

ACCEPTED = "accepted"
INVALID = "invalid"
UNDECODABLE = "undecodable"

COORDINATES = ["topic", "partition", "offset"]

# Characters outside the base64 alphabet, and text that is correctly padded base64 if
# its length is a multiple of four.
_NOT_BASE64 = r"[^A-Za-z0-9+/=]"
_PADDED_BASE64 = r"^[A-Za-z0-9+/]*+={0,2}\z"


def base64_bytes(text: Column) -> Column:
    """Bytes of base64 text, ignoring characters outside the alphabet (such as
    line breaks); NULL unless the rest is correctly padded base64."""
    cleaned = F.regexp_replace(text, _NOT_BASE64, "")
    padded = cleaned.rlike(_PADDED_BASE64) & (F.length(cleaned) % 4 == 0)
    return F.when(padded, F.try_to_binary(cleaned, F.lit("base64")))


def fenced(expr: Column) -> Column:
    """``expr`` marked non-deterministic, so the optimizer evaluates it once in
    its own projection: filters above it (on outcome, event type, ...) are not
    pushed below it, which would inline and repeat a costly parse per row."""
    return F.when(F.spark_partition_id() >= 0, expr)


def decode_value(df: DataFrame, value: str = "value", encoding: str = "bytes") -> DataFrame:
    """Add ``_text`` (the value as UTF-8 text) and ``_json`` (its JSON value).

    ``encoding`` is ``bytes`` for raw record bytes, ``base64`` for base64
    text of them, or ``text`` for values that are already text.  Either
    column is NULL when that step fails.
    """
    raw = F.col(value)
    if encoding == "base64":
        raw = base64_bytes(raw)
    elif encoding not in ("bytes", "text"):
        raise ValueError(f"unknown encoding: {encoding}")
    text = raw if encoding == "text" else E.decode_bytes(raw)
    parsed = df.withColumn("_text", text).withColumn(
        "_wrapped", fenced(E.json_wrapped(F.col("_text")))
    )
    return parsed.withColumn("_json", E.json_value(F.col("_wrapped")))


def classify_records(
    df: DataFrame,
    value: str = "value",
    encoding: str = "bytes",
    contract: E.EnvelopeContract = E.STRICT,
) -> DataFrame:
    """Add the routing outcome and the envelope fields of every record.

    Added columns: ``_text`` (the decoded text), ``decoded``, ``kind`` (JSON
    type of the value), ``missing_fields``, ``violations``, ``outcome``,
    ``error_code``, ``event_id``, ``event_type``, ``occurred_at`` (UTC
    instant), ``occurred_text``, ``source`` and ``payload`` (variant).  The
    envelope fields are filled for accepted records only.
    """
    decoded = decode_value(df, value, encoding)
    v = F.col("_json")
    # Each envelope field is looked up once, and the time text parsed once;
    # every later check reads these staged columns.
    staged = decoded.withColumn("kind", F.when(v.isNotNull(), E.json_kind(F.col("_text"))))
    for name, col in E.envelope_fields(v).items():
        staged = staged.withColumn(f"_f_{name}", F.when(F.col("kind") == "object", col))
    fields = {name: F.col(f"_f_{name}") for name in E.ENVELOPE_FIELDS}
    occurred_text = E.as_text(fields["occurred_at"])
    instant = E.utc_instant(F.col("occurred_text")) if contract.strict_time else E.lenient_instant(F.col("occurred_text"))
    staged = (
        staged.withColumn("occurred_text", occurred_text)
        .withColumn("_instant", instant)
        .withColumn("missing_fields", F.when(F.col("kind") == "object", E.missing_fields(fields)))
    )
    staged = staged.withColumn(
        "violations",
        F.when(
            (F.col("kind") == "object") & F.col("missing_fields").isNull(),
            E.envelope_violations(fields, contract, F.col("_instant")),
        ),
    )
    outcome = (
        F.when(F.col(value).isNull() | v.isNull(), F.lit(UNDECODABLE))
        .when((F.col("kind") != "object") | F.col("missing_fields").isNotNull(), F.lit(INVALID))
        .when(F.size("violations") > 0, F.lit(INVALID))
        .otherwise(F.lit(ACCEPTED))
    )
    error_code = (
        F.when(F.col(value).isNull(), F.lit(E.MISSING_PAYLOAD))
        .when(v.isNull(), F.lit(E.DECODE_ERROR))
        .when(F.col("kind") != "object", F.lit(E.SCHEMA_ERROR))
        .when(F.col("missing_fields").isNotNull(), F.lit(E.MISSING_FIELDS))
        .when(F.size("violations") > 0, F.lit(E.SCHEMA_ERROR))
    )
    accepted = F.col("outcome") == ACCEPTED
    return (
        staged.withColumn("decoded", v.isNotNull())
        .withColumn("outcome", fenced(outcome))
        .withColumn("error_code", error_code)
        .withColumn("event_id", F.when(accepted, E.event_id_text(fields, contract)))
        .withColumn("event_type", F.when(accepted, E.as_text(fields["event_type"])))
        .withColumn("occurred_text", F.when(accepted, F.col("occurred_text")))
        .withColumn("occurred_at", F.when(accepted, F.col("_instant")))
        .withColumn("source", F.when(accepted, E.as_text(fields["source"])))
        .withColumn("payload", F.when(accepted, fields["payload"]))
        # Internal staging columns are not part of the result; dropping them
        # keeps cached or shuffled classified rows narrow.
        .drop("_wrapped", "_json", "_instant", *[f"_f_{name}" for name in E.ENVELOPE_FIELDS])
    )


def distinct_coordinates(df: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset): rows equal in these are copies.

    Apply after selecting only the needed columns, so the shuffle carries
    narrow rows; map-side partial aggregation collapses copies before it.
    Copies are equal in every derived column too, so a plain ``distinct``
    (a hash aggregate) does the job; map and variant columns cannot be grouped
    on and fall back to keeping the first row per coordinates.
    """
    groupable = all(not isinstance(f.dataType, (MapType, VariantType)) for f in df.schema.fields)
    return df.distinct() if groupable else df.dropDuplicates(COORDINATES)
