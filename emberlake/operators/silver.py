"""Silver: typed transaction rows lifted from accepted envelopes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.functions import envelope as E
from emberlake.operators.routing import ACCEPTED, COORDINATES, classify_records, distinct_coordinates

SILVER_COLUMNS = [*COORDINATES, "event_id", "event_type", "occurred_at", "amount", "currency"]


@dataclass(frozen=True)
class SilverSpec:
    """Which events become silver rows: the exact event type to keep."""

    event_type: str = "transaction"


TRANSACTIONS = SilverSpec()


def silver_rows(classified: DataFrame, spec: SilverSpec = TRANSACTIONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of classified records (one per record, copies not removed).

    Keeps accepted events whose ``event_type`` is exactly the spec's (case and
    blanks count), lifts ``amount`` (a JSON number or plain decimal text) and
    ``currency`` (a string kept as given; empty, null or absent give NULL) from
    the payload, and drops rows without a usable amount.  Zero and negative
    amounts stay.
    """
    payload = F.col("payload")
    currency = E.payload_string(payload, "currency")
    return (
        classified.filter((F.col("outcome") == ACCEPTED) & (F.col("event_type") == spec.event_type))
        .withColumn("amount", E.payload_amount(payload))
        .withColumn("currency", F.when(currency != "", currency))
        .filter(F.col("amount").isNotNull())
        .select(*SILVER_COLUMNS, *extra)
    )


def silver_from_log(log: DataFrame, spec: SilverSpec = TRANSACTIONS, extra: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows of a topic log, one per distinct record.

    ``extra`` names further columns to carry (for example ``log_time`` or
    ``customer_ref``).
    """
    classified = classify_records(log)
    if "customer_ref" in extra:
        classified = classified.withColumn("customer_ref", E.payload_string(F.col("payload"), "customer_id"))
    return distinct_coordinates(silver_rows(classified, spec, extra))


BRONZE_COLUMNS = [
    *COORDINATES, "event_id", "event_type", "occurred_at", "payload", "event_json", "source",
    "log_time", "ingested_at", "event_date",
]


def bronze_rows(classified: DataFrame, ingested_at=None) -> DataFrame:
    """Bronze rows of accepted records, without the payload map: envelope
    fields, the validated record text, log time, ingest time and event date.

    ``ingested_at`` is a column (default ``current_timestamp()``), so a
    replayed batch can be stamped with a fixed clock.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return classified.filter(F.col("outcome") == ACCEPTED).select(
        *COORDINATES,
        "event_id",
        "event_type",
        "occurred_at",
        F.col("_text").alias("event_json"),
        "source",
        "log_time",
        stamp.alias("ingested_at"),
        F.to_date("occurred_at").alias("event_date"),
    )


def with_payload_map(bronze: DataFrame) -> DataFrame:
    """Add the payload as map<string,string> from the record text (strings
    unquoted, other values as JSON text, JSON null as NULL).  Columns beyond those
    of bronze are kept."""
    added = [c for c in bronze.columns if c not in BRONZE_COLUMNS]
    return bronze.withColumn("payload", E.payload_text_map(F.col("event_json"))).select(*BRONZE_COLUMNS, *added)


def bronze_from_log(log: DataFrame, ingested_at=None) -> DataFrame:
    """Bronze rows of a log, one per distinct record.  Copies are removed on
    the flat columns (a hash aggregate) before the payload map is built."""
    return with_payload_map(distinct_coordinates(bronze_rows(classify_records(log), ingested_at)))


def silver_from_bronze(bronze: DataFrame, spec: SilverSpec = TRANSACTIONS) -> DataFrame:
    """Silver rows rebuilt from stored bronze rows, with the same typed rules
    as the direct path (the stored record text keeps its JSON types)."""
    staged = (
        bronze.withColumn("outcome", F.lit(ACCEPTED))
        .withColumn("payload", E.field(F.try_parse_json("event_json"), "payload"))
    )
    staged = staged.withColumn("customer_ref", E.payload_string(F.col("payload"), "customer_id"))
    return silver_rows(staged, spec, extra=("customer_ref", "log_time")).withColumn(
        "event_date", F.to_date("occurred_at")
    )


def silver_zone_rows(log: DataFrame, spec: SilverSpec = TRANSACTIONS) -> DataFrame:
    """Silver rows of a log as stored in the silver zone (with customer_ref,
    log_time and event_date)."""
    return silver_from_log(log, spec, extra=("customer_ref", "log_time")).withColumn(
        "event_date", F.to_date("occurred_at")
    )
