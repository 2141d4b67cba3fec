"""Reports over the record log: volumes, rejections, lateness, redelivery, skew.

Each report classifies records once, keeps only the columns it needs, removes
exact copies by log coordinates on those narrow rows, and aggregates with
Spark's partial (map-side) aggregation, so a hot key or a large group of copies
is combined before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.functions import envelope as E
from emberlake.operators.routing import (
    ACCEPTED,
    COORDINATES,
    classify_records,
    distinct_coordinates,
)
from emberlake.session import shared_root


def seconds_between(later: Column, earlier: Column) -> Column:
    """Fractional seconds from ``earlier`` to ``later`` (microsecond exact)."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)


def routed_records(log: DataFrame, *columns: str, contract: E.EnvelopeContract = E.STRICT) -> DataFrame:
    """Distinct records of the log with their routing and the named columns."""
    return distinct_coordinates(classify_records(log, contract=contract).select(*COORDINATES, *columns))


def accepted_records(log: DataFrame, *columns: str) -> DataFrame:
    """Distinct accepted records with the named envelope or log columns."""
    classified = classify_records(log)
    if "customer_ref" in columns:
        classified = classified.withColumn("customer_ref", E.payload_string(F.col("payload"), "customer_id"))
    return distinct_coordinates(
        classified.filter(F.col("outcome") == ACCEPTED).select(*COORDINATES, *columns)
    )


def record_routing(log: DataFrame) -> DataFrame:
    """Outcome and error code of every distinct record."""
    return routed_records(log, "outcome", "error_code")


def required_field_check(log: DataFrame) -> DataFrame:
    """Absent required keys of every record that decodes to a JSON object."""
    return distinct_coordinates(
        classify_records(log).filter(F.col("kind") == "object").select(*COORDINATES, "missing_fields")
    )


def envelope_validation(log: DataFrame) -> DataFrame:
    """Field-rule violations of object records that hold every required key."""
    return distinct_coordinates(
        classify_records(log)
        .filter((F.col("kind") == "object") & F.col("missing_fields").isNull())
        .select(*COORDINATES, "violations", (F.size("violations") == 0).alias("valid"))
    )


def dead_letters(log: DataFrame) -> DataFrame:
    """Rejected records with their raw bytes, error code and detail text."""
    classified = classify_records(log).filter(F.col("outcome") != ACCEPTED)
    detail = (
        F.when(F.col("error_code") == E.MISSING_PAYLOAD, F.lit("record value is null"))
        .when(
            F.col("error_code") == E.DECODE_ERROR,
            F.when(F.col("_text").isNull(), F.lit("value is not valid UTF-8")).otherwise(
                F.lit("value is not a single RFC 8259 JSON value")
            ),
        )
        .when(F.col("error_code") == E.MISSING_FIELDS, F.concat(F.lit("missing required keys: "), F.col("missing_fields")))
        .when(F.col("kind") != "object", F.concat(F.lit("top-level JSON value is a "), F.col("kind")))
        .otherwise(F.concat(F.lit("fields breaking the contract: "), F.array_join("violations", ",")))
    )
    return distinct_coordinates(
        classified.select(
            *COORDINATES,
            "value",
            "error_code",
            F.when(F.col("error_code") == E.MISSING_FIELDS, F.col("missing_fields")).alias("missing_fields"),
            detail.alias("error_detail"),
            "log_time",
            F.to_date("log_time").alias("ingest_date"),
        )
    )


def rejection_breakdown(log: DataFrame) -> DataFrame:
    """Rejected records per topic, arrival day and error code."""
    rejected = routed_records(log, "outcome", "error_code", "log_time").filter(F.col("outcome") != ACCEPTED)
    return (
        rejected.groupBy("topic", F.to_date("log_time").alias("arrival_date"), "error_code")
        .agg(F.count(F.lit(1)).alias("records"))
    )


def hourly_topic_volume(log: DataFrame) -> DataFrame:
    """Records, value bytes and distinct keys per topic and arrival hour.

    Needs no decoding: only the log coordinates, time, key and value length.
    """
    narrow = distinct_coordinates(
        log.select(
            *COORDINATES,
            F.date_trunc("hour", "log_time").alias("hour"),
            F.coalesce(F.octet_length("value"), F.lit(0)).cast("long").alias("value_bytes"),
            "key",
        )
    )
    return narrow.groupBy("topic", "hour").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("value_bytes").alias("value_bytes"),
        F.count_distinct("key").alias("distinct_keys"),
    )


def telemetry_daily_counts(log: DataFrame, topic: str = "events.telemetry") -> DataFrame:
    """Accepted telemetry events and distinct customers per event date and type."""
    rows = accepted_records(log.filter(F.col("topic") == topic), "event_type", "occurred_at", "customer_ref")
    return rows.groupBy(F.to_date("occurred_at").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_ref").alias("distinct_customers")
    )


def late_arrival_report(log: DataFrame, late_after_seconds: int = 3600) -> DataFrame:
    """Per event date and topic: records, late records and the worst delay."""
    rows = accepted_records(log, "occurred_at", "log_time").withColumn(
        "delay", seconds_between(F.col("log_time"), F.col("occurred_at"))
    )
    return rows.groupBy(F.to_date("occurred_at").alias("event_date"), "topic").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("delay") > late_after_seconds).alias("late_records"),
        F.max("delay").alias("max_delay_seconds"),
    )


def redelivery_report(log: DataFrame) -> DataFrame:
    """Events held by two or more records, with copy counts and arrival spread."""
    rows = accepted_records(log, "event_id", "log_time")
    return (
        rows.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("log_time").alias("first_arrival"),
            F.max("log_time").alias("last_arrival"),
            F.count_distinct("topic", "partition").alias("partitions"),
        )
        .filter(F.col("copies") >= 2)
        .select(
            "event_id",
            "copies",
            "first_arrival",
            "last_arrival",
            seconds_between(F.col("last_arrival"), F.col("first_arrival")).alias("spread_seconds"),
            "partitions",
        )
    )


def clock_skew_report(log: DataFrame) -> DataFrame:
    """Producers whose events claim to occur after the broker received them."""
    rows = accepted_records(log, "occurred_at", "log_time", "source").filter(
        F.col("occurred_at") > F.col("log_time")
    )
    return rows.groupBy("topic", "source").agg(
        F.count(F.lit(1)).alias("records"),
        F.max(seconds_between(F.col("occurred_at"), F.col("log_time"))).alias("max_ahead_seconds"),
    )


def key_counts(log: DataFrame) -> DataFrame:
    """Records per record key (UTF-8 text; NULL keys form one group)."""
    narrow = distinct_coordinates(log.select(*COORDINATES, F.col("key").cast("string").alias("key_text")))
    return narrow.groupBy("key_text").agg(F.count(F.lit(1)).alias("records"))


def _with_total(counts: DataFrame) -> DataFrame:
    """Attach the grand total of ``records`` as ``total``: one aggregate over
    the stored counts returns a single number, used as a literal."""
    shared_root(counts.sparkSession)
    counts = counts.checkpoint()  # the log is counted once for both uses
    total = counts.agg(F.sum("records")).first()[0] or 0
    return counts.withColumn("total", F.lit(total).cast("long"))


def key_skew_report(log: DataFrame, top: int = 10) -> DataFrame:
    """The heaviest record keys with their share of all records."""
    ranked = _with_total(key_counts(log)).select(
        "key_text", "records", (F.col("records") / F.col("total")).alias("share")
    )
    order = [F.col("records").desc(), F.col("key_text").asc_nulls_first()]
    topk = ranked.orderBy(*order).limit(top)
    return topk.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "key_text", "records", "share"
    )


def heavy_keys(log: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Keys holding at least ``min_share`` of all records, with their counts.

    Counts are exact (partial aggregation per key, then a threshold), which
    meets any approximate heavy-hitter bound; NULL keys are ignored.
    """
    counts = _with_total(key_counts(log))
    return counts.filter(F.col("key_text").isNotNull() & (F.col("records") >= F.col("total") * min_share)).select(
        "key_text", F.col("records").alias("est_records")
    )


def lag_percentiles(log: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p95/p99 of ingestion delay per topic and arrival day.

    ``percentile_approx`` keeps a bounded sketch per group, so memory does not
    grow with the group; rank error is about ``1 / accuracy``.
    """
    rows = accepted_records(log, "occurred_at", "log_time").withColumn(
        "delay", seconds_between(F.col("log_time"), F.col("occurred_at"))
    )
    q = F.percentile_approx("delay", [0.5, 0.95, 0.99], accuracy)
    return (
        rows.groupBy("topic", F.to_date("log_time").alias("arrival_date"))
        .agg(F.count(F.lit(1)).alias("records"), q.alias("q"))
        .select("topic", "arrival_date", "records", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), F.col("q")[2].alias("p99"))
    )


def daily_active_customers(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact records and HyperLogLog++ distinct customers per event date."""
    rows = accepted_records(log, "occurred_at", "customer_ref")
    return rows.groupBy(F.to_date("occurred_at").alias("event_date")).agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("customer_ref", rsd).alias("active_customers"),
    )


def occurred_range(log: DataFrame, start: str, end: str) -> DataFrame:
    """Accepted events with ``start <= occurred_at < end`` (dates as UTC midnights)."""
    from emberlake.operators.gold import filter_time_range

    rows = accepted_records(log, "event_id", "event_type", "occurred_at", "source")
    return filter_time_range(rows, start, end)


def retention_tiers(log: DataFrame, as_of: str, archive_days: int = 90, expire_days: int = 365) -> DataFrame:
    """Hot, archive or expired tier of every record by its ingest age at ``as_of``."""
    rows = distinct_coordinates(log.select(*COORDINATES, F.to_date("log_time").alias("ingest_date")))
    age = F.datediff(F.to_date(F.lit(as_of)), F.col("ingest_date"))
    tier = F.when(age < archive_days, F.lit("hot")).when(age < expire_days, F.lit("archive")).otherwise(F.lit("expired"))
    return rows.select(*COORDINATES, age.cast("int").alias("age_days"), tier.alias("tier"), "ingest_date")


def partition_lag(log: DataFrame, consumed: DataFrame) -> DataFrame:
    """Lag per topic partition: log end offset minus the consumed position.

    ``consumed`` holds the records a consumer has read (topic, partition,
    offset).  A partition with nothing consumed lags by its whole range.
    """
    ends = log.groupBy("topic", "partition").agg(
        F.max("offset").alias("log_end_offset"), F.min("offset").alias("first_offset")
    )
    positions = consumed.groupBy("topic", "partition").agg(F.max("offset").alias("consumed_offset"))
    joined = ends.join(positions, ["topic", "partition"], "left")
    lag = F.coalesce(
        F.col("log_end_offset") - F.col("consumed_offset"),
        F.col("log_end_offset") - F.col("first_offset") + 1,
    )
    return joined.select("topic", "partition", "log_end_offset", "consumed_offset", lag.alias("lag"))


def dead_letter_triage(log: DataFrame) -> DataFrame:
    """Dead letters per ingest day, error code and missing-key list, with a
    count and the least log coordinate as an example to inspect."""
    dead = dead_letters(log)
    return dead.groupBy("ingest_date", "error_code", "missing_fields").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct(*COORDINATES)).alias("first"),
    ).select(
        "ingest_date", "error_code", "missing_fields", "records",
        F.col("first.topic").alias("example_topic"),
        F.col("first.partition").alias("example_partition"),
        F.col("first.offset").alias("example_offset"),
    )


def gold_staleness(silver_with_log_time: DataFrame, build_delay_hours: int = 0) -> DataFrame:
    """Per event date: silver rows and amount, and the part that arrived after
    the nightly gold build for that date (the next UTC midnight plus
    ``build_delay_hours``), which only a reconciliation run picks up."""
    day = F.to_date("occurred_at")
    cut = F.date_add(day, 1).cast("timestamp") + F.make_interval(hours=F.lit(build_delay_hours))
    late = F.col("log_time") >= cut
    return silver_with_log_time.groupBy(day.alias("report_date")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.sum("amount").alias("total_amount"),
        F.coalesce(F.sum(F.when(late, F.col("amount"))), F.lit(0.0)).alias("late_amount"),
    ).withColumn("late_share", F.col("late_rows") / F.col("rows"))


# Reference SQL (DuckDB dialect, tables as views under their names) for the
# reports that need no JSON decoding.
HOURLY_TOPIC_VOLUME_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", key, value, log_time FROM log_records)
SELECT topic, date_trunc('hour', timezone('UTC', log_time)) AS hour, count(*) AS records,
       sum(coalesce(octet_length(value), 0)) AS value_bytes, count(DISTINCT key) AS distinct_keys
FROM records GROUP BY 1, 2
"""

BRONZE_RETENTION_TIERS_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", log_time FROM log_records),
aged AS (
  SELECT topic, "partition", "offset",
         CAST(DATE '2025-04-15' - CAST(timezone('UTC', log_time) AS DATE) AS INTEGER) AS age_days
  FROM records
)
SELECT *, CASE WHEN age_days < 90 THEN 'hot' WHEN age_days < 365 THEN 'archive' ELSE 'expired' END AS tier
FROM aged
"""

KEY_SKEW_REPORT_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
counts AS (SELECT decode(key) AS key_text, count(*) AS records FROM records GROUP BY 1),
total AS (SELECT sum(records) AS n FROM counts)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key_text ASC NULLS FIRST) AS INTEGER) AS rank,
       key_text, records, records / n AS share
FROM counts, total ORDER BY records DESC, key_text ASC NULLS FIRST LIMIT 10
"""

APPROX_HEAVY_KEYS_SQL = """
WITH records AS (SELECT DISTINCT topic, "partition", "offset", key FROM log_records),
counts AS (SELECT decode(key) AS key_text, count(*) AS records FROM records GROUP BY 1),
total AS (SELECT count(*) AS n FROM records)
SELECT key_text, records AS est_records FROM counts, total
WHERE key_text IS NOT NULL AND records >= 0.01 * n
"""


def tier_of(ingest_date, as_of: str, archive_days: int = 90, expire_days: int = 365):
    """Retention tier of rows by the age of their ingest date at ``as_of``."""
    age = F.datediff(F.to_date(F.lit(as_of)), ingest_date)
    return F.when(age < archive_days, F.lit("hot")).when(age < expire_days, F.lit("archive")).otherwise(F.lit("expired"))
