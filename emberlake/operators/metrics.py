"""Metric store items, pipeline KPIs, anomaly flags, SLA alerts and the alert feed.

Metric items are ``pk, sk, value, timestamp, unit`` where ``sk`` is
``<kpi>#<YYYY-MM-DDTHH:MM:SSZ>#<worker>``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.operators.log_reports import seconds_between
from emberlake.operators.quantiles import exact_quantile
from emberlake.operators.series import trailing_stats
from emberlake.operators.routing import ACCEPTED, COORDINATES, classify_records, distinct_coordinates
from emberlake.session import shared_root

METRIC_ITEM_COLUMNS = ["pk", "sk", "value", "timestamp", "unit"]

# KPI names of the hourly ingestion metrics.
RECORDS_IN = "records.in.count"
RECORDS_REJECTED = "records.rejected.count"
ERROR_RATE = "error.rate.pct"
DELAY_MEAN = "ingest.delay.ms"
DELAY_P95 = "ingest.delay.p95.ms"


def parse_sort_key(items: DataFrame) -> DataFrame:
    """Add ``kpi`` (text before the first '#'), ``point_time`` (UTC instant of
    the second part) and ``worker`` (text after the last '#')."""
    return (
        items.withColumn("kpi", F.substring_index("sk", "#", 1))
        .withColumn("point_time", F.try_to_timestamp(F.upper(F.split_part("sk", F.lit("#"), F.lit(2)))))
        .withColumn("worker", F.substring_index("sk", "#", -1))
    )


def latest_points(items: DataFrame, pk: str = "metrics") -> DataFrame:
    """Newest point per (kpi, worker) by the time in the sort key; ties go to
    the greatest sort key.  A grouped ``max`` over a struct combines map-side."""
    parsed = parse_sort_key(items.filter(F.col("pk") == pk))
    best = parsed.groupBy("kpi", "worker").agg(F.max(F.struct("point_time", "sk", "value", "unit")).alias("b"))
    return best.select("kpi", "worker", "b.point_time", "b.sk", "b.value", "b.unit")


def normalize_items(items: DataFrame, now: str, keep: tuple[str, ...] = ("sk",)) -> DataFrame:
    """Served metric point shape after the columns ``keep``: kpi = sk or
    'unknown'; value 0 when NULL (NaN kept); timestamp ``now`` when NULL (empty
    text kept); empty unit becomes NULL."""
    return items.select(
        *keep,
        F.coalesce(F.col("sk"), F.lit("unknown")).alias("kpi"),
        F.coalesce(F.col("value"), F.lit(0.0)).alias("value"),
        F.coalesce(F.col("timestamp"), F.lit(now)).alias("timestamp"),
        F.when(F.col("unit") != "", F.col("unit")).alias("unit"),
    )


def latest_items(items: DataFrame, limit: int = 10, pk: str = "metrics") -> DataFrame:
    """First ``limit`` items of a partition in descending sort-key order
    (planned as a top-k, never a full sort), with 1-based positions."""
    top = items.filter(F.col("pk") == pk).orderBy(F.col("sk").desc()).limit(limit)
    return top.withColumn("position", F.row_number().over(Window.orderBy(F.col("sk").desc())).cast("int"))


def hourly_ingest_kpis(log: DataFrame) -> DataFrame:
    """Hourly ingestion KPIs from the record log, as (kpi, window_start, value).

    Volume, rejections and error rate per hour of every record; mean and
    interpolated p95 of ingest delay (ms) over valid records.  The p95 is
    exact but never gathers an hour's delays in one buffer (see
    ``exact_quantile``); the other KPIs are plain partial aggregates.
    """
    rows = distinct_coordinates(
        classify_records(log).select(
            *COORDINATES,
            F.date_trunc("hour", "log_time").alias("window_start"),
            (F.col("outcome") == ACCEPTED).alias("valid"),
            F.when(F.col("outcome") == ACCEPTED, seconds_between(F.col("log_time"), F.col("occurred_at")) * 1000.0).alias("delay_ms"),
        )
    )
    shared_root(log.sparkSession)
    rows = rows.checkpoint()  # narrow rows: records are parsed once for both uses
    counts = rows.groupBy("window_start").agg(
        F.count(F.lit(1)).cast("double").alias("records"),
        F.count_if(~F.col("valid")).cast("double").alias("rejected"),
        F.avg("delay_ms").alias("delay_mean"),
    )
    p95 = exact_quantile(rows, ["window_start"], "delay_ms", 0.95, name="delay_p95")
    per_hour = counts.join(p95, "window_start", "left")
    kpis = [
        (RECORDS_IN, F.col("records")),
        (RECORDS_REJECTED, F.col("rejected")),
        (ERROR_RATE, F.col("rejected") * 100.0 / F.col("records")),
        (DELAY_MEAN, F.col("delay_mean")),
        (DELAY_P95, F.col("delay_p95")),
    ]
    long = per_hour.select(
        "window_start",
        F.explode(F.array(*[F.struct(F.lit(name).alias("kpi"), value.alias("value")) for name, value in kpis])).alias("k"),
    ).select("k.kpi", "window_start", "k.value")
    return long.filter(F.col("value").isNotNull()).select("kpi", "window_start", "value")


def unit_of(kpi: Column) -> Column:
    return (
        F.when(kpi.endswith(".ms"), F.lit("ms"))
        .when(kpi.endswith(".count"), F.lit("count"))
        .when(kpi.endswith(".pct"), F.lit("pct"))
    )


def kpi_items(kpis: DataFrame, worker: str = "batch", pk: str = "metrics") -> DataFrame:
    """KPI rows as metric store items keyed by (pk, sk)."""
    stamp = F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss'Z'")
    return kpis.select(
        F.lit(pk).alias("pk"),
        F.concat_ws("#", F.col("kpi"), stamp, F.lit(worker)).alias("sk"),
        F.col("value").cast("double").alias("value"),
        stamp.alias("timestamp"),
        unit_of(F.col("kpi")).alias("unit"),
    )


def item_day(sk: str = "sk") -> Column:
    """The day named in a sort key; items of equal keys share it."""
    day = F.regexp_extract(sk, r"#(\d{4}-\d{2}-\d{2})", 1)
    return F.when(day != "", day).otherwise(F.lit("undated"))


def upsert_items(store: DataFrame | None, items: DataFrame) -> DataFrame:
    """Metric store after writing ``items``: equal (pk, sk) are replaced."""
    if store is None:
        return items
    return store.join(items.select("pk", "sk"), ["pk", "sk"], "left_anti").unionByName(items)


def anomaly_flags(
    items: DataFrame, lookback: int = 24, z: float = 3.0, pk: str = "metrics", chunk_rows: int = 100_000
) -> DataFrame:
    """Trailing mean and sample stddev over the up-to-``lookback`` preceding
    points of each (kpi, worker) series; a point is an anomaly when the
    stddev is positive and it deviates by more than ``z`` of them.

    The trailing window runs over chunks of ``chunk_rows`` rows of each series
    (see ``trailing_stats``), so a series of any size is spread over many tasks.
    """
    parsed = parse_sort_key(items.filter((F.col("pk") == pk) & F.col("value").isNotNull() & ~F.isnan("value")))
    points = parsed.select("sk", "kpi", "worker", "point_time", "value")
    keys, order = ["kpi", "worker"], ["point_time", "sk"]
    flagged = trailing_stats(points, keys, order, "value", lookback, chunk_rows)
    anomaly = (F.col("trailing_stddev") > 0) & (
        F.abs(F.col("value") - F.col("trailing_mean")) > F.col("trailing_stddev") * z
    )
    return flagged.select(
        "sk", "kpi", "worker", "point_time", "value", "trailing_mean", "trailing_stddev",
        F.coalesce(anomaly, F.lit(False)).alias("is_anomaly"),
    )


def sla_alerts(items: DataFrame, thresholds: DataFrame, pk: str = "metrics") -> DataFrame:
    """Metric points breaching their KPI's threshold, as warning or critical
    alerts with an id derived from kpi and point time.

    The thresholds table has one row per KPI (a handful); the join is an
    equi-join Catalyst broadcasts from its measured size.
    """
    parsed = parse_sort_key(items.filter((F.col("pk") == pk) & F.col("value").isNotNull() & ~F.isnan("value")))
    joined = parsed.join(thresholds.select("kpi", "warning", "critical", "source"), "kpi", "inner")
    critical = F.col("critical").isNotNull() & (F.col("value") >= F.col("critical"))
    severity = F.when(critical, F.lit("critical")).when(F.col("value") >= F.col("warning"), F.lit("warning"))
    threshold = F.when(critical, F.col("critical")).otherwise(F.col("warning"))
    alert_id = F.sha2(F.concat_ws("|", F.col("kpi"), F.date_format("point_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")), 256)
    return joined.select(
        "sk", "kpi", "point_time", severity.alias("severity"), "value", threshold.alias("threshold"), "source",
        alert_id.alias("alert_id"),
    ).filter(F.col("severity").isNotNull())


def sla_compliance(items: DataFrame, thresholds: DataFrame, pk: str = "metrics") -> DataFrame:
    """Per KPI and day the metric points, those at or above each threshold, and the
    percentage that kept the warning threshold.  A KPI without a critical threshold has
    no count of critical breaches."""
    parsed = parse_sort_key(items.filter((F.col("pk") == pk) & F.col("value").isNotNull() & ~F.isnan("value")))
    joined = parsed.join(thresholds.select("kpi", "warning", "critical"), "kpi")
    counts = joined.groupBy("kpi", F.to_date("point_time").alias("report_date")).agg(
        F.count(F.lit(1)).alias("points"),
        F.count_if(F.col("value") >= F.col("warning")).alias("warning_breaches"),
        F.sum((F.col("value") >= F.col("critical")).cast("long")).alias("critical_breaches"),
    )
    return counts.withColumn("compliance_pct", (F.col("points") - F.col("warning_breaches")) * 100.0 / F.col("points"))


def incident_windows(kpis: DataFrame, thresholds: DataFrame, alerts: DataFrame) -> DataFrame:
    """Incidents: unbroken runs of hourly KPI rows at or above the warning threshold.

    Hours without a row don't break a run, which ends with the KPI's next row that keeps
    the threshold.  ``alerts`` counts the alerts of the threshold's source raised from
    the start to the end of the incident.  A KPI has one row an hour, so a window over a
    KPI stays small whatever the volume of the log.
    """
    rows = kpis.join(thresholds.select("kpi", "warning", "critical", "source"), "kpi")
    rows = rows.withColumn("breach", F.col("value") >= F.col("warning"))
    hours = Window.partitionBy("kpi").orderBy("window_start")
    rows = rows.withColumn("kept", F.count_if(~F.col("breach")).over(hours))  # the same for all rows of a run
    following = hours.rowsBetween(Window.currentRow + 1, Window.unboundedFollowing)
    rows = rows.withColumn("next_kept", F.min(F.when(~F.col("breach"), F.col("window_start"))).over(following))
    incidents = rows.filter("breach").groupBy("kpi", "kept").agg(
        F.min("window_start").alias("started_at"),
        F.min("next_kept").alias("ended_at"),
        F.count(F.lit(1)).alias("hours"),
        F.max("value").alias("peak_value"),
        F.first("critical").alias("critical"),
        F.first("source").alias("source"),
    )
    raised = alerts.select("alert_id", "source", F.try_to_timestamp(F.upper("timestamp")).alias("alert_time")).distinct()
    during = (F.col("alert_time") >= F.col("started_at")) & (F.col("ended_at").isNull() | (F.col("alert_time") < F.col("ended_at")))
    meanwhile = raised.join(incidents.select("kpi", "started_at", "ended_at", "source"), "source").filter(during)
    meanwhile = meanwhile.groupBy("kpi", "started_at").agg(F.count_distinct("alert_id").alias("alerts"))
    severity = F.when(F.col("peak_value") >= F.col("critical"), "critical").otherwise("warning")
    return incidents.join(meanwhile, ["kpi", "started_at"], "left").select(
        "kpi", "started_at", "ended_at", "hours", "peak_value", severity.alias("severity"), F.coalesce("alerts", F.lit(0)).alias("alerts")
    )


def alerts_feed(alerts: DataFrame, limit: int = 20) -> DataFrame:
    """Newest alerts first, exact repeats collapsed, severities normalized."""
    severity = F.lower(F.trim("severity"))
    rows = alerts.distinct().select(
        "alert_id",
        F.when(severity == "warn", F.lit("warning")).otherwise(severity).alias("severity"),
        "message",
        F.try_to_timestamp(F.upper("timestamp")).alias("alert_time"),
        "source",
    )
    order = [F.col("alert_time").desc_nulls_last(), F.col("alert_id").asc()]
    top = rows.orderBy(*order).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"),
        "alert_id", "severity", "message", "alert_time", "source",
    )


# Reference SQL (DuckDB dialect, tables as views under their names) stating
# what the metric-store reads and the alert feed return.
LATEST_METRIC_POINTS_SQL = """
WITH parsed AS (
  SELECT split_part(sk, '#', 1) AS kpi, regexp_extract(sk, '[^#]*$') AS worker,
         timezone('UTC', try_cast(upper(split_part(sk, '#', 2)) AS TIMESTAMPTZ)) AS point_time,
         sk, value, unit
  FROM metric_points WHERE pk = 'metrics'
)
SELECT kpi, worker, point_time, sk, value, unit FROM (
  SELECT *, row_number() OVER (PARTITION BY kpi, worker ORDER BY point_time DESC NULLS LAST, sk DESC) AS rn
  FROM parsed
) WHERE rn = 1
"""

METRIC_POINT_NORMALIZE_SQL = """
SELECT sk, coalesce(sk, 'unknown') AS kpi, coalesce(value, 0.0) AS value,
       coalesce("timestamp", '2025-04-01T00:00:00Z') AS "timestamp", nullif(unit, '') AS unit
FROM metric_points WHERE pk = 'metrics'
"""

METRICS_FEED_SQL = """
SELECT CAST(row_number() OVER (ORDER BY sk DESC) AS INTEGER) AS position, sk AS kpi,
       coalesce(value, 0.0) AS value, coalesce("timestamp", '2025-04-01T00:00:00Z') AS "timestamp",
       nullif(unit, '') AS unit
FROM metric_points WHERE pk = 'metrics' ORDER BY sk DESC LIMIT 10
"""

ALERTS_FEED_SQL = """
WITH alerts AS (
  SELECT DISTINCT alert_id, severity, message, "timestamp", source FROM alert_log
), shaped AS (
  SELECT alert_id,
         CASE WHEN lower(trim(severity)) = 'warn' THEN 'warning' ELSE lower(trim(severity)) END AS severity,
         message, timezone('UTC', try_cast("timestamp" AS TIMESTAMPTZ)) AS alert_time, source
  FROM alerts
)
SELECT CAST(row_number() OVER (ORDER BY alert_time DESC NULLS LAST, alert_id) AS INTEGER) AS position,
       alert_id, severity, message, alert_time, source
FROM shaped ORDER BY alert_time DESC NULLS LAST, alert_id LIMIT 20
"""
