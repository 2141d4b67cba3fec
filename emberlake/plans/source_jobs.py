"""Jobs over the relational tables, partner CSV drops, the metric store and
the alert log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from emberlake.operators import metrics as M
from emberlake.operators import partner_csv as P
from emberlake.operators import relational as RL
from emberlake.session import run_folder, shared_root, prepare_session
from emberlake.sinks.zones import read_parquet_if_exists, write_partitioned
from emberlake.sources.jdbc import CursorStore, poll_and_publish
from emberlake.sources.tables import read_table

ORDER_COLUMNS = ["order_id", "customer_id", "status", "order_total", "currency", "created_at", "updated_at"]
CUSTOMER_COLUMNS = ["customer_id", "full_name", "email", "country_code", "segment", "created_at", "updated_at"]


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    prepare_session(spark)
    return read_table(spark, tables_dir, name)


# Relational sources -------------------------------------------------------

def order_status_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.order_status_totals(_table(spark, tables_dir, "shop_orders"))


def order_daily_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RL.order_daily_revenue(_table(spark, tables_dir, "shop_orders"))


def _poll(spark, tables_dir, table, source_name, topic, key, columns, after, lookback_seconds=0) -> DataFrame:
    source = _table(spark, tables_dir, table).select(*columns)
    root = run_folder(spark, f"poll-{source_name}")
    store = CursorStore(spark, f"{root}/cursors")
    rows = poll_and_publish(
        source, store, source_name, f"{root}/topics", topic, key,
        after=after, lookback_seconds=lookback_seconds, dead_letter_path=f"{root}/dead_letters",
    )
    return rows.select(*columns)


def jdbc_customer_increment(spark: SparkSession, tables_dir: str, after: str | None = "2025-03-01 00:00:00") -> DataFrame:
    """Customer rows whose change cursor passed ``after``; published under
    topic events.jdbc.customers, cursor saved after the write."""
    return _poll(spark, tables_dir, "crm_customers", "customers", "events.jdbc.customers", "customer_id", CUSTOMER_COLUMNS, after)


def jdbc_order_increment(spark: SparkSession, tables_dir: str, after: str | None = "2025-02-15 00:00:00") -> DataFrame:
    """Order rows whose change cursor passed ``after``; published under topic
    events.jdbc.orders, cursor saved after the write."""
    return _poll(spark, tables_dir, "shop_orders", "orders", "events.jdbc.orders", "order_id", ORDER_COLUMNS, after)


def jdbc_order_lookback_increment(
    spark: SparkSession, tables_dir: str, after: str | None = "2025-02-15 00:00:00", lookback_seconds: int = 600
) -> DataFrame:
    """As the order poll, reaching ``lookback_seconds`` below the cursor so
    rows committed late with an older cursor value are not missed."""
    return _poll(
        spark, tables_dir, "shop_orders", "orders", "events.jdbc.orders", "order_id", ORDER_COLUMNS, after,
        lookback_seconds,
    )


MIRROR_STATE = StructType(
    [StructField("version", LongType()), StructField("last_seq", LongType()), StructField("saved_at", TimestampType())]
)


def _mirror_state(spark: SparkSession, root: str) -> tuple[int, int]:
    rows = read_parquet_if_exists(spark, f"{root}/state", MIRROR_STATE)
    if rows is None:
        return 0, -1
    last = rows.orderBy(F.col("version").desc()).limit(1).collect()
    return (last[0]["version"], last[0]["last_seq"]) if last else (0, -1)


def upsert_mirror(spark: SparkSession, root: str, changes: DataFrame, key: str = "order_id", group_size: int = 30) -> DataFrame:
    """Apply ordered increments (``seq`` column) to the mirror under ``root``.

    Increments not applied yet (``seq`` above the saved one) are merged in
    order, ``group_size`` consecutive increments at a time; after each group a
    new mirror version is written and then the version and last applied
    ``seq`` are saved, so a restart resumes after the last applied increment.
    The list of pending ``seq`` values is bounded by the poll schedule.
    """
    import datetime as dt

    version, last_seq = _mirror_state(spark, root)
    pending = changes.filter(F.col("seq") > last_seq)
    shared_root(spark)
    pending = pending.checkpoint()
    seqs = sorted(r[0] for r in pending.select("seq").distinct().collect())
    for start in range(0, len(seqs), group_size):
        chunk = seqs[start:start + group_size]
        group = pending.filter(F.col("seq").between(chunk[0], chunk[-1]))
        current = spark.read.parquet(f"{root}/v{version}") if version else None
        RL.merge_increments(current, group, key).write.mode("errorifexists").parquet(f"{root}/v{version + 1}")
        version += 1
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        spark.createDataFrame([(version, chunk[-1], now)], MIRROR_STATE).coalesce(1).write.mode("append").parquet(
            f"{root}/state"
        )
    return spark.read.parquet(f"{root}/v{version}") if version else changes.drop("seq").filter(F.lit(False))


# Partner CSV drops --------------------------------------------------------

def _partner_parsed(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = _table(spark, tables_dir, "partner_csv_lines")
    return lines, P.parse_partner_lines(lines)


def partner_csv_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of partner CSV files; files with a malformed row load
    nothing and are reported with their first bad line."""
    lines, parsed = _partner_parsed(spark, tables_dir)
    root = run_folder(spark, "partner-csv")
    write_partitioned(P.refused_files(parsed), f"{root}/refused", [])
    loaded = P.loaded_rows(parsed)
    loaded.write.parquet(f"{root}/loaded")
    return spark.read.parquet(f"{root}/loaded").select(
        "file_path", "line_number", "partner_ref", "customer_email", "amount", "currency", "txn_time", "channel", "memo"
    )


def partner_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines, parsed = _partner_parsed(spark, tables_dir)
    return P.file_audit(lines, parsed)


def partner_customer_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, parsed = _partner_parsed(spark, tables_dir)
    customers = _table(spark, tables_dir, "crm_customers")
    return P.customer_match(P.loaded_rows(parsed), customers)


# Metric store and alerts --------------------------------------------------

def latest_metric_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.latest_points(_table(spark, tables_dir, "metric_points"))


def metric_point_normalize(spark: SparkSession, tables_dir: str, now: str = "2025-04-01T00:00:00Z") -> DataFrame:
    items = _table(spark, tables_dir, "metric_points").filter(F.col("pk") == "metrics")
    return M.normalize_items(items, now)


def metrics_feed(spark: SparkSession, tables_dir: str, limit: int = 10, now: str = "2025-04-01T00:00:00Z") -> DataFrame:
    top = M.latest_items(_table(spark, tables_dir, "metric_points"), limit)
    return M.normalize_items(top, now, keep=("position",))


def kpi_anomaly_flags(spark: SparkSession, tables_dir: str, lookback: int = 24, z: float = 3.0) -> DataFrame:
    return M.anomaly_flags(_table(spark, tables_dir, "metric_points"), lookback, z)


def sla_alert_generation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Alerts for breaching metric points, appended to an alerts table once."""
    alerts = M.sla_alerts(_table(spark, tables_dir, "metric_points"), _table(spark, tables_dir, "kpi_thresholds"))
    path = run_folder(spark, "alerts") + "/alerts"
    append_new_alerts(spark, alerts, path)
    append_new_alerts(spark, alerts, path)
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


ALERT_COLUMNS = ["sk", "kpi", "point_time", "severity", "value", "threshold", "source", "alert_id"]


def append_new_alerts(spark: SparkSession, alerts: DataFrame, path: str) -> None:
    """Append alerts whose (alert_id, sk) is not stored yet, so a rerun adds
    no duplicates.  The existing ids are read first and the new rows are
    materialized before the append."""
    stored = read_parquet_if_exists(spark, path)
    new = alerts if stored is None else alerts.join(stored.select("alert_id", "sk"), ["alert_id", "sk"], "left_anti")
    shared_root(spark)
    new = new.checkpoint()
    new.select(*ALERT_COLUMNS).write.mode("append").parquet(path)


def alerts_feed(spark: SparkSession, tables_dir: str, limit: int = 20) -> DataFrame:
    return M.alerts_feed(_table(spark, tables_dir, "alert_log"), limit)
