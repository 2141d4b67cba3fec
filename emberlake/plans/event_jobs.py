"""Jobs over the events of all feeds, and incidents of the ingestion pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import event_store as S
from emberlake.operators import metrics as M
from emberlake.session import prepare_session, run_folder
from emberlake.sinks.zones import write_partitioned
from emberlake.sources.tables import read_log_table, read_table


def _merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    batches, drops = (read_table(spark, tables_dir, name) for name in ("ingest_batches", "json_drops"))
    return S.merged_events(S.all_events(read_log_table(spark, tables_dir), batches, drops))


def unified_event_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each event of any feed once, with its first arrival, written by event date."""
    path = run_folder(spark, "event-store") + "/events"
    write_partitioned(_merged(spark, tables_dir).withColumn("event_date", F.to_date("occurred_at")), path, ["event_date"])
    return spark.read.parquet(path).select(*S.EVENT_STORE_COLUMNS)


def net_revenue_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue per day and currency after refunds and chargebacks, over all feeds."""
    return S.net_revenue(_merged(spark, tables_dir))


def ingest_incident_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unbroken runs of hours in which an ingestion KPI breached its threshold."""
    prepare_session(spark)
    kpis = M.hourly_ingest_kpis(read_log_table(spark, tables_dir))
    return M.incident_windows(kpis, read_table(spark, tables_dir, "kpi_thresholds"), read_table(spark, tables_dir, "alert_log"))


def sla_compliance_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many metric points per KPI and day kept their thresholds."""
    prepare_session(spark)
    return M.sla_compliance(read_table(spark, tables_dir, "metric_points"), read_table(spark, tables_dir, "kpi_thresholds"))
