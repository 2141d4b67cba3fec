"""Jobs over the record log.  Each takes a session and the folder holding the
input tables, and returns its result as a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from emberlake.operators import log_reports as R
from emberlake.operators import quality as Q
from emberlake.operators import transactions as T
from emberlake.operators.gold import daily_currency_totals as gold_totals, filter_previous_day
from emberlake.operators.silver import SILVER_COLUMNS, silver_from_log
from emberlake.session import run_folder, prepare_session
from emberlake.sources.tables import read_log_table, read_table


def read_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_log_table(spark, tables_dir)


def record_routing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome (accepted, invalid, undecodable) and error code of each record."""
    return R.record_routing(read_log(spark, tables_dir))


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed silver rows of valid transaction events."""
    return silver_from_log(read_log(spark, tables_dir)).select(*SILVER_COLUMNS)


def daily_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold for every day in one pass: per event date and currency, written
    partitioned by report_date and read back."""
    from emberlake.sinks import layouts as Z
    from emberlake.sinks.zones import read_zone, write_partitioned

    path = run_folder(spark, "gold") + "/gold"
    write_partitioned(gold_totals(silver_from_log(read_log(spark, tables_dir))), path, Z.GOLD_PARTITIONS)
    return read_zone(spark, path, Z.GOLD_SCHEMA).select("report_date", "currency", "total_amount", "unique_transactions")


def required_field_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.required_field_check(read_log(spark, tables_dir))


def envelope_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.envelope_validation(read_log(spark, tables_dir))


def rejection_breakdown(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.rejection_breakdown(read_log(spark, tables_dir))


def hourly_topic_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.hourly_topic_volume(read_log(spark, tables_dir))


def telemetry_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.telemetry_daily_counts(read_log(spark, tables_dir))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.late_arrival_report(read_log(spark, tables_dir))


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.redelivery_report(read_log(spark, tables_dir))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.clock_skew_report(read_log(spark, tables_dir))


def key_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.key_skew_report(read_log(spark, tables_dir)).select("rank", "key_text", "records", "share")


def approx_heavy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.heavy_keys(read_log(spark, tables_dir))


def approx_lag_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lag_percentiles(read_log(spark, tables_dir))


def approx_daily_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.daily_active_customers(read_log(spark, tables_dir))


def occurred_range_filter(spark: SparkSession, tables_dir: str, start: str = "2025-01-10", end: str = "2025-01-17") -> DataFrame:
    """Accepted events in a half-open event-time range, for backfills."""
    return R.occurred_range(read_log(spark, tables_dir), start, end).select(
        "topic", "partition", "offset", "event_id", "event_type", "occurred_at", "source"
    )


def previous_day_filter(spark: SparkSession, tables_dir: str, processing_date: str = "2025-02-16") -> DataFrame:
    """Silver rows of the UTC day before ``processing_date``."""
    return filter_previous_day(silver_from_log(read_log(spark, tables_dir)), processing_date).select(*SILVER_COLUMNS)


def deduped_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily currency totals counting each redelivered transaction once."""
    silver = silver_from_log(read_log(spark, tables_dir), extra=("log_time",))
    return T.deduped_currency_totals(silver)


def top_customers_by_spend(spark: SparkSession, tables_dir: str, currency: str = "USD", k: int = 20) -> DataFrame:
    silver = silver_from_log(read_log(spark, tables_dir), extra=("customer_ref",))
    return T.top_customers(silver, currency, k)


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the quality suite over silver; the report is stored with its run
    time and every failed rule becomes an alert row."""
    root = run_folder(spark, "quality")
    report = Q.quality_report(silver_from_log(read_log(spark, tables_dir)))
    report.withColumn("run_time", F.current_timestamp()).write.parquet(f"{root}/report")
    stored = spark.read.parquet(f"{root}/report")
    Q.failed_rule_alerts(stored).write.parquet(f"{root}/alerts")
    return stored.select("rule", "observed", "passed")


def quarantine_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split silver: quarantined rows are written apart with their broken
    rules, clean rows continue to the silver zone."""
    from emberlake.operators.silver import silver_zone_rows

    root = run_folder(spark, "quarantine")
    flagged = Q.quarantine_split(silver_zone_rows(read_log(spark, tables_dir)))
    flagged.write.parquet(f"{root}/split")
    stored = spark.read.parquet(f"{root}/split")
    stored.filter("quarantined").drop("quarantined").write.parquet(f"{root}/quarantine")
    stored.filter(~F.col("quarantined")).drop("quarantined", "broken_rules").write.partitionBy("event_date").parquet(
        f"{root}/silver"
    )
    return stored.select("topic", "partition", "offset", "broken_rules", "quarantined")


def customer_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_from_log(read_log(spark, tables_dir), extra=("customer_ref",))
    customers = read_table(spark, tables_dir, "crm_customers")
    return T.enrich_with_customers(silver, customers).select(
        "topic", "partition", "offset", "event_id", "amount", "currency", "customer_ref",
        "full_name", "email", "country_code", "segment",
    )


def country_daily_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    silver = silver_from_log(read_log(spark, tables_dir), extra=("customer_ref",))
    customers = read_table(spark, tables_dir, "crm_customers")
    return T.country_daily_totals(T.enrich_with_customers(silver, customers))


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return T.payload_schema_drift(read_log(spark, tables_dir))


def bronze_retention_tiers(spark: SparkSession, tables_dir: str, as_of: str = "2025-04-15") -> DataFrame:
    """Tier of every record by ingest age; the bronze zone is then kept in
    line: archive rows move to the archive zone, affected dates rewritten."""
    from emberlake.operators.silver import bronze_from_log
    from emberlake.plans.zone_jobs import apply_retention
    from emberlake.sinks import layouts as Z
    from emberlake.sinks.zones import write_partitioned

    log = read_log(spark, tables_dir)
    root = run_folder(spark, "retention")
    write_partitioned(bronze_from_log(log), f"{root}/bronze", Z.BRONZE_PARTITIONS)
    apply_retention(spark, f"{root}/bronze", f"{root}/archive", as_of)
    return R.retention_tiers(log, as_of).select("topic", "partition", "offset", "age_days", "tier")


def dead_letter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records written to a dead-letter table by ingest date, read
    back.  The write replaces the partitions it carries, so a rerun adds no
    second copy of a record."""
    from emberlake.sinks.zones import write_partitioned

    path = run_folder(spark, "dead-letters") + "/dead_letters"
    write_partitioned(R.dead_letters(read_log(spark, tables_dir)), path, ["ingest_date"])
    return spark.read.parquet(path).select(
        "topic", "partition", "offset", "value", "error_code", "missing_fields", "error_detail"
    )


def consumer_partition_lag(spark: SparkSession, tables_dir: str, consumed: DataFrame | None = None) -> DataFrame:
    """Lag per topic partition against the records a consumer has read."""
    log = read_log(spark, tables_dir)
    if consumed is None:
        consumed = log.filter(F.lit(False))
    return R.partition_lag(log, consumed.select("topic", "partition", F.col("offset")))


def dead_letter_triage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dead letters grouped for triage, with an example record each."""
    return R.dead_letter_triage(read_log(spark, tables_dir))


def gold_staleness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which event dates received transactions after their nightly gold build."""
    silver = silver_from_log(read_log(spark, tables_dir), extra=("log_time",))
    return R.gold_staleness(silver)


def gold_drift_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold as each nightly build saw it against gold over all rows."""
    silver = silver_from_log(read_log(spark, tables_dir), extra=("log_time",))
    return T.gold_drift_audit(silver)
