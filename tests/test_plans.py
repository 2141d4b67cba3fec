"""Physical plans: partition pruning on zone reads, pushed filters on polls,
top-k instead of full sorts, and no Python evaluation anywhere."""

from pyspark.sql import functions as F

from conftest import data_dir
from emberlake.operators.gold import daily_currency_totals
from emberlake.plans import log_jobs, source_jobs, zone_jobs
from emberlake.session import run_folder
from emberlake.sinks import layouts as Z
from emberlake.sinks.zones import read_zone


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nightly_gold_reads_one_silver_partition(spark):
    log = spark.read.parquet(f"{data_dir('sf0.001')}/log_records.parquet")
    root = run_folder(spark, "test-plan")
    paths = zone_jobs.build_zones(spark, log, root, zones=("silver",))
    silver = read_zone(spark, paths["silver"], Z.SILVER_SCHEMA).filter(F.col("event_date") == F.lit("2025-02-15").cast("date"))
    text = plan(daily_currency_totals(silver))
    assert "PartitionFilters: [isnotnull(event_date" in text and "2025-02-15" in text


def test_poll_filter_reaches_the_scan(spark):
    text = plan(source_jobs.jdbc_order_increment(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(updated_at), LessThanOrEqual(updated_at" in text
    assert "GreaterThan(updated_at" in text


def test_feeds_are_top_k(spark):
    assert "TakeOrderedAndProject" in plan(source_jobs.metrics_feed(spark, data_dir("sf0.001")))
    assert "TakeOrderedAndProject" in plan(source_jobs.alerts_feed(spark, data_dir("sf0.001")))


def test_scan_reads_only_needed_columns(spark):
    text = plan(log_jobs.hourly_topic_volume(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,key:binary,value:binary,log_time:timestamp>" in text
    text = plan(log_jobs.consumer_partition_lag(spark, data_dir("sf0.001")))
    assert "value:binary" not in text


def test_no_python_evaluation(spark):
    sf = data_dir("sf0.001")
    for job in (log_jobs.daily_currency_totals, log_jobs.customer_enrichment, log_jobs.payload_schema_drift, source_jobs.partner_file_audit, source_jobs.kpi_anomaly_flags):
        text = plan(job(spark, sf))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text and "PythonUDF" not in text
