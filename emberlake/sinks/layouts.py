"""Schemas and partition columns of the bronze, silver and gold zones."""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BRONZE_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("occurred_at", TimestampType()),
        StructField("payload", MapType(StringType(), StringType())),
        StructField("event_json", StringType()),
        StructField("source", StringType()),
        StructField("log_time", TimestampType()),
        StructField("ingested_at", TimestampType()),
        StructField("event_date", DateType()),
    ]
)
BRONZE_PARTITIONS = ["event_date"]

SILVER_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("event_id", StringType()),
        StructField("event_type", StringType()),
        StructField("occurred_at", TimestampType()),
        StructField("amount", DoubleType()),
        StructField("currency", StringType()),
        StructField("customer_ref", StringType()),
        StructField("log_time", TimestampType()),
        StructField("event_date", DateType()),
    ]
)
SILVER_PARTITIONS = ["event_date"]

GOLD_SCHEMA = StructType(
    [
        StructField("currency", StringType()),
        StructField("total_amount", DoubleType()),
        StructField("unique_transactions", LongType()),
        StructField("report_date", DateType()),
    ]
)
GOLD_PARTITIONS = ["report_date"]
