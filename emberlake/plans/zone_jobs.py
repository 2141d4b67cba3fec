"""Zone maintenance and serving jobs: the nightly gold build, silver backfill
and repair, late-data reconciliation, dead-letter replay, catalog
registration, publishing, serving views, ad-hoc SQL and pipeline KPIs."""

from __future__ import annotations

import threading
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from emberlake.functions import envelope as E
from emberlake.operators import metrics as M
from emberlake.operators.gold import GOLD_COLUMNS, daily_currency_totals, filter_time_range, gold_revisions
from emberlake.operators.log_reports import dead_letters
from emberlake.operators.routing import COORDINATES, classify_records, distinct_coordinates
from emberlake.operators.silver import (
    SILVER_COLUMNS,
    bronze_rows,
    silver_from_bronze,
    silver_zone_rows,
    with_payload_map,
)
from emberlake.session import prepare_session, run_folder, shared_root
from emberlake.sinks import layouts as Z
from emberlake.sinks.zones import prepare_writes, read_parquet_if_exists, read_zone, replace_dates, write_partitioned
from emberlake.sources.tables import read_log_table


def _log(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare_session(spark)
    return read_log_table(spark, tables_dir)


def build_zones(spark: SparkSession, log: DataFrame, root: str, zones=("bronze", "silver", "gold")) -> dict[str, str]:
    """Write bronze, silver and gold (every date) of a log under ``root``."""
    paths = {z: f"{root}/{z}" for z in zones}
    if "bronze" in paths:
        bronze = distinct_coordinates(bronze_rows(classify_records(log)))
        write_partitioned(bronze, paths["bronze"], Z.BRONZE_PARTITIONS, finish=with_payload_map)
    if "silver" in paths or "gold" in paths:
        silver_path = paths.get("silver", f"{root}/silver")
        write_partitioned(silver_zone_rows(log), silver_path, Z.SILVER_PARTITIONS)
        paths["silver"] = silver_path
    if "gold" in paths:
        silver = read_zone(spark, paths["silver"], Z.SILVER_SCHEMA)
        write_partitioned(daily_currency_totals(silver), paths["gold"], Z.GOLD_PARTITIONS)
    return paths


def _dates_between(start: str, end: str) -> list[str]:
    import datetime as dt

    lo, hi = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    return [(lo + dt.timedelta(days=i)).isoformat() for i in range((hi - lo).days)]


def nightly_gold(spark: SparkSession, silver_path: str, gold_path: str, processing_date: str) -> str:
    """Total the day before ``processing_date`` from silver and replace that
    day's gold partition (cleared when the day has no rows).  Reads only that
    day's silver partition."""
    import datetime as dt

    report_date = (dt.date.fromisoformat(processing_date) - dt.timedelta(days=1)).isoformat()
    silver = read_zone(spark, silver_path, Z.SILVER_SCHEMA).filter(F.col("event_date") == F.lit(report_date).cast("date"))
    gold = daily_currency_totals(silver)
    replace_dates(gold, gold_path, Z.GOLD_SCHEMA, "report_date", [report_date])
    return report_date


def daily_currency_gold(spark: SparkSession, tables_dir: str, processing_date: str = "2025-02-16") -> DataFrame:
    """Nightly gold job for one processing date, from a new silver zone;
    returns the replaced gold partition."""
    root = run_folder(spark, "nightly-gold")
    paths = build_zones(spark, _log(spark, tables_dir), root, zones=("silver",))
    paths["gold"] = f"{root}/gold"
    report_date = nightly_gold(spark, paths["silver"], paths["gold"], processing_date)
    gold = read_zone(spark, paths["gold"], Z.GOLD_SCHEMA)
    return gold.filter(F.col("report_date") == F.lit(report_date).cast("date")).select(*GOLD_COLUMNS)


def store_gold_revisions(spark: SparkSession, silver: DataFrame, root: str) -> DataFrame:
    """Run all nights of ``silver`` in one pass: keep every revision by the night that
    made it, and in gold the last one of each date and currency.  Nights that are run
    again replace their own revisions."""
    write_partitioned(gold_revisions(silver), f"{root}/revisions", ["run_date"])
    revisions = spark.read.parquet(f"{root}/revisions")
    last = revisions.groupBy("report_date", "currency").agg(F.max(F.struct("revision", "total_amount", "unique_transactions")).alias("r"))
    write_partitioned(last.select("currency", "r.total_amount", "r.unique_transactions", "report_date"), f"{root}/gold", Z.GOLD_PARTITIONS)
    return revisions


def nightly_gold_cycle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every revision that the nightly gold job made, late data included."""
    silver = silver_zone_rows(_log(spark, tables_dir))
    revisions = store_gold_revisions(spark, silver, run_folder(spark, "gold-cycle"))
    return revisions.select("run_date", "report_date", "currency", "revision", "total_amount", "unique_transactions")


def rebuild_silver(spark: SparkSession, bronze_path: str, silver_path: str, dates: list[str]) -> None:
    """Rebuild silver for some event dates from bronze in one job and replace
    only those dates (a date that comes out empty is cleared)."""
    bronze = read_zone(spark, bronze_path, Z.BRONZE_SCHEMA).filter(F.col("event_date").isin(dates))
    rebuilt = silver_from_bronze(bronze).select(*[f.name for f in Z.SILVER_SCHEMA.fields])
    replace_dates(rebuilt, silver_path, Z.SILVER_SCHEMA, "event_date", dates)


def backfill_silver(spark: SparkSession, bronze_path: str, silver_path: str, start: str, end: str) -> list[str]:
    """Rebuild silver for event dates in [start, end) from bronze."""
    dates = _dates_between(start, end)
    rebuild_silver(spark, bronze_path, silver_path, dates)
    return dates


def backfill_silver_dates(spark: SparkSession, tables_dir: str, start: str = "2025-01-10", end: str = "2025-01-17") -> DataFrame:
    """Repair job: rebuild silver for an event-date range from bronze; returns
    the silver rows of the range."""
    root = run_folder(spark, "backfill")
    paths = build_zones(spark, _log(spark, tables_dir), root, zones=("bronze", "silver"))
    backfill_silver(spark, paths["bronze"], paths["silver"], start, end)
    silver = read_zone(spark, paths["silver"], Z.SILVER_SCHEMA)
    return filter_time_range(silver, start, end).select(*SILVER_COLUMNS)


def missing_dates(silver: DataFrame, start: str, end: str) -> DataFrame:
    """Dates in [start, end) on which silver holds no row."""
    spark = silver.sparkSession
    calendar = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.date_sub(F.lit(end).cast("date"), 1))).alias("missing_date")
    )
    # Event dates are the partitions of silver, so only the range's files are read.
    within = (F.col("event_date") >= F.lit(start).cast("date")) & (F.col("event_date") < F.lit(end).cast("date"))
    present = silver.filter(within).select(F.col("event_date").alias("missing_date")).distinct()
    return calendar.join(present, "missing_date", "left_anti")


def repair_missing_dates(spark: SparkSession, bronze_path: str, silver_path: str, start: str, end: str) -> DataFrame:
    """Find dates without silver rows in [start, end), rebuild them from
    bronze, and report the rows each has afterwards."""
    silver = read_zone(spark, silver_path, Z.SILVER_SCHEMA)
    missing = [r[0].isoformat() for r in missing_dates(silver, start, end).collect()]
    if missing:
        rebuild_silver(spark, bronze_path, silver_path, missing)
    restored = read_zone(spark, silver_path, Z.SILVER_SCHEMA).filter(F.col("event_date").isin(missing))
    counts = restored.groupBy(F.col("event_date").alias("missing_date")).agg(F.count(F.lit(1)).alias("restored_rows"))
    calendar = spark.createDataFrame([(m,) for m in missing], "missing_date string").select(
        F.col("missing_date").cast("date").alias("missing_date")
    )
    return calendar.join(counts, "missing_date", "left").select(
        "missing_date", F.coalesce("restored_rows", F.lit(0)).cast("long").alias("restored_rows")
    )


def reconcile_late_data(spark: SparkSession, silver_path: str, gold_path: str, since: str) -> DataFrame:
    """Recompute gold in full for every event date that received silver rows
    ingested after ``since``; other gold dates are untouched.

    The affected dates form a calendar-bounded list; whole days are
    recomputed because distinct counts do not add up across runs.
    """
    silver = read_zone(spark, silver_path, Z.SILVER_SCHEMA)
    affected = silver.filter(F.col("log_time") > F.lit(since).cast("timestamp")).select("event_date").distinct()
    dates = sorted(r[0].isoformat() for r in affected.collect())
    if not dates:
        return spark.createDataFrame([], Z.GOLD_SCHEMA).select(*GOLD_COLUMNS)
    recomputed = daily_currency_totals(silver.filter(F.col("event_date").isin(dates)))
    replace_dates(recomputed, gold_path, Z.GOLD_SCHEMA, "report_date", dates)
    return read_zone(spark, gold_path, Z.GOLD_SCHEMA).filter(F.col("report_date").isin(dates)).select(*GOLD_COLUMNS)


def late_data_gold_reconcile(spark: SparkSession, tables_dir: str, since: str = "2025-03-01 00:00:00") -> DataFrame:
    root = run_folder(spark, "reconcile")
    paths = build_zones(spark, _log(spark, tables_dir), root, zones=("silver", "gold"))
    return reconcile_late_data(spark, paths["silver"], paths["gold"], since)


def replay_dead_letters(
    spark: SparkSession, dead: DataFrame, bronze_path: str, contract: E.EnvelopeContract, archive_path: str | None = None
) -> DataFrame:
    """Re-validate dead letters under ``contract``; append the now-valid ones
    to bronze unless bronze, or the archive that retention moved rows to, already
    holds their coordinates.  Returns one row per dead letter: coordinates,
    recovered flag and new error code."""
    classified = classify_records(dead, contract=contract)
    outcome = distinct_coordinates(
        classified.select(*COORDINATES, (F.col("outcome") == "accepted").alias("recovered"), "error_code")
    )
    recovered = with_payload_map(distinct_coordinates(bronze_rows(classified))).checkpoint()
    # A record's coordinates fix its event date, so only the partitions of the
    # recovered rows can hold copies of them.
    dates = [r[0] for r in recovered.select("event_date").distinct().collect()]
    existing = read_zone(spark, bronze_path, Z.BRONZE_SCHEMA).filter(F.col("event_date").isin(dates)).select(*COORDINATES)
    archived = read_parquet_if_exists(spark, archive_path) if archive_path else None
    if archived is not None:
        existing = existing.union(archived.filter(F.col("event_date").isin(dates)).select(*COORDINATES))
    fresh = recovered.join(existing, COORDINATES, "left_anti").select(recovered.columns)
    fresh.write.mode("append").partitionBy(*Z.BRONZE_PARTITIONS).parquet(bronze_path)
    return outcome


def dead_letter_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the log's dead letters twice under a contract that accepts
    numeric event ids; the second replay adds nothing."""
    log = _log(spark, tables_dir)
    root = run_folder(spark, "replay")
    paths = build_zones(spark, log, root, zones=("bronze",))
    dead_path = f"{root}/dead_letters"
    write_partitioned(dead_letters(log), dead_path, ["ingest_date"])
    dead = spark.read.parquet(dead_path)
    contract = E.EnvelopeContract(numeric_event_id=True)
    replay_dead_letters(spark, dead, paths["bronze"], contract)
    return replay_dead_letters(spark, dead, paths["bronze"], contract)


def register_zones(spark: SparkSession, zones: dict[str, tuple[str, str]], root: str) -> DataFrame:
    """Register zones as catalog tables: one database per zone, one table
    each, schema merged from the files, partitions recovered.  ``zones`` maps
    database -> (table name, path).  Returns row counts read by name."""
    counts = []
    for database, (table, path) in zones.items():
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/catalog/{database}.db'")
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
        spark.sql(
            f"CREATE TABLE {database}.{table} USING parquet OPTIONS (mergeSchema 'true') LOCATION '{path}'"
        )
        try:
            spark.catalog.recoverPartitions(f"{database}.{table}")
        except AnalysisException:
            # Without a Hive metastore, file-source tables list their
            # partition folders at read time; refreshing is enough.
            spark.catalog.refreshTable(f"{database}.{table}")
        counts.append((database, table))
    rows = [
        spark.table(f"{db}.{tb}").select(F.lit(db).alias("database"), F.lit(tb).alias("table_name")).groupBy(
            "database", "table_name"
        ).agg(F.count(F.lit(1)).alias("row_count"))
        for db, tb in counts
    ]
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    return out


ZONE_TABLES = {"bronze": "events", "silver": "transactions", "gold": "daily_currency_totals"}


def register_zone_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = run_folder(spark, "catalog")
    paths = build_zones(spark, _log(spark, tables_dir), root)
    zones = {db: (ZONE_TABLES[db], paths[db]) for db in ("bronze", "silver", "gold")}
    return register_zones(spark, zones, root)


def _gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = _log(spark, tables_dir)
    from emberlake.operators.silver import silver_from_log

    return daily_currency_totals(silver_from_log(log))


def stringify_page(df: DataFrame, order: list, max_rows: int) -> DataFrame:
    """First ``max_rows`` rows in ``order`` with a 1-based position and every
    cell as text (NULL as empty text).  A top-k, not a full sort."""
    from pyspark.sql import Window

    top = df.orderBy(*order).limit(max_rows)
    cells = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in df.columns]
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("position"), *cells)


def result_stringify(spark: SparkSession, tables_dir: str, max_rows: int = 100) -> DataFrame:
    gold = _gold(spark, tables_dir)
    page = stringify_page(
        gold.select("report_date", "currency", "total_amount", "unique_transactions"),
        [F.col("report_date").asc(), F.col("currency").asc_nulls_first()],
        max_rows,
    )
    return page.select("position", "report_date", "currency", "total_amount", "unique_transactions")


def gold_messages(gold: DataFrame) -> DataFrame:
    """Gold rows as keyed JSON messages (key: date '/' currency)."""
    value = F.to_json(
        F.struct(
            F.col("currency"),
            F.col("total_amount"),
            F.col("unique_transactions"),
            F.date_format("report_date", "yyyy-MM-dd").alias("report_date"),
        ),
        {"ignoreNullFields": "false"},
    )
    key = F.concat(F.date_format("report_date", "yyyy-MM-dd"), F.lit("/"), F.coalesce("currency", F.lit("")))
    return gold.select("report_date", "currency", key.alias("message_key"), value.alias("value"))


def publish_to_kafka(messages: DataFrame, servers: str, topic: str, options: dict[str, str] | None = None) -> None:
    """Send messages to a Kafka topic; sending again repeats the same keys, so a
    compacted topic keeps one message each.  ``options`` go to the writer, such
    as ``kafka.security.protocol``."""
    if not servers:
        raise ValueError("bootstrap servers are required")
    if not topic:
        raise ValueError("a topic is required")
    out = messages.select(F.col("message_key").alias("key"), "value")
    out.write.format("kafka").options(**(options or {})).option("kafka.bootstrap.servers", servers).option("topic", topic).save()


def publish_curated(messages: DataFrame, path: str, topic: str, jdbc_url: str | None = None, jdbc_table: str | None = None) -> None:
    """Publish messages to a topic folder (replacing that topic's previous
    set, so publishing again sends the same set), and optionally the rows to
    a relational table."""
    out = messages.select(F.lit(topic).alias("topic"), F.col("message_key").alias("key"), "value")
    write_partitioned(out, path, ["topic"], fmt="parquet", rebalance=False)
    if jdbc_url and jdbc_table:
        messages.write.mode("overwrite").jdbc(jdbc_url, jdbc_table)


def publish_curated_gold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish gold as keyed JSON messages; gold is written once and published
    from the stored table."""
    root = run_folder(spark, "publish")
    write_partitioned(_gold(spark, tables_dir), f"{root}/gold", Z.GOLD_PARTITIONS)
    messages = gold_messages(read_zone(spark, f"{root}/gold", Z.GOLD_SCHEMA))
    publish_curated(messages, f"{root}/topics", "gold.daily_currency_totals")
    return messages


GOLD_VIEW = "gold_daily_currency_totals"
GOLD_RANGE_SQL = (
    f"SELECT report_date, currency, total_amount, unique_transactions FROM {GOLD_VIEW} "
    "WHERE report_date >= :start AND report_date < :end AND (:currency IS NULL OR currency = :currency)"
)


def register_gold_view(spark: SparkSession, gold_path: str, cache: bool = True) -> None:
    """Serve gold under a stable view name, cached until gold is written again
    (``replace_dates`` refreshes cached readers)."""
    read_zone(spark, gold_path, Z.GOLD_SCHEMA).createOrReplaceTempView(GOLD_VIEW)
    if cache:
        spark.catalog.cacheTable(GOLD_VIEW)


def gold_range(spark: SparkSession, start: str, end: str, currency: str | None = None) -> DataFrame:
    """Gold rows in [start, end), optionally of one currency; parameters are
    bound by Spark SQL, never pasted into the text."""
    import datetime as dt

    return spark.sql(
        GOLD_RANGE_SQL,
        args={"start": dt.date.fromisoformat(start), "end": dt.date.fromisoformat(end), "currency": currency},
    )


def gold_serving_views(spark: SparkSession, tables_dir: str, start: str = "2025-02-01", end: str = "2025-03-01", currency: str | None = None) -> DataFrame:
    root = run_folder(spark, "serving")
    paths = build_zones(spark, _log(spark, tables_dir), root, zones=("silver", "gold"))
    register_gold_view(spark, paths["gold"])
    result = gold_range(spark, start, end, currency)
    path = f"{root}/served"
    result.write.parquet(path)
    return spark.read.parquet(path)


PAGE_SCHEMA = StructType(
    [
        StructField("position", IntegerType()),
        StructField("cells", ArrayType(StringType())),
        StructField("columns", ArrayType(StringType())),
        StructField("status", StringType()),
        StructField("error", StringType()),
    ]
)


def adhoc_sql(spark: SparkSession, sql: str, args: dict | None = None, max_rows: int = 100, deadline_seconds: float = 20.0) -> DataFrame:
    """Run a trusted caller's SQL within a deadline and return its first page.

    Blank SQL is rejected.  The page is at most ``max_rows`` rows (the cap is
    explicit), every cell as text and NULL as empty text.  When the deadline
    passes the query's jobs are cancelled and no rows come back with status
    CANCELLED; an error gives status FAILED and its message.
    """
    if not sql or not sql.strip():
        raise ValueError("SQL text is required")
    group = f"adhoc-{uuid.uuid4().hex}"
    sc = spark.sparkContext
    sc.setJobGroup(group, "ad-hoc SQL page", interruptOnCancel=True)
    timed_out = threading.Event()

    def cancel() -> None:
        timed_out.set()
        sc.cancelJobGroup(group)

    timer = threading.Timer(deadline_seconds, cancel)
    status, error, page, columns = "SUCCEEDED", None, [], []
    timer.start()
    try:
        df = spark.sql(sql, args=args or {})
        columns = df.columns
        text = df.select([F.coalesce(F.col(f"`{c}`").cast("string"), F.lit("")).alias(c) for c in columns])
        page = [list(r) for r in text.limit(max_rows).collect()]
    except Exception as exc:  # the caller's SQL may fail in any way; the page reports it
        status, error = ("CANCELLED", None) if timed_out.is_set() else ("FAILED", str(exc))
        page = []
    finally:
        timer.cancel()
        sc.setLocalProperty("spark.jobGroup.id", None)
    rows = [(i + 1, cells, columns, status, error) for i, cells in enumerate(page)] or [(None, None, columns, status, error)]
    return spark.createDataFrame(rows, PAGE_SCHEMA)


DEFAULT_ADHOC_SQL = """
WITH daily AS (
  SELECT g.report_date, g.currency, g.total_amount, g.unique_transactions,
         sum(g.total_amount) OVER (PARTITION BY g.currency ORDER BY g.report_date) AS running_total
  FROM gold.daily_currency_totals g
),
per_currency AS (
  SELECT currency, count(*) AS silver_rows FROM silver.transactions GROUP BY currency
)
SELECT d.currency, count(*) AS days, sum(d.unique_transactions) AS transactions,
       max(d.running_total) AS running_total, max(p.silver_rows) AS silver_rows
FROM daily d LEFT JOIN per_currency p ON d.currency <=> p.currency
GROUP BY ROLLUP (d.currency)
UNION ALL
SELECT 'bronze events', count(*), NULL, NULL, NULL FROM bronze.events
ORDER BY 1 NULLS FIRST
"""


def adhoc_sql_page(spark: SparkSession, tables_dir: str, sql: str = DEFAULT_ADHOC_SQL) -> DataFrame:
    root = run_folder(spark, "adhoc")
    paths = build_zones(spark, _log(spark, tables_dir), root)
    register_zones(spark, {db: (ZONE_TABLES[db], paths[db]) for db in ("bronze", "silver", "gold")}, root)
    return adhoc_sql(spark, sql)


def hourly_ingest_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly ingestion KPIs, stored as metric items with pk 'metrics'."""
    kpis = M.hourly_ingest_kpis(_log(spark, tables_dir))
    root = run_folder(spark, "kpis")
    kpis.write.parquet(f"{root}/kpis")
    stored = spark.read.parquet(f"{root}/kpis")
    store_metric_items(spark, M.kpi_items(stored), f"{root}/metric_store")
    return stored


METRIC_STORE_SCHEMA = "pk string, sk string, value double, timestamp string, unit string, day string"


def store_metric_items(spark: SparkSession, items: DataFrame, path: str) -> DataFrame:
    """Write items, unique by (pk, sk), into the metric store under ``path``, where
    they replace those of equal keys.  The store is partitioned by day, and only the
    days of ``items`` are read and written again.  Returns the whole store."""
    items = items.select(*M.METRIC_ITEM_COLUMNS, M.item_day().alias("day"))
    store = read_parquet_if_exists(spark, path, METRIC_STORE_SCHEMA)
    if store is not None:
        shared_root(spark)
        items = items.checkpoint()
        days = [r.day for r in items.select("day").distinct().collect()]
        items = M.upsert_items(store.filter(F.col("day").isin(days)), items).checkpoint()  # the store changes below
    write_partitioned(items, path, ["day"])
    spark.catalog.refreshByPath(path)
    return spark.read.schema(METRIC_STORE_SCHEMA).parquet(path).select(*M.METRIC_ITEM_COLUMNS)


def kpi_metric_items(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Hourly KPIs as items of the metric store at ``store``, or of a new one."""
    items = M.kpi_items(M.hourly_ingest_kpis(_log(spark, tables_dir)))
    return store_metric_items(spark, items, store or run_folder(spark, "kpi-items"))


ENVELOPE_SCHEMA = (
    "event_id string, event_type string, occurred_at string, source string, _corrupt_record string"
)


def lenient_parse(log: DataFrame) -> DataFrame:
    """Parse values leniently against a fixed envelope schema, as a plain
    ``from_json`` stream would: types coerced or nulled, extra fields dropped.
    Rows whose text is empty or null give no event; ``corrupt`` flags text
    that is not JSON (Spark returns a struct of nulls for it).  The time is
    read as text first: one in another form is no event time, but valid JSON."""
    parsed = log.select(
        *COORDINATES,
        F.from_json(
            F.col("value").cast("string"),
            ENVELOPE_SCHEMA,
            {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt_record"},
        ).alias("event"),
    ).filter(F.col("event").isNotNull())
    return distinct_coordinates(
        parsed.select(
            *COORDINATES,
            "event.event_id",
            "event.event_type",
            E.lenient_instant(F.col("event.occurred_at")).alias("occurred_at"),
            "event.source",
            F.col("event._corrupt_record").isNotNull().alias("corrupt"),
        )
    )


def lenient_event_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lenient_parse(_log(spark, tables_dir))


def apply_retention(
    spark: SparkSession,
    bronze_path: str,
    archive_path: str,
    as_of: str,
    archive_days: int = 90,
    expire_days: int = 365,
    delete_expired: bool = False,
) -> list[str]:
    """Move bronze rows past ``archive_days`` of ingest age to the archive
    zone and rewrite the affected bronze dates with the rows that stay.

    Expired rows stay in bronze unless ``delete_expired`` is set.  Only event
    dates holding rows that move are rewritten; every other date is left as
    it is.  Returns the rewritten dates.
    """
    from emberlake.operators.log_reports import tier_of

    prepare_writes(spark)
    shared_root(spark)
    bronze = read_zone(spark, bronze_path, Z.BRONZE_SCHEMA)
    tiered = bronze.withColumn("tier", tier_of(F.to_date("log_time"), as_of, archive_days, expire_days))
    leaving = F.col("tier") == "archive"
    if delete_expired:
        leaving = leaving | (F.col("tier") == "expired")
    dates = sorted(r[0].isoformat() for r in tiered.filter(leaving).select("event_date").distinct().collect())
    if not dates:
        return []
    affected = tiered.filter(F.col("event_date").isin(dates)).checkpoint()
    # Rows are only ever added to the archive: a record that was replayed late joins
    # those of its day.  A run that stopped before bronze was rewritten finds what it
    # had moved already.
    moving = affected.filter(F.col("tier") == "archive").drop("tier").withColumn("log_date", F.to_date("log_time"))
    archived = read_parquet_if_exists(spark, archive_path)
    if archived is not None:
        archived = archived.filter(F.col("event_date").isin(dates)).select(*COORDINATES)
        moving = moving.join(archived, COORDINATES, "left_anti").select(moving.columns).checkpoint()
    moving.hint("rebalance", *Z.BRONZE_PARTITIONS).write.mode("append").partitionBy(*Z.BRONZE_PARTITIONS, "log_date").parquet(archive_path)
    staying = affected.filter(~leaving).drop("tier")
    replace_dates(staying.select(*[f.name for f in Z.BRONZE_SCHEMA.fields]), bronze_path, Z.BRONZE_SCHEMA, "event_date", dates)
    return dates
