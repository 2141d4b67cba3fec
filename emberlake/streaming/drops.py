"""Streams downstream of bronze and over dropped files.

* ``EventDedupeWriter``: drops redelivered copies of an event that arrive
  within a delay of the last copy kept.  Its state is its own output, partitioned
  by date: each batch reads only what was kept within the delay before it.
* ``JsonDropWriter``: JSON-lines files dropped in a folder, validated line by
  line into bronze, rejected lines kept with their error code.  The file
  source's checkpoint records the files already loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from emberlake.functions import envelope as E
from emberlake.operators.routing import ACCEPTED, COORDINATES, classify_records
from emberlake.session import shared_root
from emberlake.sinks.zones import read_parquet_if_exists, write_partitioned
from emberlake.streaming.log_stream import checkpoint_id

def spaced_copies(rows: DataFrame, delay_seconds: int, last_kept: DataFrame | None = None) -> DataFrame:
    """The copies of each event that are kept: the first one, and each later one that
    arrives ``delay_seconds`` or more after the last kept before it.

    Time is cut into spans of one delay, and only the first copy of a span can be kept:
    any other follows either that copy or the one that made it go within twice the
    delay.  So an event has at most one candidate a span however often it was sent, and
    these are gone through in order.  ``last_kept`` (event_id, last) comes from earlier
    rows.
    """
    span = F.floor(F.unix_micros("log_time") / (delay_seconds * 1_000_000))
    firsts = rows.groupBy("event_id", span.alias("span")).agg(F.min(F.struct("log_time", *COORDINATES)).alias("copy"))
    events = firsts.groupBy("event_id").agg(F.array_sort(F.collect_list("copy")).alias("copies"))
    if last_kept is None:
        events = events.withColumn("last", F.lit(None).cast("timestamp"))
    else:
        events = events.join(last_kept, "event_id", "left")
    delay = F.make_dt_interval(secs=F.lit(delay_seconds))
    none = F.filter("copies", lambda _: F.lit(False))

    def step(state, copy):
        keep = state["last"].isNull() | (copy["log_time"] >= state["last"] + delay)
        return F.when(
            keep, F.struct(copy["log_time"].alias("last"), F.array_append(state["kept"], copy).alias("kept"))
        ).otherwise(state)

    kept = F.aggregate("copies", F.struct(F.col("last").alias("last"), none.alias("kept")), step, lambda state: state["kept"])
    return events.select("event_id", F.explode(kept).alias("copy")).select(
        *[f"copy.{c}" for c in COORDINATES], "event_id", "copy.log_time"
    )


class EventDedupeWriter:
    """``foreachBatch`` function that stores the copies to keep.  Batches come in order
    of log time."""

    def __init__(self, root: str, checkpoint: str, delay_seconds: int = 24 * 3600):
        self.root = root
        self.prefix = checkpoint_id(checkpoint)
        self.delay = delay_seconds

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = f"{self.prefix}-{batch_id:010d}"
        rows = batch.select(*COORDINATES, "event_id", "log_time").persist()
        try:
            low = rows.agg(F.min("log_time")).first()[0]
            stored, last = read_parquet_if_exists(spark, f"{self.root}/kept"), None
            if low is not None and stored is not None:
                # A copy that was kept longer ago than the delay no longer matters.
                horizon = F.lit(low) - F.make_dt_interval(secs=F.lit(self.delay))
                recent = stored.filter((F.col("log_date") >= F.to_date(horizon)) & (F.col("log_time") > horizon) & (F.col("batch") != key))
                last = recent.groupBy("event_id").agg(F.max("log_time").alias("last"))
            kept = spaced_copies(rows, self.delay, last).withColumn("log_date", F.to_date("log_time"))
            write_partitioned(kept.withColumn("batch", F.lit(key)), f"{self.root}/kept", ["log_date", "batch"])
        finally:
            rows.unpersist()


def start_event_dedupe(stream: DataFrame, root: str, checkpoint: str, delay_seconds: int = 24 * 3600) -> StreamingQuery:
    """Deduplicate an event stream (read in log-time order) downstream of bronze."""
    return (
        stream.writeStream.foreachBatch(EventDedupeWriter(root, checkpoint, delay_seconds))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_drop_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The lines of text files dropped under ``folder`` (one level of
    ``file_path=<original path>`` folders), with the block of the file they stand in.
    A long file is read by several tasks; a file never spans two micro-batches."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.schema("value string, file_path string").load(folder).select(
        "file_path",
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
    )


def numbered_lines(batch: DataFrame) -> DataFrame:
    """(file_path, line_number, line) of a batch of ``read_drop_stream``, numbered from
    1.  Rows of a block come in order, so a line's place in its block and the line
    counts of the blocks before it (one small row each) give its number."""
    shared_root(batch.sparkSession)
    rows = batch.withColumn("place", F.monotonically_increasing_id()).checkpoint()
    key = ["file_path", "file", "block"]
    before = Window.partitionBy("file_path").orderBy("file", "block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*key).agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select(*key, (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(blocks, key).select("file_path", (F.col("place") + F.col("shift")).cast("int").alias("line_number"), "line")


def json_lines(lines: DataFrame) -> DataFrame:
    """Lines as JSON text: a byte-order mark opening a file and a trailing carriage
    return are not part of a line, and lines that are then empty are skipped."""
    opened = F.when(F.col("line_number") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return lines.withColumn("line", F.regexp_replace(opened, "\r$", "")).filter(F.col("line") != "")


class JsonDropWriter:
    """``foreachBatch`` function: validate lines into bronze and rejects."""

    def __init__(self, root: str, checkpoint: str):
        self.root = root
        self.prefix = checkpoint_id(checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        key = f"{self.prefix}-{batch_id:010d}"
        lines = json_lines(numbered_lines(batch))
        classified = classify_records(lines, value="line", encoding="text").withColumn("batch", F.lit(key)).persist()
        try:
            bronze = classified.filter(F.col("outcome") == ACCEPTED).select(
                "file_path",
                "line_number",
                "event_id",
                "event_type",
                "source",
                "occurred_at",
                E.payload_text_map(F.col("_text")).alias("payload"),
                F.col("_text").alias("event_json"),
                F.to_date("occurred_at").alias("event_date"),
                "batch",
            )
            rejected = classified.filter(F.col("outcome") != ACCEPTED).select(
                "file_path", "line_number", "line", "error_code", "missing_fields", "batch"
            )
            write_partitioned(bronze, f"{self.root}/bronze", ["event_date", "batch"])
            write_partitioned(rejected, f"{self.root}/rejected", ["batch"])
        finally:
            classified.unpersist()


def start_json_drops(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(JsonDropWriter(root, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


class CsvDropWriter:
    """``foreachBatch`` function: typed rows of partner CSV files; a file with
    a malformed row loads nothing and is reported with its first bad line."""

    def __init__(self, root: str, checkpoint: str):
        self.root = root
        self.prefix = checkpoint_id(checkpoint)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        from emberlake.operators import partner_csv as P

        key = f"{self.prefix}-{batch_id:010d}"
        parsed = P.parse_partner_lines(numbered_lines(batch)).persist()
        try:
            write_partitioned(P.loaded_rows(parsed).withColumn("batch", F.lit(key)), f"{self.root}/loaded", ["batch"])
            write_partitioned(P.refused_files(parsed).withColumn("batch", F.lit(key)), f"{self.root}/refused", ["batch"])
        finally:
            parsed.unpersist()


def start_csv_drops(stream: DataFrame, root: str, checkpoint: str) -> StreamingQuery:
    return (
        stream.writeStream.foreachBatch(CsvDropWriter(root, checkpoint))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
