"""Reproducible shuffled shards without shuffling the documents.

Every row gets a global number, and a keyed Feistel permutation moves that
number to its place in the shuffled order.  Shard and slot follow from the
place by division, so anyone who knows a row's number, the row count and the
seed can compute where it lies.  The permutation works on the smallest square
that holds all numbers; a result beyond the row count walks on through the
permutation until it is back inside.

Numbers follow the order (hash bucket, doc_id, text checksum, size), which
depends on the rows alone and not on how they are partitioned.  Equal rows are
counted first and numbered as a range, so many repeats of one row don't meet in
one task.

Defined cases: null texts have no bytes and the checksum of an empty text.  Null
ids are numbered like any other.  Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from emberlake.sinks.zones import write_partitioned

ROW_OVERHEAD = 16  #: bytes a stored document takes besides its text
MOST_STEPS = 64  #: steps of a walk; outside points are fewer than 2 / sqrt(rows) of all


def global_row_numbers(rows: DataFrame, keys: list[str], buckets: int = 4096) -> DataFrame:
    """``rows`` reduced to ``keys`` with a gapless 0-based ``row_number`` and
    the row count ``n_rows``."""
    counted = (
        rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("copies"))
        .withColumn("bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)).cast("int"))
    )
    sizes = counted.groupBy("bucket").agg(F.sum("copies").alias("size"))
    # One row per bucket: the only window that isn't partitioned by data.
    everything = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "bucket",
        (F.sum("size").over(everything.orderBy("bucket")) - F.col("size")).alias("offset"),
        F.sum("size").over(everything).alias("n_rows"),
    )
    within = Window.partitionBy("bucket").orderBy(*keys)
    return (
        counted.withColumn("past", F.sum("copies").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .join(offsets, "bucket")
        .select(
            *keys,
            "n_rows",
            F.explode(F.sequence(F.col("offset") + F.col("past") - F.col("copies"), F.col("offset") + F.col("past") - 1))
            .alias("row_number"),
        )
    )


def permuted(number: Column, n_rows: Column, seed: int = 0, rounds: int = 6) -> Column:
    """The place of ``number`` in a pseudo-random order of 0 to n_rows - 1."""
    side = F.ceil(F.sqrt(n_rows)).cast("long")

    def feistel(x: Column) -> Column:
        start = F.struct((x / side).cast("long").alias("l"), (x % side).alias("r"))
        keys = F.array(*[F.lit(seed * rounds + i).cast("long") for i in range(rounds)])
        return F.aggregate(
            keys,
            start,
            lambda half, key: F.struct(
                half["r"].alias("l"), F.pmod(half["l"] + F.pmod(F.xxhash64(half["r"], key), side), side).alias("r")
            ),
            lambda half: half["l"] * side + half["r"],
        )

    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_STEPS)),
        feistel(number),
        lambda place, _: F.when(place < n_rows, place).otherwise(feistel(place)),
    )
    return F.when(walked < n_rows, walked).otherwise(F.raise_error(F.lit("a walk did not return")).cast("long"))


def assign_shards(
    docs: DataFrame, shards: int = 40, seed: int = 0, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """(doc_id, size, text_crc32, row_number, shard, slot) of every row; shard
    sizes differ by at most one row, and slots are gapless from 0."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    narrow = docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    numbered = global_row_numbers(narrow, ["doc_id", "size", "text_crc32"])
    place = numbered.withColumn("place", permuted(F.col("row_number"), F.col("n_rows"), seed))
    return place.select(
        "doc_id",
        "size",
        "text_crc32",
        "row_number",
        (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {int(shards)}").alias("slot"),
    )


def write_shards(docs: DataFrame, path: str, shards: int = 40, seed: int = 0) -> None:
    """Write ``docs`` (doc_id, text and others, ids unique) as one folder per
    shard, with each row's slot."""
    places = assign_shards(docs, shards, seed).select("doc_id", "shard", "slot")
    own = docs.drop("shard", "slot")
    write_partitioned(own.join(places, "doc_id"), path, ["shard"])
