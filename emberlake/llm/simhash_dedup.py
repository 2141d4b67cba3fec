"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits in eight byte positions.  Two fingerprints that
differ in at most d bits differ in at most d bytes, so they share at least
8 - d positional bytes.  The inverted index lists fingerprints under small sets
of positional bytes, chosen so that any 8 - d shared positions contain one of
the sets whole; a lookup therefore meets every qualifying pair while its lists
stay short.  Pairs that meet have their shared positional bytes counted, those
below 8 - d drop out, and the rest is verified bit by bit.

Equal fingerprints are one entry of the index.  A long list is cut into blocks
that are compared two at a time, and each comparison returns a spanning forest
of its links instead of all pairs, so a large group of near copies yields few
rows and no single task holds it.

Defined cases: null and blank texts have fingerprint zero, which is linked like
any other.  Repeated rows each get their own result row.  A component is named
by its smallest non-null doc_id.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.columns import own_columns_apart
from emberlake.llm.components import connected_components
from emberlake.llm.words import slices
from emberlake.session import shared_root

POSITIONS = 8


def _lowered(text: str) -> bytes:
    return b" ".join(text.encode().lower().split())  # bytes.lower() changes A-Z only


def fingerprint(words: bytes, shingle_words: int) -> int:
    """SimHash of single-spaced words: a bit is set if more than half of the
    shingle hashes have it."""
    if not words:
        return 0
    blanks = np.flatnonzero(np.frombuffer(words, np.uint8) == 0x20)
    starts = [0, *(blanks + 1).tolist()]
    ends = [*blanks.tolist(), len(words)]
    n = max(1, len(starts) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(words[a:b], 42) for a, b in zip(starts[:n], ends[min(shingle_words, len(ends)) - 1 :])), np.uint64, n
    )
    counts = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 14):  # a long text needs no wide table of bits
        bits = np.unpackbits(hashes[at : at + (1 << 14)].astype("<u8").view(np.uint8), bitorder="little")
        counts += bits.reshape(-1, 64).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(_lowered(t or ""), shingle_words) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"]
            )

    return run


def index_sets(shared: int) -> list[tuple[int, ...]]:
    """Sets of at most three byte positions such that any ``shared`` of the
    eight positions contain one of them.

    From four on, these are Turán's triples: with the positions dealt into
    three groups in a ring, all that lie in one group or have two positions in
    a group and one in the next.  Any four positions contain one of the 20.
    """
    if shared < 1:
        raise ValueError("the bit distance must stay below the number of byte positions")
    if shared <= 3:
        return list(combinations(range(POSITIONS), shared))
    ring = {(g,) * 3 for g in range(3)} | {tuple(sorted((g, g, (g + 1) % 3))) for g in range(3)}
    return [c for c in combinations(range(POSITIONS), 3) if tuple(sorted(p % 3 for p in c)) in ring]


def _forest(max_bits: int):
    """A spanning forest of the links among each row's fingerprints."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for listed in batch.column("fps"):
                left = listed.values.to_numpy(zero_copy_only=False).view(np.uint64)
                a, b, front = [], [], []
                while len(left):
                    if front:
                        node = front.pop()
                    else:
                        node, left = left[0], left[1:]
                    differ = left ^ node
                    shared = (differ.view(np.uint8).reshape(-1, POSITIONS) == 0).sum(1)
                    near = shared >= POSITIONS - max_bits
                    near[near] = np.bitwise_count(differ[near]) <= max_bits
                    found = left[near]
                    a += [node] * len(found)
                    b += found.tolist()
                    front += list(found)
                    left = left[~near]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.array(x, np.uint64).view(np.int64)) for x in (a, b)], ["a", "b"]
                )

    return run


def fingerprint_links(fps: DataFrame, max_bits: int = 4, block: int = 2048) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints ``fp`` of ``fps``
    exactly as all pairs within ``max_bits`` bits would."""
    keys = [
        F.concat(F.lit(chr(65 + i)), *[F.substring("bytes", p + 1, 1) for p in chosen])
        for i, chosen in enumerate(index_sets(POSITIONS - max_bits))
    ]
    listed = fps.select("fp", F.unhex(F.lpad(F.hex("fp"), 16, "0")).alias("bytes")).select(
        "fp", F.explode(F.array(*[F.xxhash64(k) for k in keys])).alias("list")
    )
    sizes = listed.groupBy("list").agg(F.count("fp").alias("size")).filter("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    cells = (
        listed.join(sizes, "list")
        .select("list", "fp", blocks.alias("blocks"))
        .withColumn("own", F.pmod(F.xxhash64("fp"), "blocks").cast("int"))
        .select("list", "fp", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .groupBy("list", F.least("own", "other").alias("lo"), F.greatest("own", "other").alias("hi"))
        .agg(F.collect_set("fp").alias("fps"))
        .filter(F.size("fps") > 1)
    )
    return cells.select("fps").mapInArrow(_forest(max_bits), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_bits: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs``:
    fingerprints within ``max_bits`` bits are linked, and component_id is the
    smallest doc_id reachable over links."""
    hashed = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _fingerprints(shingle_words), "doc_id long, fp long"
    )
    shared_root(docs.sparkSession)
    hashed = hashed.checkpoint()  # narrow rows: fingerprints are computed once
    entries = hashed.groupBy("fp").agg(F.min("doc_id").alias("least_doc"))
    members = connected_components(fingerprint_links(entries.select("fp"), max_bits))
    grouped = entries.join(members, F.col("fp") == F.col("node"), "left").select(
        "fp", "least_doc", F.coalesce("component", "fp").alias("component")
    )
    named = grouped.groupBy("component").agg(F.min("least_doc").alias("component_id"))
    named = grouped.join(named, "component").select("fp", "component_id")
    return hashed.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


@own_columns_apart
def drop_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **how) -> DataFrame:
    """One row of ``docs`` per near-duplicate group: that of the smallest id.
    Rows without an id stay; of rows that repeat the smallest id, one stays."""
    groups = near_duplicate_groups(docs, id_column=id_column, text_column=text_column, **how)
    first = groups.filter("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    kept = docs.filter(F.col(id_column).isNotNull()).join(first, F.col(id_column) == F.col("_first"), "left_semi")
    return kept.dropDuplicates([id_column]).unionByName(docs.filter(F.col(id_column).isNull()))
