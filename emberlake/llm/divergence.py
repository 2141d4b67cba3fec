"""How far the sources of a language differ in the words they use.

Each source of a language is a row of a count matrix, each term that enough of the
language's documents hold is a column.  Counts become smoothed shares in whole
billionths, and two rows differ by ``(p - q)^2 / (p + q)``, rounded down and summed
over all terms.  All of it is whole-number arithmetic.

Most cells are zero, so the matrix is held as a quadtree: quadrants without any
count end there, others are cut in four.  Two rows are compared by walking the tree
for both at once.  Where neither has a count the price of a term is always the same,
so such quadrants are never entered: their terms are counted and priced together.
Columns are dealt to tasks in blocks of ``BLOCK_TERMS`` terms and rows in tiles of
``TILE_SOURCES`` sources, so a task's share stays bounded whatever the language.

A term is a run of letters: A to Z in either case, folded to lower case, and every
character beyond ASCII.

Defined cases: null texts, languages and sources are empty strings.  Repeated rows
count each.  A source without terms is a row of zeros.  Where a language keeps no
term, its pairs of sources have the value 0.  An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emberlake.session import run_folder

BLOCK_TERMS = 4096
TILE_SOURCES = 64
PIECE = 1 << 20  #: bytes of a text that are split at once
MOST_HELD = 500_000  #: (source, term) pairs that a task holds before it passes them on
MOST_LEAVES = 1 << 20  #: leaves compared at once

_FOLD = bytes(c if c >= 0x80 or 0x61 <= c <= 0x7A else c + 32 if 0x41 <= c <= 0x5A else 0x20 for c in range(256))


def text_terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data, at = text.encode().translate(_FOLD), 0
    while at < len(data):
        past = data.find(b" ", at + PIECE)
        past = len(data) if past < 0 else past
        yield data[at:past].split()
        at = past


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per source and term how often it occurs and in how many documents."""
    times: dict[tuple, Counter] = defaultdict(Counter)
    documents: dict[tuple, Counter] = defaultdict(Counter)

    def counted() -> Iterator[pa.RecordBatch]:
        for (lang, source), n in times.items():
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([lang] * len(n), pa.string()),
                    pa.array([source] * len(n), pa.string()),
                    pa.array(list(n), pa.binary()).cast(pa.string()),
                    pa.array(list(n.values()), pa.int64()),
                    pa.array(list(map(documents[lang, source].__getitem__, n)), pa.int64()),
                ],
                ["lang", "source", "term", "n", "docs"],
            )
        times.clear()
        documents.clear()

    for batch in batches:
        for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text"))):
            n, met = times[lang, source], set()
            for terms in text_terms(text):
                n.update(terms)
                met.update(terms)
            documents[lang, source].update(met)
        if sum(map(len, times.values())) > MOST_HELD:
            yield from counted()
    yield from counted()


def share(count: np.ndarray, total: int, terms: int) -> np.ndarray:
    """Smoothed shares of counts in whole billionths, at least 1: a long division
    by three decimals at a time, so nothing outgrows 64 bits."""
    whole, rest, below = 0, count + 2, max(1, total + 2 * terms)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digits
    return whole + 1


def difference(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


class Quadtree:
    """Which quadrants of a boolean matrix hold anything, from single cells up to
    squares as high as the matrix."""

    def __init__(self, filled: np.ndarray):
        self.rows, columns = filled.shape
        self.depth = max(0, self.rows - 1).bit_length()
        side = 1 << self.depth
        level = np.zeros((side, -(-columns // side) * side), bool)
        level[: self.rows, :columns] = filled
        self.levels = [level]
        for _ in range(self.depth):
            level = level[0::2] | level[1::2]
            level = level[:, 0::2] | level[:, 1::2]
            self.levels.append(level)

    def leaves(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """All (row, later row, column) in which either row has something."""
        squares = self.levels[-1].shape[1]
        step = max(1, MOST_LEAVES >> max(0, 3 * self.depth - 1))
        for first in range(0, squares, step):
            c = np.arange(first, min(first + step, squares))
            a = b = np.zeros(len(c), np.int64)
            for depth in range(self.depth, -1, -1):
                filled = self.levels[depth]
                some = filled[a, c] | filled[b, c]
                a, b, c = a[some], b[some], c[some]
                if depth:
                    a, b, c = (np.concatenate([2 * x + (i >> s & 1) for i in range(8)]) for x, s in ((a, 0), (b, 1), (c, 2)))
                    ordered = (a <= b) & (b << depth - 1 < self.rows)
                    a, b, c = a[ordered], b[ordered], c[ordered]
            apart = a < b
            yield a[apart], b[apart], c[apart]


def compare_rows(shares: np.ndarray, filled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of rows (the earlier one first) the columns in which either has a
    count, and the sum of differences there."""
    order = np.lexsort(filled)  # like columns side by side leave larger empty quadrants
    shares, rows = shares[:, order], len(shares)
    columns, total = np.zeros(rows * rows), np.zeros(rows * rows)
    for a, b, c in Quadtree(filled[:, order]).leaves():
        p, q = shares[a, c], shares[b, c]
        pair = a * rows + b
        columns += np.bincount(pair, minlength=rows * rows)
        total += np.bincount(pair, difference(p, q), rows * rows)  # sums stay below 2**53
    return columns.astype(np.int64).reshape(rows, rows), total.astype(np.int64).reshape(rows, rows)


FOUND = "lang string, source string, part string, item string, filled long, value long, empty_price long"


def _compare_block(top_terms: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        """Sources of two tiles over one block of terms.  Rows without a term name the
        sources and the sizes that shares depend on."""
        lang, _, low, high = (k.as_py() for k in key)
        heads = table.filter(pc.is_null(table.column("term"))).sort_by("source").to_pylist()
        cells = table.filter(pc.is_valid(table.column("term")))
        names, tile = [h["source"] for h in heads], np.array([h["tile"] for h in heads])
        place, kept = {s: i for i, s in enumerate(names)}, heads[0]["terms"]
        terms = cells.column("term").combine_chunks().dictionary_encode()
        row = np.fromiter(map(place.__getitem__, cells.column("source").to_pylist()), np.int64, cells.num_rows)
        column = terms.indices.to_numpy().astype(np.int64)
        counts = np.zeros((len(names), len(terms.dictionary)), np.int64)
        counts[row, column] = cells.column("n").to_numpy()
        shares = np.stack([share(c, h["total"], kept) for c, h in zip(counts, heads)])
        empty = np.array([share(np.int64(0), h["total"], kept) for h in heads])
        filled, total = compare_rows(shares, counts > 0)
        a, b = np.triu_indices(len(names), 1)
        here = (np.minimum(tile[a], tile[b]) == low) & (np.maximum(tile[a], tile[b]) == high)
        a, b = a[here], b[here]
        names = np.array(names, object)
        price = difference(empty[a], empty[b])
        found = [(names[i], "pair", names[j], filled[a, b], total[a, b], price) for i, j in ((a, b), (b, a))]
        if low == high and len(column):
            # Terms that a source uses more than its language: the first of each source.
            whole = np.zeros(counts.shape[1], np.int64)
            whole[column] = cells.column("lang_n").to_numpy()
            whole = share(whole, heads[0]["lang_total"], kept)
            words = np.array(terms.dictionary.to_pylist(), object)
            for i, name in enumerate(names):
                more = np.flatnonzero((counts[i] > 0) & (shares[i] > whole))
                value = difference(shares[i, more], whole[more])
                if len(more) > top_terms:
                    least = np.partition(value, -top_terms)[-top_terms]
                    more, value = more[value >= least], value[value >= least]
                none = np.zeros(len(more), np.int64)
                found.append((np.full(len(more), name, object), "term", words[more], none, value, none))
        columns = [np.concatenate(c) for c in zip(*((s, np.full(len(s), part, object), *rest) for s, part, *rest in found))]
        kinds = [pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64()]
        arrays = [pa.array([lang] * len(columns[0]), pa.string()), *(pa.array(c, k) for c, k in zip(columns, kinds))]
        return pa.Table.from_arrays(arrays, [c.split()[0] for c in FOUND.split(", ")])

    return run


def source_divergence(docs: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Ranked differences of each source: to every other source of its language
    (part ``pair``), and the terms that it uses more than its language does (part
    ``term``, the first ``top_terms``)."""
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "source-divergence")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counts = texts.mapInArrow(_count, "lang string, source string, term string, n long, docs long")
    # Dealt by term once: the counts of a term and its total over all sources both come from there.
    counts = counts.repartition("lang", "term").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    of_term = Window.partitionBy("lang", "term")
    cells = counts.select(
        "lang", "source", "term", "n",
        F.sum("n").over(of_term).alias("lang_n"),
        F.sum("docs").over(of_term).alias("docs"),
        (F.col("source") == F.max("source").over(of_term)).alias("last"),  # one row a term
    )
    cells = stored(cells.filter(F.col("docs") >= least_docs).drop("docs"), "cells")

    # One row a source, with the sizes that its shares and those of its language need.
    sources = texts.select("lang", "source").distinct()
    totals = cells.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count_if("last").alias("terms"))
    terms = totals.groupBy("lang").agg(F.sum("terms").alias("terms"), F.sum("total").alias("lang_total"))
    totals = totals.drop("terms")
    sources = sources.join(sources.groupBy("lang").agg(F.count("source").alias("sources")), "lang")
    sources = sources.join(totals, ["lang", "source"], "left").join(terms, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    blocks, tiles = F.ceil(F.greatest("terms", F.lit(1)) / BLOCK_TERMS), F.ceil(F.col("sources") / TILE_SOURCES)
    sources = stored(sources.withColumns({"blocks": blocks, "tiles": tiles, "tile": F.pmod(F.xxhash64("source"), tiles)}), "sources")

    sizes = ["total", "terms", "lang_total"]
    heads = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    dealt = cells.join(sources.select("lang", "source", "blocks", "tiles", "tile"), ["lang", "source"])
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("term"), "blocks")).unionByName(heads.drop("sources"), allowMissingColumns=True)
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)))
    dealt = dealt.select(
        "lang", "block", F.least("tile", "other").alias("low"), F.greatest("tile", "other").alias("high"),
        "source", "tile", "term", "n", "lang_n", *sizes,
    )
    found = dealt.groupBy("lang", "block", "low", "high").applyInArrow(_compare_block(top_terms), FOUND)
    found = found.groupBy("lang", "source", "part", "item").agg(
        F.sum("filled").alias("filled"), F.sum("value").alias("value"), F.max("empty_price").alias("price")
    )
    # Terms that neither source of a pair has cost the same each.
    empty = F.when(F.col("part") == "pair", (F.col("terms") - F.col("filled")) * F.col("price")).otherwise(0)
    found = found.join(sources.select("lang", "source", "terms"), ["lang", "source"]).withColumn("value", F.col("value") + empty)
    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item")))
    ranked = found.select("lang", "source", "part", "item", "value", rank.alias("rank"))
    return ranked.filter((F.col("part") == "pair") | (F.col("rank") <= top_terms))
