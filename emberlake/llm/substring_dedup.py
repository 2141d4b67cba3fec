"""Removal of passages that already occur in an earlier document.

Seed and extend.  Every document is sampled at winnowed anchors: of each
``min_words`` consecutive words the ``anchor_words``-gram with the least hash,
so two documents that share a passage of that length share an anchor in it.
Documents meet on equal anchors, and each meeting is extended to both sides:

* Where all documents holding an anchor agree on every word within reach of it
  (copies, the inside of a shared passage), the whole reach repeats.
* Where they differ somewhere (the edges of a passage, edited copies), the
  extensions are told apart by the hash of each ``min_words``-long stretch
  around the anchor; equal hashes mean that the match extends that far left and
  right.

Either way only the smallest doc_id per anchor or stretch is kept for
comparison, never the pairs of a group, so thousands of copies cost as many
rows.  Overlapping stretches join into maximal repeats.

Defined cases: texts that are null or shorter than ``min_words`` lose nothing.
Rows without a doc_id are neither searched nor changed.  Rows with the same
doc_id never remove words from each other.  Hashes are 64 bits wide.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from emberlake.llm.columns import own_columns_apart
from emberlake.llm.words import Hashed, Texts, covered, mix, slices, sliding

ADDED = ("n_words", "n_removed", "kept_sha256")
_TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


class _Anchors:
    """Anchors of a slice of texts: ``grams`` by word position, ``least`` the
    least gram of each stretch, ``fits`` whether a stretch lies in one text."""

    def __init__(self, texts: Texts, min_words: int, anchor_words: int):
        self.n = len(texts.starts)
        self.width = min_words - anchor_words + 1
        self.hashed = Hashed(texts.word_hashes())
        self.grams = self.hashed.windows(anchor_words)
        self.least = sliding(self.grams, self.width, np.minimum)
        last = np.repeat(texts.first[1:], np.diff(texts.first))
        self.fits = np.arange(len(self.least)) + min_words <= last[: len(self.least)]

    def chosen(self) -> np.ndarray:
        """Positions of grams that are the least of some stretch of one text."""
        pad = np.zeros(self.width - 1, np.uint64)
        best = sliding(np.concatenate([pad, np.where(self.fits, self.least, 0), pad]), self.width, np.maximum)
        return np.flatnonzero((best == self.grams) & (best > 0))


def _find_anchors(min_words: int, anchor_words: int):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch, "text")
            if len(texts.starts) < min_words:
                continue
            found = _Anchors(texts, min_words, anchor_words)
            at = found.chosen()
            row = np.searchsorted(texts.first, at, "right") - 1
            a = np.maximum(texts.first[row], at + anchor_words - min_words)
            b = np.minimum(texts.first[row + 1], at + min_words)
            reach = found.hashed.span(a, b) ^ mix((at - a).astype(np.uint64) * np.uint64(min_words) + (b - at).astype(np.uint64))
            base = texts.first[row]
            rows = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id").take(rows),
                    batch.column("text_key").take(rows),
                    pa.array(found.grams[at].view(np.int64)),
                    pa.array(reach.view(np.int64)),
                    pa.array(at - base),
                    pa.array(((a - base) << 32) + b - base),
                ],
                ["doc_id", "text_key", "anchor", "reach", "position", "span"],
            )

    return run


def _find_stretches(text_column: str, min_words: int, anchor_words: int):
    """Hashes of the stretches whose anchor is among the row's ``unsettled``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            batch = batch.filter(batch.column("_unsettled").is_valid())
            if not batch.num_rows:
                continue
            texts = Texts(batch, text_column)
            found = _Anchors(texts, min_words, anchor_words)
            lists = batch.column("_unsettled")
            rows = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
            marked = np.full(len(found.grams), _TOP)
            at = lists.flatten().to_numpy(zero_copy_only=False) + texts.first[rows]
            marked[at] = found.grams[at]
            here = np.flatnonzero((sliding(marked, found.width, np.minimum) == found.least) & found.fits)
            row = np.searchsorted(texts.first, here, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_doc_id").take(pa.array(row)),
                    batch.column("_text_key").take(pa.array(row)),
                    pa.array(found.hashed.span(here, here + min_words).view(np.int64)),
                    pa.array(here - texts.first[row]),
                ],
                ["doc_id", "text_key", "stretch", "start"],
            )

    return run


def _cut(schema: StructType, text_column: str):
    """Drop the words of the row's repeats and join the rest by single spaces;
    untouched texts keep their own blanks in ``text_column``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, text_column):
            digests, kept, counts, removed = [], [], [], []
            for text, spans in zip(batch.column(text_column).to_pylist(), batch.column("_spans")):
                words = (text or "").encode().split()
                counts.append(len(words))
                spans = spans.values.to_numpy() if spans.is_valid else ()
                if len(spans):
                    gone = covered(spans >> 32, spans & 0xFFFFFFFF, len(words))
                    words = [w for w, g in zip(words, gone.tolist()) if not g]
                removed.append(counts[-1] - len(words))
                joined = b" ".join(words)
                digests.append(hashlib.sha256(joined).hexdigest())
                kept.append(joined.decode() if removed[-1] else text)
            new = {text_column: kept, "n_words": counts, "n_removed": removed, "kept_sha256": digests}
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(new[f.name], pa.string() if isinstance(f.dataType, StringType) else pa.int64())
                    if f.name in new
                    else batch.column(f.name)
                    for f in schema
                ],
                schema.names,
            )

    return run


def _meet(rows: DataFrame, shared: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``.  The second key follows from the first; having it
    deals both sides out anew for this join alone, which lets adaptive execution
    split the rows of a hot key over many tasks."""
    part = F.pmod(F.col(key), F.lit(1024)).alias("_part")
    return rows.select("*", part).join(shared.select("*", part), [key, "_part"]).drop("_part")


@own_columns_apart
def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    anchor_words: int = 16,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """``docs`` without the words covered by a stretch of ``min_words`` words
    that also starts in a document with a smaller id.

    ``text_column`` becomes the kept words, joined by single spaces, where
    something was removed.  Adds ``n_words`` (before), ``n_removed`` and
    ``kept_sha256`` (of the joined words), replacing columns of these names.
    """
    own = [c for c in docs.columns if c not in ADDED]
    keyed = docs.select(
        *own,
        F.col(id_column).cast("long").alias("_doc_id"),
        F.xxhash64(text_column).alias("_text_key"),
    )
    anchors = (
        keyed.select(F.col("_doc_id").alias("doc_id"), F.col(text_column).alias("text"), F.col("_text_key").alias("text_key"))
        .filter("doc_id IS NOT NULL")
        .mapInArrow(
            _find_anchors(min_words, anchor_words),
            "doc_id long, text_key long, anchor long, reach long, position long, span long",
        )
    )
    shared = (
        anchors.groupBy("anchor")
        .agg(
            F.min("doc_id").alias("first_doc"),
            F.max("doc_id").alias("last_doc"),
            (F.min("reach") == F.max("reach")).alias("agreed"),
        )
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    met = _meet(anchors, shared, "anchor").filter("NOT agreed OR doc_id > first_doc")
    # One row per text: whole repeats, and anchors still to be extended.
    by_text = met.groupBy("doc_id", "text_key").agg(
        F.collect_set(F.when(F.col("agreed"), F.col("span"))).alias("_agreed"),
        F.collect_set(F.when(~F.col("agreed"), F.col("position"))).alias("_unsettled"),
    )
    by_text = by_text.select(
        F.col("doc_id").alias("_doc_id"),
        F.col("text_key").alias("_text_key"),
        "_agreed",
        F.when(F.size("_unsettled") > 0, F.col("_unsettled")).alias("_unsettled"),
    )
    # Left joins keep both uses of the texts alike, so they share one shuffle.
    located = keyed.join(by_text, ["_doc_id", "_text_key"], "left")
    stretches = located.mapInArrow(
        _find_stretches(text_column, min_words, anchor_words), "doc_id long, text_key long, stretch long, start long"
    )
    first_seen = (
        stretches.groupBy("stretch")
        .agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"))
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    extended = (
        _meet(stretches, first_seen, "stretch")
        .filter("doc_id > first_doc")
        .groupBy(F.col("doc_id").alias("_doc_id"), F.col("text_key").alias("_text_key"))
        .agg(F.collect_set(F.shiftleft("start", 32) + F.col("start") + min_words).alias("_extended"))
    )
    nothing = F.array().cast("array<long>")
    spans = F.concat(F.coalesce("_agreed", nothing), F.coalesce("_extended", nothing))
    ready = located.join(extended, ["_doc_id", "_text_key"], "left").select(*own, spans.alias("_spans"))
    schema = StructType(
        [f for f in docs.schema if f.name in own]
        + [StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept_sha256", StringType())]
    )
    return ready.mapInArrow(_cut(schema, text_column), schema)
