"""Benchmark items found inside documents.

Each stretch of a document that could be an item is compared as a window of the
item's own length:

1. Five-word shingles of the items are looked up in the documents.  A window
   that is similar enough shares most of its shingles with the item, so every
   shared shingle proposes the window in which it would stand where it stands in
   the item.  Windows that share nothing are never formed.
2. Each window gets a 64-bit SimHash of its words.  Fingerprints are indexed by
   their 22 octal digits: two that differ in at most 21 bits agree in at least one
   digit, so looking up every digit among items of the same length meets all
   fingerprints within that radius.
3. Pairs within the radius are verified exactly: the similarity of their
   shingles, each weighted by how often it occurs, must reach the threshold.

Words are runs of letters and digits in lower case.  Everything here is built-in
column expressions.  Arrays are exploded by the outer variants: for the others
Catalyst adds a filter on the array's size and would compute the array anew for
it, once per element.

Defined cases: null and short texts contain nothing.  Items of fewer than five
words identify nothing and never match; rows without an item text neither.
Repeated documents are each reported, repeated items once.  Of equally similar
windows the earliest is reported.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHINGLE = 5
DIGITS = 16  #: hexadecimal digits of a fingerprint
BLOCKS = 22  #: octal digits, the keys of the Hamming index
RADIUS = BLOCKS - 1
MOST_BROADCAST = 1_000_000  #: item shingles, 24 bytes each


def _words(text: str) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _shingles(words: str) -> Column:
    """Hashes of every five neighbouring words; none for shorter arrays."""
    w = F.col(words)
    return F.when(
        F.size(w) >= SHINGLE,
        F.transform(
            F.sequence(F.lit(1), F.size(w) - (SHINGLE - 1)),
            lambda i: F.xxhash64(*[F.element_at(w, i + j) for j in range(SHINGLE)]),
        ),
    ).otherwise(F.array().cast("array<long>"))


def _fingerprint(hashes: str) -> Column:
    """SimHash as hexadecimal text: a bit is set if most word hashes have it."""
    return F.lpad(
        F.hex(
            F.expr(
                f"aggregate(sequence(0, 63), 0L, (f, b) -> f | if("
                f"2 * aggregate({hashes}, 0L, (n, h) -> n + (shiftright(h, b) & 1L)) > size({hashes}), shiftleft(1L, b), 0L))"
            )
        ),
        DIGITS,
        "0",
    )


def _with_fingerprint(rows: DataFrame, words: str) -> DataFrame:
    hashed = rows.withColumn("_hashes", F.transform(words, lambda w: F.xxhash64(w)))
    return hashed.withColumn("fingerprint", _fingerprint("_hashes")).drop("_hashes")


def _digits() -> Column:
    """Place and value of every octal digit of a fingerprint."""
    octal = F.lpad(F.conv("fingerprint", 16, 8), BLOCKS, "0")
    return F.explode_outer(F.transform(F.split(octal, "(?<=.)(?=.)"), lambda digit, i: 8 * i + digit.cast("int")))


def benchmark_items(items: DataFrame) -> DataFrame:
    """(item_id, words, n_words, shingles, fingerprint) of items long enough."""
    words = items.select("item_id", _words("text").alias("words")).filter(F.size("words") >= SHINGLE).distinct()
    return _with_fingerprint(words.select("*", F.size("words").alias("n_words"), _shingles("words").alias("shingles")), "words")


def find_leaks(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, text_key, item_id, start, n_words, similarity) of the most
    similar window per document and benchmark item, at ``similarity`` or more;
    ``start`` counts words, and text_key is the hash of the document's text."""
    known = benchmark_items(items)
    seeds = known.select("n_words", F.posexplode_outer("shingles").alias("item_at", "shingle")).distinct()
    if seeds.count() <= MOST_BROADCAST:
        seeds = F.broadcast(seeds)
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))

    shingled = (
        keyed.select("text_key", _words("text").alias("words"))
        .select("text_key", F.size("words").alias("n_doc"), _shingles("words").alias("shingles"))
        .select("text_key", "n_doc", F.posexplode_outer("shingles").alias("doc_at", "shingle"))
    )
    latest = F.greatest(F.col("n_doc") - F.col("n_words"), F.lit(0))
    proposed = (
        shingled.join(seeds, "shingle")
        .select("text_key", "n_words", F.greatest(F.least(F.col("doc_at") - F.col("item_at"), latest), F.lit(0)).alias("start"))
        .groupBy("text_key")
        .agg(F.collect_set(F.struct("start", "n_words")).alias("windows"))
    )
    # The second key follows from the first; having it deals both sides out anew
    # for this join alone, so adaptive execution can split the copies of one text.
    part = F.pmod("text_key", F.lit(1024)).alias("part")
    windows = (
        keyed.select("*", part).join(proposed.select("*", part), ["text_key", "part"])
        .select("doc_id", "text_key", _words("text").alias("words"), "windows")
        .select(
            "doc_id",
            "text_key",
            F.explode_outer(F.expr("transform(windows, w -> struct(w.start, w.n_words, slice(words, w.start + 1, w.n_words) AS words))")).alias("w"),
        )
        .select("doc_id", "text_key", "w.start", "w.n_words", "w.words")
    )
    windows = _with_fingerprint(windows.select("*", _shingles("words").alias("found")), "words").drop("words")
    indexed = known.select("item_id", "n_words", "shingles", F.col("fingerprint").alias("item_fingerprint"), _digits().alias("key"))
    pairs = (
        windows.select("*", _digits().alias("key"))
        .join(indexed, ["n_words", "key"])
        .filter(_distance("fingerprint", "item_fingerprint") <= RADIUS)
        .dropDuplicates(["doc_id", "text_key", "start", "item_id", "n_words", "item_fingerprint"])
    )
    return (
        pairs.withColumn("similarity", _weighted_similarity("found", "shingles"))
        .filter(F.col("similarity") >= similarity)
        .groupBy("doc_id", "text_key", "item_id")
        .agg(F.max(F.struct("similarity", -F.col("start"), "n_words")).alias("best"))
        .select("doc_id", "text_key", "item_id", (-F.col("best.col2")).alias("start"), "best.n_words", "best.similarity")
    )


def _distance(a: str, b: str) -> Column:
    """Differing bits of two fingerprints in hexadecimal, half by half since
    conv() yields unsigned text."""
    half = DIGITS // 2
    return sum(
        (
            F.bit_count(
                F.conv(F.substring(a, at, half), 16, 10).cast("long").bitwiseXOR(F.conv(F.substring(b, at, half), 16, 10).cast("long"))
            )
            for at in (1, half + 1)
        ),
        F.lit(0),
    )


def _weighted_similarity(a: str, b: str) -> Column:
    """Sum of the lesser over sum of the greater occurrence counts."""
    shared = F.expr(
        f"aggregate(array_intersect({a}, {b}), 0, (s, x) -> s + least("
        f"size(filter({a}, y -> y = x)), size(filter({b}, y -> y = x))))"
    )
    return shared / (F.size(a) + F.size(b) - shared)


def drop_leaked(docs: DataFrame, items: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without those that contain a benchmark item."""
    leaked = find_leaks(docs, items, similarity).select(F.col("text_key").alias("_leaked")).distinct()
    return docs.join(leaked, F.xxhash64(docs["text"]) == F.col("_leaked"), "left_anti")
