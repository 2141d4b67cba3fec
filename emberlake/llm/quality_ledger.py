"""Quality rules as a ledger of bits.

Every rule is evaluated once per document.  The ledger keeps the measurements
and one integer whose bits say which rules the document fails; a policy is a
named set of rules, so applying a policy, comparing versions or asking what a
rule costs are bitwise operations on the ledger, without the texts.

Defined cases: a null or blank text has zero for every measurement.  Repeated
rows have a ledger row each.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.llm.words import Hashed, Texts, covered, slices

SYMBOLS = "#*$%&|<>"

#: Rule name -> SQL condition that holds where a document fails it.  A rule's
#: bit is its place in this table: append, never reorder.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "odd_word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
}
BASE = ("too_few_words", "repeated_windows")
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "many_symbols"),
    "v2": (*BASE, "many_symbols", "repeated_lines", "odd_word_length"),
}
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def mask(rules: Iterable[str]) -> int:
    """The bits of some rules."""
    order = list(RULES)
    return sum(1 << order.index(r) for r in set(rules))


def repeated_words(texts: Texts, window: int) -> np.ndarray:
    """Which words lie in a window found twice or more in the same text."""
    n = len(texts.starts)
    rows = texts.row_of_word()
    hashes = Hashed(texts.word_hashes()).windows(window)
    at = np.flatnonzero(rows[: len(hashes)] == rows[window - 1 :]) if len(hashes) else np.empty(0, int)
    # Numbering the rows apart makes equal windows of different texts differ.
    keys = hashes[at] + rows[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    return covered(at[again], at[again] + window, n)


def _per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def _lines(text: str | None) -> tuple[int, int]:
    """Lines that hold a word, and those among them seen before."""
    lines = [line for line in (text or "").split("\n") if line.encode().strip()]
    return len(lines), len(lines) - len(set(lines))


def _measure(window: int):
    symbol = np.zeros(256, bool)
    symbol[list(SYMBOLS.encode())] = True

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            texts = Texts(batch, "text")
            lines = np.array([_lines(t) for t in batch.column("text").to_pylist()], np.int64).reshape(-1, 2)
            columns = {
                "n_words": np.diff(texts.first),
                "word_chars": _per_row(texts.is_word & ((texts.data & 0xC0) != 0x80), texts.offsets),
                "n_symbols": _per_row(symbol[texts.data], texts.offsets),
                "n_lines": lines[:, 0],
                "n_dup_lines": lines[:, 1],
                "n_repeat_words": _per_row(repeated_words(texts, window), texts.first),
            }
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(columns[c]) for c in MEASURES)], ["doc_id", *MEASURES]
            )

    return run


def quality_ledger(
    docs: DataFrame, window_words: int = 8, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """doc_id, the measurements and ``failures``, a bit per failed rule."""
    measured = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text")).mapInArrow(
        _measure(window_words), "doc_id long, " + ", ".join(f"{m} long" for m in MEASURES)
    )
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def store_ledger(docs: DataFrame, path: str) -> DataFrame:
    """Evaluate every rule once and keep the ledger under ``path``, beside what each
    rule of each policy costs.  Returns the stored ledger, so that verdicts and later
    policies never touch the texts again."""
    spark, ledger = docs.sparkSession, quality_ledger(docs)
    ledger.write.parquet(f"{path}/ledger")
    stored = spark.read.schema(ledger.schema).parquet(f"{path}/ledger")
    costs = [ablations(stored, p).select(F.lit(p).alias("policy"), "*") for p in POLICIES]
    functools.reduce(DataFrame.unionByName, costs).coalesce(1).write.parquet(f"{path}/ablations")
    return stored


def fails(policy: str) -> Column:
    """Whether a ledger row fails any rule of a policy."""
    return F.col("failures").bitwiseAND(F.lit(mask(POLICIES[policy]))) != 0


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that only it
    rejects, which dropping the rule would bring back."""
    enforced = mask(POLICIES[policy])
    failed = F.col("failures").bitwiseAND(F.lit(enforced))
    counts = ledger.groupBy(failed.alias("failed")).count()  # at most one row for each set of rules
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).alias("bit")) for r in POLICIES[policy]])
    return (
        counts.select("failed", "count", F.inline(rules))
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(F.col("failed").bitwiseAND(F.col("bit")) != 0, F.col("count"))), F.lit(0)).alias("failing"),
            F.coalesce(F.sum(F.when(F.col("failed") == F.col("bit"), F.col("count"))), F.lit(0)).alias("only_this_rule"),
        )
    )
