"""Document scores from a small masked language model.

A network sees the words on both sides of a position, not the word itself, and
predicts which word stands there.  The log-probabilities of all words of a
document add up to its pseudo-log-likelihood: fluent text is predictable from
both sides, word salad isn't.

The network predicts a class in two steps, first one of 16 groups and then the class
within it, so that a word costs 32 outputs and not 256.  The most frequent words of the whole corpus have
classes of their own, all others share classes by their last letters.  A table
counts every word of the corpus, and a word of a shared class also adds the
log-probability of that word within its class: rare words cost more than common
ones, and words the corpus never held cost most.

Training is data-parallel: every
task starts from the same weights, passes over all texts of its partition, and
hands in one small set of weights; their mean, weighted by words, starts the next
pass.  The means are formed in two steps on the executors, so one row reaches
the driver however many tasks there were.

Defined cases: null and blank texts have no words, a likelihood of 0 and no mean.
Within its class every word counts ``UNSEEN`` more than it was met, and all words
never met count as one more word.
Repeated rows are scored each.  Without any words the model stays untrained.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, fields
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.words import Texts, mix, slices
from emberlake.session import run_folder

CLASSES = 256
ENDINGS = 64  #: classes shared by words outside the vocabulary
GROUP = 16  #: classes that are chosen among at once; there are as many groups
SIDE = 2  #: words seen on each side
PLACES = [p for p in range(2 * SIDE + 1) if p != SIDE]
EDGE = CLASSES  #: stands before the first and after the last word
BATCH = 2048  #: words of a training step
ONES = np.ones(GROUP, np.float32)  #: a product with them sums short rows fastest
UNSEEN = 0.5  #: how often a word that was never met counts as met


@dataclass
class Network:
    seen: np.ndarray  #: (place, class or edge, width): what a neighbour contributes
    out: np.ndarray  #: (width, group, then class)
    bias: np.ndarray  #: (group, then class)

    @classmethod
    def new(cls, width: int = 16, seed: int = 5) -> Network:
        rng = np.random.default_rng(seed)
        scale = 0.1
        return cls(
            rng.normal(0, scale, (len(PLACES), CLASSES + 1, width)).astype(np.float32),
            rng.normal(0, scale, (width, CLASSES // GROUP + CLASSES)).astype(np.float32),
            np.zeros(CLASSES // GROUP + CLASSES, np.float32),
        )

    def pack(self) -> bytes:
        return np.concatenate([getattr(self, f.name).ravel() for f in fields(self)]).tobytes()

    def unpack(self, data: np.ndarray) -> Network:
        """A network of this shape with other weights."""
        parts, at = [], 0
        for f in fields(self):
            old = getattr(self, f.name)
            parts.append(data[at : at + old.size].reshape(old.shape).astype(np.float32))
            at += old.size
        return Network(*parts)

    def hidden(self, context: np.ndarray) -> np.ndarray:
        return np.tanh(sum(self.seen[i].take(context[i], axis=0) for i in range(len(PLACES))))

    def choices(self, target: np.ndarray) -> tuple[np.ndarray, list[tuple[slice, slice, np.ndarray]]]:
        """An order of the words by group, and the two kinds of choice to make in it:
        rows, columns of ``out`` to choose among, and the column chosen.  All words
        choose their group, and those of each group their class."""
        group = target // GROUP
        order = np.argsort(group.astype(np.int16), kind="stable")
        group, member = group.take(order), (target % GROUP).take(order)
        ends = np.cumsum(np.bincount(group, minlength=CLASSES // GROUP)).tolist()
        steps = [(slice(0, len(target)), slice(0, CLASSES // GROUP), group)]
        for g, (start, end) in enumerate(zip([0, *ends], ends)):
            if start < end:
                first = CLASSES // GROUP + g * GROUP
                steps.append((slice(start, end), slice(first, first + GROUP), member[start:end]))
        return order, steps

    def weigh(self, hidden: np.ndarray, columns: slice) -> np.ndarray:
        """How much speaks for each column, not yet divided by the sum."""
        out = hidden @ self.out[:, columns]
        out += self.bias[columns]
        return np.exp(out, out=out)

    def log_probabilities(self, context: np.ndarray, target: np.ndarray) -> np.ndarray:
        order, steps = self.choices(target)
        hidden, found = self.hidden(context).take(order, axis=0), np.zeros(len(target), np.float32)
        for rows, columns, chosen in steps:
            p = self.weigh(hidden[rows], columns)
            found[rows] += np.log(p.take(np.arange(len(p)) * GROUP + chosen) / (p @ ONES))
        back = np.empty_like(found)
        back[order] = found
        return back

    def learn(self, context: np.ndarray, target: np.ndarray, squares: Network, rate: float) -> None:
        """One Adagrad step on a batch; ``squares`` sums squared gradients."""
        order, steps = self.choices(target)
        context = context.take(order, axis=1)
        hidden = self.hidden(context)
        back, out, bias = np.zeros_like(hidden), np.zeros_like(self.out), np.zeros_like(self.bias)
        for rows, columns, chosen in steps:
            h = hidden[rows]
            p = self.weigh(h, columns)
            p /= (p @ ONES)[:, None]
            p.reshape(-1)[np.arange(len(p)) * GROUP + chosen] -= 1
            back[rows] += p @ self.out[:, columns].T
            out[:, columns] = h.T @ p
            bias[columns] = np.ones(len(p), np.float32) @ p
        back *= 1 - hidden * hidden
        seen = np.zeros_like(self.seen)
        for i in range(len(PLACES)):
            order = np.argsort(context[i].astype(np.int16), kind="stable")  # a radix sort
            sizes = np.bincount(context[i], minlength=CLASSES + 1)
            met = np.flatnonzero(sizes)
            seen[i][met] = np.add.reduceat(back.take(order, axis=0), (np.cumsum(sizes) - sizes)[met])
        for name, gradient in (("seen", seen), ("out", out), ("bias", bias)):
            past = getattr(squares, name)
            past += gradient * gradient
            getattr(self, name).__isub__(rate * gradient / np.sqrt(past + 1e-6))


class Classes(dict):
    """Word -> class; other words get one by their last two letters."""

    def __init__(self, vocabulary: list[str], most_cached: int = 300_000):
        super().__init__((w, i) for i, w in enumerate(vocabulary))
        self.vocabulary, self.most_cached = vocabulary, most_cached

    def __missing__(self, word: str) -> int:
        if len(self) > self.most_cached:
            self.clear()
            self.update((w, i) for i, w in enumerate(self.vocabulary))
        self[word] = found = CLASSES - ENDINGS + zlib.crc32(word[-2:].encode()) % ENDINGS
        return found


@dataclass
class Vocabulary:
    """The words of a corpus; iterates over those with classes of their own."""

    frequent: list[str]
    counts: DataFrame  #: (key, word, n) of every word
    unseen: np.ndarray  #: per class the log-probability of a word never met

    def __iter__(self) -> Iterator[str]:
        return iter(self.frequent)


def _split(column: pa.Array) -> list[list[str]]:
    return [(t or "").lower().split() for t in column.to_pylist()]


def _keys(words: Iterable[str]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return Texts(pa.RecordBatch.from_arrays([pa.array([" ".join(words)])], ["text"]), "text").word_hashes().view(np.int64)


class Keys(dict):
    """Word -> its key; each word is hashed once as long as it is held."""

    def of(self, words: list[str], most_held: int = 300_000) -> np.ndarray:
        if len(self) > most_held:
            self.clear()
        if new := set(words).difference(self):
            self.update(zip(new, _keys(new).tolist()))
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


def _positions(split: list[list[str]], classes: Classes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbours and class of every word, and the word count per text."""
    counts = np.array([len(w) for w in split], np.int64)
    target = np.fromiter(map(classes.__getitem__, chain.from_iterable(split)), np.int64, counts.sum())
    at = np.arange(len(target)) + np.repeat(np.arange(1, len(split) + 1) * SIDE, counts)
    ids = np.full(len(target) + (len(split) + 1) * SIDE, EDGE, np.int64)
    ids[at] = target
    return np.stack([ids.take(at + p - SIDE) for p in PLACES]), target, counts


def _train(network: Network, vocabulary: list[str], rate: float):
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, classes, words = network.unpack(np.frombuffer(network.pack(), np.float32)), Classes(vocabulary), 0
        squares = Network(np.zeros_like(own.seen), np.zeros_like(own.out), np.zeros_like(own.bias))
        for batch in slices(batches, "text"):
            context, target, _ = _positions(_split(batch.column("text")), classes)
            for i in range(0, len(target), BATCH):
                own.learn(context[:, i : i + BATCH], target[i : i + BATCH], squares, rate)
            words += len(target)
        if words:
            yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([own.pack()])], ["words", "weights"])

    return run


def _mean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean of the sets of weights that pass through, one at a time."""
    words, total = 0, None
    for batch in batches:
        for n, data in zip(batch.column("words").to_pylist(), batch.column("weights").to_pylist()):
            part = n * np.frombuffer(data, np.float32).astype(np.float64)
            words, total = words + n, part if total is None else total + part
    if words:
        mean = (total / words).astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([words]), pa.array([mean])], ["words", "weights"])


def _count(batches: Iterable[pa.RecordBatch], most_held: int = 300_000) -> Iterator[pa.RecordBatch]:
    """Words with their counts; a word may come several times."""
    met: Counter[str] = Counter()

    def counted() -> pa.RecordBatch:
        columns = [pa.array(_keys(met)), pa.array(list(met), pa.string()), pa.array(list(met.values()), pa.int64())]
        return pa.RecordBatch.from_arrays(columns, ["key", "word", "n"])

    for batch in slices(batches, "text"):
        for words in _split(batch.column("text")):
            met.update(words)
        if len(met) > most_held:
            yield counted()
            met.clear()
    if met:
        yield counted()


def count_words(docs: DataFrame) -> Vocabulary:
    """Count every word of ``docs`` into a table in a run folder."""
    path, kind = run_folder(docs.sparkSession, "word-counts"), "key long, word string, n long"
    docs.select(F.col("text").cast("string")).mapInArrow(_count, kind).groupBy("key", "word").agg(F.sum("n").alias("n")).write.parquet(path)
    counts = docs.sparkSession.read.schema(kind).parquet(path)
    frequent = [r.word for r in counts.orderBy(F.desc("n"), "word").limit(CLASSES - ENDINGS).collect()]
    ending = F.crc32(F.encode(F.right("word", F.lit(2)), "UTF-8")) % ENDINGS
    shared = counts.filter(~F.col("word").isin(frequent)).groupBy(ending.alias("ending"))
    total = np.full(CLASSES, UNSEEN)
    for row in shared.agg(F.sum(F.col("n") + UNSEEN).alias("total")).collect():
        total[CLASSES - ENDINGS + row.ending] += row.total
    return Vocabulary(frequent, counts, np.where(np.arange(CLASSES) < CLASSES - ENDINGS, 0, np.log(UNSEEN / total)))


def train_language_model(docs: DataFrame, passes: int = 1, rate: float = 0.1) -> tuple[Network, Vocabulary]:
    """Train on every text of ``docs``; returns the network and its vocabulary."""
    texts = docs.select(F.col("text").cast("string"))
    vocabulary, network = count_words(texts), Network.new()
    groups = int(texts.rdd.getNumPartitions() ** 0.5) + 1
    for _ in range(passes):
        kind = "words long, weights binary"
        means = texts.mapInArrow(_train(network, vocabulary.frequent, rate), kind).repartition(groups).mapInArrow(_mean, kind)
        found = means.repartition(1).mapInArrow(_mean, kind).collect()
        if found:
            network = network.unpack(np.frombuffer(found[0].weights, np.float32))
    return network, vocabulary


def score_fluency(docs: DataFrame, network: Network, vocabulary: Vocabulary) -> DataFrame:
    """(doc_id, n_words, log_likelihood, mean_log_likelihood) of every row."""
    frequent, unseen = vocabulary.frequent, vocabulary.unseen

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each text as if the corpus had none of its words in shared classes,
        followed by those words, which the table of counts then makes likelier."""
        classes, keys, row = Classes(frequent), Keys(), TaskContext.get().partitionId() << 40
        for batch in slices(batches, "text"):
            split = _split(batch.column("text"))
            context, target, counts = _positions(split, classes)
            found = [
                network.log_probabilities(context[:, i : i + BATCH], target[i : i + BATCH])
                for i in range(0, len(target), BATCH)
            ]
            sums = np.concatenate([[0.0], np.cumsum(np.concatenate([*found, []]) + unseen[target], dtype=np.float64)])
            ends = np.cumsum(counts)
            rows = np.arange(row, row + len(counts))
            row += len(counts)
            # A text's own row has no word; its key only spreads such rows over the tasks.
            columns = [rows, mix(rows.view(np.uint64)).view(np.int64), np.zeros(len(rows), np.int64)]
            columns = [*map(pa.array, columns), batch.column("doc_id"), pa.array(counts), pa.array(sums[ends] - sums[ends - counts])]
            yield pa.RecordBatch.from_arrays(columns, names)
            rare = target >= CLASSES - ENDINGS
            if rare.any():
                key, owner = keys.of(list(compress(chain.from_iterable(split), rare.tolist()))), np.repeat(rows, counts)[rare]
                order = np.argsort(pair := key ^ mix(owner.view(np.uint64)).view(np.int64))
                key, owner, pair = key[order], owner[order], pair[order]
                first = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
                columns = [owner[first], key[first], np.diff(np.r_[first, len(key)])]
                empty = [pa.nulls(len(first), t) for t in (pa.int64(), pa.int64(), pa.float64())]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), *empty], names)

    names = ["row", "key", "times", "doc_id", "n_words", "likelihood"]
    parts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "row long, key long, times long, doc_id long, n_words long, likelihood double"
    )
    gains = vocabulary.counts.select("key", F.log((F.col("n") + UNSEEN) / UNSEEN).alias("gain"))
    likelihood = F.coalesce("likelihood", F.lit(0.0)) + F.col("times") * F.coalesce("gain", F.lit(0.0))
    whole = parts.join(gains, "key", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.sum("n_words").alias("n_words"), F.sum(likelihood).alias("log_likelihood")
    )
    mean = F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))
    return whole.select("doc_id", "n_words", "log_likelihood", mean.alias("mean_log_likelihood"))
