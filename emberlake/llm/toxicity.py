"""Toxicity scores from a subsequence string kernel.

Insults are compared by the character triples they share, where the characters
of a triple may stand apart: the kernel of two words sums, over shared triples,
a weight that decays with each character skipped.  A word with a character
inserted, dropped or exchanged, or with an ending of its own, keeps most of its
triples.  Punctuation inside words is ignored, and runs of single characters are
read as one word, so "i d i o t" and "i.d.i.o.t" are "idiot".

The classifier is a support vector machine on Nyström features of that kernel:
similarities to landmark words, whitened by the landmarks' own kernel matrix.
Labels belong to documents, and every sentence inherits its document's label
although most sentences of a toxic one are harmless.  Training therefore takes
the most suspicious word of each toxic document as its example, against the most
suspicious words of clean ones, and repeats with the machine it has just fitted.
Clean documents may quote an insult: a word that toxic ones hold more often than
chance explains can be an example of theirs, and is never a harmless one.
A document scores as its worst sentence, and a sentence as its worst word or phrase.

A phrase is two or three words of one sentence, in order, that may stand apart
within a run of ``RUN`` words.  It finds insults and threats made of ordinary words.
Phrases are learned where toxic documents hold them more often than chance explains.

As the kernel is a sum over triples, the fitted machine folds into one weight
per (hashed) triple, which makes scoring a lookup.

Defined cases: null, blank and wordless texts get the score of a text without
suspicion.  With no labelled rows of either class every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.words import BLANKS, slices

REACH = 6  #: a triple spans at most so many characters
DECAY = 0.8  #: weight of a triple for each character it spans beyond three
TABLE = 1 << 16
RUN = 4  #: a phrase spans at most so many words
GAPS = [(a, b) for b in range(1, RUN) for a in range(b)]  #: of the middle word (0: none) and the last
LIFT = 5  #: toxic documents hold an insult at least so many times as often as clean ones
OFFSETS = [(a, b) for a in range(1, REACH - 1) for b in range(a + 1, REACH)]

SPELLED = re.compile(r"(?<!\S)\w(?:\s\w){2,}(?!\S)")
NOISE = re.compile(r"[\W_]+")
DRAWN_OUT = re.compile(r"(.)\1{2,}")
TOKEN = re.compile(r"\w+|[.!?\u2026\u3002]+(?!\w)|\n")


def words_of(text: str | None) -> list[str]:
    """Lower-cased words; runs of three or more single characters join."""
    text = (text or "").lower()
    words = text.split()
    if len(words) > 2:
        data = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
        data = BLANKS[data[data & 0xC0 != 0x80]]  # one entry a character, by its first byte
        if (data[1:-3] & data[3:-1] & ~data[2:-2]).any() or len(text) < 8:
            words += ["".join(m.split()) for m in SPELLED.findall(text)]
    return words


class Triples:
    """Weighted gapped triples of some words, end to end: ``word``, ``cell`` (a
    hashed triple) and ``weight``, scaled to unit length per word."""

    def __init__(self, words: list[str]):
        words = [DRAWN_OUT.sub(r"\1\1", NOISE.sub("", w)) for w in words]
        self.n = len(words)
        text = "".join(words)
        code = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(self.n, dtype=np.int32), [len(w) for w in words])
        word, cell, weight = [], [], []
        for a, b in OFFSETS:
            n = len(code) - b
            if n <= 0:
                continue
            whole = np.flatnonzero(owner[:n] == owner[b:])
            key = (code[whole] * np.uint32(0x9E3779B1)) ^ (code[whole + a] * np.uint32(0x85EBCA77) + np.uint32(0x165667B1))
            key = (key ^ (key >> np.uint32(15))) * np.uint32(0x2C1B3C6D) + code[whole + b] * np.uint32(0xC2B2AE3D)
            key ^= key >> np.uint32(14)
            cell.append((key % np.uint32(TABLE)).astype(np.uint16))
            word.append(owner[whole])
            weight.append(np.full(len(whole), DECAY ** (b - 2), np.float32))
        self.word = np.concatenate(word or [np.empty(0, np.int32)])
        del word
        self.cell = np.concatenate(cell or [np.empty(0, np.uint16)])
        del cell
        self.weight = np.concatenate(weight or [np.empty(0, np.float32)])
        del weight
        size = np.sqrt(self._by_word(lambda part: self.weight[part] ** 2)).astype(np.float32)
        for part in self._parts():
            self.weight[part] /= np.maximum(size[self.word[part]], 1e-9)

    def _parts(self) -> list[slice]:
        """Stretches of the triples, so that work arrays stay small."""
        return [slice(at, at + (1 << 20)) for at in range(0, len(self.word), 1 << 20)]

    def _by_word(self, value) -> np.ndarray:
        return sum((np.bincount(self.word[p], value(p), self.n) for p in self._parts()), np.zeros(self.n))

    def by_cell(self, per_word: np.ndarray) -> np.ndarray:
        """Per cell the sum of a value over the words that hold it."""
        return sum((np.bincount(self.cell[p], per_word[self.word[p]], TABLE) for p in self._parts()), np.zeros(TABLE))

    def dot(self, table: np.ndarray) -> np.ndarray:
        """Per word the sum of its triples' values in ``table``."""
        return self._by_word(lambda part: self.weight[part] * table[self.cell[part]])

    def rows(self, chosen: np.ndarray, cells: np.ndarray | None = None) -> np.ndarray:
        """Dense triple vectors of a few words, with a column for each of ``cells``."""
        cells = np.arange(TABLE) if cells is None else cells
        place, column = np.full(self.n, -1), np.full(TABLE, -1)
        place[chosen], column[cells] = np.arange(len(chosen)), np.arange(len(cells))
        own = (place[self.word] >= 0) & (column[self.cell] >= 0)
        out = np.zeros((len(chosen), len(cells)), np.float32)
        np.add.at(out, (place[self.word[own]], column[self.cell[own]]), self.weight[own])
        return out


class Vocabulary:
    """Many words.  Their triples take far more memory than the words do, so they are
    made for ``step`` words at a time, each time they are needed."""

    def __init__(self, words: list[str], step: int = 10_000):
        self.words, self.step = words, step

    def _parts(self) -> Iterator[tuple[slice, Triples]]:
        for at in range(0, len(self.words), self.step):
            part = slice(at, at + self.step)
            yield part, Triples(self.words[part])

    def by_cell(self, per_word: np.ndarray) -> np.ndarray:
        """Per cell the sum of each row of ``per_word`` over the words that hold it."""
        total = np.zeros((len(per_word), TABLE))
        for part, triples in self._parts():
            total += [triples.by_cell(values[part]) for values in per_word]
        return total

    def dot(self, table: np.ndarray) -> np.ndarray:
        """Per word the sum of its triples' values in ``table``."""
        return np.concatenate([triples.dot(table) for _, triples in self._parts()])

    def cells(self, chosen: np.ndarray) -> np.ndarray:
        """The cells that a few words hold."""
        return np.unique(Triples([self.words[i] for i in chosen]).cell)

    def rows(self, chosen: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Dense triple vectors of a few words, with a column for each of ``cells``."""
        return Triples([self.words[i] for i in chosen]).rows(np.arange(len(chosen)), cells)


def _tokens(text: str | None) -> list[str]:
    """Lower-cased words without punctuation, and the marks that end sentences."""
    return TOKEN.findall((text or "").lower()) + ["."]


class Phrases:
    """Gapped phrases of some texts, made of the words numbered from 1 in ``number``."""

    def __init__(self, texts: list[list[str]], number: dict[str, int]):
        sizes = [len(t) for t in texts]
        self.word = np.fromiter((number.get(w, 0) for t in texts for w in t), np.int64, sum(sizes))
        self.doc = np.repeat(np.arange(len(texts)), sizes)
        self.sentence = np.cumsum(np.fromiter((not (w[0].isalnum() or w[0] == "_") for t in texts for w in t), np.int64, sum(sizes)))
        self.base = len(number) + 1

    def found(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Document and key of each phrase with these gaps; a key names its words."""
        n = max(0, len(self.word) - b)
        at = np.flatnonzero((self.word[:n] > 0) & (self.word[b:] > 0) & (self.sentence[:n] == self.sentence[b:]))
        if a:
            at = at[self.word[at + a] > 0]
        middle = self.word[at + a] if a else 0
        return self.doc[at], (self.word[at] * self.base + middle) * self.base + self.word[at + b]


@dataclass
class Machine:
    """A fitted machine: a weight per triple, and the logistic curve that turns
    the worst margin of a word or phrase into a probability."""

    table: np.ndarray
    slope: float
    offset: float
    number: dict[str, int] = field(default_factory=dict)  #: words of phrases
    phrases: np.ndarray = field(default_factory=lambda: np.empty(0, np.int64))  #: sorted keys
    margins: np.ndarray = field(default_factory=lambda: np.empty(0))  #: of the phrases

    def worst_phrase(self, texts: list[str | None]) -> np.ndarray:
        """Per text the margin of its worst phrase, -inf without any."""
        worst = np.full(len(texts), -np.inf)
        if len(self.phrases):
            held = Phrases([_tokens(t) for t in texts], self.number)
            for gaps in GAPS:
                doc, key = held.found(*gaps)
                place = np.minimum(np.searchsorted(self.phrases, key), len(self.phrases) - 1)
                known = self.phrases[place] == key
                np.maximum.at(worst, doc[known], self.margins[place[known]])
        return worst

    def probability(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * margin + self.offset, -30, 30)))


def _support_vector(z: np.ndarray, y: np.ndarray, cost: np.ndarray, steps: int = 15) -> np.ndarray:
    """Linear machine with squared hinge loss, by Newton steps."""
    u = np.zeros(z.shape[1])
    for _ in range(steps):
        short = y * (z @ u) < 1
        active, c = z[short], cost[short]
        new = np.linalg.solve(np.eye(len(u)) + (active * c[:, None]).T @ active, (active * c[:, None]).T @ y[short])
        if np.allclose(new, u, atol=1e-6):
            break
        u = new
    return u


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and offset of P(y = 1 | x), targets smoothed by the class sizes."""
    n1, n0 = y.sum(), (1 - y).sum()
    target = np.where(y == 1, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    a = np.stack([x, np.ones_like(x)], 1)
    w = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        h = (a * (p * (1 - p) + 1e-6)[:, None]).T @ a + 1e-3 * np.eye(2)
        w = w - np.linalg.solve(h, a.T @ (p - target) + 1e-3 * w)
    return float(w[0]), float(w[1])


def _surprise(seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How surely toxic documents hold an item more often than clean ones: chance
    does so with a probability of at most exp(-x).  0 under ``LIFT`` times as often,
    which length or language may explain.  ``seen`` counts clean and toxic documents."""
    share = np.clip(sizes[1] / max(1, sizes.sum()), 1e-9, 1 - 1e-9)
    n = np.maximum(seen.sum(0), 1)
    q = seen[1] / n
    x = n * (q * np.log(np.maximum(q, 1e-9) / share) + (1 - q) * np.log(np.maximum(1 - q, 1e-9) / (1 - share)))
    return np.where(seen[1] * max(1, sizes[0]) > LIFT * seen[0] * max(1, sizes[1]), x, 0.0)


def _seen(doc: np.ndarray, item: np.ndarray, label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The items, and how many clean and toxic documents hold each."""
    order = np.lexsort((doc, item))
    doc, item = doc[order], item[order]
    once = np.r_[True, (item[1:] != item[:-1]) | (doc[1:] != doc[:-1])][: len(item)]
    items, place = np.unique(item[once], return_inverse=True)
    return items, np.stack([np.bincount(place[label[doc[once]] == y], minlength=len(items)) for y in (0, 1)])


def _learn_phrases(texts: list[str], label: np.ndarray) -> tuple[dict[str, int], np.ndarray, np.ndarray]:
    """Phrases of ordinary words that mark toxic documents: the numbers of their
    words, their sorted keys, and their margins."""
    sizes, same = np.bincount(label, minlength=2), {}
    split = [[same.setdefault(w, w) for w in _tokens(t)] for t in texts]  # one string a word, not one a place
    index: dict[str, int] = {}
    word = np.array([index.setdefault(w, len(index)) for t in split for w in t], np.int64)
    _, seen = _seen(np.repeat(np.arange(len(split)), [len(t) for t in split]), word, label)
    # Words that give documents away alone are the kernel's; rare ones form no sure phrase.
    usual = (_surprise(seen, sizes) < np.log(10 * len(index))) & (seen[1] >= 3)
    names = [w for w, u in zip(index, usual) if u and (w[0].isalnum() or w[0] == "_")]
    number = {w: i + 1 for i, w in enumerate(names)}
    held = Phrases(split, number)
    n_keys, counted = 0, []
    for gaps in GAPS:
        keys, seen = _seen(*held.found(*gaps), label)
        surprise = _surprise(seen, sizes)
        n_keys += len(keys)
        counted.append((keys[surprise > 0], surprise[surprise > 0]))
    enough = np.log(10 * max(1, n_keys))
    keys = np.unique(np.concatenate([k[x > enough] for k, x in counted]))
    # Scoring finds a phrase whatever its gaps, so what counts is who holds it with any.
    found = [(doc[known], key[known]) for doc, key in (held.found(*g) for g in GAPS) for known in [np.isin(key, keys)]]
    keys, seen = _seen(*map(np.concatenate, zip(*found)), label)
    sure = _surprise(seen, sizes) > enough
    rate = (seen[:, sure] + 0.5) / (sizes[:, None] + 1)
    return number, keys[sure], (rate[1] - rate[0]) / (rate[1] + rate[0])


def fit(texts: list[str], toxic: list[int], landmarks: int = 256, rounds: int = 4) -> Machine:
    """Train on labelled texts.  A quarter of them only calibrates.

    This runs in the calling process, beside Spark's driver, so besides the texts and
    their words it holds little at a time."""
    label = np.array(toxic, np.int64)
    if len(set(toxic)) < 2:
        return Machine(np.zeros(TABLE, np.float32), 0.0, -99.0)
    index: dict[str, int] = {}
    docs = [np.array([index.setdefault(w, len(index)) for w in set(words_of(t))] or [index.setdefault("", len(index))]) for t in texts]
    vocabulary = Vocabulary(list(index))
    doc = np.repeat(np.arange(len(docs)), [len(d) for d in docs])
    word = np.concatenate(docs)
    first = np.concatenate([[0], np.cumsum([len(d) for d in docs])[:-1]])
    fitted = np.arange(len(docs)) % 4 != 3

    # Start from words and triples that toxic documents hold more often than clean ones.
    seen = np.zeros((2, len(index)))
    for y in (0, 1):
        seen[y] = np.bincount(word[(label[doc] == y) & fitted[doc]], minlength=len(index))
    odds = [held / max(1, (label[fitted] == y).sum()) for y, held in enumerate(vocabulary.by_cell(seen))]
    smooth = 1 / max(1, (label[fitted] == 1).sum())
    margin = vocabulary.dot(np.log((odds[1] + smooth) / (odds[0] + smooth)).astype(np.float32))
    margin += 3 * np.log1p(seen[1])
    surprise = _surprise(seen, np.bincount(label[fitted], minlength=2))
    clean = (seen[0] > 0) & (surprise < np.log(10 * len(index)))  # chance makes no such word among all
    harmless = np.flatnonzero(clean & (surprise < 3))
    table = np.zeros(TABLE, np.float32)
    hard: np.ndarray = np.empty(0, np.int64)
    for _ in range(rounds):
        # The worst word of each toxic document that isn't at home in clean ones.
        suspicion = np.where(clean, -np.inf, margin)[word]
        worst = word[np.lexsort((-suspicion, doc))][first]
        good = np.unique(worst[(label == 1) & fitted])
        # Several insults may share their documents, so common ones all count.
        common = np.flatnonzero(~clean & (seen[1] >= max(3, 0.02 * (label[fitted] == 1).sum())))
        good = np.union1d(good[~clean[good]], common)
        hard = np.union1d(hard, harmless[np.argsort(-margin[harmless])[:1000]])
        hard = np.union1d(hard, harmless[:: max(1, len(harmless) // 1000)])
        if not len(good):
            break
        marks = np.concatenate([good[:: max(1, -(-len(good) // (landmarks // 2)))], hard[:: max(1, -(-len(hard) // (landmarks // 2)))]])
        cells = vocabulary.cells(marks)  # others add nothing to a similarity
        rows = vocabulary.rows(marks, cells)
        values, vectors = np.linalg.eigh((rows @ rows.T).astype(np.float64))
        whiten = vectors[:, values > 1e-3] / np.sqrt(values[values > 1e-3])
        basis = whiten.T.astype(np.float32) @ rows  # a triple vector per Nyström feature
        examples = np.concatenate([good, hard])
        z = np.empty((len(examples), len(basis)))
        for at in range(0, len(examples), 256):
            z[at : at + 256] = vocabulary.rows(examples[at : at + 256], cells) @ basis.T
        y = np.where(np.arange(len(examples)) < len(good), 1.0, -1.0)
        z = np.concatenate([z, np.ones((len(z), 1))], 1)
        # Not every toxic document has an insult the kernel can tell from
        # harmless words, so an example counts by the documents that hold it.
        u = _support_vector(z, y, np.where(y > 0, np.minimum(seen[1][examples], 10), 5.0))
        table = np.zeros(TABLE, np.float32)
        table[cells] = u[:-1] @ basis
        margin = vocabulary.dot(table)
    machine = Machine(table, 0.0, 0.0, *_learn_phrases([t for t, f in zip(texts, fitted) if f], label[fitted]))
    phrase = np.concatenate([machine.worst_phrase(texts[at : at + 100]) for at in range(0, len(texts), 100)])
    worst = np.maximum(np.maximum.reduceat(vocabulary.dot(table)[word], first), phrase)
    held = ~fitted if len(set(label[~fitted])) == 2 else fitted
    machine.slope, machine.offset = _logistic(worst[held], label[held])
    return machine


def _scored(machine: Machine, batches: Iterable[pa.RecordBatch], most_cached: int = 300_000):
    """Slices of the batches, each with the scores of its rows."""
    known: dict[str, float] = {}  # margins of words met by this task
    for batch in slices(batches, "text"):
        whole = batch.column("text").to_pylist()
        texts = [words_of(t) for t in whole]
        new = list(set().union(*texts).difference(known))
        if len(known) + len(new) > most_cached:
            known.clear()
            new = list(set().union(*texts))
        known.update(zip(new, Triples(new).dot(machine.table).tolist()))
        worst = np.array([max(map(known.__getitem__, w), default=0.0) for w in texts])
        yield batch, machine.probability(np.maximum(worst, machine.worst_phrase(whole)))


def train_toxicity(docs: DataFrame, labels: DataFrame, most_rows: int = 1000, most_bytes: int = 20_000) -> Machine:
    """Fit on at most ``most_rows`` labelled documents of each class, none over
    ``most_bytes``: the first by a hash of the id."""
    marked = labels.select(F.col("doc_id").cast("long").alias("_id"), F.col("toxic").cast("int").alias("_toxic"))
    chosen = None
    for value in (0, 1):
        some = marked.filter(F.col("_toxic") == value).orderBy(F.xxhash64("_id"), "_id").limit(most_rows)
        chosen = some if chosen is None else chosen.union(some)
    # At most 2 * most_rows narrow rows, so broadcasting them is safe.
    sample = docs.filter(F.octet_length("text") <= most_bytes).join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
    # Copies count once, and the order follows the texts alone: a rerun fits the same machine.
    rows = sample.groupBy("text").agg(F.max("_toxic").alias("toxic")).collect()
    rows.sort(key=lambda r: (zlib.crc32(r.text.encode()), r.text))
    return fit([r.text for r in rows], [r.toxic for r in rows])


def score_toxicity(docs: DataFrame, machine: Machine) -> DataFrame:
    """(doc_id, score) of every row of ``docs``; the text alone decides."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(machine, batches):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def drop_toxic(docs: DataFrame, machine: Machine, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` that score below ``threshold``."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, scores in _scored(machine, batches):
            yield batch.filter(pa.array(scores < threshold))

    return docs.mapInArrow(run, docs.schema)
