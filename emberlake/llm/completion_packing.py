"""Packing documents into as few training sequences as possible, by bin completion.

Only documents longer than a sequence are cut.  Pieces are dealt at random into
groups of about ``group_docs`` documents, and each group is packed on its own:

* best fit, longest first, gives a first solution;
* if its number of sequences is above the lower bound, a depth-first search looks for
  a better one.  It completes one sequence at a time: around the longest piece left it
  lists the fillings that no other filling dominates, least waste first, and turns back
  as soon as the space wasted so far rules out an improvement.

A filling is dominated if pieces in it could make way for one piece that is at least
as long together and still fits.  The search ends at the lower bound or after
``effort`` sequences tried per sequence of the first solution; the best solution so far
counts.  Every piece is packed in any case.

Defined cases: null texts are empty and consist of the end token.  Repeated rows are
packed each.  An empty table gives no rows.  Only id and text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.folded_ids import default_tokenizer, folded_encoder
from emberlake.llm.words import slices

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
MOST_FILLINGS = 12  #: fillings compared around one piece
MOST_STEPS = 100  #: pieces tried to find them


class Stock:
    """How many pieces of each length are left.  Bit n of ``sizes`` is set while any
    piece of length n is."""

    def __init__(self, lengths: Iterable[int]):
        self.left: dict[int, int] = {}
        for n in lengths:
            self.left[n] = self.left.get(n, 0) + 1
        self.sizes = sum(1 << n for n in self.left)

    def take(self, n: int) -> None:
        self.left[n] -= 1
        if not self.left[n]:
            self.sizes ^= 1 << n

    def give(self, n: int) -> None:
        if not self.left[n]:
            self.sizes ^= 1 << n
        self.left[n] += 1

    def longest(self, most: int) -> int:
        """The longest piece of at most ``most``; 0 if there is none."""
        return max(0, (self.sizes & ((2 << most) - 1)).bit_length() - 1)


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Each piece, longest first, into the fullest sequence that has room for it."""
    rooms: dict[int, list[list[int]]] = {}
    open_rooms, sequences = 0, []
    for n in sorted(lengths, reverse=True):
        fitting = open_rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            sequence = rooms[room].pop()
            if not rooms[room]:
                open_rooms ^= 1 << room
        else:
            room, sequence = capacity, []
            sequences.append(sequence)
        sequence.append(n)
        if room > n:
            rooms.setdefault(room - n, []).append(sequence)
            open_rooms |= 1 << (room - n)
    return sequences


def least_sequences(lengths: list[int], capacity: int) -> int:
    """A lower bound: pieces of over half a sequence need one each, and the others
    fit only into what those leave that they can share."""
    count = np.bincount(lengths, minlength=capacity + 1)
    pieces, tokens = np.append(0, count.cumsum()), np.append(0, (count * np.arange(capacity + 1)).cumsum())
    half, small = capacity // 2, np.arange(capacity // 2 + 1)
    long = pieces[-1] - pieces[half + 1]
    sharing = pieces[capacity - small + 1] - pieces[half + 1]
    room = sharing * capacity - (tokens[capacity - small + 1] - tokens[half + 1])
    return int((long + np.maximum(0, -((room - (tokens[half + 1] - tokens[small])) // capacity))).max())


def dominated(filling: list[int], waste: int, others: int) -> bool:
    """Whether one of the ``others`` (a set of lengths) can replace pieces of the
    filling that are no longer together."""
    sums, several = 1, 0  # sums of any pieces, and of two or more
    for n in filling:
        several |= (several | sums & ~1) << n
        sums |= sums << n
    reach, done = sums << 1, 1  # lengths above a sum by 1 to ``waste``
    while done < waste:
        step = min(done, waste - done)
        reach |= reach << step
        done += step
    return bool(others & (several | reach if waste else several))


def fillings(stock: Stock, room: int) -> list[tuple[int, list[int]]]:
    """Undominated ways to fill ``room`` from the stock with what they waste, least first."""
    found, chosen, steps = [], [], 0

    def fill(room: int, most: int) -> None:
        nonlocal steps
        n = stock.longest(min(room, most))
        if not n:
            if not dominated(chosen, room, stock.sizes):
                found.append((room, chosen.copy()))
            return
        while n:
            fit = min(stock.left[n], room // n)
            for taken in range(fit, 0, -1):
                steps += 1
                for _ in range(taken):
                    stock.take(n)
                chosen.extend([n] * taken)
                fill(room - taken * n, n - 1)
                del chosen[len(chosen) - taken :]
                for _ in range(taken):
                    stock.give(n)
                if steps >= MOST_STEPS or len(found) >= MOST_FILLINGS:
                    return
            n = stock.longest(n - 1)

    fill(room, room)
    return sorted(found, key=lambda f: f[0])


def complete_sequences(lengths: list[int], capacity: int, effort: int = 2) -> list[list[int]]:
    """The lengths in each sequence of the best solution found."""
    best = best_fit(lengths, capacity)
    least, total = least_sequences(lengths, capacity), sum(lengths)
    tries = effort * len(best)
    while len(best) > least and tries > 0:
        stock, spare = Stock(lengths), (len(best) - 1) * capacity - total
        open_choices, sequences, better = [], [], False
        while tries > 0:
            first = stock.longest(capacity)
            if not first:
                better = True
                break
            tries -= 1
            stock.take(first)
            choices = [f for f in fillings(stock, capacity - first) if f[0] <= spare]
            stock.give(first)
            open_choices.append((first, iter(choices)))
            while open_choices:
                first, choices = open_choices[-1]
                if len(sequences) == len(open_choices):  # turn back from the last choice here
                    waste, old = sequences.pop()
                    spare += waste
                    for n in old:
                        stock.give(n)
                waste, filling = next(choices, (0, None))
                if filling is not None:
                    break
                open_choices.pop()
            else:
                break
            spare -= waste
            sequences.append((waste, [first, *filling]))
            for n in sequences[-1][1]:
                stock.take(n)
        if not better:
            break
        best = [s for _, s in sequences]
    return best


def _pieces(tokenizer: str, end_id: int, capacity: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", keep=folded_encoder):
            rows = []
            encoded = folded_encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                ids += end
                for i, at in enumerate(range(0, len(ids), 4 * capacity)):
                    piece = ids[at : at + 4 * capacity]
                    rows.append((doc_id, i, at // 4, len(piece) // 4, zlib.crc32(piece)))
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = [c.split()[0] for c in PIECES.split(", ")]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return run


def pack_by_completion(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer: str | None = None,
    group_docs: int = 5000,
) -> DataFrame:
    """Where each piece of each document lies: doc_id, piece, start, length, ids_crc32,
    sequence_id and offset."""
    groups = -(-max(docs.count(), 1) // group_docs)
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pieces(tokenizer or default_tokenizer(), end_id, capacity), PIECES
    )

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("length", "doc_id", "start", "ids_crc32")])
        lengths = table.column("length").to_numpy()
        first = np.searchsorted(lengths, np.arange(capacity + 1)).tolist()  # the next piece of each length
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for i, packed in enumerate(complete_sequences(lengths.tolist(), capacity)):
            at = 0
            for n in packed:
                sequence[first[n]], offset[first[n]] = i, at
                first[n] += 1
                at += n
        sequence += table.column("pack_group")[0].as_py() << 32
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInArrow(pack, PIECES + ", sequence_id long, offset long")
    )
