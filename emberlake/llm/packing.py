"""Packing documents into training sequences of fixed length.

A document's tokens are cut at multiples of the sequence length.  Pieces are
dealt at random into groups, and each group is packed on its own by first-fit
decreasing: longest piece first, each into the first sequence with room.  A
tournament tree over the sequences' free space, in which every node holds the
most that is free below it, finds that sequence in a few steps.  Groups hold
about ``group_docs`` documents whatever the size of the table, and the space a
group wastes is a small part of one sequence in thousands.

Defined cases: null texts are empty and consist of the end token.  Repeated
rows are packed each.  Only id and text are read.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberlake.llm.token_ids import default_tokenizer, encoder
from emberlake.llm.words import slices

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def _pieces(tokenizer: str, end_id: int, capacity: int, with_ids: bool):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", keep=encoder):
            rows, ids = [], []
            encoded = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), encoded):
                data += end
                for at in range(0, len(data), 4 * capacity):
                    piece = data[at : at + 4 * capacity]
                    rows.append((doc_id, at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
                    if with_ids:
                        ids.append(np.frombuffer(piece, "<i4"))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)]
            names = [c.split()[0] for c in PIECES.split(", ")]
            if with_ids:
                columns, names = [*columns, pa.array(ids, pa.list_(pa.int32()))], [*names, "ids"]
            yield pa.RecordBatch.from_arrays(columns, names)

    return run


class FreeSpace:
    """Tournament tree over the free space of ``n`` sequences."""

    def __init__(self, n: int, capacity: int):
        self.leaves = 1 << max(0, n - 1).bit_length()
        self.most = [capacity] * (2 * self.leaves)

    def take(self, length: int) -> tuple[int, int]:
        """Put ``length`` tokens into the first sequence with room for them;
        returns the sequence and the room it had."""
        most, node = self.most, 1
        while node < self.leaves:
            node *= 2
            if most[node] < length:
                node += 1
        room = most[node]
        sequence = node - self.leaves
        most[node] = room - length
        while node > 1:
            node //= 2
            best = max(most[2 * node], most[2 * node + 1])
            if most[node] == best:
                break
            most[node] = best
        return sequence, room


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset in it of every piece."""
    space = FreeSpace(len(lengths), capacity)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        sequence[i], room = space.take(int(lengths[i]))
        offset[i] = capacity - room
    return sequence, offset


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 1,
    tokenizer: str | None = None,
    group_docs: int = 5000,
    with_ids: bool = False,
) -> DataFrame:
    """Where each piece of each document lies: doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id and offset, and on request its ``ids``."""
    groups = -(-max(docs.count(), 1) // group_docs)
    schema = PIECES + (", ids array<int>" if with_ids else "")
    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        _pieces(tokenizer or default_tokenizer(), end_id, capacity, with_ids), schema
    )

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in ("doc_id", "start", "ids_crc32")])
        sequence, offset = first_fit_decreasing(table.column("length").to_numpy(), capacity)
        sequence += table.column("pack_group")[0].as_py() << 32
        table = table.drop_columns(["pack_group"])
        return table.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    return (
        pieces.withColumn("pack_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
        .groupBy("pack_group")
        .applyInArrow(pack, schema + ", sequence_id long, offset long")
    )
