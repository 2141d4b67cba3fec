"""Token ids in compressed bit-plane files.

Ids are stored in ascending doc_id order.  A chunk holds whole documents; its
ids are cut into blocks of fixed size, and each block is transposed: first the
lowest byte of every id, then the second, and so on.  The high planes of small
ids are nearly constant and vanish when each plane is compressed on its own with
zstandard.  Every chunk carries its index: where it starts within its part, and
the id and token count of each document.  Reading needs no other chunk.

The files are Parquet tables written by Spark, so they can lie in any store that
Spark reaches.  A part is a range of doc_ids; the token totals of the parts give
global positions.

Defined cases: null texts are empty and consist of the end id.  Null ids come
first.  Rows that repeat a doc_id are stored in the order of their text hash.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from emberlake.llm.token_ids import default_tokenizer, encoder
from emberlake.llm.words import slices

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
ID_BYTES = 4
SLICE_BYTES = 4 << 20  # of text encoded at once; a word is looked up once in each
CHUNK = (
    "part int, first_id long, n_ids long, doc_ids array<long>, doc_tokens array<long>, planes array<binary>"
)


def to_planes(ids: np.ndarray, level: int = 1) -> list[bytes]:
    """The compressed byte planes of every block of ``ids``."""
    pack = zstandard.ZstdCompressor(level=level).compress
    planes = []
    for at in range(0, len(ids), BLOCK_IDS):
        block = ids[at : at + BLOCK_IDS].astype("<u4").view(np.uint8).reshape(-1, ID_BYTES)
        planes += [pack(np.ascontiguousarray(block[:, b]).tobytes()) for b in range(ID_BYTES)]
    return planes


def from_planes(planes: list[bytes]) -> np.ndarray:
    """The ids that ``to_planes`` stored."""
    unpack = zstandard.ZstdDecompressor().decompress
    blocks = []
    for at in range(0, len(planes), ID_BYTES):
        columns = [np.frombuffer(unpack(p), np.uint8) for p in planes[at : at + ID_BYTES]]
        blocks.append(np.stack(columns, 1).reshape(-1).view("<u4"))
    return np.concatenate(blocks) if blocks else np.empty(0, "<u4")


def _encode(tokenizer: str, end_id: int):
    end = end_id.to_bytes(ID_BYTES, "little")

    def chunk(part: int, first: int, doc_ids: list, data: list[bytes]) -> pa.RecordBatch:
        ids = np.frombuffer(b"".join(data), "<u4")
        row = {
            "part": part, "first_id": first, "n_ids": len(ids), "doc_ids": doc_ids,
            "doc_tokens": [len(d) // ID_BYTES for d in data], "planes": to_planes(ids),
        }
        kinds = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.binary())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], list(row))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        first, held, doc_ids, data = 0, 0, [], []
        for batch in slices(batches, "text", SLICE_BYTES, keep=encoder):
            encoded = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded):
                doc_ids.append(doc_id)
                data.append(ids + end)
                held += len(data[-1]) // ID_BYTES
                if held >= CHUNK_IDS:
                    yield chunk(part, first, doc_ids, data)
                    first, held, doc_ids, data = first + held, 0, [], []
        if data:
            yield chunk(part, first, doc_ids, data)

    return run


def write_token_files(docs: DataFrame, path: str, end_id: int = 0, tokenizer: str | None = None) -> None:
    """Encode every text of ``docs`` and store the ids under ``path``, a new folder."""
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), F.xxhash64("text").alias("text_key"))
    ordered = rows.repartitionByRange("doc_id", "text_key").sortWithinPartitions("doc_id", "text_key")
    chunks = ordered.select("doc_id", "text").mapInArrow(_encode(tokenizer or default_tokenizer(), end_id), CHUNK)
    chunks.write.option("compression", "none").parquet(path)


def _decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            data = from_planes(row["planes"]).tobytes()
            ends = np.cumsum(np.array(row["doc_tokens"], np.int64))
            starts = ends - row["doc_tokens"]
            crcs = [zlib.crc32(data[ID_BYTES * a : ID_BYTES * b]) for a, b in zip(starts.tolist(), ends.tolist())]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([row["part"]] * len(crcs), pa.int32()),
                    pa.array(row["doc_ids"], pa.int64()),
                    pa.array(starts + row["first_id"]),
                    pa.array(row["doc_tokens"], pa.int64()),
                    pa.array(crcs, pa.int64()),
                ],
                ["part", "doc_id", "start_in_part", "n_tokens", "ids_crc32"],
            )


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every stored document, from its
    decompressed ids; ``start`` counts the ids of all documents before it."""
    chunks = spark.read.parquet(path)
    totals = chunks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # one row per part
    before = Window.partitionBy(F.lit(0)).orderBy("part")
    offsets = totals.select("part", (F.sum("size").over(before) - F.col("size")).alias("offset"))
    docs = chunks.mapInArrow(
        _decode, "part int, doc_id long, start_in_part long, n_tokens long, ids_crc32 long"
    )
    return docs.join(offsets, "part").select(
        "doc_id", (F.col("start_in_part") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"
    )
