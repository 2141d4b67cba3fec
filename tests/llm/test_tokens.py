import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from emberlake.llm.packing import _pieces, first_fit_decreasing, pack_documents
from emberlake.llm.simhash_dedup import _fingerprints
from emberlake.llm.token_files import BLOCK_IDS, from_planes, read_token_index, to_planes, write_token_files
from emberlake.llm.token_ids import PLAIN, Encoder, default_tokenizer, encoder

SCHEMA = "doc_id long, text string"
PIECES = st.sampled_from(["word", "Über", "don't", "'s", " ", "  ", "\n", "\t", " ", " ", "123", "...", "<|endoftext|>",
                          "x", ",", "日本", "\x1c", "🙂"])


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(default_tokenizer())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


small = None


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.lists(PIECES, max_size=12).map("".join), max_size=3))
def test_ids_are_the_tokenizers_own(plain, texts):
    global small
    small = small or Encoder(default_tokenizer(), most_cached=50)
    got = [np.frombuffer(b, "<u4").tolist() for b in small.encode(texts)]
    assert got == [plain(t) for t in texts]


def test_plain_words_are_cut_where_the_tokenizer_cuts(plain):
    signs = [c for c in map(chr, range(0x2100)) if PLAIN.fullmatch(c)]
    texts = [f"a {x}{y}" for x in signs for y in signs]
    endings = ("s", "t", "re", "ve", "m", "ll", "d", "S", "l")
    beside = ("", "n", "4", "?", "'", "\n\n")
    texts += [f"it {x}'{end}{y} on" for x in beside for end in endings for y in beside]
    got = Encoder(default_tokenizer()).encode(texts)
    assert [t for t, b in zip(texts, got) if np.frombuffer(b, "<u4").tolist() != plain(t)] == []


def test_words_share_the_ids_of_their_units():
    own, seen = Encoder(default_tokenizer()), []
    merge = own.merge
    own.merge = lambda unit: seen.append(unit) or merge(unit)
    own.encode(["one thing, thing. thing", "one (thing) thing's thing,thing"])
    own.encode(["one thing; thing"])
    assert seen.count("Ġthing") == 1 and len(seen) == len(set(seen))


def corpus(rng, vocabulary):
    rows = [(i, " ".join(rng.choices(vocabulary, k=rng.choice((1, 5, 40, 200))))) for i in range(150)]
    return rows + [(500, None), (501, ""), (7, "repeated id"), (502, "long text " * 3000)]


def test_first_fit_decreasing_equals_a_plain_search(rng):
    lengths = np.array([rng.randrange(1, 101) for _ in range(400)])
    free, want = [], {}
    for i in sorted(range(400), key=lambda i: -lengths[i]):
        b = next((b for b, f in enumerate(free) if f >= lengths[i]), len(free))
        if b == len(free):
            free.append(100)
        want[i] = (b, 100 - free[b])
        free[b] -= lengths[i]
    sequence, offset = first_fit_decreasing(lengths, 100)
    assert {i: (s, o) for i, (s, o) in enumerate(zip(sequence.tolist(), offset.tolist()))} == want


def test_words_stay_known_until_a_worker_gets_other_work():
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["some words to encode"]})

    def pack():
        list(_pieces(default_tokenizer(), 1, 2048, False)([batch]))
        return encoder(default_tokenizer())

    first = pack()
    assert "words" in first.known and pack() is first
    list(_fingerprints(4)([batch]))
    assert encoder.cache_info().currsize == 0


def test_packing_places_every_id_once(spark, rng, vocabulary, plain):
    rows = corpus(rng, vocabulary)
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA + ", length string").repartition(4)
    got = pack_documents(df, capacity=256, group_docs=60, with_ids=True).collect()
    docs, used = {}, {}
    for r in got:
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
        docs.setdefault((r.doc_id, r.doc_tokens), []).append((r.start, r.ids))
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    want = sorted((i, len(plain(t)) + 1, [*plain(t), 1]) for i, t in rows)
    assert sorted((i, n, sum((x for _, x in sorted(p)), [])) for (i, n), p in docs.items()) == want
    for pieces in used.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256
    # As many sequences as a plain first fit needs, longest first, in each group.
    groups = {}
    for r in got:
        groups.setdefault(r.sequence_id >> 32, []).append(r.length)
    needed = 0
    for lengths in groups.values():
        free = []
        for n in sorted(lengths, reverse=True):
            at = next((i for i, f in enumerate(free) if f >= n), None)
            if at is None:
                free.append(256 - n)
            else:
                free[at] -= n
        needed += len(free)
    assert len(used) == needed
    assert pack_documents(df.limit(0)).count() == 0


def test_planes_round_trip(rng):
    for n in (0, 1, BLOCK_IDS, BLOCK_IDS + 3):
        ids = np.array([rng.randrange(1 << 32) for _ in range(n)], np.uint32)
        assert (from_planes(to_planes(ids)) == ids).all()


def test_token_files_round_trip(spark, rng, vocabulary, plain, tmp_path):
    rows = corpus(rng, vocabulary)
    path = os.path.join(tmp_path, "ids")
    write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(5), path)
    got = sorted(tuple(r) for r in read_token_index(spark, path).collect())
    encoded = {}
    for i, t in rows:
        encoded.setdefault(i, []).append([*plain(t), 0])
    at = 0
    for i, start, n, crc in sorted(got, key=lambda r: r[1]):
        assert start == at
        ids = next(x for x in encoded[i] if len(x) == n and zlib.crc32(np.array(x, "<u4").tobytes()) == crc)
        encoded[i].remove(ids)
        at += n
    assert not any(encoded.values())
    order = [r[0] for r in sorted(got, key=lambda r: r[1])]
    assert order == sorted(order)
    write_token_files(spark.createDataFrame([], SCHEMA), path + "-none")
    assert read_token_index(spark, path + "-none").count() == 0
