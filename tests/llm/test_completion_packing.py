import itertools
import zlib
from collections import Counter

import numpy as np

from emberlake.llm.completion_packing import best_fit, complete_sequences, dominated, least_sequences, pack_by_completion
from emberlake.llm.folded_ids import default_tokenizer, folded_encoder


def fewest(lengths, capacity):
    """The least number of sequences, by trying everything."""
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(i, used):
        nonlocal best
        if len(used) >= best:
            return
        if i == len(lengths):
            best = len(used)
            return
        for k in {u: k for k, u in enumerate(used) if u + lengths[i] <= capacity}.values():
            place(i + 1, [*used[:k], used[k] + lengths[i], *used[k + 1 :]])
        place(i + 1, [*used, lengths[i]])

    place(0, [])
    return best


def test_completion_finds_the_fewest_sequences(rng):
    spared = 0
    for _ in range(700):
        capacity = rng.choice([20, 50, 100])
        lengths = [rng.randrange(capacity // 6, int(capacity * 0.7)) for _ in range(rng.randrange(1, 13))]
        found = complete_sequences(lengths, capacity, effort=200)
        assert Counter(itertools.chain(*found)) == Counter(lengths) and all(sum(s) <= capacity for s in found)
        assert least_sequences(lengths, capacity) <= fewest(lengths, capacity) == len(found)
        spared += len(best_fit(lengths, capacity)) - len(found)
    assert spared  # some of them defeat best fit


def test_domination():
    lengths = lambda *n: sum(1 << x for x in n)
    assert dominated([30, 20], 0, lengths(50))  # one piece instead of two
    assert dominated([30, 20], 5, lengths(33)) and dominated([], 9, lengths(9))
    assert not dominated([30, 20], 2, lengths(33, 51 + 2)) and not dominated([30], 0, lengths(30, 40))


def test_every_id_is_packed_once(spark, rng, vocabulary):
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 3, 20, 70]))) for _ in range(300)]
    texts += [None, "", "x", "Ünlü ΣΑΣ 日本 <|endoftext|> o'er, it's 3½", " ".join(vocabulary * 60)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)] + [(3, texts[3], "x", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece string, pack_group int").repartition(3)
    got = pack_by_completion(df, capacity=128, group_docs=100).collect()
    plain = folded_encoder(default_tokenizer()).tokenizer
    want = []
    for i, t, *_ in rows:
        ids = [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        for at in range(0, len(ids), 128):
            piece = np.array(ids[at : at + 128], "<u4")
            want.append((i, at // 128, at, len(piece), zlib.crc32(piece.tobytes())))
    assert sorted((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == sorted(want)
    used = {}
    for r in got:
        used.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in used.values():
        ends = list(itertools.accumulate(n for _, n in sorted(pieces)))
        assert [o for o, _ in sorted(pieces)] == [0, *ends[:-1]] and ends[-1] <= 128
    assert len(used) <= -(-sum(r.length for r in got) // 128) + 4  # four groups
    assert pack_by_completion(df.limit(0)).collect() == []


def test_units_have_the_tokenizers_own_ids(rng):
    encoder = folded_encoder(default_tokenizer())
    signs = [chr(i) for i in range(0x180)] + [*"''''stremvld‐–—’“…\u0301\u0308ΣσςİıKﬁ日語😀", "<|endoftext|>", "'re", "'LL"]
    texts = ["".join(rng.choices(signs, k=rng.randrange(14))) for _ in range(20_000)]
    want = [np.array(e.ids, "<u4").tobytes() for e in encoder.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == want
