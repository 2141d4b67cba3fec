from itertools import combinations

import xxhash

from emberlake.llm.components import connected_components
from emberlake.llm.simhash_dedup import (
    drop_near_duplicates,
    fingerprint_links,
    index_sets,
    near_duplicate_groups,
)

SCHEMA = "doc_id long, text string"


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(nodes, linked):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in combinations(nodes, 2):
        if linked(a, b):
            lo, hi = sorted((find(a), find(b)))
            root[hi] = lo
    return {n: find(n) for n in nodes}


def test_index_sets_cover_every_choice_of_shared_positions():
    for shared in range(1, 9):
        sets = [set(s) for s in index_sets(shared)]
        assert all(any(s <= set(c) for s in sets) for c in combinations(range(8), shared))


def test_groups_equal_brute_force(spark, rng, vocabulary):
    base = [[rng.choice(vocabulary) for _ in range(90)] for _ in range(6)]
    rows = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.choice((0, 1, 2, 6))):
            words[rng.randrange(90)] = rng.choice(vocabulary).upper()
        rows.append((i, " ".join(words)))
    rows += [(200, None), (201, " "), (202, "Ab cd"), (203, "ab CD"), (204, "Äb cd"), (5, rows[5][1])]
    got = near_duplicate_groups(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    assert sorted((r.doc_id, r.fingerprint) for r in got) == sorted((i, f"{plain_fingerprint(t):016x}") for i, t in rows)
    fps = {i: plain_fingerprint(t) for i, t in rows}
    want = plain_components(sorted(fps), lambda a, b: (fps[a] ^ fps[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in got} == want
    assert len(set(want.values())) < len(fps)


def test_long_lists_lose_no_link(spark, rng):
    centre = rng.getrandbits(63)
    fps = {centre}
    while len(fps) < 300:
        x = rng.choice(sorted(fps))
        fps.add(x ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)) ^ (1 << rng.randrange(62)))
    df = spark.createDataFrame([(f,) for f in fps], "fp long")
    want = plain_components(sorted(fps), lambda a, b: (a ^ b).bit_count() <= 4)
    links = fingerprint_links(df, block=40)
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links.collect())
    got = {n: n for n in fps} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == want


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d e", "x"), (1, "A b c d e", "y"), (2, "other words here", None), (None, "a b c d e", "z")]
    df = spark.createDataFrame(rows, SCHEMA + ", component_id string")
    kept = drop_near_duplicates(df)
    assert kept.columns == df.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 2]
    assert drop_near_duplicates(df.limit(0)).count() == 0
