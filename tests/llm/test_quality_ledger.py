from emberlake.llm.quality_ledger import BASE, MEASURES, POLICIES, RULES, ablations, fails, mask, quality_ledger, store_ledger

SCHEMA = "doc_id long, text string"


def plain_measures(text):
    text = text or ""
    words = [w.decode() for w in text.encode().split()]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {p for i, w in enumerate(windows) if windows.count(w) > 1 for p in range(i, i + 8)}
    lines = [x for x in text.split("\n") if x.encode().split()]
    dup = sum(x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines), dup, len(inside))


def test_measures_equal_brute_force(spark, rng, vocabulary):
    rows = [(0, None), (1, ""), (2, " \n\t"), (3, "x " * 50), (4, "é ü ## a\n\n é\na"), (4, "twice")]
    for i in range(10, 60):
        lines = [" ".join(rng.choices(vocabulary, k=rng.randrange(14))) for _ in range(6)]
        rows.append((i, "\n".join(rng.choices(lines, k=rng.randrange(1, 9)))))
    got = quality_ledger(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    want = sorted((i, *plain_measures(t)) for i, t in rows)
    assert sorted((r.doc_id, *(r[m] for m in MEASURES)) for r in got) == want


def test_policies_and_ablations(spark):
    words = " ".join(f"word{i}" for i in range(30))
    rows = [(1, words), (2, "short"), (3, words + " ########"), (4, words + "\nagain\nagain\nagain\nagain"), (5, None)]
    ledger = quality_ledger(spark.createDataFrame(rows, SCHEMA))
    failed = {r.doc_id: r.failures for r in ledger.collect()}
    assert failed == {1: 0, 2: mask(["too_few_words"]), 3: mask(["many_symbols"]), 4: mask(["repeated_lines"]),
                      5: mask(["too_few_words"])}
    assert [r.doc_id for r in ledger.filter(~fails("v2")).collect()] == [1]
    costs = {r.rule: (r.failing, r.only_this_rule) for r in ablations(ledger, "v2").collect()}
    assert costs["too_few_words"] == (2, 2) and costs["many_symbols"] == (1, 1) and costs["repeated_windows"] == (0, 0)
    assert set(BASE) <= set(POLICIES["v1"]) <= set(POLICIES["v2"]) <= set(RULES)
    assert quality_ledger(spark.createDataFrame([], SCHEMA)).count() == 0


def test_stored_ledger_holds_every_row_and_the_cost_of_each_policy(spark, tmp_path):
    rows = [(1, " ".join(f"word{i}" for i in range(30))), (2, "short"), (2, "short"), (3, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    stored = store_ledger(docs, str(tmp_path / "some"))
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, quality_ledger(docs).collect()))
    costs = spark.read.parquet(str(tmp_path / "some/ablations")).collect()
    assert {(r.policy, r.rule) for r in costs} == {(p, r) for p, rules in POLICIES.items() for r in rules}
    assert {r.failing for r in costs if r.rule == "too_few_words"} == {3}
    assert store_ledger(docs.limit(0), str(tmp_path / "none")).count() == 0
