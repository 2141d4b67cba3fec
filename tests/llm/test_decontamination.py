import re
from collections import Counter

from emberlake.llm.decontamination import drop_leaked, find_leaks

DOCS, ITEMS = "doc_id long, text string", "item_id long, text string"


def words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(w):
    return Counter(tuple(w[i : i + 5]) for i in range(len(w) - 4))


def best_windows(docs, items, least=0.8):
    """Compare every item with every window of its length."""
    out = {}
    for item, text in items:
        i = words(text)
        if len(i) < 5:
            continue
        for doc, d in docs:
            d = words(d)
            for s in range(max(1, len(d) - len(i) + 1)):
                a, b = shingles(d[s : s + len(i)]), shingles(i)
                similarity = (a & b).total() / max(1, (a | b).total())
                if similarity >= least and similarity > out.get((doc, item), 0):
                    out[doc, item] = similarity
    return out


def test_equals_a_search_of_every_window(spark, rng, vocabulary):
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(12, 50)))) for i in range(12)]
    items += [(90, "too short to tell"), (91, None), (3, items[3][1])]
    docs = []
    for i in range(60):
        passage = items[rng.randrange(12)][1].split()
        for _ in range(rng.choice((0, 0, 1, 3))):
            passage[rng.choice((0, 1, len(passage) - 1, rng.randrange(len(passage))))] = "changed"
        around = rng.choices(vocabulary, k=rng.choice((0, 4, 60)))
        at = rng.randrange(len(around) + 1)
        docs.append((i, rng.choice((" ", ", ", "\n")).join(around[:at] + [w.title() for w in passage] + around[at:])))
    docs += [(100, None), (101, ""), (102, "too short to tell"), (103, " ".join(vocabulary)), (5, docs[5][1])]
    found = find_leaks(spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, ITEMS))
    got = {(r.doc_id, r.item_id): round(r.similarity, 9) for r in found.collect()}
    want = {k: round(v, 9) for k, v in best_windows(docs, items).items()}
    assert len(want) > 30 and got == want


def test_clean_documents_stay(spark, vocabulary):
    item = " ".join(vocabulary[:20])
    docs = [(1, "before " + item, "x"), (2, "clean text", None), (None, item, "y"), (3, None, "z")]
    df = spark.createDataFrame(docs, DOCS + ", item_id string")
    items = spark.createDataFrame([(1, item)], ITEMS)
    kept = drop_leaked(df, items)
    assert kept.columns == df.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3]
    assert drop_leaked(df, items.limit(0)).count() == 4
    assert drop_leaked(df.limit(0), items).count() == 0


def test_no_python_in_the_plan(spark):
    docs = spark.range(5).selectExpr("id AS doc_id", "repeat('word ', 40) AS text")
    plan = find_leaks(docs, docs.withColumnRenamed("doc_id", "item_id"))._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
