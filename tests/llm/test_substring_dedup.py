import hashlib
import re

from pyspark.sql import functions as F

from emberlake.llm.substring_dedup import remove_repeated_passages

SCHEMA = "doc_id long, text string"


def brute_force(rows, length):
    """Judge every stretch of every document on its own."""
    words = [(i, (t or "").encode().split()) for i, t in rows]
    first = {}
    for i, w in words:
        for s in range(len(w) - length + 1):
            key = tuple(w[s : s + length])
            first[key] = min(first.get(key, i), i)
    out = []
    for i, w in words:
        gone = set()
        for s in range(len(w) - length + 1):
            if first[tuple(w[s : s + length])] < i:
                gone.update(range(s, s + length))
        kept = b" ".join(x for p, x in enumerate(w) if p not in gone)
        out.append((i, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def digest(df):
    return sorted(tuple(r) for r in df.select("doc_id", "n_words", "n_removed", "kept_sha256").collect())


def test_equals_brute_force(spark, rng, vocabulary):
    def text(n):
        return [rng.choice(vocabulary) for _ in range(n)]

    passages = [text(n) for n in (12, 13, 20, 45, 80)]
    rows = []
    for i in range(120):
        words = text(rng.choice((0, 3, 15, 60)))
        for _ in range(rng.choice((0, 1, 1, 3))):
            at = rng.randrange(len(words) + 1)
            passage = list(rng.choice(passages))
            if rng.random() < 0.5:
                passage[rng.randrange(len(passage))] = "edited"
            words[at:at] = passage
        rows.append((i, rng.choice((" ", "\n", " \t ")).join(words)))
    rows += [(200 + i, rows[7 + i % 3][1]) for i in range(9)]  # exact copies
    rows += [(300, "same " * 400), (301, "same " * 90), (302, None), (303, "")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert digest(remove_repeated_passages(df, min_words=12, anchor_words=4)) == brute_force(rows, 12)


def test_odd_rows(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, long, "a"), (1, long, "a"), (None, long, "b"), (2, long, None), (3, None, "c")]
    df = spark.createDataFrame(rows, SCHEMA + ", n_words string")
    got = remove_repeated_passages(df)
    assert got.columns == ["doc_id", "text", "n_words", "n_removed", "kept_sha256"]
    removed = sorted((r.doc_id or 0, r.n_removed) for r in got.collect())
    assert removed == [(0, 0), (1, 0), (1, 0), (2, 60), (3, 0)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0


def test_untouched_text_keeps_its_blanks(spark):
    df = spark.createDataFrame([(1, "a  b\n c")], SCHEMA)
    assert remove_repeated_passages(df).first().text == "a  b\n c"


def test_texts_are_shuffled_once(spark):
    # Neighbouring texts share a passage, so no join comes out empty.
    passage = F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(i, F.lit("-"), F.floor(F.col("id") / 2))), " ")
    df = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.col("id").cast("string"), F.lit(" "), passage).alias("text"))
    plan = remove_repeated_passages(df.repartition(3))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"ReusedExchange \[[^]]*text#", text)
