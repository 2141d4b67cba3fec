import zlib

from pyspark.sql import functions as F

from emberlake.llm.sharding import assign_shards, global_row_numbers, permuted, write_shards

SCHEMA = "doc_id long, text string"


def test_permutation_is_a_bijection(spark):
    for n in (1, 2, 3, 5, 17, 1000, 4097):
        df = spark.range(n).select(permuted(F.col("id"), F.lit(n).cast("long"), seed=3).alias("p"))
        assert sorted(r.p for r in df.collect()) == list(range(n))


def test_permutation_spreads_neighbours(spark):
    df = spark.range(4000).select(permuted(F.col("id"), F.lit(4000).cast("long")).alias("p"), "id").orderBy("id")
    places = [r.p for r in df.collect()]
    ups = sum(a < b for a, b in zip(places, places[1:]))
    assert 1800 < ups < 2200
    assert sum(p < 2000 for p in places[:2000]) in range(850, 1150)


def test_shards_are_even_and_slots_gapless(spark):
    rows = [(i, f"text {i}") for i in range(403)] + [(7, "again")] * 5 + [(None, None), (None, None), (500, "ö")]
    df = spark.createDataFrame(rows, SCHEMA)
    got = assign_shards(df.repartition(7), shards=10).collect()
    slots = {}
    for r in got:
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(slots) == list(range(10))
    assert {len(s) for s in slots.values()} == {len(rows) // 10, len(rows) // 10 + 1}
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {(r.size, r.text_crc32) for r in got if r.doc_id == 500} == {(18, zlib.crc32("ö".encode()))}
    assert {(r.size, r.text_crc32) for r in got if r.doc_id is None} == {(16, 0)}
    again = assign_shards(df.repartition(2), shards=10)
    assert sorted(map(str, again.collect())) == sorted(map(str, got))
    assert sorted(map(str, assign_shards(df, shards=10, seed=1).collect())) != sorted(map(str, got))


def test_empty_table_and_files(spark, tmp_path):
    df = spark.createDataFrame([(i, str(i), "x") for i in range(20)], SCHEMA + ", slot string")
    assert assign_shards(df.limit(0)).count() == 0
    assert global_row_numbers(df.limit(0), ["doc_id"]).count() == 0
    write_shards(df, str(tmp_path / "shards"), shards=4)
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert stored.groupBy("shard").count().filter("count = 5").count() == 4
