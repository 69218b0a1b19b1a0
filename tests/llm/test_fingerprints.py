import random

from pyspark.sql import functions as F

from churnlens.llm.fingerprints import RADIUS, as_text, block_keys, likeness, near_fingerprints, with_fingerprints

SCHEMA = "doc_id long, text string, note string"


def prints(spark, rows):
    return with_fingerprints(spark.createDataFrame(rows, SCHEMA))


def test_votes_by_brute_force(spark):
    rnd = random.Random(1)
    words = ["the", "of", "station", "größe", "a", "Reading"]
    docs = [(i, " ".join(rnd.choice(words) for _ in range(rnd.randrange(1, 40))), None) for i in range(40)]
    split = [(i, text.lower().split()) for i, text, _ in docs]
    terms = [(i, a, b) for i, words in split for a, b in zip(words, [*words[1:], None])]
    hashed = spark.createDataFrame(terms, "i long, a string, b string").select("i", "a", "b", F.xxhash64("a", "b").alias("h")).collect()
    got = {r.doc_id: r.text_fp for r in prints(spark, docs).collect()}
    for i, _, _ in docs:
        votes = [0] * 64
        for r in hashed:
            for bit in range(64) if r.i == i else ():
                votes[bit] += (1 if r.h >> bit & 1 else -1) * (len(r.a) + len(r.b or ""))
        assert got[i] % 2**64 == sum(1 << b for b, v in enumerate(votes) if v > 0)


def test_edited_texts_stay_alike(spark):
    rnd = random.Random(2)
    word = lambda: "".join(rnd.choice("abcdefghij") for _ in range(rnd.randrange(2, 9)))
    texts = [[word() for _ in range(200)] for _ in range(100)]
    rows = [(" ".join(t), " ".join(t[:150] + o[:50]), " ".join(o)) for t, o in zip(texts, texts[1:])]
    found = with_fingerprints(spark.createDataFrame(rows, "a string, b string, c string"), ["a", "b", "c"])
    got = found.select(likeness(F.col("a_fp"), F.col("b_fp")).alias("near"), likeness(F.col("a_fp"), F.col("c_fp")).alias("far")).collect()
    assert sum(r.near > r.far for r in got) >= 97


def test_tables_meet_within_the_radius(spark):
    rnd = random.Random(3)
    pairs = []
    for _ in range(500):
        a = rnd.getrandbits(64)
        b = a
        for bit in rnd.sample(range(64), RADIUS):
            b ^= 1 << bit
        pairs.append(tuple(x - (x >> 63 << 64) for x in (a, b)))
    df = spark.createDataFrame(pairs, "a long, b long")
    assert df.where(~F.arrays_overlap(block_keys(F.col("a")), block_keys(F.col("b")))).count() == 0
    rows = [(10, 0), (11, 0b111), (12, 0b111111), (13, -1), (None, -2), (9, 1 << 40 | 2**20 - 1)]
    near = near_fingerprints(spark.createDataFrame(rows, "doc_id long, text_fp long"))
    assert {r.fp: r.near_id for r in near.collect()} == {0: 10, 7: 10, 63: 10, -1: 13, -2: 13, 1 << 40 | 2**20 - 1: 9}


def test_odd_rows(spark):
    long = "word " * 200_000
    rows = [(1, None, None), (1, None, None), (2, "", "x"), (None, "  \n ", None), (3, long, None), (4, long + "\n", None), (1, "one", None)]
    got = prints(spark, rows).select("doc_id", "note", as_text(F.col("text_fp")).alias("f")).collect()
    assert len(got) == len(rows)
    assert sorted(r.f == "0" * 16 for r in got) == [False] * 3 + [True] * 4
    assert len({r.f for r in got if r.doc_id in (3, 4)}) == 1
    assert with_fingerprints(spark.createDataFrame([], SCHEMA)).count() == 0


def test_column_of_the_new_name_is_replaced(spark):
    rows = spark.createDataFrame([(1, "one two three", "old")], "doc_id long, text string, TEXT_FP string")
    found = with_fingerprints(rows)
    assert sorted(found.columns) == ["doc_id", "text_fp"] and dict(found.dtypes)["text_fp"] == "bigint"
