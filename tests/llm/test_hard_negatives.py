import math
import random

from pyspark.sql import functions as F

from churnlens.llm import hard_negatives as hn


def expected(rows, is_anchor):
    rows = [(i, label, [math.floor(256 * v) for v in x]) for i, label, x in rows
            if i is not None and label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x)]
    out = []
    for anchor, label, x in rows:
        if is_anchor(anchor):
            scored = sorted((-sum(a * b for a, b in zip(x, y)), i, other) for i, other, y in rows if i != anchor)
            for high, positive, _ in [s for s in scored if s[2] == label][:5]:
                fits = [(i, -s) for s, i, other in scored if other != label and 80 * -high <= 100 * -s <= 100 * -high]
                out += [(anchor, positive, rank, i, -high, s) for rank, (i, s) in enumerate(fits[:5], 1)]
    return sorted(out)


def odd_rows():
    rnd = random.Random(6)
    centres = [[rnd.gauss(0, 0.3) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(600):
        centre = rnd.choice(centres)
        rows.append((i, rnd.randrange(3), [c + rnd.gauss(0, 0.1) for c in centre]))
    rows += [(1000 + i, i % 3, rows[0][2]) for i in range(200)]  # a vector with many copies
    return rows + [(2000, None, [1.0] * 6), (2010, 1, None), (2020, 1, [1.0, None] * 3), (2030, 1, [math.nan] * 6), (2040, 1, [math.inf] * 6),
                   (2050, 1, []), (2060, 2, [0.0] * 6), (2070, 0, [0.5]), (2080, 1, [0.1] * 9), (2090, 0, [30000.0] * 6), (None, 1, [1.0] * 6)]


def test_negatives_equal_scoring_every_pair(spark, monkeypatch):
    rows = odd_rows()
    frame = spark.createDataFrame([(*r, 3) for r in rows], "vec_id long, label int, embedding array<double>, cluster int")
    want = expected(rows, lambda i: i % 10 == 0)
    assert len(want) > 200
    got = hn.hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want
    # Several blocks of candidates, and clusters dealt to several groups.
    monkeypatch.setattr(hn, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hn, "BLOCK_SEARCHES", 60)
    monkeypatch.setattr(hn, "STRIDE", 16)
    got = hn.hard_negatives(frame, F.col("id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == want


def test_tables_without_rows_or_anchors(spark):
    frame = spark.createDataFrame([(1, 1, [1.0]), (3, 2, [0.9]), (5, 1, [1.0])], "vec_id long, label int, embedding array<double>")
    assert hn.hard_negatives(frame.limit(0), F.col("id") == 1).count() == 0
    assert hn.hard_negatives(frame, F.col("id") == 2).count() == 0
    assert [tuple(r) for r in hn.hard_negatives(frame, F.col("id") == 1).collect()] == [(1, 5, 1, 3, 65536, 58880)]
