import random
from collections import Counter

from churnlens.llm import repeated_passages
from churnlens.llm.repeated_passages import find_anchors, remove_repeated


def brute(texts, length):
    """Counts every string of every text, then removes what repeated ones cover."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    out = []
    for t in raw:
        gone = bytearray(len(t))
        for i in range(len(t) - length + 1):
            if seen[t[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        runs = sum(1 for i, g in enumerate(gone) if g and not (i and gone[i - 1]))
        out.append((len(t), sum(gone), runs, bytes(b for b, g in zip(t, gone) if not g)))
    return out


def texts(seed):
    rnd = random.Random(seed)
    prose = lambda n: "".join(rnd.choice("abcdeé \n") for _ in range(n))
    shared = [prose(n) for n in (39, 40, 41, 60, 200, 500)]
    out = [None, "", "short", "a" * 39, "a" * 40, "b" * 41, "ab" * 300, "x\x00" * 15]
    for _ in range(60):
        t = prose(rnd.choice([0, 10, 100, 300]))
        for _ in range(rnd.choice([0, 1, 3])):
            s = rnd.choice(shared)
            a = rnd.randrange(len(s))
            t += rnd.choice([s, s[a:], s[:a]]) + prose(rnd.choice([0, 1, 30]))
        out.append(t)
    return out + out[20:24] + [out[30][:-1] + "!"]


def test_equals_counting_every_string(spark):
    for seed, crowd in ((1, repeated_passages.CROWD), (2, repeated_passages.CROWD), (1, 1), (2, 6)):
        rows = texts(seed)
        docs = spark.createDataFrame([(i if i % 7 else None, t, "x") for i, t in enumerate(rows)], "doc_id long, text string, Kept string")
        got = remove_repeated(docs, length=40, gram=8, crowd=crowd)
        assert got.columns == ["doc_id", "text", "n_bytes", "n_removed", "n_spans", "kept"]
        result = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()]
        assert sorted(result) == sorted(brute(rows, 40))


def test_long_texts_in_parts(monkeypatch):
    rnd = random.Random(3)
    text = bytes(rnd.choice(b"ab\n") for _ in range(5000))
    monkeypatch.setattr(repeated_passages, "PART_BYTES", 700)
    starts = []
    for _, begins, block in repeated_passages._parts([text], 40):
        found, _, place, first, last = find_anchors(block, 40, 8)
        for t, p, a, b in zip(found, place, first, last):
            assert a <= p and p + 8 <= b + 40 and b + 40 <= len(block[t]) and p + 8 <= a + 40 and b <= p
            starts += range(begins[t] + a, begins[t] + b + 1)
    assert sorted(starts) == list(range(5000 - 40 + 1))


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
