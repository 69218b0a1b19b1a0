import random
import re

from churnlens.llm.decontamination import benchmark_overlap

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, items string, N_HIT int"


def words(text):
    return WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(text, items):
    """Every item window compared with every place of the document."""
    doc, hit, found = words(text), set(), set()
    for item, other in items:
        w = words(other)
        n = min(10, len(w))
        for i in range(len(w) - n + 1 if n else 0):
            for j in range(len(doc) - n + 1):
                if doc[j:j + n] == w[i:i + n]:
                    hit.update(range(j, j + n))
                    found.add(str(item))
    return len(doc), len(hit), sorted(found)


def random_case(seed):
    rnd = random.Random(seed)
    vocabulary = ["the", "Öl", "x", "Eins", "été", "7", "zwei", "of", "and", "to", "Straße", "b2"] + [f"w{i}" for i in range(40)]
    text = lambda n: "".join(rnd.choice(vocabulary) + rnd.choice([" ", " ", "\n", ", ", "-"]) for _ in range(n))
    items = [(i, text(rnd.choice([3, 9, 10, 11, 14, 30, 60]))) for i in range(25)]
    items += [(100, None), (101, ""), (102, "!!"), (3, items[3][1]), (103, items[5][1])]
    docs = [(None, None), (1, ""), (2, "... \x00"), (3, "zzz"), (3, "zzz")]
    for i in range(60):
        t = text(rnd.choice([0, 5, 40, 200]))
        for _ in range(rnd.choice([0, 1, 2])):
            w = (rnd.choice(items)[1] or "").split(" ")
            a = rnd.randrange(len(w))
            t += " " + " ".join(w[a:a + rnd.choice([8, 9, 10, 12, 40])]).upper() + " " + text(rnd.choice([0, 3]))
        docs.append((10 + i, t))
    docs.append((99, text(60_000) + items[8][1]))
    return docs, items


def test_equals_brute_force(spark):
    docs, items = random_case(1)
    got = benchmark_overlap(spark.createDataFrame([(a, b, "kept?", 5) for a, b in docs], SCHEMA),
                            spark.createDataFrame(items, "item_id long, text string"))
    result = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in got.collect()), key=str)
    wanted = sorted(((d or 0, *brute(t, items)) for d, t in docs), key=str)
    assert result == wanted
    assert [c.lower() for c in got.columns].count("n_hit") == 1
    for r in got.collect():
        assert sum(e - s for s, e in r.spans) == r.n_hit


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in benchmark_overlap(docs, items).collect()] == [(3, 0, [])]
    assert benchmark_overlap(docs.limit(0), items).count() == 0
