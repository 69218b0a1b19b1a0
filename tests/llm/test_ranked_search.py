import math
import random
import re
from collections import Counter

import numpy as np

from churnlens.llm.ranked_search import shared_sums, top_documents


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def expected(docs, queries, top=10):
    counts = [(d, Counter(words(t))) for d, t in docs]
    n_docs = sum(bool(c) for _, c in counts)
    n_all = sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    out = []
    for query_id, text in set(queries):
        scores = []
        for doc_id, c in counts:
            m = 10 + 90 * c.total() * n_docs // max(n_all, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t in set(words(text)) if c[t])
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        out += [(query_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(out)


def odd_tables():
    rnd = random.Random(4)
    word = lambda: rnd.choice(["the", "Of", "été", "x1", "ΑΒΓ", "日本語"]) if rnd.random() < 0.5 else f"w{int(rnd.paretovariate(0.6)) % 900}"
    docs = [(i, rnd.choice([" ", "-", "_\n"]).join(word() for _ in range(rnd.choice([1, 5, 40, 300])))) for i in range(250)]
    docs += [(1000 + i, docs[3][1]) for i in range(40)]  # ties
    docs += [(2000, None), (2001, ""), (2002, "?!"), (None, "the w1 w2"), (2003, "the " * 50_000), (2003, "the " * 50_000)]
    shared = [word() for _ in range(12)]
    queries = [(i, " ".join(shared[:rnd.randrange(12)] + [word() for _ in range(rnd.randrange(9))])) for i in range(60)]
    queries += [(100, None), (101, ""), (102, "nowhere"), (103, "The the THE"), (103, "The the THE")]
    return docs, queries


def test_ranking_equals_scoring_every_document(spark):
    docs, queries = odd_tables()
    rows = spark.createDataFrame([(d, t, 7) for d, t in docs], "doc_id long, text string, score int").repartition(4)
    asked = spark.createDataFrame([(q, t, 7) for q, t in queries], "item_id long, text string, doc_id int")
    for group_chars in (1 << 20, 500):
        got = top_documents(rows, asked, group_chars=group_chars)
        assert got.columns == ["item_id", "rank", "doc_id", "score"]
        assert sorted(map(tuple, got.collect())) == expected(docs, queries)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert top_documents(docs.limit(0), asked).count() == 0
    assert top_documents(docs, asked.limit(0)).count() == 0


def test_shared_sets_add_up_to_each_query():
    rnd = random.Random(8)
    common = rnd.sample(range(200), 20)
    queries = [list({*common[:rnd.randrange(1, 20)], *rnd.sample(range(200), rnd.randrange(1, 9))}) for _ in range(80)]
    sums = shared_sums(queries, 200)
    assert len(sums.nodes) < sum(map(len, queries)) * 0.8  # sums are in fact shared
    value = np.zeros(sums.n_nodes, dtype=np.int64)
    value[:200] = 1 << np.arange(200) % 60
    for node, left, right in sums.steps:
        value[node] = value[left] + value[right]
    assert np.add.reduceat(value[sums.nodes], sums.starts).tolist() == [int(value[q].sum()) for q in queries]
