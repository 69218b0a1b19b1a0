import itertools
import random

import numpy as np
import xxhash

from churnlens.llm.components import connected_components, groups_within
from churnlens.llm.golay import codeword_keys
from churnlens.llm.near_duplicates import (DISTANCE, LAYOUT, SEGMENTS, fuzzy_keys,
                                           keep_one_per_group, near_duplicate_groups)


def plain_simhash(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").replace(" ", "\u0001").encode().split()
    words = [w.decode().replace("\u0001", " ") for w in words]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes) > 0)


def groups_of(ids, links):
    """Smallest reachable member of each, by repeated relabelling."""
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def test_codewords_are_shared_within_one_bit():
    words = np.random.default_rng(1).integers(0, 1 << 23, 3000)
    keys = [set(k[k >= 0].tolist()) for k in codeword_keys(words)]
    for bit in range(23):
        for a, b in zip(keys, codeword_keys(words ^ (1 << bit))):
            assert a & set(b.tolist())


def test_layout_covers_every_spread_of_the_distance():
    assert sum(width for _, width in SEGMENTS) == 64
    for spread in itertools.product(range(DISTANCE + 1), repeat=7):
        if sum(spread) == DISTANCE:
            assert any(spread[a] == spread[b] == 0 and spread[c] + spread[d] <= 1 for a, b, c, d in LAYOUT), spread


def test_components_of_chains_and_stars(spark):
    rnd = random.Random(3)
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1001 + i) for i in range(200)]
    loose = [(rnd.randrange(2000, 2300), rnd.randrange(2000, 2300)) for _ in range(150)]
    links = chain + star + loose + [(5, 5)]
    rnd.shuffle(links)
    want = groups_of({x for p in links for x in p}, links)
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {k: v for k, v in want.items() if k in got}
    assert {k for k, v in want.items() if v != k} <= set(got)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_groups_of_random_fingerprints(spark):
    rnd = random.Random(5)
    marks = {0}
    for _ in range(60):
        mark = rnd.getrandbits(64)
        for _ in range(rnd.choice([1, 3, 12])):
            marks.add(mark)
            for bit in rnd.sample(range(64), rnd.choice([1, 2, 4, 5])):
                mark ^= 1 << bit
    signed = [m - (1 << 64 if m >> 63 else 0) for m in marks]
    links = [(a, b) for a, b in itertools.combinations(signed, 2) if ((a ^ b) & (1 << 64) - 1).bit_count() <= DISTANCE]
    want = groups_of(signed, links)
    distinct = spark.createDataFrame([(s,) for s in signed], "fp long")
    got = {r.node: r.component for r in groups_within(distinct, fuzzy_keys("fp"), DISTANCE).collect()}
    same = lambda low: {frozenset(k for k in signed if low.get(k, k) == v) for v in {low.get(k, k) for k in signed}}
    assert same(got) == same(want)
    assert len(links) > 100


def cases():
    rnd = random.Random(7)
    word = lambda: "".join(rnd.choice("abcdeé") for _ in range(rnd.randrange(1, 7)))
    docs = [(1, None), (2, ""), (3, " \n"), (None, "Only three words"), (5, "only THREE words"), (5, "only THREE words"),
            (6, "a b c\td e f"), (7, "x " * 5000)]
    for i in range(40):
        words = [word() for _ in range(rnd.choice([3, 80, 500]))]
        for j in range(rnd.choice([1, 1, 4])):
            docs.append((100 - i * 2 + 1000 * j, " ".join(words)))
            words[rnd.randrange(len(words))] = word()
    return docs


def test_documents_equal_brute_force(spark):
    docs = cases()
    frame = spark.createDataFrame([(a, b, 1, 2) for a, b in docs], "doc_id long, text string, component_id int, _key int")
    marks = [plain_simhash(t) for _, t in docs]
    links = [(i, j) for i, j in itertools.combinations(range(len(docs)), 2) if (marks[i] ^ marks[j]).bit_count() <= 4]
    low = groups_of(range(len(docs)), links)
    smallest = {g: min((docs[i][0] for i in low if low[i] == g and docs[i][0] is not None), default=None) for g in set(low.values())}
    want = sorted(((docs[i][0], f"{marks[i]:016x}", smallest[low[i]]) for i in range(len(docs))), key=str)
    got = near_duplicate_groups(frame)
    assert sorted(((r.doc_id, r.fingerprint, r.component_id) for r in got.collect()), key=str) == want
    kept = keep_one_per_group(frame)
    assert kept.columns == frame.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(smallest.values())


def test_empty_and_group_without_ids(spark):
    docs = spark.createDataFrame([(None, "a b c"), (None, "a b c"), (None, "quite another text here")], "doc_id long, text string")
    assert sorted(r.text for r in keep_one_per_group(docs).collect()) == ["a b c", "quite another text here"]
    assert keep_one_per_group(docs.limit(0)).count() == 0


def test_unrelated_texts_under_one_id_all_stay(spark):
    words = [f"{w}{i}" for i in range(40) for w in ("river", "stone")]
    near = " ".join(words), " ".join(words).upper()
    docs = spark.createDataFrame([(0, "a b c"), (0, "quite another text here"), (0, near[0]), (7, near[1]), (8, "one more")],
                                 "doc_id long, text string")
    assert sorted(r.text for r in keep_one_per_group(docs).collect()) == sorted(
        ["a b c", "quite another text here", near[0], "one more"])


def test_group_without_ids_keeps_one_row(spark):
    words = [f"word{i}" for i in range(3000)]
    texts = [" ".join(words), " ".join(words[:-1] + ["changed"])]
    marks = [plain_simhash(t) for t in texts]
    assert 0 < (marks[0] ^ marks[1]).bit_count() <= DISTANCE
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    assert keep_one_per_group(docs).count() == 1
