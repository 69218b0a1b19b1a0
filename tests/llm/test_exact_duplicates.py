import hashlib
import re
from collections import defaultdict

from pyspark.sql import functions as F

from churnlens.llm.exact_duplicates import directory, equal_texts


def plain(text):
    return re.sub(r"[\x20\x09-\x0D]", "", text or "")


def expected(docs):
    groups = defaultdict(list)
    for doc_id, text in docs:
        groups[plain(text)].append((-len(text or ""), doc_id is None, doc_id or 0, doc_id))
    out = []
    for doc_id, text in docs:
        same = groups[plain(text)]
        keep = min(same)[3]
        out.append((doc_id, keep, len(same), doc_id == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    return sorted(out, key=str)


def odd_documents():
    docs = [(1, None), (2, ""), (3, " \n\t"), (4, "a b"), (5, "ab"), (6, "ab"), (7, "a\x0bb "), (8, "A b"), (9, "a b"),
            (None, "only text without an id"), (None, "c d"), (10, "cd"), (11, "x" * 100_000), (12, "x " * 100_000), (13, "\x00"),
            (14, "é"), (15, "é")]
    docs += [(100 + i, "one text with very many copies" + " " * (i % 3)) for i in range(400)]
    return docs + [(1000 + i, f"text {i // 2}") for i in range(300)]


def test_groups_equal_plain_grouping(spark):
    docs = odd_documents()
    frame = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, hash int, bucket string")
    for bucket_rows in (4096, 64):  # with the small buckets the copied text is a common one
        got = equal_texts(frame.repartition(5), bucket_rows=bucket_rows)
        assert sorted(map(tuple, got.collect()), key=str) == expected(docs)


def test_empty_table(spark):
    assert equal_texts(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_directory_splits_only_full_buckets(spark):
    crowded = [((i << 40) - (1 << 63), 1) for i in range(1000)]  # share their first 14 bits
    spread = [((i << 58) - (1 << 63), 1) for i in range(1, 64)]
    keys = spark.createDataFrame(crowded + spread, "hash long, n long")
    depth = 16
    found = {r.slot: r.bucket for r in directory(keys, depth, 100).collect()}
    rows = defaultdict(int)
    for h, n in crowded + spread:
        slot = (h % (1 << 64)) >> (64 - depth)
        bucket = found[slot]
        bits = bucket.bit_length() - 1
        assert slot >> (depth - bits) == bucket - (1 << bits)  # the bucket's bits lead the hash
        rows[bucket] += n
    for bucket, n in rows.items():
        assert n <= 100 or bucket.bit_length() - 1 == depth
        parent = sum(m for b, m in rows.items() if bin(b)[2:].startswith(bin(bucket)[2:-1]))
        assert bucket == 1 or parent > 100  # no bucket was split without need
    assert directory(keys.where(F.lit(False)), depth).count() == 0
