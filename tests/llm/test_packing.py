import os
import random
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from churnlens.llm.packing import best_fill, pack, sequences


def test_best_fill_equals_trying_everything():
    rnd = random.Random(2)
    for _ in range(200):
        counts = {rnd.randrange(1, 40): rnd.randrange(1, 4) for _ in range(5)}
        room = rnd.randrange(0, 90)
        sums = [sum(k * n for k, n in zip(counts, take)) for take in product(*[range(c + 1) for c in counts.values()])]
        taken = best_fill(counts, room)
        assert all(n <= counts[k] for k, n in taken.items())
        assert sum(k * n for k, n in taken.items()) == max(s for s in sums if s <= room)


def test_every_token_lies_in_one_place():
    rnd = random.Random(4)
    documents = [(i, np.arange(rnd.choice([1, 5, 900, 1999, 2048, 7000]), dtype="<u4") + i) for i in range(600)]
    whole, lengths = defaultdict(list), []
    for pieces in sequences(iter(documents)):
        lengths.append(sum(len(p.ids) for p in pieces))
        for p in pieces:
            whole[p.doc_id].append((p.start, p.ids))
    for i, ids in documents:
        assert np.array_equal(np.concatenate([x for _, x in sorted(whole[i], key=lambda p: p[0])]), ids)
    assert all(n.bit_count() == 1 and n <= 2048 for n in lengths)
    assert sum(n < 2048 for n in lengths) <= 11


def test_ids_equal_the_tokenizer(spark):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = [None, "", " ", "a", "It's <|endoftext|> here,\n\n  and\tÖl 12345 😀 ​\x00", "été " * 30_000, "x" * 3000,
             "same", "same", "  \n <|endoftext|>\n\n", "١٢٣ ½ ǅ ⁠  　x"]
    rows = [(2**60 + i if i != 3 else None, t, "other") for i, t in enumerate(texts)]
    got = defaultdict(dict)
    places = defaultdict(list)
    for r in pack(spark.createDataFrame(rows, "doc_id long, text string, ids string")).collect():
        assert len(r.ids) == 4 * r.length
        got[r.doc_id][r.start] = np.frombuffer(r.ids, "<u4").tolist()
        places[r.sequence_id].append((r.offset, r.length))
    for i, text, _ in rows:
        want = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert sum((got[i][s] for s in sorted(got[i])), []) == want
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end.bit_count() == 1


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).count() == 0
