import random
import re

import numpy as np
import pytest

from churnlens.llm.license_texts import LICENSES
from churnlens.llm.licenses import NEVER, Scanner, _merged, find_licenses, read_words


def scan(texts):
    scanner, raw = Scanner(LICENSES), [t.encode().lower() for t in texts]
    found = [[] for _ in raw]
    for owner, match in scanner.matches(raw):
        found[owner].append(match)
    return [_merged(own, text) for own, text in zip(found, raw)]


def filler(rnd, n):
    return " ".join(rnd.choice(["the", "license", "under", "of", "größe", "station", "version", "licensed"]) for _ in range(n))


def test_every_wording_is_found_where_it_stands():
    rnd = random.Random(1)
    cases = [(name, text, filler(rnd, rnd.randrange(300)) + "\n") for name, text in LICENSES for _ in range(20)]
    for (name, text, before), got in zip(cases, scan([before + text + "\n" + filler(rnd, 50) for _, text, before in cases])):
        own = [m for m in got if m["license"] == name]
        assert own and own[0]["contained"] == 1.0, (name, text)
        assert own[0]["start"] == len(before) and abs(own[0]["end"] - len(before + text)) <= 2


def test_agrees_with_comparing_every_window():
    rnd = random.Random(2)
    texts = []
    for _ in range(200):
        words = rnd.choice(LICENSES)[1].split()
        for _ in range(rnd.randrange(3)):
            words[rnd.randrange(len(words))] = "changed"
        texts.append(filler(rnd, 30) + " " + " ".join(words) + " " + filler(rnd, 30))
    for text, got in zip(texts, scan(texts)):
        have = read_words([text.encode().lower()])[0].shingles
        want = []
        for name, wording in LICENSES:
            own = read_words([wording.encode().lower()])[0].shingles
            own = np.unique(own[own != NEVER])
            numbers = re.findall(r"[0-9.]*[0-9]", wording)
            if np.isin(own, have).mean() >= 0.8 and all(n in re.findall(r"[0-9.]*[0-9]", text) for n in numbers):
                want.append((name, np.isin(own, have).mean(), set(own) & set(have)))
        best = {n for n, share, own in want if not any(n != m and more > share and own <= other for m, more, other in want)}
        assert {m["license"] for m in got} == best, text


@pytest.mark.parametrize("name, wording", LICENSES)
def test_a_wording_gives_its_own_license_alone(name, wording):
    assert [{m["license"] for m in got} for got in scan([wording, "Note 2: see page 3.\n" + wording + "\n2 files"])] == [{name}] * 2


def test_versions_are_told_apart():
    line = "Licensed under the GNU {}General Public License, version {}."
    cases = {line.format("", "3"): ["GPL-3.0"], line.format("", "2.0"): ["GPL-2.0"], line.format("Lesser ", "2.1"): ["LGPL-2.1"],
             line.format("", "3") + " 2 files. " + line.format("", "3"): ["GPL-3.0"],
             line.format("", "3") + " " + line.format("", "2"): ["GPL-2.0", "GPL-3.0"]}
    assert [sorted({m["license"] for m in got}) for got in scan(list(cases))] == list(cases.values())


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    texts = [None, "", "license", notice, notice, "x " * 200_000 + notice + " ä" * 100_000, notice + " x" * 50 + " " + notice]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, license string")
    got = {r.doc_id: [(m.license, m.start) for m in r.m] for r in df.select("doc_id", find_licenses()("text").alias("m")).collect()}
    assert got == {0: [], 1: [], 2: [], 3: [("MIT", 0)], 4: [("MIT", 0)], 5: [("MIT", 400_000)], 6: [("MIT", 0), ("MIT", 132)]}
    assert df.limit(0).select(find_licenses()("text")).count() == 0
    with pytest.raises(ValueError):
        Scanner([("short", "four words are few")])
