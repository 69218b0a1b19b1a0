"""Finds license notices in texts: MinHash bands over overlapping windows, then exact containment.

Texts and templates are compared by their shingles of five words.  Templates are
grouped by size, and every text is read in windows of one and a half times the
group's largest size, each half a size after the last, so that any notice lies
whole in some window.  There, notice and window share at least a quarter of their
shingles.  Each of ``BANDS`` bands holds one minimum hash; that two sets with a
quarter in common agree in none of 32 bands has a probability of 0.75^32 = 0.0001.

For each window that shares a band with a template, the share of the template's
shingles that stand in it is counted exactly, and ``CONTAINED`` of them make a match
if the template's version numbers are among the matched words.  Wordings of related
licenses differ in few words; a match whose words all belong to a better match of
another license is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm import bytehash as bh
from churnlens.llm.license_texts import LICENSES
from churnlens.llm.tables import read_table

SHINGLE = 5
CONTAINED = 0.8
BANDS = 32

NEVER = np.iinfo(np.uint64).max
_random = np.random.default_rng(5)
SHIFTS = _random.integers(0, 2**63, BANDS, dtype=np.uint64)
FACTORS = _random.integers(0, 2**63, BANDS, dtype=np.uint64) | np.uint64(1)

WORD_BYTE = np.zeros(256, dtype=bool)
WORD_BYTE[ord("0"):ord("9") + 1] = WORD_BYTE[ord("a"):ord("z") + 1] = WORD_BYTE[0x80:] = True

#: A version number such as 2 or 2.1, from its first digit; years and other long numbers are none.
VERSION = re.compile(rb"(?<![0-9]\.)[0-9]{1,2}(?:\.[0-9]{1,2})*(?![0-9a-z])")

MATCHES = "array<struct<license: string, contained: double, start: bigint, end: bigint>>"


class Template(NamedTuple):
    license: str
    shingles: np.ndarray
    versions: frozenset[bytes]


class Match(NamedTuple):
    license: str
    contained: float
    #: First and last byte in the text.
    start: int
    end: int
    #: Places of the matched shingles, counted in words.
    places: np.ndarray


class Words(NamedTuple):
    """Words of several lower-cased texts: where each begins and ends, its text, and the hash of the shingle it begins."""
    starts: np.ndarray
    ends: np.ndarray
    owner: np.ndarray
    shingles: np.ndarray


def read_words(texts: list[bytes]) -> tuple[Words, np.ndarray]:
    """The words of the texts, and where each text begins.  No shingle crosses from one text to the next."""
    data, begin = bh.joined(texts)
    starts, ends = bh.runs(WORD_BYTE[data])
    owner = np.searchsorted(begin, starts, side="right") - 1
    codes = bh.range_hashes(bh.prefix_sums(bh.BYTE_CODES[data]), starts, ends)
    shingles = np.full(len(starts), NEVER)
    whole = bh.window_hashes(bh.prefix_sums(codes), SHINGLE)
    inside = owner[:len(whole)] == owner[SHINGLE - 1:SHINGLE - 1 + len(whole)]
    shingles[:len(whole)][inside] = whole[inside]
    return Words(starts, ends, owner, shingles), begin


def versions_at(text: bytes, starts: np.ndarray) -> frozenset[bytes]:
    """Version numbers that begin at the given bytes, without zeros at their end."""
    found = (VERSION.match(text, at) for at in starts.tolist() if text[at:at + 1].isdigit())
    return frozenset(re.sub(rb"(\.0+)+$", b"", m[0]) for m in found if m)


def minimum_hashes(shingles: np.ndarray, band: int, unit: int) -> np.ndarray:
    """The band's smallest hash in every ``unit`` consecutive shingles."""
    hashes = (shingles ^ SHIFTS[band]) * FACTORS[band]
    hashes[shingles == NEVER] = NEVER
    return np.minimum.reduceat(hashes, np.arange(0, len(hashes), unit)) if unit > 1 else hashes


class Scanner:
    """Templates with their band values, ready to be looked up."""

    def __init__(self, templates: Sequence[tuple[str, str]]) -> None:
        self.by_size: dict[int, list[Template]] = defaultdict(list)
        for name, text in templates:
            raw = text.encode().lower()
            words, begin = read_words([raw])
            shingles = np.unique(words.shingles)
            shingles = shingles[shingles != NEVER]
            if not len(shingles):
                raise ValueError(f"a notice of {name} has fewer than {SHINGLE} words")
            self.by_size[1 << int(len(shingles) - 1).bit_length()].append(
                Template(name, shingles, versions_at(raw, words.starts - begin[0])))
        #: For each size and band: a bit table of the templates' values, the values, and whose they are.
        self.bands = {}
        for size, group in self.by_size.items():
            for band in range(BANDS):
                values = np.array([minimum_hashes(t.shingles, band, len(t.shingles)).min() for t in group])
                table = np.zeros(1 << 16, dtype=bool)
                table[values >> np.uint64(48)] = True
                self.bands[size, band] = table, values

    def windows(self, words: Words) -> set[tuple[int, int, int, int]]:
        """Windows that share a band with a template: size, template, first and last shingle."""
        found = set()
        n = len(words.shingles)
        for size in self.by_size if n else ():
            unit = max(1, size // 2)
            for band in range(BANDS):
                low = minimum_hashes(words.shingles, band, unit)
                low = np.append(low, [NEVER, NEVER])
                window = np.minimum(np.minimum(low[:-2], low[1:-1]), low[2:]) if size > 1 else low[:-2]
                table, values = self.bands[size, band]
                for i in np.flatnonzero(table[window >> np.uint64(48)]).tolist():
                    for t in np.flatnonzero(values == window[i]).tolist():
                        found.add((size, t, i * unit, min(n, (i + 3) * unit if size > 1 else i + 1)))
        return found

    def matches(self, texts: list[bytes]) -> Iterator[tuple[int, Match]]:
        """Text and match of each notice; windows may report one twice."""
        words, begin = read_words(texts)
        for size, t, first, last in self.windows(words):
            template = self.by_size[size][t]
            places = first + np.flatnonzero(np.isin(words.shingles[first:last], template.shingles))
            for owner in np.unique(words.owner[places]).tolist():
                own = places[words.owner[places] == owner]
                share = len(np.unique(words.shingles[own])) / len(template.shingles)
                if share < CONTAINED:
                    continue
                starts = words.starts[np.unique(own[:, None] + np.arange(SHINGLE))] - begin[owner]
                if template.versions <= versions_at(texts[owner], starts):
                    yield owner, Match(template.license, share, int(starts[0]), int(words.ends[own[-1] + SHINGLE - 1] - begin[owner]), own)


def _best(found: list[Match]) -> list[Match]:
    """``found`` without matches whose words all belong to a better match of another license."""
    found = sorted(found, key=attrgetter("start"))
    longest = max((m.end - m.start for m in found), default=0)

    def around(m: Match) -> list[Match]:
        """Matches that start early enough to hold ``m``, and late enough to reach its end."""
        return found[bisect_left(found, m.end - longest, key=attrgetter("start")):bisect_right(found, m.start, key=attrgetter("start"))]

    return [m for m in found if not any(
        o.license != m.license and o.contained > m.contained and o.start <= m.start and m.end <= o.end
        and np.isin(m.places, o.places).all() for o in around(m))]


def _merged(found: list[Match], text: bytes) -> list[dict]:
    """Overlapping matches of one license as one, with places in code points."""
    rows: list[dict] = []
    for name, share, start, end, _ in sorted(_best(found), key=lambda x: (x.license, x.start, x.end)):
        if rows and rows[-1]["license"] == name and start < rows[-1]["end"]:
            rows[-1]["end"] = max(end, rows[-1]["end"])
            rows[-1]["contained"] = max(share, rows[-1]["contained"])
        else:
            rows.append({"license": name, "contained": share, "start": start, "end": end})
    for r in rows:
        r["start"], r["end"] = (len(text[:r[k]].decode()) for k in ("start", "end"))
    return sorted(rows, key=lambda r: (r["start"], r["license"]))


def find_licenses(templates: Sequence[tuple[str, str]] = tuple(LICENSES)):
    """Column function: the license notices of a text, by place.

    ``templates`` are (license, wording) pairs of at least five words; they travel
    to the executors, so they should be a list that people keep, not a table that
    grows.  Null and empty texts have no notices.  Overlapping wordings of one
    license, and its repeats within one window, are one notice; of different licenses
    that match the same words, the best match is reported.
    """
    templates = list(templates)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scanner = Scanner(templates)
        for texts in batches:
            raw = [(t or "").encode().lower() for t in texts]
            found: list[list] = [[] for _ in raw]
            for first, part in bh.blocks(raw):
                for owner, match in scanner.matches(part):
                    found[first + owner].append(match)
            yield pd.Series([_merged(own, text) for own, text in zip(found, raw)], dtype=object)

    return F.pandas_udf(find, MATCHES).asNondeterministic()


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: the licenses it names, the best match, and where each notice stands (license:start:end)."""
    found = read_table(spark, folder, "documents").select("doc_id", find_licenses()("text").alias("m"))
    written = F.transform("m", lambda x: F.concat_ws(":", x["license"], x["start"], x["end"]))
    return found.select("doc_id", F.size("m").cast("bigint").alias("n_notices"),
                        F.array_join(F.array_sort(F.array_distinct("m.license")), ",").alias("licenses"),
                        F.coalesce(F.array_max("m.contained"), F.lit(0.0)).alias("contained"),
                        F.array_join(written, ",").alias("spans"))
