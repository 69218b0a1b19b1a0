"""Finds credentials in text: fixed rules, plus a small character network for what they miss.

The rules find assignments to password-like names, access-key ids and long
hexadecimal runs.  Every other long token with a digit is a candidate, and so is
what the rules leave of a token.  A convolutional network reads its characters and
those around it, of long ones window by window; it is trained on
findings labelled by the rules, each also shown in another finding's
surroundings, so that it knows a secret without the name before it, and secrets
also as a part of other tokens.  Every distinct finding takes part: shares of
them are learned from side by side, and after each pass the weights are averaged.
Scores are calibrated on a quarter of the findings kept aside, and the threshold
is the highest that still catches ``RECALL`` of the secrets among them.
"""

from __future__ import annotations

import itertools
import re
import string
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import read_table, small_batches, stored

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "network")

TOKEN_LETTERS = string.ascii_letters + string.digits + "+/_.=-"
SHORTEST = 16
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{%d,}" % SHORTEST)
#: Characters of a candidate and on either side of it that the network reads at a time.
INSIDE, AROUND = 40, 16
LENGTH = INSIDE + 2 * AROUND

#: Findings in a share, on average.
SHARE = 8192
#: Sizes of the network: numbers that stand for a character, characters a filter sees, and filters.
SIZE, WIDTH, FILTERS = 8, 5, 24
SHAPES = [(256, SIZE), (WIDTH * SIZE, FILTERS), (FILTERS,), (FILTERS + 1,)]
PASSES, SEED = 12, 7
RECALL = 0.98
#: Fewer secrets than this teach nothing; only the rules are used then.
LEAST_SECRETS = 10

PLACEHOLDER = "[SECRET]"
SPANS = "array<struct<kind: string, start: bigint, end: bigint>>"


class Network(NamedTuple):
    letters: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    #: Scale and shift that turn the output into a calibrated log-odds.
    calibration: np.ndarray
    threshold: float


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Start, kind (a place in ``KINDS``) and end of what the rules find, in order."""
    found = []
    low = text.lower()
    if any(name in low for name in NAMES) or "İ" in text:
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def candidates(text: str, rules: Sequence[tuple[int, int, int]] = ()) -> list[tuple[int, int]]:
    """Spans of long tokens with a digit; of a token that overlaps ``rules`` (as from ``rule_spans``), the long parts outside."""
    if not re.search("[0-9]", text):
        return []
    parts, first = [], 0
    for m in CANDIDATE.finditer(text):
        start, end = m.span()
        while first < len(rules) and rules[first][2] <= start:
            first += 1
        for a, _, b in itertools.takewhile(lambda rule: rule[0] < end, itertools.islice(rules, first, None)):
            parts.append((start, a))
            start = max(start, b)
        parts.append((start, end))
    return [(a, b) for a, b in parts if b - a >= SHORTEST and re.search("[0-9]", text[a:b])]


def windows(start: int, end: int) -> list[tuple[int, int]]:
    """Stretches of ``INSIDE`` characters that cover a candidate, each half over the one before; a short one whole."""
    if end - start <= INSIDE:
        return [(start, end)]
    return [(a, a + INSIDE) for a in [*range(start, end - INSIDE, INSIDE // 2), end - INSIDE]]


def surroundings(text: str, start: int, end: int) -> np.ndarray:
    """Character codes around and inside a candidate; codes inside are 128 higher.

    Of more than ``INSIDE`` characters, only the last count as inside.
    """
    start = max(start, end - INSIDE)
    codes = lambda s: np.minimum(np.frombuffer(s.encode("utf-32-le"), "<u4"), 127).astype(np.uint8)
    row = np.zeros(LENGTH, dtype=np.uint8)
    before, after = codes(text[max(0, start - AROUND):start]), codes(text[end:end + AROUND])
    inside = text[start:end]
    row[AROUND - len(before):AROUND] = before
    row[AROUND:AROUND + len(inside)] = codes(inside) + 128
    row[AROUND + len(inside):AROUND + len(inside) + len(after)] = after
    return row


def _patches(network: Network, rows: np.ndarray) -> np.ndarray:
    """Embedded characters of each stretch that the filters look at."""
    width = network.filters.shape[0] // network.letters.shape[1]
    seen = np.lib.stride_tricks.sliding_window_view(rows, width, axis=1)
    return network.letters[seen].reshape(*seen.shape[:2], -1)


def outputs(network: Network, rows: np.ndarray) -> np.ndarray:
    """Uncalibrated log-odds: the strongest answer of each filter, weighted."""
    parts = [np.maximum(_patches(network, part) @ network.filters + network.bias, 0).max(axis=1) @ network.output[1:]
             + network.output[0] for part in np.array_split(rows, len(rows) // 2000 + 1)]
    return np.concatenate(parts)


def probabilities(network: Network, rows: np.ndarray) -> np.ndarray:
    """Calibrated probability that each candidate is a secret."""
    scale, shift = network.calibration
    return 1 / (1 + np.exp(-np.clip(scale * outputs(network, rows) + shift, -30, 30)))


def _network(state: np.ndarray) -> Network:
    """The uncalibrated network whose weights are the first row of ``state``."""
    return Network(*_parts(state[0]), np.array([1.0, 0.0]), 0.5)


def _parts(numbers: np.ndarray) -> list[np.ndarray]:
    """Views of the numbers in the shapes of the weights."""
    ends = np.cumsum([np.prod(shape) for shape in SHAPES])
    return [part.reshape(shape) for part, shape in zip(np.split(numbers, ends[:-1]), SHAPES)]


def _untrained() -> np.ndarray:
    """Random weights, and below them the two running means that Adam keeps of their slopes."""
    rnd = np.random.default_rng(SEED)
    weights = [rnd.normal(0, 0.5, SHAPES[0]), rnd.normal(0, 0.2, SHAPES[1]), np.zeros(FILTERS), np.append(0, rnd.normal(0, 0.2, FILTERS))]
    numbers = np.concatenate([w.ravel() for w in weights])
    return np.stack([numbers, np.zeros_like(numbers), np.zeros_like(numbers)])


def _one_pass(state: np.ndarray, rows: np.ndarray, labels: np.ndarray, secrets: float, done: int) -> np.ndarray:
    """``state`` after one more pass over the rows; ``secrets`` is their part of all findings, ``done`` counts the passes before."""
    state = state.copy()
    weights, first, second = map(_parts, state)
    balance = np.where(labels > 0, 0.5 / max(secrets, 1e-6), 0.5 / max(1 - secrets, 1e-6))
    batches = np.array_split(np.random.default_rng([SEED, done]).permutation(len(rows)), max(1, len(rows) // 128))
    for step, batch in enumerate(batches, done * len(batches) + 1):
        patches = _patches(_network(state), rows[batch])
        answers = patches @ weights[1] + weights[2]
        best = answers.argmax(axis=1)
        top = np.maximum(np.take_along_axis(answers, best[:, None], axis=1)[:, 0], 0)
        odds = top @ weights[3][1:] + weights[3][0]
        error = (1 / (1 + np.exp(-odds)) - labels[batch]) * balance[batch] / len(batch)
        back = error[:, None] * weights[3][1:] * (top > 0)
        chosen = patches[np.arange(len(batch))[:, None], best]
        to_letters = (back[:, :, None] * weights[1].T).reshape(-1, SIZE)
        letters = np.zeros_like(weights[0])
        places = rows[batch][np.arange(len(batch))[:, None, None], best[:, :, None] + np.arange(WIDTH)]
        np.add.at(letters, places.ravel(), to_letters)
        slopes = [letters, np.einsum("nf,nfd->df", back, chosen), back.sum(axis=0), np.append(error.sum(), top.T @ error)]
        for w, m, v, g in zip(weights, first, second, slopes):  # Adam
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    return state


def _kept_aside(n: int) -> np.ndarray:
    """True for a random quarter of ``n`` rows."""
    return np.random.default_rng(SEED).permutation(n) < n // 4


def fit(rows: np.ndarray, labels: np.ndarray) -> Network:
    """Train on three quarters of one share of findings; calibrate and set the threshold on the rest."""
    aside, state = _kept_aside(len(rows)), _untrained()
    for done in range(PASSES):
        state = _one_pass(state, rows[~aside], labels[~aside], labels.mean(), done)
    network = _network(state)
    return _calibrated(network, outputs(network, rows[aside]), labels[aside], np.ones(aside.sum()))


def _calibrated(network: Network, odds: np.ndarray, labels: np.ndarray, counts: np.ndarray) -> Network:
    """``network`` with the scale and shift of log-odds that fit the labels best, and its threshold.

    Each of the odds stands for ``counts`` findings.  This is Platt's method with its softened labels.
    """
    x = np.column_stack([odds, np.ones(len(odds))])
    bad, good = counts @ labels, counts @ (1 - labels)
    target = np.where(labels > 0, (bad + 1) / (bad + 2), 1 / (good + 2))
    w = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.clip(np.linalg.solve((x * (counts * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (counts * (p - target))), -1, 1)
    p, n = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))[labels > 0], counts[labels > 0]
    order = np.argsort(p)
    at = np.searchsorted(np.cumsum(n[order]), int(bad * (1 - RECALL)), side="right")
    return network._replace(calibration=w, threshold=float(p[order][at]) if bad else 1.0)


def _finding(text: str, start: int, end: int) -> tuple[int, bytes]:
    """A hash of a finding with what stands around it, and the network's view of it."""
    start = max(start, end - INSIDE)
    seen = f"{start - max(0, start - AROUND)} {end - start} {text[max(0, start - AROUND):end + AROUND]}"
    return xxhash.xxh64_intdigest(seen.encode()) >> 1, surroundings(text, start, end).tobytes()


def _labelled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """All findings in one part of the texts: the network's view of them, and 1 if the rules call them a secret."""
    for batch in batches:
        found = (finding for text in batch["text"] if text for finding in _findings_of(text))
        while part := list(itertools.islice(found, 20_000)):
            yield pd.DataFrame(list(dict.fromkeys(part)), columns=["mark", "view", "secret"])


def _findings_of(text: str) -> Iterator[tuple[int, bytes, int]]:
    rules = rule_spans(text)
    for _, kind, end in rules:
        first = max(0, end - INSIDE)  # no more of a finding is looked at
        start = first + len(text[first:end].rstrip(TOKEN_LETTERS))  # without the name before it
        yield *_finding(text, start, end), 1
    starts, reach = [a for a, _, _ in rules], list(itertools.accumulate((b for _, _, b in rules), max))
    for start, end in candidates(text):
        before = bisect_left(starts, end)
        if not before or reach[before - 1] <= start:  # beside a secret there may be another
            for window in windows(start, end):
                yield *_finding(text, *window), 0


def _inside_others(secrets: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Views of each secret as a part of some other long token."""
    rnd = np.random.default_rng(5)
    rows = others[rnd.integers(0, len(others), len(secrets))]
    for row, secret in zip(rows, secrets):
        letters = secret[secret >= 128]
        start = AROUND + rnd.integers(0, INSIDE - len(letters) + 1)
        row[start:start + len(letters)] = letters
    return rows


def _examples(found: pd.DataFrame) -> pd.DataFrame:
    """The findings of one share as they are, in other surroundings, and secrets inside other tokens; a quarter is kept aside."""
    found = found.sort_values(["mark", "secret", "view"])
    labels, views = found["secret"].to_numpy(), _views(found)
    moved = views.copy()
    other = views[np.random.default_rng(3).permutation(len(views))]
    moved[:, :AROUND] = np.where(other[:, :AROUND] < 128, other[:, :AROUND], 32)
    hidden = _inside_others(views[labels > 0], views[labels == 0]) if not labels.all() else views[:0]
    rows = np.concatenate([views, moved, hidden])
    return pd.DataFrame({"share": found["share"].iloc[0], "nth": np.arange(len(rows)), "view": [row.tobytes() for row in rows],
                         "secret": np.concatenate([labels, labels, np.ones(len(hidden), dtype=labels.dtype)]), "aside": _kept_aside(len(rows))})


def _views(rows: pd.DataFrame) -> np.ndarray:
    return np.frombuffer(b"".join(rows["view"]), np.uint8).reshape(-1, LENGTH)


def _learner(state: np.ndarray, secrets: float, done: int):
    """One more pass over the examples of a share."""
    def learned(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("nth")
        after = _one_pass(state, _views(rows), rows["secret"].to_numpy(float), secrets, done)
        return pd.DataFrame({"share": rows["share"].iloc[:1].to_numpy(), "n": len(rows), "state": [after.tobytes()]})

    return learned


def train(docs: DataFrame, text: str = "text") -> Network | None:
    """Learn from every distinct finding in all documents; None if they hold too few secrets."""
    found = stored(docs.select(F.col(text).alias("text")).mapInPandas(_labelled, "mark long, view binary, secret int").distinct(),
                   "labelled_findings")
    n = {r["secret"]: r["count"] for r in found.groupBy("secret").count().collect()}
    if n.get(1, 0) < LEAST_SECRETS or not n.get(0):
        return None
    shares = -(-sum(n.values()) // SHARE)
    share = F.pmod("mark", F.lit(shares)).cast("int")
    examples = stored(found.withColumn("share", share).repartition(shares, "share").groupBy("share").applyInPandas(
        _examples, "share int, nth int, view binary, secret int, aside boolean"), "secret_examples")
    secrets = 3 * n[1] / (3 * n[1] + 2 * n[0])

    state = _untrained()
    for done in range(PASSES):
        parts = (examples.where("not aside").repartition(shares, "share").groupBy("share")
                 .applyInPandas(_learner(state, secrets, done), "share int, n long, state binary").orderBy("share").collect())
        state = np.average([np.frombuffer(r["state"]).reshape(state.shape) for r in parts], axis=0, weights=[r["n"] for r in parts])
    network = _network(state)

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield pd.DataFrame({"odds": np.floor(outputs(network, _views(rows)) * 100) / 100, "secret": rows["secret"]})

    counts = (examples.where("aside").select("view", "secret").mapInPandas(scored, "odds double, secret int")
              .groupBy("odds", "secret").count().orderBy("odds", "secret").toPandas())
    return _calibrated(network, *(counts[c].to_numpy(float) for c in ("odds", "secret", "count")))


def _spans(texts: pd.Series, network: Network | None) -> list[list[tuple[int, int, int]]]:
    """Start, kind and end of all secrets of each text, in order."""
    spans = [rule_spans(t) if t else [] for t in texts]
    if network is not None:
        more = [(i, start, end) for i, t in enumerate(texts) if t for start, end in candidates(t, spans[i])]
        seen = ((k, texts.iloc[i], *window) for k, (i, start, end) in enumerate(more) for window in windows(start, end))
        highest = np.zeros(len(more))
        while part := list(itertools.islice(seen, 2000)):
            views = np.array([surroundings(text, start, end) for _, text, start, end in part])
            np.maximum.at(highest, [k for k, *_ in part], probabilities(network, views))
        for (i, start, end), p in zip(more, highest):
            if p >= network.threshold:
                spans[i].append((start, 3, end))
    return [sorted(own) for own in spans]


def find_secrets(spark: SparkSession, network: Network | None):
    """Column function: all secrets of a text as (kind, start, end) in code points, by start and then kind.

    Kinds are ``assign``, ``access`` and ``hex`` for the rules and ``network`` for
    further tokens, which never overlap what the rules found.  Null has none.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(network)

    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in own]
                             for own in _spans(texts, shared.value)], dtype=object)

    return F.pandas_udf(find, SPANS).asNondeterministic()


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """The text with every secret replaced by ``PLACEHOLDER``; of overlapping secrets, their union."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with secrets in the text column replaced; rows without any stay as they are."""
    small_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(train(docs, text))

    def clean(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([redact(t, own) if own else t for t, own in zip(texts, _spans(texts, shared.value))], dtype=object)

    return docs.withColumn(text, F.pandas_udf(clean, "string").asNondeterministic()(text))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets each rule found, a digest of those, and the spans of all secrets."""
    docs = read_table(spark, folder, "documents")
    found = docs.select("doc_id", find_secrets(spark, train(docs))("text").alias("s"))
    count = lambda kind: F.size(F.filter("s", lambda x: x["kind"] == kind)).cast("bigint")
    written = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(written(F.filter("s", lambda x: x["kind"] != "network")), 256).alias("base_sha256"),
                        written(F.col("s")).alias("spans"))
