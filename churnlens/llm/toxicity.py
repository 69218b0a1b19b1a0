"""Toxicity scores from a weighted lexicon, matched in text whose disguises are folded away.

Look-alike letters and digits that stand for letters are folded to plain letters.
An Aho-Corasick automaton then finds all lexicon entries in one pass; hits inside
an exception phrase don't count.  The weights of the hits, by themselves and in
proportion to the text's length, give the score through a logistic model.

Entries are words or word beginnings that stand far more often in documents
labelled toxic; their weights are the logarithm of that ratio.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import accumulate
from operator import itemgetter
from typing import NamedTuple

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlens.llm.tables import held_out, read_table, stored

#: Labelled documents to learn from, about, half of them toxic if there are so many; a hash of the id picks them.
TRAINING_DOCUMENTS = 20_000
#: An entry stands in this many toxic documents at least, and is this many times as frequent there.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 8.0
#: Lengths of word beginnings that can become entries.
STEMS = (4, 5, 6, 7)
#: Harmless phrases that contain words often meant as insults.
EXCEPTIONS = ("class clown", "clown fish", "trash bag", "trash bin", "trash can", "trash collection", "pond scum")

#: Cyrillic and Greek letters, digits and signs, each above the Latin letter it is taken for.
DISGUISES = str.maketrans("абвеіјкмнорсѕтухαβεικνορτυχ0134578@$",
                          "abbeijkmhopcstyxabeikvoptuxoieastbas")
BETWEEN_WORDS = re.compile(r"[\W_]+")


class Model(NamedTuple):
    #: Weight of each entry: " word " or " beginning".
    lexicon: dict[str, float]
    #: Intercept, weight of the hits' sum, and weight of their share of the text.
    logistic: np.ndarray


def fold(text: str | None) -> str:
    """Lower-cased words with disguises undone, one blank around each."""
    return " " + BETWEEN_WORDS.sub(" ", (text or "").lower().translate(DISGUISES)).strip() + " "


def _entries(folded: str) -> set[str]:
    words = set(folded.split())
    return {f" {w} " for w in words if len(w) <= 30} | {" " + w[:n] for w in words for n in STEMS if len(w) >= n}


def _automaton(lexicon: dict[str, float], exceptions: Iterable[str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for entry, weight in lexicon.items():
        automaton.add_word(entry, (len(entry), weight))
    for phrase in map(fold, exceptions):
        automaton.add_word(phrase, (len(phrase), None))
    automaton.make_automaton()
    return automaton


def hit_features(automaton: ahocorasick.Automaton, text: str | None) -> tuple[float, float]:
    """Sum of the weights of all hits outside exception phrases (its logarithm, from 0), and that sum per 100 words.

    Of several entries that hit one word, the highest weight counts.
    """
    folded = fold(text)
    if not len(automaton):
        return 0.0, 0.0
    found = [(end - length + 1, end, weight) for end, (length, weight) in automaton.iter(folded)]
    harmless = sorted((a, b) for a, b, weight in found if weight is None)
    reach = list(accumulate((b for _, b in harmless), max))
    words: dict[int, float] = {}
    for a, b, weight in found:
        before = bisect_right(harmless, a, key=itemgetter(0))  # phrases that start at the entry or earlier
        if weight is not None and not (before and b <= reach[before - 1]):
            words[a] = max(weight, words.get(a, 0.0))
    total = sum(words.values())
    return float(np.log1p(total)), float(np.log1p(100 * total / max(20, folded.count(" ") - 1)))


def _logistic(features: np.ndarray, labels: np.ndarray, ridge: float = 0.01) -> np.ndarray:
    """Ridge-penalised logistic regression by Newton steps."""
    x = np.column_stack([np.ones(len(features)), features])
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (labels - p) - ridge * w)
        w += np.clip(step, -3, 3)
    return w


def train(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic",
          exceptions: Iterable[str] = EXCEPTIONS) -> Model:
    """Learn lexicon and score from about ``TRAINING_DOCUMENTS`` of the labelled documents, all if there are fewer.

    A document labelled more than once counts as toxic if any label says so; null
    labels and ids are left out.  Without toxic documents every score is low.
    Toxic and other documents are drawn separately, so that rare ones are learned
    from too; the intercept is then set to their true shares.
    """
    known = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).groupBy(F.col(doc_id).alias("_id")).agg(
        F.max(label).alias("toxic"))
    is_toxic = F.col("toxic") > 0
    labelled = {r["bad"]: r["n"] for r in known.groupBy(is_toxic.alias("bad")).agg(F.count("*").alias("n")).collect()}
    half = TRAINING_DOCUMENTS // 2
    share = {bad: min(1.0, max(half, TRAINING_DOCUMENTS - labelled.get(not bad, 0)) / max(1, labelled.get(bad, 0)))
             for bad in (True, False)}
    drawn = F.pmod(F.xxhash64("_id"), F.lit(1_000_000_000)) < F.when(is_toxic, share[True] * 1e9).otherwise(share[False] * 1e9)
    picked = stored(known.where(drawn), "toxicity_labels")
    rows = stored(docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("text")).join(picked, "_id"), "toxicity_texts")

    def entries(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([list(_entries(fold(t))) for t in texts], dtype=object)

    sizes = {r["toxic"] > 0: r["n"] for r in rows.groupBy((F.col("toxic") > 0).cast("int").alias("toxic"))
             .agg(F.count("*").alias("n")).collect()}
    bad, good = sizes.get(True, 0), sizes.get(False, 0)
    if not bad:
        return Model({}, np.array([-6.0, 0.0, 0.0]))
    counts = (rows.select((F.col("toxic") > 0).alias("bad"), F.explode(F.pandas_udf(entries, "array<string>")("text")).alias("entry"))
              .groupBy("entry").agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")))
    ratio = ((F.col("bad") + 0.5) / (bad + 1)) / ((F.col("good") + 0.5) / (good + 1))
    top = (counts.where(F.col("bad") >= LEAST_DOCUMENTS).withColumn("ratio", ratio).where(F.col("ratio") >= LEAST_RATIO)
           .orderBy(F.desc(F.col("bad") * F.log("ratio")), F.desc(F.length("entry")), "entry").collect())
    lexicon: dict[str, float] = {}
    for r in top:  # an entry is needed unless one that tells more hits all its words
        if not any(r["entry"][:n] in lexicon for n in range(1, len(r["entry"]) + 1)):
            lexicon[r["entry"]] = float(np.log(r["ratio"]))

    def features(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = _automaton(lexicon, exceptions)
        for texts in batches:
            yield pd.DataFrame([hit_features(automaton, t) for t in texts], columns=["total", "density"])

    measured = rows.select("toxic", F.pandas_udf(features, "total double, density double")("text").alias("f")).select(
        "toxic", "f.total", "f.density").toPandas()
    logistic = _logistic(measured[["total", "density"]].to_numpy(), (measured["toxic"] > 0).to_numpy(float))
    logistic[0] -= np.log(share[True] / share[False])
    return Model(lexicon, logistic)


def toxicity(model: Model, exceptions: Iterable[str] = EXCEPTIONS):
    """Column function: the probability that a text is toxic; null counts as empty."""
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = _automaton(model.lexicon, exceptions)
        for texts in batches:
            x = np.array([(1.0, *hit_features(automaton, t)) for t in texts]).reshape(-1, 3)
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ model.logistic, -30, 30))))

    return F.pandas_udf(score, "double").asNondeterministic()


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: toxicity score and decision, learned from the labels not held out."""
    docs = read_table(spark, folder, "documents")
    outside = ~held_out(F.col("doc_id"))
    model = train(docs.where(outside), read_table(spark, folder, "labels").where(outside))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
