"""Language identification by unigram models whose segmentations are summed out.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to write it as pieces, found by the
forward algorithm; a text's is the product over its words.  Piece probabilities
are learned by expectation maximisation on the words of labelled documents.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from churnlens.llm import bytehash as bh
from churnlens.llm.tables import held_out, read_table, small_batches
from churnlens.llm.tokenizer import tokenizer_folder

UNKNOWN = "und"
#: Documents to learn from, for each language; a hash of the id picks them.
TRAINING_DOCUMENTS = 2000
#: Most frequent words of those documents that are learned from; of equally frequent ones, a hash picks.
TRAINING_WORDS = 20_000
ROUNDS = 4
#: Words of more bytes are learned from and scored in parts of this length.
LONGEST_WORD = 32
#: Share of probability spread evenly, so that no piece is impossible.
SMOOTHING = 1e-3
#: Bytes of text whose distinct words are scored together.
BLOCK_BYTES = 1 << 20

LETTER_BYTE = np.zeros(256, dtype=bool)
LETTER_BYTE[ord("a"):ord("z") + 1] = LETTER_BYTE[0x80:] = True


class Model(NamedTuple):
    languages: list[str]
    #: Sorted codes of the pieces (see ``piece_codes``) and their probabilities by language.
    pieces: np.ndarray
    probabilities: np.ndarray


def vocabulary_pieces(folder: str) -> list[bytes]:
    """All pieces of letters in the vocabulary, and every letter byte; a blank marks the start of a word."""
    allowed = set(np.flatnonzero(LETTER_BYTE).tolist())
    with open(os.path.join(folder, "byte_bpe_multi_50k.tiktoken"), "rb") as file:
        pieces = {base64.b64decode(line.split()[0]) for line in file}
    return sorted({p for p in pieces if p == b" " or allowed.issuperset(p.removeprefix(b" "))} | {bytes([b]) for b in allowed})


def _longer(code: np.ndarray, byte: np.ndarray, length: int) -> np.ndarray:
    """Codes of pieces of ``length`` bytes, from those without their first byte."""
    return code + bh.BYTE_CODES[byte] * np.uint64(pow(bh.BASE, length, 2**64))


def piece_codes(pieces: list[bytes]) -> np.ndarray:
    """Sorted 64-bit hashes of pieces of any length."""
    codes = np.zeros(len(pieces), dtype=np.uint64)
    for length in range(1, max(map(len, pieces)) + 1):
        rows = np.array([i for i, p in enumerate(pieces) if len(p) >= length])
        codes[rows] = _longer(codes[rows], np.array([pieces[i][-length] for i in rows]), length)
    return np.sort(codes)


def _word_bytes(words: list[bytes] | np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One row of bytes per word, with a blank before it and zeros after."""
    places = starts[:, None] + np.arange(int((ends - starts).max(initial=0)))
    table = np.zeros((len(starts), places.shape[1] + 1), dtype=np.uint8)
    table[:, 0] = 32
    table[:, 1:] = np.where(places < ends[:, None], words[np.minimum(places, len(words) - 1)], 0)
    return table


def _edges(table: np.ndarray, pieces: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each end and length, which rows have a known piece there, and which piece."""
    first_bits = np.zeros(1 << 20, dtype=bool)  # most stretches of a word are no piece, as these bits tell
    first_bits[pieces >> np.uint64(44)] = True
    for end in range(1, table.shape[1] + 1):
        rows = np.flatnonzero(table[:, end - 1])
        code = np.zeros(len(rows), dtype=np.uint64)
        for length in range(1, end + 1):
            code = _longer(code, table[rows, end - length], length)
            maybe = np.flatnonzero(first_bits[code >> np.uint64(44)])
            at = np.minimum(np.searchsorted(pieces, code[maybe]), len(pieces) - 1)
            known = pieces[at] == code[maybe]
            if known.any():
                yield end, length, rows[maybe[known]], at[known]


def word_likelihoods(table: np.ndarray, pieces: np.ndarray, probabilities: np.ndarray) -> np.ndarray:
    """Logarithm of each word's probability in each language, summed over all segmentations."""
    size = (table != 0).sum(axis=1)
    forward = np.zeros((table.shape[1] + 1, len(table), probabilities.shape[1]))
    forward[0] = 1
    for end, length, rows, at in _edges(table, pieces):
        forward[end, rows] += forward[end - length, rows] * probabilities[at]
    return np.log(np.maximum(forward[size, np.arange(len(table))], 1e-300))


def learn_pieces(words: list[str], counts: np.ndarray, pieces: np.ndarray) -> np.ndarray:
    """Piece probabilities that make the counted words likely, by expectation maximisation."""
    parts = [(part, n) for w, n in zip(map(str.encode, words), counts)
             for part in (w[at:at + LONGEST_WORD] for at in range(0, len(w), LONGEST_WORD))]
    raw, counts = [p for p, _ in parts], np.array([n for _, n in parts])
    ends = np.cumsum([len(w) for w in raw], dtype=np.int64)
    table = _word_bytes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends)
    size = (table != 0).sum(axis=1)
    edges = list(_edges(table, pieces))
    chance = np.full(len(pieces), 1 / len(pieces))
    for _ in range(ROUNDS):
        forward = np.zeros((table.shape[1] + 1, len(table)))
        backward = np.zeros_like(forward)
        forward[0] = 1
        backward[size, np.arange(len(table))] = 1
        for end, length, rows, at in edges:
            forward[end, rows] += forward[end - length, rows] * chance[at]
        for end, length, rows, at in reversed(edges):
            backward[end - length, rows] += backward[end, rows] * chance[at]
        weight = counts / np.maximum(forward[size, np.arange(len(table))], 1e-300)
        expected = np.zeros(len(pieces))
        for end, length, rows, at in edges:
            used = forward[end - length, rows] * chance[at] * backward[end, rows] * weight[rows]
            expected += np.bincount(at, used, len(pieces))
        chance = (1 - SMOOTHING) * expected / max(expected.sum(), 1e-300) + SMOOTHING / len(pieces)
    return chance


def train(labelled: DataFrame, text: str = "text", lang: str = "lang", doc_id: str = "doc_id",
          tokenizer: str | None = None) -> Model:
    """Learn a model from rows with a language; rows without text or language are left out.

    About ``TRAINING_DOCUMENTS`` documents of each language are used, all if there
    are fewer, and of their words the ``TRAINING_WORDS`` most frequent.  Where a text has
    no blanks, stretches of it count as words.
    """
    pieces = piece_codes(vocabulary_pieces(tokenizer_folder(tokenizer)))
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"),
                           F.pmod(F.xxhash64(F.col(doc_id)), F.lit(1_000_000)).alias("draw")).where(
        "lang is not null and text is not null")
    totals = rows.groupBy("lang").count().collect()
    share = F.create_map(*[F.lit(x) for r in totals for x in (r[0], TRAINING_DOCUMENTS / r[1])]) if totals else None
    if share is None:
        return Model([], pieces, np.zeros((len(pieces), 0)))
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(rf"[^\x00-\x60\x7B-\x7F]{{1,{LONGEST_WORD}}}"), F.lit(0))).alias("word")
    counts = (rows.where(F.col("draw") < share[F.col("lang")] * 1_000_000).select("lang", words)
              .groupBy("lang", "word").count())
    order = W.partitionBy("lang").orderBy(F.desc("count"), F.xxhash64("word"), "word")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= TRAINING_WORDS).toPandas()
    languages = sorted(top["lang"].unique())
    learned = [learn_pieces(part["word"].tolist(), part["count"].to_numpy(float), pieces)
               for part in (top[top["lang"] == name].sort_values("rank") for name in languages)]
    return Model(languages, pieces, np.array(learned).T.reshape(len(pieces), len(languages)))


def text_likelihoods(texts: list[bytes], model: Model) -> np.ndarray:
    """Log-likelihood of each lower-cased text in each language."""
    data, begin = bh.joined(texts)
    starts, ends = bh.runs(LETTER_BYTE[data])
    while len(long := np.flatnonzero(ends - starts > LONGEST_WORD)):
        starts = np.concatenate([starts, starts[long] + LONGEST_WORD])
        ends = np.concatenate([ends, ends[long]])
        ends[long] = starts[long] + LONGEST_WORD
    total = np.zeros((len(texts), len(model.languages)))
    if not len(starts):
        return total
    owner = np.searchsorted(begin, starts, side="right") - 1
    hashes = bh.range_hashes(bh.prefix_sums(bh.BYTE_CODES[data]), starts, ends)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    scores = np.zeros((len(first), len(model.languages)))
    sizes = (ends - starts)[first]
    for low, high in ((0, 6), (6, 12), (12, LONGEST_WORD)):  # words of like length share a table
        group = np.flatnonzero((sizes > low) & (sizes <= high))
        for part in np.array_split(group, max(1, len(group) // 20_000)):
            table = _word_bytes(data, starts[first[part]], ends[first[part]])
            scores[part] = word_likelihoods(table, model.pieces, model.probabilities)
    for k in range(len(model.languages)):
        total[:, k] = np.bincount(owner, scores[which, k], len(texts))
    return total


def _has_letter(text: str | None) -> bool:
    return bool(text) and any(map(str.isalpha, text))


def has_letter(spark: SparkSession):
    """Column function: whether a text has a letter of any script; false for null."""
    small_batches(spark)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([_has_letter(t) for t in texts], dtype=bool)

    return F.pandas_udf(of, "boolean")


def identify(model: Model, spark: SparkSession):
    """Column function: the likeliest language of a text and its posterior probability.

    Null texts, texts without a letter, and all texts if nothing was learned, give
    ``und`` with score 0.  Of equally likely languages the first by name wins.
    """
    small_batches(spark)
    shared = spark.sparkContext.broadcast(model)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            raw = [t.lower().encode() if _has_letter(t) else b"" for t in texts]
            names, scores = [], []
            for _, part in bh.blocks(raw, BLOCK_BYTES):
                found = text_likelihoods(part, shared.value)
                for text, row in zip(part, found):
                    known = bool(text) and len(row) > 0
                    names.append(shared.value.languages[int(row.argmax())] if known else UNKNOWN)
                    scores.append(float(1 / np.exp(row - row.max()).sum()) if known else 0.0)
            yield pd.DataFrame({"lang_pred": pd.Series(names, dtype=object), "score": pd.Series(scores, dtype=float)})

    return F.pandas_udf(of, "lang_pred string, score double").asNondeterministic()


def with_language(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` with columns ``lang_pred`` and ``score``; columns of these names are replaced."""
    kept: list[Column] = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    found = docs.select(*kept, identify(model, docs.sparkSession)(F.col(text)).alias("_found"))
    return found.select(*kept, "_found.lang_pred", "_found.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: predicted language and its probability, learned from the documents not held out."""
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out(F.col("doc_id"))))
    return with_language(docs.select("doc_id", "text", held_out(F.col("doc_id")).alias("held_out")), model).select(
        "doc_id", "held_out", "lang_pred", "score")
