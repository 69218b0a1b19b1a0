"""Renders conversations as training text with a mask of the tokens to learn from.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  These markers are single
tokens of their own.  Inside roles and texts, ``<|`` gets a backslash in between, so
nothing a speaker writes can pass for a marker; the way back removes it.

Each conversation is rendered and encoded once, as a whole.  Tokens and assistant
texts are both sorted spans of the rendered text's bytes, so a binary search for
each text's ends tells which tokens lie in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.tokenizer import byte_bpe, token_sizes, tokenizer_folder

TURN, TEXT, END = MARKERS = ("<|turn|>", "<|text|>", "<|end|>")
#: Whose texts are learned from.
LEARNED_ROLE = "assistant"

FORMATTED = "formatted string, ids array<int>, learned array<boolean>"
DIGESTS = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def escape(text: str | None) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text or "")


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str | None, str | None]]) -> tuple[str, np.ndarray]:
    """The rendered conversation, and start and end of each text to learn from, in bytes."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        body = escape(text)
        head = f"{TURN}{escape(role)}{TEXT}"
        start = at + len(head.encode())
        end = start + len(body.encode())
        if role == LEARNED_ROLE:
            spans.append((start, end))
        parts += [head, body, END]
        at = end + len(END)
    return "".join(parts), np.array(spans, dtype=np.int64).reshape(-1, 2)


def learned_tokens(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in one of the spans, from the ends of all tokens; both are in order."""
    mask = np.zeros(len(ends) + 1, dtype=np.int64)
    np.add.at(mask, np.searchsorted(ends, spans[:, 0], side="right"), 1)
    np.add.at(mask, np.searchsorted(ends, spans[:, 1], side="right"), -1)
    return np.cumsum(mask[:-1]) > 0


def parse(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a rendered conversation."""
    turns = [t.removesuffix(END).partition(TEXT) for t in formatted.split(TURN)[1:]]
    return [(unescape(role), unescape(text)) for role, _, text in turns]


def format_conversations(conversations: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text", tokenizer: str | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` text, token ``ids`` and whether each is ``learned``.

    Turns are ordered by turn number, those with equal or no number by role and
    text; repeated rows are repeated turns.  Null roles and texts count as empty,
    and rows without a conversation id form one conversation.  A conversation is
    one training example and has to fit a task's memory.  Other columns are not read.
    """
    folder = tokenizer_folder(tokenizer)

    def of(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = byte_bpe(folder, MARKERS)
        sizes = token_sizes(folder, MARKERS)
        for batch in batches:
            rows = []
            for turns in batch:
                whole, spans = render([(t["role"], t["text"]) for t in turns])
                ids = encoding.encode_to_numpy(whole, allowed_special=set(MARKERS), disallowed_special=())
                rows.append((whole, ids.astype(np.int32), learned_tokens(np.cumsum(sizes[ids]), spans)))
            yield pd.DataFrame(rows, columns=["formatted", "ids", "learned"])

    turns = F.sort_array(F.collect_list(F.struct(F.col(turn).alias("turn"), F.col(role).alias("role"), F.col(text).alias("text"))))
    grouped = conversations.groupBy(F.col(conv_id).alias("conv_id")).agg(turns.alias("turns"))
    found = grouped.select("conv_id", F.pandas_udf(of, FORMATTED).asNondeterministic()("turns").alias("f"))
    return found.select("conv_id", "f.formatted", "f.ids", "f.learned")


def conversation_digests(conversations: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Per conversation: digests of its turns and of what is learned from, both read back from the formatted output."""
    folder = tokenizer_folder(tokenizer)

    def of(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        encoding = byte_bpe(folder, MARKERS)
        for batch in batches:
            rows = []
            for formatted, ids, learned in zip(*batch):
                turns = parse(formatted)
                # Decoded run by run: two texts side by side must not form an escape together.
                edges = np.flatnonzero(np.diff(learned.astype(bool), prepend=False, append=False))
                loss = "".join(unescape(encoding.decode(ids[a:b].tolist())) for a, b in zip(edges[::2], edges[1::2]))
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(),
                             len(formatted)))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in DIGESTS.split(", ")])

    found = format_conversations(conversations, tokenizer=tokenizer)
    return found.select("conv_id", F.pandas_udf(of, DIGESTS)("formatted", "ids", "learned").alias("d")).select("conv_id", "d.*")
