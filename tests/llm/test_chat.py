import hashlib
import random

import numpy as np

from churnlens.llm.chat import (END, MARKERS, TEXT, TURN, conversation_digests, escape, format_conversations, learned_tokens,
                                parse, render, unescape)

# All turns here are made up for the tests.
PIECES = ["<", "|", "\\", "turn", "text", "end", ">", *MARKERS, "<\\|", "</s>", "[INST]", "<|endoftext|>", " ", "\n", "ä", "🙂", "word"]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_escape_is_reversible_and_hides_markers():
    rnd = random.Random(1)
    for _ in range(3000):
        text = "".join(rnd.choice(PIECES) for _ in range(rnd.randrange(10)))
        assert unescape(escape(text)) == text
        assert not any(m in escape(text) for m in MARKERS)


def test_parse_reverses_render():
    rnd = random.Random(2)
    for _ in range(500):
        turns = [tuple("".join(rnd.choice(PIECES) for _ in range(rnd.randrange(6))) for _ in range(2)) for _ in range(rnd.randrange(5))]
        assert parse(render(turns)[0]) == turns


def test_learned_tokens_by_brute_force():
    rnd = random.Random(3)
    for _ in range(300):
        sizes = [rnd.randrange(1, 4) for _ in range(30)]
        ends = np.cumsum(sizes)
        edges = sorted(rnd.sample([0, *ends.tolist()], 6))
        spans = np.array(edges).reshape(-1, 2)
        want = [any(a <= e - s and e <= b for a, b in spans) for s, e in zip(sizes, ends)]
        assert learned_tokens(ends, spans).tolist() == want


def test_digests_of_random_conversations(spark):
    rnd = random.Random(4)
    rows = [(c, t, rnd.choice(["user", "assistant", "system"]), "".join(rnd.choice(PIECES) for _ in range(rnd.randrange(12))))
            for c in range(60) for t in range(rnd.randrange(1, 6))]
    rows.append((100, 0, "assistant", "long <| " * 60_000))
    got = {r.conv_id: r for r in conversation_digests(
        spark.createDataFrame(rnd.sample(rows, len(rows)), "conv_id long, turn long, role string, text string")).collect()}
    for c in {r[0] for r in rows}:
        turns = [r[2:] for r in rows if r[0] == c]
        said = "".join(text for role, text in turns if role == "assistant")
        r = got.pop(c)
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(turns), len(said), digest(said))
        assert r.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
    assert not got


def test_odd_rows(spark):
    schema = "conv_id long, turn long, role string, text string, formatted string"
    rows = [(None, None, None, None, "x"), (1, 0, "assistant", None, "x"), (1, 0, "assistant", None, "x"), (2, 1, "user", "b", "x"),
            (2, 0, "user", "a", "x")]
    got = {r.conv_id: r for r in format_conversations(spark.createDataFrame(rows, schema)).collect()}
    assert got[None].formatted == TURN + TEXT + END
    assert got[1].formatted == (TURN + "assistant" + TEXT + END) * 2 and not any(got[1].learned)
    assert [t for _, t in parse(got[2].formatted)] == ["a", "b"]
    assert format_conversations(spark.createDataFrame([], schema)).count() == 0
