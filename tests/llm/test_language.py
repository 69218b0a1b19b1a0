import os
import random

import numpy as np

from churnlens.llm.language import (_word_bytes, document_languages, learn_pieces, piece_codes, text_likelihoods, train,
                                    vocabulary_pieces, with_language, word_likelihoods, Model)
from churnlens.llm.tables import read_table


def all_ways(word, chance):
    """Sum over every segmentation, written out."""
    if not word:
        return 1.0
    return sum(chance.get(word[:n], 0) * all_ways(word[n:], chance) for n in range(1, len(word) + 1))


def test_word_likelihood_equals_listing_segmentations():
    vocabulary = vocabulary_pieces(os.environ["TOKENIZER_DIR"])
    pieces = piece_codes(vocabulary)
    assert len(np.unique(pieces)) == len(vocabulary) > 39_000
    chance = np.random.default_rng(1).random((len(pieces), 2)) / 50
    place = {p: int(np.searchsorted(pieces, piece_codes([p])[0])) for p in vocabulary}
    words = ["a", "the", "straße", "responsibility", "été"]
    raw = "".join(words).encode()
    ends = np.cumsum([len(w.encode()) for w in words])
    table = _word_bytes(np.frombuffer(raw, np.uint8), ends - [len(w.encode()) for w in words], ends)
    got = word_likelihoods(table, pieces, chance)
    for k in range(2):
        by_piece = {p: chance[at, k] for p, at in place.items()}
        assert np.allclose(got[:, k], [np.log(all_ways(b" " + w.encode(), by_piece)) for w in words])
    texts = ["the the a".encode(), b"", "straße, a!".encode(), b"x" * 100]
    total = text_likelihoods(texts, Model(["p", "q"], pieces, chance))
    assert np.allclose(total[0], 2 * got[1] + got[0]) and np.allclose(total[2], got[2] + got[0]) and not total[1].any()


def test_learning_makes_the_words_likelier():
    pieces = piece_codes(vocabulary_pieces(os.environ["TOKENIZER_DIR"]))
    words, counts = ["nation", "station", "ration", "nat"], np.array([5.0, 3, 2, 1])
    chance = learn_pieces(words, counts, pieces)
    raw = [w.encode() for w in words]
    ends = np.cumsum([len(w) for w in raw])
    table = _word_bytes(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends)
    both = word_likelihoods(table, pieces, np.stack([chance, np.full(len(pieces), 1 / len(pieces))], axis=1))
    assert (both[:, 0] > both[:, 1] + 3).all() and abs(chance.sum() - 1) < 1e-6


def test_languages_written_without_blanks(spark):
    """Made-up texts from the letters of two scripts, and of one script with other habits."""
    rnd = random.Random(2)
    letters = {"ja": "のはをにがでとてしたいるこれ日本語", "zh": "的一是不了在有我他这中国人大来上", "th": "กขคงจฉชซญดตถทธนบปผพภมยรลวสหอ"}
    text = lambda name: "".join(rnd.choice(letters[name]) for _ in range(rnd.randrange(40, 900)))
    rows = [(i, text(name), name) for i in range(120) for name in letters]
    model = train(spark.createDataFrame(rows[:240], "doc_id long, text string, lang string"))
    found = with_language(spark.createDataFrame(rows[240:], "doc_id long, text string, lang string"), model).collect()
    assert len(found) == 120 and np.mean([r.lang == r.lang_pred for r in found]) > 0.98


def test_held_out_accuracy(spark, small):
    truth = read_table(spark, small, "documents").select("doc_id", "lang")
    rows = document_languages(spark, small).join(truth, "doc_id").where("held_out and lang_pred <> 'und'").collect()
    assert len(rows) > 100 and np.mean([r.lang == r.lang_pred for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    labelled = spark.createDataFrame(
        [(1, "the and of that with", "en"), (2, "der und die nicht mit", "de"), (3, None, "fr"), (None, "abc", None)],
        "doc_id long, text string, lang string")
    model = train(labelled)
    assert model.languages == ["de", "en"]
    docs = spark.createDataFrame([(1, "THE AND", 1), (2, None, 1), (3, "", 1), (4, "12 ½ !?", 1), (4, "die und", 1),
                                  (5, "the " * 500_000, 1)], "doc_id long, text string, SCORE int")
    got = with_language(docs, model)
    assert got.columns == ["doc_id", "text", "lang_pred", "score"]
    assert sorted((r.doc_id, r.lang_pred) for r in got.collect()) == [
        (1, "en"), (2, "und"), (3, "und"), (4, "de"), (4, "und"), (5, "en")]
    nothing = train(labelled.limit(0))
    assert {r.lang_pred for r in with_language(docs, nothing).collect()} == {"und"}
    assert with_language(docs.limit(0), model).count() == 0
