import numpy as np
from pyspark.sql import functions as F

from churnlens.llm.tables import read_table
from churnlens.llm.toxicity import EXCEPTIONS, Model, _automaton, document_toxicity, fold, hit_features, toxicity, train


def test_folding():
    assert fold("An 1D10T, іdiоt!") == " an idiot idiot "
    assert fold(None) == fold("") == "  "


def test_hits_and_exceptions():
    automaton = _automaton({" clown ": 2.0, " tras": 1.0}, EXCEPTIONS)
    assert hit_features(automaton, "The class clown, a trash can") == (0.0, 0.0)
    total, density = hit_features(automaton, "you CL0WN, tr4sh and clown")
    assert np.isclose(total, np.log1p(5)) and np.isclose(density, np.log1p(25))
    assert hit_features(automaton, "clown " + "word " * 400)[1] < density


def test_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels")
    rows = document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, caught = sum(r.toxic for r in rows), sum(r.toxic and r.predicted for r in rows)
    assert toxic > 50 and caught / toxic > 0.9
    assert sum(r.predicted and not r.toxic for r in rows) <= 0.01 * len(rows)


def test_odd_rows(spark):
    # Invented sentences; "grumblish" stands for an insult.
    docs = spark.createDataFrame([(i, "you grumblish thing" if i % 3 else f"a fine day number {i}", 1) for i in range(60)]
                                 + [(None, "x", 1), (61, None, 1), (61, None, 1)], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, 1 if i % 3 else 0) for i in range(60)] + [(None, 1), (61, None), (3, 0)],
                                   "doc_id long, toxic int")
    model = train(docs, labels)
    got = docs.select("doc_id", "text", toxicity(model)("text").alias("score")).collect()
    assert all((r.score >= 0.5) == ("grumblish" in (r.text or "")) for r in got) and len(got) == 63
    nothing = train(docs, labels.limit(0))
    assert docs.select(toxicity(nothing)("text").alias("s")).where(F.col("s") >= 0.5).count() == 0
    assert docs.limit(0).select(toxicity(Model({}, model.logistic))("text")).count() == 0


def test_rare_toxic_documents_are_learned_from(spark):
    # Invented sentences; "grumblish" stands for an insult.
    docs = spark.range(60_000).selectExpr("id as doc_id", "if(id % 15000 = 2, 'you grumblish thing', concat('a fine day number ', id)) as text")
    model = train(docs, docs.selectExpr("doc_id", "int(doc_id % 15000 = 2) as toxic"))
    assert any("grumblish".startswith(entry.strip()) for entry in model.lexicon)
    clean = 1 / (1 + np.exp(-model.logistic[0]))
    assert clean < 0.001


def test_short_insult_beside_a_longer_one(spark):
    # Invented sentences; "grumblish" and "gru" stand for insults.
    texts = ["some grumblish thing"] * 40 + ["one gru person"] * 10 + [f"a fine day number {i}" for i in range(100)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    model = train(docs, docs.selectExpr("doc_id", "int(doc_id < 50) as toxic"))
    scores = docs.select("doc_id", toxicity(model)("text").alias("s")).collect()
    assert all((r.s >= 0.5) == (r.doc_id < 50) for r in scores)
    assert " gru " in model.lexicon


def test_a_word_counts_once():
    automaton = _automaton({" grumb": 2.0, " grumblish ": 3.0}, EXCEPTIONS)
    assert np.isclose(hit_features(automaton, "you grumblish grumbler")[0], np.log1p(5))
