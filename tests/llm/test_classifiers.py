"""Quality and toxicity by the accuracy on held-out made-up texts."""

import random

from pyspark.sql import functions as F

from fleetkeep.llm import quality, toxicity
from fleetkeep.llm.labelled import labelled_sample
from tests.llm.conftest import words


def labelled(spark, mark, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(600):
        text, label = words(rng, rng.randint(20, 200)), int(i % 4 == 0)
        rows.append((i, " ".join(mark(rng, text) if label else text), label))
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def insult(rng, text):
    for _ in range(3):
        text.insert(rng.randrange(len(text)), rng.choice(["zwork", "zwork", "ZWORKing", "pfuik"]))  # made-up insults
    return text


def test_toxic_texts_score_high_and_others_low(spark, docs):
    model = toxicity.fit_toxicity(labelled(spark, insult, 1).select("text", "label"))
    rows = labelled(spark, insult, 2).select("label", toxicity.find_passages(F.col("text"), model).alias("found")).collect()
    right = sum((r.found.score >= toxicity.THRESHOLD) == r.label for r in rows)
    assert right / len(rows) > 0.97
    odd = docs.select(toxicity.find_passages(F.col("text"), model).alias("found")).collect()
    assert all(0 <= r.found.score <= 1 for r in odd)
    assert toxicity.drop_toxic(docs, model).columns == docs.columns


def test_harmless_words_do_not_count_as_the_insults_they_begin_like(spark):
    def mark(rng, text):
        return [*insult(rng, text), "zworkend"] if rng.random() < 0.02 else insult(rng, text)  # made-up insults

    sample = labelled(spark, mark, 1).select(F.when((F.col("label") == 0) & (F.col("doc_id") % 10 == 1), F.concat("text", F.lit(" zworlin"))).otherwise(F.col("text")).alias("text"), "label")
    model = toxicity.fit_toxicity(sample)
    texts = spark.createDataFrame([("ka lo zworlin mi ne zworlin",), ("ka lo zwork mi ne zwork",), ("ka lo zworkend mi ne zworkst",)], "text string")
    found = texts.select("text", toxicity.find_passages(F.col("text"), model)["score"].alias("score")).collect()
    assert [r.score >= toxicity.THRESHOLD for r in found] == [False, True, True]


def test_words_with_combining_marks_are_recognised(spark):
    insults = ["e\u0301zwo\u0308rk", "\u0915\u093f\u0932\u094b"]  # made-up insults with separate accents and vowel signs
    mark = lambda rng, text: [*text, *insults]
    model = toxicity.fit_toxicity(labelled(spark, mark, 1).select("text", "label"))
    assert [toxicity.words_of(f"ka {word}, 1") for word in insults] == [["ka", word] for word in insults]
    texts = spark.createDataFrame([(f"ka lo {word} mi {word}",) for word in insults], "text string")
    assert toxicity.drop_toxic(texts, model).count() == 0


def test_segments_are_maximal():
    scores = [(2, 3.0), (4, 2.5), (30, 4.0), (31, -6.0), (32, 4.0)]
    assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores, 0.5)] == [(2, 4), (30, 30), (32, 32)]
    assert toxicity.maximal_segments([], 0.5) == []


def best_segments(steps, offset=0):
    """The highest-scoring run, then those of what lies before and after it: all maximal segments."""
    runs = [(sum(steps[a:b]), a, b) for a in range(len(steps)) for b in range(a + 1, len(steps) + 1)]
    top, a, b = max(runs, default=(0, 0, 0))
    if top <= 0:
        return []
    return best_segments(steps[:a], offset) + [(offset + a, offset + b - 1, top)] + best_segments(steps[b:], offset + b)


def test_segments_equal_their_recursive_definition():
    rng = random.Random(8)
    for _ in range(300):
        scores = [(i, rng.choice((1, -1)) * (1 + rng.random())) for i in range(25) if rng.random() < 0.6]
        steps = [dict(scores).get(i, 0.0) - 0.5 for i in range(25)]
        found = toxicity.maximal_segments(scores, 0.5)
        assert [(a, b) for a, b, _ in found] == [(a, b) for a, b, _ in best_segments(steps)]


def test_many_separate_segments_take_linear_time():
    falling = [(3 * i, 1.0) for i in range(300_000)]
    assert len(toxicity.maximal_segments(falling, 0.5)) == 300_000


def test_without_labels_nothing_is_toxic_and_quality_is_open(spark, docs):
    none = spark.createDataFrame([], "text string, label int")
    assert toxicity.drop_toxic(docs, toxicity.fit_toxicity(none)).count() == docs.count()
    scores = docs.select(quality.quality_score(F.col("text"), quality.fit_quality(none)).alias("s")).collect()
    assert {r.s for r in scores} == {0.5}


def shout(rng, text):
    return [w.upper() + "!!" if rng.random() < 0.7 else w for w in text]


def test_quality_is_learnt(spark, docs):
    flip = F.lit(1) - F.col("label")
    model = quality.fit_quality(labelled(spark, shout, 1).select("text", flip.alias("label")))
    rows = labelled(spark, shout, 2).select(flip.alias("label"), quality.quality_score(F.col("text"), model).alias("s")).collect()
    assert sum((r.s >= 0.5) == r.label for r in rows) / len(rows) > 0.97
    assert all(0 <= r.s <= 1 for r in docs.select(quality.quality_score(F.col("text"), model).alias("s")).collect())


def test_machine_scores_all_pairs_of_features():
    import numpy as np
    rng = np.random.default_rng(0)
    model = quality.QualityModel(0.3, rng.normal(size=9), rng.normal(size=(9, 4)))
    ids, values = np.array([1, 4, 7, 2, 3]), rng.normal(size=5)
    raw, _ = quality.machine_scores(model, ids, values, np.array([0, 3]))
    for at, score in (([0, 1, 2], raw[0]), ([3, 4], raw[1])):
        pairs = sum(model.vectors[ids[i]] @ model.vectors[ids[j]] * values[i] * values[j] for i in at for j in at if i < j)
        assert np.isclose(score, model.bias + sum(model.weights[ids[i]] * values[i] for i in at) + pairs)


def test_samples_are_bounded_and_skip_missing_labels(spark, docs):
    labels = spark.createDataFrame([(3, 1), (10, 0), (17, None), (24, 1), (31, 5)], "doc_id long, toxic int")
    assert labelled_sample(docs, labels, "toxic").count() == 3
    assert labelled_sample(docs, labels, "toxic", 2).count() == 2
