"""Disguised words are restored, and labelled words raise a text's score in any spelling."""

import random

import pytest
from pyspark.sql import functions as F

from hatchery.llm import toxicity

# All words and texts here are made up for the test.
WORDS = "river garden window letter silver morning table winter candle forest bridge market dribot grembol".split()
BAD = ["dribot", "grembol"]


def text(rng, words, n=40):
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(5)
    rows = []
    for i in range(400):
        words = text(rng, WORDS[:-2]).split()
        if i % 4 == 0:
            words[rng.randrange(40)] = rng.choice(BAD)
        rows.append((i, " ".join(words), int(i % 4 == 0), "other"))
    return spark.createDataFrame(rows, "doc_id bigint, text string, toxic int, score string")


@pytest.fixture(scope="module")
def model(spark, corpus):
    return spark.sparkContext.broadcast(toxicity.learn_toxicity(corpus.drop("toxic"), corpus.select("doc_id", "toxic")))


def test_disguised_words_are_restored(spark, model):
    cases = {
        "A dr1b0t!": "a dribot", "d.r.i.b.o.t": "dribot", "my d r i b o t here": "my dribot here", "griiiver": "griver",
        "gr3mb0l and dribooot": "grembol and dribot", "letter": "letter", "1234": "1234", "": "", "Äpfel 2024": "äpfel 2024",
        "9f8a7c6b5d4e": "9f8a7c6b5d4e",
    }
    rows = spark.createDataFrame([(x,) for x in cases] + [(None,)], "text string")
    speller = spark.sparkContext.broadcast(model.value.speller)
    found = [tuple(r) for r in rows.select("text", toxicity.restored(speller, "text")).collect()]
    assert dict(found) == {**cases, None: ""}


def test_score_holds_in_any_spelling(spark, model):
    rng = random.Random(7)
    rows = [("clean", text(rng, WORDS[:-2])) for _ in range(50)]
    rows += [("toxic", text(rng, WORDS[:-2]) + " " + x + " river") for x in ("dribot", "DRIBOT", "dr1b0t", "d-r-i-b-o-t", "d r i b o t", "driiibot", "gremb0l")]
    rows += [("clean", None), ("clean", ""), ("clean", "river " * 200_000), ("toxic", "dribot " * 50_000)]
    scored = spark.createDataFrame(rows, "kind string, text string").select("kind", F.substring("text", -40, 40), toxicity.toxicity(model, "text")).collect()
    assert [tuple(r) for r in scored if not 0 <= r[2] <= 1 or (r[2] >= 0.3) != (r[0] == "toxic")] == []


def test_report_hides_labels_of_a_quarter(spark, corpus):
    docs, labels = corpus.drop("toxic"), corpus.select("doc_id", "toxic", F.lit("x").alias("text"))
    found = {r["doc_id"]: r for r in toxicity.toxicity_report(docs, labels).collect()}
    hidden = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2
    other = labels.withColumn("toxic", F.when(hidden, 1 - F.col("toxic")).otherwise(F.col("toxic")))
    assert found == {r["doc_id"]: r for r in toxicity.toxicity_report(docs, other).collect()}
    toxic = {r["doc_id"]: r["toxic"] for r in labels.collect()}
    assert sum(r["predicted"] == toxic[i] for i, r in found.items() if r["held_out"]) >= 0.95 * sum(r["held_out"] for r in found.values())


@pytest.mark.parametrize("kept", ["toxic = 1", "toxic = 0", "false"])
def test_one_class_or_no_labels(spark, corpus, kept):
    scores = [r["score"] for r in toxicity.toxicity_report(corpus.drop("toxic"), corpus.select("doc_id", "toxic").where(kept)).collect()]
    assert len(scores) == 400 and all((s > 0.5) == (kept == "toxic = 1") for s in scores)


def test_no_documents(spark, corpus):
    assert toxicity.toxicity_report(corpus.drop("toxic").where("false"), corpus.select("doc_id", "toxic")).collect() == []
