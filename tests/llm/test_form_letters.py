"""Many texts with much wording in common, none of them duplicates, stay apart; edited copies among them are found."""

import random

from hatchery.llm.near_dedup import near_duplicates


def test_form_letters(spark):
    # Letters made up for the test: 180 words are the same in all, 120 are a letter's own.
    rng = random.Random(6)
    form = [f"form{i}" for i in range(180)]

    def letter():
        return form[:90] + [f"w{rng.randrange(10**6)}" for _ in range(120)] + form[90:]

    letters = [letter() for _ in range(4000)]
    copies = []
    for i in range(0, 4000, 100):
        words = list(letters[i])
        words[rng.randrange(100, 200)] = "edited"
        copies.append(words)
    rows = [(i, " ".join(w)) for i, w in enumerate(letters + copies)]
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert found == {i: i if i < 4000 else (i - 4000) * 100 for i in range(4040)}
