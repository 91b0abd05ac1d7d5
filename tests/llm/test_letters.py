"""What counts as a letter when a text's language is identified."""

from __future__ import annotations

import random

from hatchery.llm import language_id


def test_emoji_are_no_letters(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing"], "bb": ["ung", "keit", "ein"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(30)), x) for i, x in enumerate(list(parts) * 40)]
    rows += [(900, "\U0001f600\U0001f680", "aa"), (901, "\U0001f600 12 \U0001f680!", "bb"), (902, "\U00010330\U00010331", None)]
    found = {r.doc_id: r for r in language_id.language_report(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()}
    assert [(found[i].lang_pred, found[i].score) for i in (900, 901)] == [("und", 0.0)] * 2
    assert found[902].lang_pred != "und"  # Gothic letters
