"""Distances between sources equal a plain version that looks at every term."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from hatchery.llm import source_divergence

SCHEMA = "doc_id bigint, lang string, source string, text string, value string, rank string"


def plain(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        lang, source = lang or "", source or ""
        words = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        uses[lang, source].update(words)
        docs[lang].update(set(words))
    out = set()
    for lang in docs:
        kept = [w for w in docs[lang] if docs[lang][w] >= min_docs]
        groups = {source: uses[lang, source] for x, source in uses if x == lang}

        def share(count):
            below = sum(count[w] for w in kept) + 2 * len(kept)
            return {w: 1 + 10**9 * (count[w] + 2) // below for w in kept}

        p, whole = {s: share(c) for s, c in groups.items()}, share(sum(groups.values(), Counter()))
        for s in groups:
            pairs = [(sum((p[s][w] - p[o][w]) ** 2 // (p[s][w] + p[o][w]) for w in kept), o) for o in groups if o != s]
            terms = [((p[s][w] - whole[w]) ** 2 // (p[s][w] + whole[w]), w) for w in kept if groups[s][w] and p[s][w] > whole[w]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                ranked = sorted(found, key=lambda x: (-x[0], x[1].encode()))[:most]
                out |= {(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def test_equals_plain_version(spark, monkeypatch):
    rng = random.Random(3)
    words = ["Ab", "ab", "é", "É", "x1y", "don't", "zz", "ß"] + [f"w{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(60)]
    rows = [(rng.choice(["en", "de", None, ""]), rng.choice(["s1", "s2", "s3", "é", None]), " ".join(rng.choices(words, k=rng.randrange(30)))) for _ in range(300)]
    rows += [("xx", "alone", "few words"), ("yy", "a", None), ("yy", "b", ""), ("en", "s1", "zz " * 400_000), *[("en", "s2", "Ab zz ß")] * 20]
    # Small blocks, and little at once, so that the counts are split in every way.
    monkeypatch.setattr(source_divergence, "COLUMNS_PER_BLOCK", 50)
    docs = spark.createDataFrame([(i, *r, "v", "r") for i, r in enumerate(rows)], SCHEMA)
    found = [tuple(r) for r in source_divergence.divergence(docs, 5, 4).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain(rows, 5, 4)


def test_walk_in_parts(monkeypatch):
    monkeypatch.setattr(source_divergence, "WALKED_AT_ONCE", 3)
    counts = np.random.default_rng(1).poisson(0.3, (5, 23))
    row, column = np.nonzero(counts)
    totals = counts.sum(axis=1)
    found = source_divergence.CountTree(row, column, counts[row, column], 5, 23).pair_values(totals, 23)
    p = source_divergence.shares(counts, totals[:, None], 23)
    wanted = source_divergence.distance(p[:, None], p[None]).sum(axis=2)
    assert (found == np.triu(wanted, 1)).all()


def test_counts_beyond_a_billion():
    count, total = 40_000_000_000_000, 70_000_000_000_000
    assert source_divergence.shares(np.array([count]), np.array([total]), 9)[0] == 1 + 10**9 * (count + 2) // (total + 18)


def test_no_documents(spark):
    assert source_divergence.divergence(spark.createDataFrame([], SCHEMA)).collect() == []
