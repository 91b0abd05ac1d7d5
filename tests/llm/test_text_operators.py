"""Each text operator against a plain version of itself, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hatchery.llm import (
    decontamination,
    language_id,
    lm_scoring,
    near_dedup,
    quality,
    secret_scan,
    substring_dedup,
    token_store,
    url_rules,
)
from hatchery.llm.bpe import encode_text, encoding_report, send_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, part string, hashes int"


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def texts() -> list[str | None]:
    """Prose of invented words, with copies, near copies, shared passages and odd rows."""
    rng = random.Random(5)
    words = ["".join(rng.choices(["the", "on", "er", "tion", "é", "ü", "ab"], k=rng.randint(1, 3))) for _ in range(400)]
    prose = [rng.choices(words, k=rng.choice((3, 30, 120, 400))) for _ in range(60)]
    passage = rng.choices(words, k=70)
    for i in range(0, 40, 5):
        prose[i] = prose[i] + passage + prose[i + 1]
    near = rng.choices(words, k=200)
    for i in range(12):
        copy = list(near)
        for k in range(i % 4):
            copy[20 * k + i] = f"changed{i}"
        prose.append(copy)
    plain: list[str | None] = [(" " if i % 2 else "\n").join(p).capitalize() for i, p in enumerate(prose)]
    return plain + plain[:7] + [None, "", "   \n\t", "One", "same same " * 300, "é" * 5000, "A. B! <|endoftext|> 12's\u00a0\u00a0 x", "###\n###\n\n###"]


@pytest.fixture(scope="module")
def docs(spark):
    """The columns part and hashes have names that the operators use inside."""
    rows = [(i * 3 % 101, t, "xx", "p", 1) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def by_id(df) -> dict[int, tuple]:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_quality_measures(docs):
    found = by_id(quality.quality_measures(docs))
    for i, text in docs.select("doc_id", "text").collect():
        words = WORD.findall(text or "")
        runs = [tuple(words[j : j + 8]) for j in range(len(words) - 7)]
        often = Counter(runs)
        again = {k for j, run in enumerate(runs) if often[run] > 1 for k in range(j, j + 8)}
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), sum(lines.values()) - len(lines), len(again), failed)
        assert found[i][:6] == expected
        assert not (failed and found[i][-1])


def test_compression_bands_reject_repeats_and_noise(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(2000)]
    prose = " ".join(rng.choices(words, k=2000))
    looped = " ".join(f"{words[i % 90]}" for i in range(4000))
    noise = " ".join("".join(chr(rng.randrange(0x21, 0x7F)) for _ in range(40)) for _ in range(300))
    rows = spark.createDataFrame([(1, prose), (2, looped), (3, noise)], "doc_id int, text string")
    assert [r.doc_id for r in quality.keep_good(rows).collect()] == [1]


def test_repeated_passages(docs):
    rows = sorted(docs.select("doc_id", "text").collect())
    words = {i: WORD.findall(t or "") for i, t in rows}
    first: dict[tuple, int] = {}
    for i, own in words.items():
        for j in range(len(own) - 49):
            first.setdefault(tuple(own[j : j + 50]), i)
    found = by_id(substring_dedup.repeat_report(docs))
    for i, own in words.items():
        gone = {k for j in range(len(own) - 49) if first[tuple(own[j : j + 50])] < i for k in range(j, j + 50)}
        left = " ".join(w for k, w in enumerate(own) if k not in gone)
        assert found[i] == (len(own), len(gone), hashlib.sha256(left.encode()).hexdigest())


def test_contamination(spark, docs):
    source = {r.doc_id: WORD.findall(r.text or "") for r in docs.collect()}
    long = [w for w in source.values() if len(w) > 100]
    items = [(1, " ".join(long[0][10:40])), (2, " ".join(long[1][5:9])), (2, " ".join(long[1][5:9])), (10, " ".join(long[0][10:25])), (4, None), (5, ""), (None, "one")]
    table = spark.createDataFrame(items, "item_id int, text string")
    token = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for block in (decontamination.ITEM_BYTES, 60):  # at once, and in several passes
        marked = decontamination.mark_passages(docs, table, item_bytes=block)
        found = {r[0]: r[1:] for r in marked.select("doc_id", decontamination.n_hit_words(F.col("passages")), "passages.items").collect()}
        for i, text in docs.select("doc_id", "text").collect():
            own, hit, names = token.findall(lower(text)), set(), set()
            for name, item in items:
                words = token.findall(lower(item))
                size = min(10, len(words))
                windows = {tuple(words[j : j + size]) for j in range(len(words) - size + 1)} if size else set()
                for j in range(len(own) - size + 1):
                    if tuple(own[j : j + size]) in windows:
                        hit |= set(range(j, j + size))
                        names |= {str(name)} - {"None"}
            assert found[i] == (len(hit), sorted(names))
    clean = decontamination.drop_contaminated(docs, table)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()


def test_near_duplicates(docs):
    sets = {}
    for i, text in sorted(docs.select("doc_id", "text").collect()):
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[j : j + 5]) for j in range(max(len(words) - 4, min(len(words), 1)))}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if group[a] != group[b] and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    found = by_id(near_dedup.near_duplicates(docs, 0.85))
    assert found == {i: (len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 10


def test_thousands_of_copies_linked_only_through_their_original(spark):
    """Each copy changes other words, so two copies are less alike than the limit."""
    rng = random.Random(8)
    original = [f"w{i}" for i in range(300)]
    rows = [(0, " ".join(original))]
    for i in range(1, 5001):
        copy = list(original)
        for k in range(4):
            copy[rng.randrange(75 * k + 5, 75 * k + 70)] = f"x{i}n{k}"
        rows.append((i, " ".join(copy)))
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string").repartition(8), 0.85)
    assert found.where("component_id <> 0").count() == 0


def test_dense_regions_are_compared_as_a_whole(spark, monkeypatch):
    """Pairs of like texts among many that are not alike enough, without any link to start from."""
    monkeypatch.setattr(near_dedup, "CLASSES_PER_TASK", 50)
    rng = random.Random(9)
    sets = [sorted({*range(100), *rng.sample(range(1000, 9000), 40)}) for _ in range(150)]
    sets += [[*s[:-1], 9001] for s in sets[:30]]
    rows = spark.createDataFrame([(i, i, True, s) for i, s in enumerate(sets)], "node bigint, group bigint, outside boolean, shingles array<int>")
    shingles = rows.select("node", "shingles")
    pairs = near_dedup._pairs_by_rare_shingles(rows.drop("shingles"), shingles, 0.85)
    links = near_dedup._compare(pairs, shingles, 0.85).where("linked").select("a", "b")
    assert {tuple(sorted(r)) for r in links.collect()} == {(i, i + 150) for i in range(30)}


def test_language_model_scores(docs):
    words = {i: [*WORD.findall(lower(t)), None] for i, t in docs.select("doc_id", "text").collect()}
    held = {i for i in words if zlib.crc32(str(i).encode()) % 7 == 2}
    counts = Counter(w for i, own in words.items() if i not in held for w in own)
    total = sum(counts.values())
    found = by_id(lm_scoring.score_report(docs))
    for i, own in words.items():
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        assert found[i][:4] == (i in held, len(own), sum(w in counts for w in own), total)
        assert found[i][4] == pytest.approx(base) and found[i][5] < 0
    assert sum(f[5] for f in found.values()) > sum(f[4] for f in found.values())


def test_language_id(spark):
    rng = random.Random(3)
    parts = {"aa": ["tion", "the", "ing", "er"], "bb": ["schü", "ung", "keit", "ein"], "cc": ["ção", "nho", "que", "os"]}
    rows = [(i, " ".join("".join(rng.choices(parts[x], k=2)) for _ in range(30)), x) for i, x in enumerate(list(parts) * 60)]
    rows += [(900, None, "aa"), (901, "12 ?!", "bb"), (902, "the", None)]
    found = by_id(language_id.language_report(spark.createDataFrame(rows, "doc_id int, text string, lang string")))
    assert all(found[i][1] == lang for i, _, lang in rows[:-3])
    assert found[900][1:3] == found[901][1:3] == ("und", 0.0) and all(0 <= f[2] <= 1 for f in found.values())


@pytest.fixture(scope="module")
def vocabularies():
    return {n: os.path.join(os.environ["TOKENIZER_DIR"], f"{n}.json") for n in ("word_bpe_49k", "byte_bpe_50k")}


def odd_texts() -> list[str]:
    rng = random.Random(2)
    marks = [*"aAbeEsStTdvr''.,!<|> \n\t019éÉßİΣ×\u0301\u00a0\u2003\x1c\x85漢ª“😀", "<|endoftext|>", "'s", "'RE", "  "]
    return ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(3000)] + ["a" * 300, "ab" * 2000 + " x"]


def test_encoding_equals_the_library(spark, docs, vocabularies):
    path = vocabularies["word_bpe_49k"]
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id int, text string").union(docs.selectExpr("doc_id + 10000", "text"))
    found = by_id(encoding_report(rows, path))
    for i, text in rows.collect():
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert found[i] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    ids = docs.select("text", encode_text(send_file(spark, path), "text").alias("ids"))
    assert {tuple(r.ids) for r in ids.where("text is null").collect()} == {()}


def test_token_files(spark, docs, vocabularies):
    path = vocabularies["byte_bpe_50k"]
    library, start = Tokenizer.from_file(path), 0
    rows = spark.createDataFrame(list(enumerate(odd_texts())), "doc_id int, text string").union(docs.selectExpr("doc_id + 10000", "text"))
    found = by_id(token_store.token_round_trip(rows, path))
    for i, text in sorted(rows.collect()):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert found[i] == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix():
    values = np.random.default_rng(1).zipf(1.3, 5003) % 50257
    matrix = token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.of(values).to_bytes())
    places = np.arange(0, 5003, 7)
    assert (matrix.values() == values).all() and (matrix.access(places) == values[places]).all()
    for x in (0, 1, 2, 77, 50256, 70000):
        assert matrix.count(x) == (values == x).sum() and (matrix.occurrences(x) == np.flatnonzero(values == x)).all()
    assert len(token_store.WaveletMatrix.from_bytes(token_store.WaveletMatrix.of(values[:0]).to_bytes()).values()) == 0


def test_url_rules(spark):
    urls = [
        "http://example.org/es/1", "http://a.EXAMPLE.org/en/12?x", "https://example.org", "x://org/", "http://notexample.org/es/", "http://a.b.com/fr/",
        "http://com/de/x", "http://com/dex", "", None, "abc", "http://x.net/a", "http://x.org#/es/", "http://.org/", "a://b://c.org/",
    ]
    pages = spark.createDataFrame([(i % 9, u) for i, u in enumerate(urls * 2)], "page_id int, url string")
    expected: Counter = Counter()
    for i, url in pages.collect():
        host, path = re.match(r"(?s)([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups() if url and "://" in url else ("", "")
        fit = [(len(h + p), h + p, v) for h, p, v in url_rules.DEFAULT_RULES if f".{lower(host)}".endswith(f".{h}") and path.startswith(p)]
        expected[i, lower(host), path, *(max(fit)[1:] if fit else (None, "allow"))] += 1
    assert Counter(map(tuple, url_rules.allowed_pages(pages).collect())) == expected


def test_secrets_are_redacted_and_numbers_stay(spark):
    """The credentials here are made up for the test."""
    rng = random.Random(4)
    rows = []
    for i in range(60):
        key, number = "".join(rng.choices("0123456789abcdef", k=40)), "".join(rng.choices("123456789", k=16))
        rows.append((i, f"some words token = \"{key}\" and more {number} here" if i % 2 else f"only the number {number}", 7))
    rows += [(70, None, 7), (None, rows[1][1], 7)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, length int")
    clean = secret_scan.redact_secrets(docs)
    assert clean.columns == docs.columns and clean.count() == docs.count()
    assert clean.where("text rlike '[0-9a-f]{40}'").count() == 0
    assert clean.where("text rlike '[1-9]{16}'").count() == 61
    assert clean.where(F.col("text").contains(secret_scan.REDACTED)).count() == 31


def test_empty_tables(spark, vocabularies):
    empty = spark.createDataFrame([], SCHEMA)
    items, pages = spark.createDataFrame([], "item_id int, text string"), spark.createDataFrame([], "page_id int, url string")
    for result in (
        quality.quality_measures(empty), substring_dedup.repeat_report(empty), decontamination.contamination_report(empty, items),
        near_dedup.near_duplicate_report(empty), lm_scoring.score_report(empty), language_id.language_report(empty),
        encoding_report(empty, vocabularies["word_bpe_49k"]), secret_scan.secret_report(empty), url_rules.allowed_pages(pages),
        token_store.token_round_trip(empty, vocabularies["byte_bpe_50k"]),
    ):
        assert result.count() == 0
