"""The trie's nodes equal those of a plain version, and ranking holds for any order of a list."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from hatchery.llm import list_ranking
from hatchery.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id bigint, turn bigint, role string, text string, depth string, node string"


def plain(rows, conversations=()):
    turns = {c: [] for c in conversations}
    for c, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns.setdefault(c, []).append((role or "", text or ""))
    members, leaves, saved = defaultdict(list), Counter(), Counter()
    for c in sorted(turns):
        for d in range(len(turns[c]) + 1):
            members[tuple(turns[c][:d])].append(c)
    children = Counter(k[:-1] for k in members if k)
    for k, m in members.items():
        for d in range(len(k) + 1):
            leaves[k[:d]] += not children[k]
            saved[k[:d]] += (len(m) - 1) * (len(k[-1][1]) if k else 0)
    return {
        (m[0], len(k), members[k[:-1]][0] if k else None, len(m), children[k], leaves[k], saved[k],
         hashlib.sha256(",".join(str(c) for c in m if len(turns[c]) == len(k)).encode()).hexdigest())
        for k, m in members.items()
    }


def nodes(spark, rows, conversations=None):
    turns = spark.createDataFrame([(*r, "d", "n") for r in rows], SCHEMA)
    found = [tuple(r) for r in prefix_trie(turns, conversations).collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_equals_plain_version(spark):
    # Chat turns made up for the test: few texts, so that beginnings repeat, with nulls, ties and repeated rows.
    rng = random.Random(2)
    texts = ["hi", "hello", "é ü", "", None, "a longer answer"]
    rows = [(c, rng.choice([t, t, t, None, 1]), rng.choice(["user", "assistant", None]), rng.choice(texts)) for c in range(-20, 200) for t in range(rng.randrange(6))]
    rows += rows[:40]
    rows += [(1000, t, "user", str(t % 3)) for t in range(300)]  # one long conversation
    rows += [(1001 + c, t, "user", "copy") for c in range(300) for t in range(3)]  # one common conversation
    extra = [(c,) for c in range(-25, 1400, 5)]
    assert nodes(spark, rows) == plain(rows)
    with_more = {c for c, *_ in rows} | {c for c, in extra}
    given = spark.createDataFrame([(c,) for c in with_more], "conv_id bigint")
    assert nodes(spark, rows, given) == plain(rows, with_more)


def test_no_conversations(spark):
    assert nodes(spark, []) == set()


@pytest.mark.parametrize("n, per_task", [(1, 10), (3000, 1200)])
def test_sums_along_a_shuffled_list(spark, n, per_task):
    order = list(range(n))
    random.Random(4).shuffle(order)
    rows = [(x, y, random.Random(x).randrange(99), x % 7) for x, y in zip(order, [*order[1:], list_ranking.END])]
    elements = spark.createDataFrame(rows, "id bigint, next bigint, place bigint, w bigint")
    found = dict(list_ranking.sums_before(elements, ["w"], per_task).collect())
    total, wanted = 0, {}
    for x, _, _, w in rows:
        wanted[x], total = total, total + w
    assert found == wanted
