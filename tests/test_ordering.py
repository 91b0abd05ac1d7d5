"""Skew-safe ordering operators equal plain single-window results, with many
range buckets and one key holding a third of the rows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from hatchery.operators import ordering


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randrange(40)}")
        ts = rnd.randrange(0, 500) if i % 53 else None
        rows.append((key, ts, i * 1000 + rnd.randrange(1000), rnd.choice([1, -1, -1, 1, 1])))
    return spark.createDataFrame(rows, "k string, t long, seq long, d int")


def collect(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_global_position(spark, skewed):
    got = ordering.global_position(skewed, ["t", "seq"], "pos", buckets=7)
    want = skewed.withColumn("pos", F.row_number().over(Window.orderBy(F.col("t").asc_nulls_first(), "seq")))
    assert collect(got, ["seq", "pos"]) == collect(want, ["seq", "pos"])


@pytest.mark.parametrize("step", [1, -1])
def test_neighbours(spark, skewed, step):
    fn = ordering.attach_next if step > 0 else ordering.attach_previous
    got = fn(skewed, ["k"], ["t", "seq"], ["seq", "d"], prefix="n_")
    w = Window.partitionBy("k").orderBy(F.col("t").asc_nulls_first(), "seq")
    pick = F.lead if step > 0 else F.lag
    want = skewed.withColumn("n_seq", pick("seq").over(w)).withColumn("n_d", pick("d").over(w))
    assert collect(got, ["seq", "n_seq", "n_d"]) == collect(want, ["seq", "n_seq", "n_d"])


def test_clamped_sums(spark, skewed):
    rows = skewed.filter(F.col("k").isNotNull())
    got = ordering.clamped_running_sum(rows, ["k"], "seq", "d", "load", buckets=6)
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    s = rows.withColumn("s", F.sum("d").over(w)).withColumn("m", F.min("s").over(w))
    want = s.withColumn("load", F.col("s") - F.least(F.col("m"), F.lit(0)))
    assert collect(got, ["seq", "load"]) == collect(want, ["seq", "load"])
    final = ordering.clamped_final_sum(rows, ["k"], "seq", "d", "load", buckets=6)
    last = want.withColumn("r", F.row_number().over(Window.partitionBy("k").orderBy(F.desc("seq")))).filter("r = 1")
    assert collect(final, ["k", "load"]) == collect(last, ["k", "load"])


def test_clamped_counter_matches_loop(spark):
    # Every +1/-1 sequence up to length 10 for one key.
    import itertools

    rows = []
    for n in range(1, 11):
        for j, combo in enumerate(itertools.product([1, -1], repeat=n)):
            key = f"s{n}_{j}"
            rows += [(key, i, d) for i, d in enumerate(combo)]
    df = spark.createDataFrame(rows, "k string, seq long, d int")
    got = {(r.k, r.seq): r.load for r in ordering.clamped_running_sum(df, ["k"], "seq", "d", "load", buckets=9).collect()}
    expected = {}
    load = {}
    for k, seq, d in rows:
        load[k] = max(0, load.get(k, 0) + d)
        expected[(k, seq)] = load[k]
    assert got == expected


def test_running_max_before(spark, skewed):
    rows = skewed.filter(F.col("t").isNotNull())
    got = ordering.running_max_before(rows, "seq", "t", "mx", buckets=5)
    w = Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    want = rows.withColumn("mx", F.max("t").over(w))
    assert collect(got, ["seq", "mx"]) == collect(want, ["seq", "mx"])
