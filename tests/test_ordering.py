"""Distributed ordering helpers against brute-force single-machine versions."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from salesframe.operators.ordering import by_key, first_non_null, gap_free_ids, prefix_sums, sequence_within_key


def test_gap_free_ids_follow_code_point_order(spark):
    keys = ["9", "10", "b", "B", "é", "a", "09", "100"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, v int")
    got = [r["k"] for r in gap_free_ids(df, ["k"], "id", partitions=3).orderBy("id").collect()]
    assert got == sorted(keys, key=lambda s: s.encode("utf-8"))


def test_gap_free_ids_dense_over_many_partitions(spark):
    df = spark.range(5000).select(F.format_string("%05d", (F.col("id") * 7919) % 5000).alias("k"))
    out = gap_free_ids(df, ["k"], "id", partitions=7)
    rows = out.orderBy("id").collect()
    assert [r["id"] for r in rows] == list(range(1, 5001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_prefix_sums_match_cumulative_sums(spark):
    rng = random.Random(7)
    data = [(g, i, rng.randint(0, 5)) for g in ("a", "b", "c") for i in range(300)]
    df = spark.createDataFrame(data, "g string, k int, w int")
    got = {(r["g"], r["k"]): r["w_before"] for r in prefix_sums(df, ["k"], ["w"], group="g", partitions=5).collect()}
    pdf = pd.DataFrame(data, columns=["g", "k", "w"]).sort_values(["g", "k"])
    pdf["before"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    assert got == {(g, k): b for g, k, b in pdf[["g", "k", "before"]].itertuples(index=False)}


def test_sequence_within_key_matches_plain_windows(spark):
    rng = random.Random(3)
    # One hot key holds most rows; days repeat so chunks hold several rows.
    rows = [("hot" if rng.random() < 0.6 else f"c{rng.randint(1, 20)}", f"o{i:05d}", rng.randint(1, 40),
             None if rng.random() < 0.05 else rng.randint(1, 100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "cust string, oid string, day int, rev int")
    got = sequence_within_key(df, "cust", "day", ["day", "oid"], running_sum=("rev", "run"), number="n",
                              previous=("rev", "prev"), following=("day", "next_day"))
    w = Window.partitionBy("cust").orderBy("day", "oid")
    want = df.select("oid", F.sum("rev").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
                     F.row_number().over(w).alias("n"), F.lag("rev").over(w).alias("prev"),
                     F.lead("day").over(w).alias("next_day"))
    a = sorted(tuple(r) for r in got.select("oid", "run", "n", "prev", "next_day").collect())
    b = sorted(tuple(r) for r in want.collect())
    assert a == b


def test_by_key_keeps_keys_together_in_every_partition(spark):
    rows = by_key(spark.range(1000).withColumn("key", F.col("id") % 100), "key")
    placed = rows.select("key", F.spark_partition_id().alias("part")).distinct().collect()
    assert len(placed) == 100
    assert len({r["part"] for r in placed}) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_first_non_null_uses_position_not_arrival(spark):
    df = spark.createDataFrame([("k", 3, "c"), ("k", 1, None), ("k", 2, "b"), ("j", 1, None)],
                               "g string, pos int, v string").repartition(3)
    got = dict(df.groupBy("g").agg(first_non_null("v", "pos").alias("v")).collect())
    assert got == {"k": "b", "j": None}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(keys=st.lists(st.text(min_size=0, max_size=4), min_size=1, max_size=60, unique=True),
       weights=st.lists(st.integers(min_value=0, max_value=9), min_size=60, max_size=60),
       parts=st.integers(min_value=1, max_value=9))
def test_numbering_and_prefix_sums_match_python(spark, keys, weights, parts):
    rows = [(k, weights[i]) for i, k in enumerate(keys)]
    df = spark.createDataFrame(rows, "k string, w int")
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    got_ids = {r["k"]: r["id"] for r in gap_free_ids(df, ["k"], "id", partitions=parts).collect()}
    assert got_ids == {k: i + 1 for i, k in enumerate(ordered)}
    weight = dict(rows)
    running, want = 0, {}
    for k in ordered:
        want[k] = running
        running += weight[k]
    got = {r["k"]: r["w_before"] for r in prefix_sums(df, ["k"], ["w"], partitions=parts).collect()}
    assert got == want
