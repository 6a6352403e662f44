"""keyed_scan equals a per-key sequential scan, also when one key holds most rows."""

import random
import time

import pandas as pd
from pyspark.sql import Row
from pyspark.sql import functions as F

from streamlake.operators.scan import keyed_scan, range_of


def test_scan_matches_sequential_scan_with_hot_key(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if rnd.random() < 0.4 else f"k{rnd.randint(0, 40)}"
        value = None if rnd.random() < 0.1 else rnd.randint(-50, 50)
        rows.append((key, rnd.randint(0, 500), i, value))
    df = spark.createDataFrame(rows, "k string, t int, u int, v int")
    out = keyed_scan(
        df, ["k"], ["t", "u"], sums={"s": F.col("v")}, maxes={"m": F.col("v")}, lags={"prev": "v"}, num_partitions=7
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "t", "u", "v"]).sort_values(["k", "t", "u"])
    expected = {}
    for key, grp in pdf.groupby("k", sort=False):
        total, best, prev = None, None, None
        for seq, r in enumerate(grp.itertuples(index=False), start=1):
            v = None if pd.isna(r.v) else int(r.v)
            total = v if total is None else (total if v is None else total + v)
            best = v if best is None else (best if v is None else max(best, v))
            expected[r.u] = (seq, total, best, prev)
            prev = v
    got = {int(r.u): (int(r.seq), None if pd.isna(r.s) else int(r.s), None if pd.isna(r.m) else int(r.m),
                      None if pd.isna(r.prev) else int(r.prev)) for r in out.itertuples(index=False)}
    assert got == expected


def test_hot_key_is_spread_over_partitions(spark):
    df = spark.createDataFrame([("hot", i) for i in range(2000)] + [("cold", 1)], "k string, t int")
    ranged = df.repartitionByRange(8, "k", "t").withColumn("p", F.spark_partition_id())
    assert ranged.where(F.col("k") == "hot").select("p").distinct().count() > 4


def test_many_ranges_are_planned_fast(spark):
    keys = spark.range(5000).select(F.struct(F.col("id").alias("k0")).alias("k"), "id")
    bounds = [Row(k0=2 * i) for i in range(2000)]
    start = time.time()
    wrong = keys.where(range_of(F.col("k"), bounds, keys.schema["k"].dataType) != F.least(F.floor(F.col("id") / 2) + 1, F.lit(2000)))
    assert wrong.count() == 0
    assert time.time() - start < 10
