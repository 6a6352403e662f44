"""Ordered scans per key that stay balanced when one key holds most rows.

Running counts, running sums and "previous row" values per key are usually a
window partitioned by the key, which sends every row of a key to one task.
``keyed_scan`` instead cuts the ordered (key, order) space into ranges of about
equal size, so a hot key is spread over many ranges, computes each range's
part of the scan locally, and adds a carry for keys that began in an earlier
range.

The range boundaries are sampled once (at most ``n`` rows reach the driver)
and then applied as a fixed expression, so a row's range depends on its values
only: recomputing any part of the plan after a lost executor puts every row in
the same range again.  Only the first key of each range can carry anything
from earlier ranges, so the carry table has at most one row per range and is
broadcast with that bound.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Keys sampled for each range.
SAMPLED = 64


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _orderable(col: Column, dtype: T.DataType) -> Column:
    """An order-preserving stand-in that survives a round trip through the driver."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.unix_micros(col.cast("timestamp"))
    if isinstance(dtype, T.DateType):
        return F.unix_date(col)
    return col


def sort_key(df: DataFrame, columns: Sequence[Column]) -> Column:
    """A struct of the sort columns whose natural order is the lexicographic order."""
    probe = df.select(*[c.alias(f"k{i}") for i, c in enumerate(columns)])
    return F.struct(*[_orderable(c, f.dataType).alias(f.name) for c, f in zip(columns, probe.schema.fields)])


def _bounds(df: DataFrame, key: str, n: int) -> list:
    """At most n-1 ascending range boundaries of ``key``, from a sample of ``SAMPLED`` keys a range.

    The keys with the smallest hashes are a uniform sample, which one pass finds without a shuffle.
    """
    if n <= 1:
        return []
    sample = df.select(key).orderBy(F.xxhash64(key), key).limit(n * SAMPLED)
    keys = [row[key] for row in sample.orderBy(key).collect()]
    places = sorted({len(keys) * i // n for i in range(1, n)} - {0})
    return [keys[i] for i in places if keys[i] != keys[i - 1]]


def range_of(key: Column, bounds: list, dtype: T.StructType) -> Column:
    """The number of boundaries at or below ``key``.

    All boundaries are one array literal, and the search halves its step from the largest power
    of two down, so the expression has the same size however many ranges there are.
    """
    if not bounds:
        return F.lit(0)
    table = F.from_json(F.lit(json.dumps([row.asDict() for row in bounds])), T.ArrayType(dtype))
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])
    # Beyond the last boundary the comparison is with null, and the step is not taken.
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(key >= F.get(table, at + step - 1), at + step).otherwise(at))


def keyed_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    *,
    sums: dict[str, Column] | None = None,
    maxes: dict[str, Column] | None = None,
    lags: dict[str, str] | None = None,
    seq_col: str = "seq",
    num_partitions: int | None = None,
    ranges: str | None = None,
    keep_ranges: str | None = None,
) -> DataFrame:
    """Add, per key in ascending ``order`` (a total order within each key):

    * ``seq_col``: 1, 2, ... ;
    * for each ``name: expr`` in ``sums``, the running sum of ``expr`` up to and
      including the row (nulls are skipped, as by ``sum``);
    * for each ``name: expr`` in ``maxes``, the running maximum of ``expr``;
    * for each ``name: column`` in ``lags``, that column's value on the
      previous row of the key (null on the key's first row).

    ``keep_ranges`` names a column to keep each row's range in.  A later scan of
    the output over the same keys, in an order consistent with this one, can pass
    it as ``ranges``: it then skips sampling, and since its input is already
    partitioned by (range, key) it needs no shuffle either.
    """
    sums = dict(sums or {})
    maxes = dict(maxes or {})
    lags = dict(lags or {})
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))

    staged = df.withColumn("_sk", sort_key(df, [F.col(k) for k in keys] + _cols(order)))
    for name, expr in {**sums, **maxes}.items():
        staged = staged.withColumn(f"_sv_{name}", expr)
    if ranges is not None:
        staged = staged.withColumn("_rg", F.col(ranges))
    else:
        sk_type = staged.schema["_sk"].dataType
        staged = staged.withColumn("_rg", range_of(F.col("_sk"), _bounds(staged, "_sk", n), sk_type))

    local_w = Window.partitionBy("_rg", *keys).orderBy("_sk")
    running = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = staged.withColumn("_lseq", F.row_number().over(local_w))
    local = local.withColumn("_end", F.lead(F.lit(1)).over(local_w).isNull())
    for name in sums:
        local = local.withColumn(f"_ls_{name}", F.sum(f"_sv_{name}").over(running))
    for name in maxes:
        local = local.withColumn(f"_ls_{name}", F.max(f"_sv_{name}").over(running))
    for name, column in lags.items():
        local = local.withColumn(f"_ll_{name}", F.lag(column).over(local_w))

    # A range's totals stand in the last row of each key.  Keeping that row whole lets Spark reuse
    # the shuffle above, so the input is read and shuffled once.
    last = F.max_by(F.struct(*[F.col(f"`{c}`") for c in local.columns]), F.col("_lseq")).alias("_last")
    per_range = local.where("_end").groupBy("_rg", *keys).agg(last)
    carry_w = Window.partitionBy(*keys).orderBy("_rg")
    before = carry_w.rowsBetween(Window.unboundedPreceding, -1)
    carry = per_range.select(
        F.col("_rg").alias("_crg"),
        *[F.col(k).alias(f"_ck{i}") for i, k in enumerate(keys)],
        F.sum("_last._lseq").over(before).alias("_cn"),
        *[F.sum(f"_last._ls_{name}").over(before).alias(f"_cs_{name}") for name in sums],
        *[F.max(f"_last._ls_{name}").over(before).alias(f"_cs_{name}") for name in maxes],
        *[F.lag(f"_last.{column}").over(carry_w).alias(f"_cl_{name}") for name, column in lags.items()],
    ).where(F.col("_cn").isNotNull())
    # At most one row per range: broadcast is bounded by ``n``.
    carry = F.broadcast(carry)

    cond = F.col("_rg") == F.col("_crg")
    for i, k in enumerate(keys):
        cond = cond & F.col(f"`{k}`").eqNullSafe(F.col(f"_ck{i}"))
    joined = local.join(carry, cond, "left")
    out_cols = [F.col(f"`{c}`") for c in df.columns if c != keep_ranges]
    if keep_ranges:
        out_cols.append(F.col("_rg").alias(keep_ranges))
    out_cols.append((F.col("_lseq") + F.coalesce("_cn", F.lit(0))).alias(seq_col))
    for name in sums:
        here, carried = F.col(f"_ls_{name}"), F.col(f"_cs_{name}")
        out_cols.append(F.when(carried.isNull(), here).when(here.isNull(), carried).otherwise(here + carried).alias(name))
    for name in maxes:
        out_cols.append(F.greatest(f"_ls_{name}", f"_cs_{name}").alias(name))
    for name in lags:
        out_cols.append(F.when(F.col("_lseq") == 1, F.col(f"_cl_{name}")).otherwise(F.col(f"_ll_{name}")).alias(name))
    return joined.select(*out_cols)
