"""Surrogate keys, unknown members, key lookups and latest-row selection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root


def _cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def max_key(df: DataFrame, key_col: str) -> int:
    """Current largest surrogate key, ignoring the unknown member (-1); 0 if none."""
    row = df.agg(F.max(F.when(F.col(key_col) > 0, F.col(key_col))).alias("m")).collect()[0]
    return int(row["m"] or 0)


def assign_keys(new: DataFrame, order_by: list[str], key_col: str, start_after: int = 0,
                key_type: str = "int", partitions: int | None = None, store=None) -> DataFrame:
    """Number rows ``start_after + 1, + 2, ...`` in ascending ``order_by``.

    Equal to ``start_after + row_number() over (order by ...)`` but without a
    single-task window: rows are range-partitioned on the order, sorted within
    partitions and materialised once; per-partition counts (one small row per
    partition) give each partition its offset.  ``order_by`` must be unique,
    so the result is the same on every rerun and partitioning.  The ranged
    rows must be stored: range boundaries come from a sample seeded per
    execution, so two evaluations of the same plan may split differently.
    """
    spark = new.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        new.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_mono", F.monotonically_increasing_id())
    )
    ranged = store.checkpoint(ranged, "keys") if store is not None else _session_checkpoint(ranged)
    counts = sorted((r["_part"], r["n"]) for r in ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, running = [], start_after
    for part, count in counts:
        offsets.append((part, running))
        running += count
    offset_df = spark.createDataFrame(offsets or [(0, start_after)], "_part int, _offset bigint")
    # Within a partition, monotonically_increasing_id is (partition << 33) + position.
    position = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    keyed = ranged.join(F.broadcast(offset_df), "_part").withColumn(
        key_col, (F.col("_offset") + position + 1).cast(key_type)
    )
    return keyed.drop("_part", "_mono", "_offset")


def with_unknown(dim: DataFrame, row: dict) -> DataFrame:
    """Add the unknown member (key -1) if it is not already present."""
    key_col = next(iter(row))
    spark = dim.sparkSession
    member = spark.createDataFrame([tuple(row.get(f.name) for f in dim.schema.fields)], dim.schema)
    return dim.unionByName(member.join(dim.select(key_col), key_col, "left_anti"))


def lookup_key(fact: DataFrame, dim: DataFrame, on: dict[str, str], key_col: str, out_col: str,
               missing: str = "drop") -> DataFrame:
    """Replace a natural key by the dimension's surrogate key.

    ``on`` maps fact columns to dimension columns.  A miss drops the row
    (``missing='drop'``) or gives -1 (``missing='unknown'``).  Spark picks the
    join strategy from the dimension's measured size (broadcast when small).
    """
    d = dim.select(*[F.col(dc).alias(f"_d_{fc}") for fc, dc in on.items()], F.col(key_col).alias(out_col))
    cond = [F.col(fc) == F.col(f"_d_{fc}") for fc in on]
    how = "inner" if missing == "drop" else "left"
    out = fact.join(d, cond, how).drop(*[f"_d_{fc}" for fc in on])
    if missing != "drop":
        out = out.withColumn(out_col, F.coalesce(F.col(out_col), F.lit(-1).cast(dim.schema[key_col].dataType)))
    return out


def latest_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """The row with the greatest ``order_by`` per key (NULLs rank lowest).

    Written as a ``max_by`` aggregation, not a window: Spark combines rows
    map-side before the shuffle, so a key holding a large share of the rows
    never lands whole in one task.  ``order_by`` should end in a unique column.
    """
    others = [c for c in df.columns if c not in keys]
    picked = F.max_by(F.struct(*others), F.struct(*_cols(order_by))).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: list[str], order_by: list) -> DataFrame:
    """The row with the smallest ``order_by`` per key, as a ``min_by`` aggregation."""
    others = [c for c in df.columns if c not in keys]
    picked = F.min_by(F.struct(*others), F.struct(*_cols(order_by))).alias("_row")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others])


def distinct_rows(df: DataFrame, key: str = "row_id") -> DataFrame:
    """One row per ``key``: exact repeated extract rows collapse to one.

    The extracts promise that rows sharing a row id are copies, so any copy
    may be kept; this is a partial aggregation, combined map-side.
    """
    return df.dropDuplicates([key])


def _session_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
