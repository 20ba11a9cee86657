"""Order-dependent operators that stay balanced when one key holds a large
share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root


def next_in_group(df: DataFrame, key: str, order: list[str], cols: list[str], prefix: str = "next_",
                  store=None) -> DataFrame:
    """Add ``<prefix><col>``: the value of ``col`` in the next row of the
    same ``key`` in ``order`` (NULL for a key's last row), like
    ``lead(col) over (partition by key order by ...)``.

    A window would put all rows of one key into one task.  Here rows are
    range-partitioned on ``(key, *order)``, so a large key spreads over many
    partitions, sorted within them and numbered, and materialised once (range
    boundaries come from a per-execution sample).  A row's successor is the
    next position in its partition, or, for a partition's last row, the first
    row of the next non-empty partition (one small row per partition decides
    that).  The successor is fetched with an equi-join on unique positions,
    which shuffles evenly, and kept when it has the same key.  ``order``
    should make rows of a key unique.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    ranged = store.checkpoint(ranged, "ordered") if store is not None else _session_checkpoint(ranged)
    bounds = sorted(
        (r["_part"], r["first"], r["last"])
        for r in ranged.groupBy("_part").agg(F.min("_pos").alias("first"), F.max("_pos").alias("last")).collect()
    )
    jumps = [(last, bounds[i + 1][1]) for i, (_, _, last) in enumerate(bounds[:-1])]
    jump_df = spark.createDataFrame(jumps or [(-1, -1)], "_pos long, _jump long")
    with_succ = ranged.join(F.broadcast(jump_df), "_pos", "left").withColumn(
        "_succ", F.coalesce(F.col("_jump"), F.col("_pos") + 1))
    succ = ranged.select(F.col("_pos").alias("_succ"), F.col(key).alias("_succ_key"),
                         *[F.col(c).alias(f"_succ_{c}") for c in cols])
    joined = with_succ.join(succ, "_succ", "left")
    same = F.col("_succ_key") == F.col(key)
    out = joined
    for c in cols:
        out = out.withColumn(f"{prefix}{c}", F.when(same, F.col(f"_succ_{c}")))
    return out.drop("_part", "_pos", "_jump", "_succ", "_succ_key", *[f"_succ_{c}" for c in cols])


def ranged_rows(df: DataFrame, key: str, order: list[str], store=None) -> DataFrame:
    """Rows range-partitioned on ``(key, *order)``, sorted within partitions,
    with partition (``_part``) and position (``_pos``) columns, materialised
    once so every later pass sees the same split."""
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, key, *order)
        .sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    return store.checkpoint(ranged, "ordered") if store is not None else _session_checkpoint(ranged)


def running_by_key(ranged: DataFrame, key: str, col: str, how: str, out: str, inclusive: bool) -> DataFrame:
    """Add ``out``: the running ``how`` ('max' or 'sum') of ``col`` over the
    earlier rows of the same key (and the row itself when ``inclusive``), in
    position order, on rows prepared by :func:`ranged_rows`.

    Each partition computes its own running values with a window over
    (partition, key), which is never larger than one partition.  A key that
    continues from earlier partitions gets their total as a carry: one small
    row per partition (its first and last key and the last key's total) is
    folded in partition order on the driver, so the work stays balanced when
    one key holds a large share of the rows.
    """
    from pyspark.sql.window import Window

    spark = ranged.sparkSession
    agg = F.max if how == "max" else F.sum
    w = Window.partitionBy("_part", key).orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    local = ranged.withColumn("_local", agg(col).over(w))
    ends = ranged.groupBy("_part").agg(F.min_by(key, "_pos").alias("_first"), F.max_by(key, "_pos").alias("_last"))
    last_totals = ranged.join(F.broadcast(ends.select("_part", F.col("_last").alias(key))), ["_part", key]).groupBy(
        "_part").agg(agg(col).alias("_total"))
    summary = sorted(ends.join(last_totals, "_part", "left").collect(), key=lambda r: r["_part"])

    def combine(a, b):
        if a is None:
            return b
        if b is None:
            return a
        return max(a, b) if how == "max" else a + b

    carries, cur_key, cur = [], None, None
    for r in summary:
        carries.append((r["_part"], r["_first"], cur if r["_first"] == cur_key else None))
        if r["_last"] == cur_key:
            cur = combine(cur, r["_total"])
        else:
            cur_key, cur = r["_last"], r["_total"]
    col_type = local.schema["_local"].dataType.simpleString()
    key_type = ranged.schema[key].dataType.simpleString()
    carry_df = spark.createDataFrame(carries or [(-1, None, None)], f"_part int, _carry_key {key_type}, _carry {col_type}")
    joined = local.join(F.broadcast(carry_df), "_part", "left")
    carry = F.when(F.col(key) == F.col("_carry_key"), F.col("_carry"))
    if how == "max":
        value = F.greatest(F.col("_local"), carry)
    else:
        value = F.when(F.col("_local").isNull() & carry.isNull(), F.lit(None)).otherwise(
            F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(carry, F.lit(0)))
    return joined.withColumn(out, value).drop("_local", "_carry_key", "_carry")


def _session_checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's shared checkpoint folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
