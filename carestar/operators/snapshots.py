"""Comparing successive full deliveries of a table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carestar.functions.text import norm_text
from carestar.operators.keys import latest_per_key


def change_log(deliveries: DataFrame, delivery: str, record: str, order: str, compare: list[str]) -> DataFrame:
    """``extract, record_id, action, changed_columns`` for every record that differs from the delivery before.

    ``delivery`` tells the deliveries of ``deliveries`` apart; they are numbered 1, 2, ... in its order, and ``extract``
    is the number of the later one.  Where a delivery repeats a ``record`` (an integer id), the row with the greatest
    ``order`` counts.  Text is compared without case and trailing spaces, and null equals only null.  Rows without a
    record id are left out.

    Most records don't change, so ranges of ids are compared by checksum first, and only rows of ranges that differ are
    shuffled and joined.  A checksum can't tell which of several rows of a record counts; a range with repeated
    records, found by a bitmap of its ids, is always joined.
    """
    spark = deliveries.sparkSession
    # One value for each delivery.
    times = sorted(r[0] for r in deliveries.where(F.col(delivery).isNotNull()).select(delivery).distinct().collect())
    numbers = spark.createDataFrame([(t, i + 1) for i, t in enumerate(times)], f"{delivery} {deliveries.schema[delivery].dataType.simpleString()}, extract int")

    def comparable(name: str) -> Column:
        return norm_text(name, null_as=None) if isinstance(deliveries.schema[name].dataType, StringType) else F.col(name)

    values = F.struct(*[comparable(c).alias(c) for c in sorted(compare)])
    rows = deliveries.where(F.col(record).isNotNull()).join(F.broadcast(numbers), delivery).select(
        "extract", F.col(record).alias("record_id"), F.col(order).alias("order"), values.alias("now"), F.bitmap_bucket_number(F.col(record)).alias("ids"))

    # Nulls don't change a hash, so which columns are null is hashed with the values.
    hashed = F.xxhash64("record_id", "now", *[F.col(f"now.{c}").isNull() for c in sorted(compare)])
    sums = rows.groupBy("ids", "extract").agg(
        F.sum(hashed.cast("decimal(20,0)")).alias("checksum"),
        (F.count(F.lit(1)) > F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("record_id")))).alias("repeats"))
    before = sums.select("ids", (F.col("extract") + 1).alias("extract"), F.col("checksum").alias("checksum_before"), F.col("repeats").alias("repeated_before"))
    differ = sums.join(before, ["ids", "extract"], "full").where(
        F.col("extract").between(2, len(times)) & (~F.col("checksum").eqNullSafe(F.col("checksum_before")) | F.col("repeats") | F.col("repeated_before"))).select("ids", "extract")

    def of_ranges(shift: int) -> DataFrame:
        moved = rows.withColumn("extract", F.col("extract") + shift).join(differ, ["ids", "extract"], "left_semi")
        return latest_per_key(moved.select("extract", "record_id", "order", "now"), ["extract", "record_id"], ["order", "now"]).drop("order")

    both = of_ranges(0).join(of_ranges(1).withColumnRenamed("now", "was"), ["extract", "record_id"], "full")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"was.{c}")), c) for c in sorted(compare)]))
    action = F.when(F.col("was").isNull(), "INSERT").when(F.col("now").isNull(), "DELETE").when(F.size(changed) > 0, "UPDATE")
    return both.withColumn("action", action).where(F.col("action").isNotNull()).select(
        "extract", "record_id", "action", F.when(F.col("action") == "UPDATE", changed).alias("changed_columns"))
