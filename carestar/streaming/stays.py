"""Fluid summaries of ICU stays from event streams, with a memory that is bounded by the stays still open.

A stay closes two days after its patient left.  The clock is the time at which events were stored, so that an event is
never dropped for being charted late: the stream forgets closed stays, and marks one that gets another event.  Marked
stays are summed anew from the delivered files when the summaries are read.

Each batch of the stream leaves the events of the stays that are still open, which the next batch starts from.  Repeated
rows are found among them, so they count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.functions.text import contains_ci
from carestar.operators.keys import latest_per_key
from carestar.sources.schemas import SOURCES

CLOSES_AFTER = "INTERVAL 2 DAYS"
#: The totals of some events, and how those of two parts become one.
TOTALS = {"intake_rows": F.sum, "output_rows": F.sum, "first_us": F.min, "last_us": F.max, "total_input_ml": F.sum, "total_output_ml": F.sum}
TOTALS_DDL = "intake_rows long, output_rows long, first_us long, last_us long, total_input_ml double, total_output_ml double"
WRITTEN = f"icu_stay_id long, event_id long, status string, {TOTALS_DDL}"


def stay_events(intake: DataFrame, outputs: DataFrame, items: DataFrame) -> DataFrame:
    """Intake and output events of ICU stays in one shape: each event's own totals."""
    categories = latest_per_key(items.select("item_id", "row_id", "category"), ["item_id"], ["row_id"]).select("item_id", "category")

    def events(rows: DataFrame, feed: int, time: str, amount: str) -> DataFrame:
        return rows.where(F.col("icu_stay_id").isNotNull()).select(
            "icu_stay_id", "item_id", (F.col("row_id") * 2 + feed).alias("event_id"), F.unix_micros(F.col("store_time").cast("timestamp")).alias("stored_us"),
            F.unix_micros(F.col(time).cast("timestamp")).alias("time_us"), F.lit(feed).alias("feed"), F.coalesce(F.col(amount), F.lit(0.0)).alias("amount"))

    def counted(feed: int, *words: str):
        times = sum((contains_ci("category", w).cast("int") for w in words), F.lit(0))
        return F.when(F.col("feed") == feed, F.col("amount") * times).otherwise(0.0)

    both = events(intake, 0, "start_time", "total_amount").unionByName(events(outputs, 1, "chart_time", "value"))
    return both.join(categories, "item_id", "left").select(
        "icu_stay_id", "event_id", "stored_us", (1 - F.col("feed")).cast("long").alias("intake_rows"), F.col("feed").cast("long").alias("output_rows"),
        F.col("time_us").alias("first_us"), F.col("time_us").alias("last_us"), counted(0, "intake", "blood").alias("total_input_ml"), counted(1, "urine", "drain").alias("total_output_ml"))


def summed(rows: DataFrame, *keys) -> DataFrame:
    return rows.groupBy(*keys).agg(*[add(c).alias(c) for c, add in TOTALS.items()])


def follow_stays(held: DataFrame, events: DataFrame, closing: DataFrame, before: int | None, now: int | None) -> DataFrame:
    """What a batch leaves: the events of open stays, one summary for each stay that closes, and marks of those closed before.

    ``held`` has the events that the last batch left open, and the clock went from ``before`` to ``now``.
    """
    columns = ["icu_stay_id", "event_id", *TOTALS]
    each = held.select(*columns).unionByName(events.select(*columns)).dropDuplicates(["icu_stay_id", "event_id"]).join(closing, "icu_stay_id")
    status = F.when(F.col("closes_us") <= F.lit(before), "late").when(F.col("closes_us") <= F.lit(now), "closed").otherwise("open")
    return summed(each.withColumn("status", status), "icu_stay_id", F.when(F.col("status") == "open", F.col("event_id")).alias("event_id"), "status")


def stay_summaries_stream(spark: SparkSession, intake_folder: str, output_folder: str, stays: DataFrame, items: DataFrame,
                          target: str, checkpoint: str, max_files_per_batch: int = 1) -> DataFrame:
    """Take in the event files that have arrived, and return the summaries of all stays.

    ``target`` holds one folder for each batch, which a replayed batch replaces, so a restart from ``checkpoint``
    neither loses nor repeats events.  Events of unknown stays are left out.
    """
    def arriving(folder: str, table: str) -> DataFrame:
        return spark.readStream.schema(SOURCES[table].ddl).option("maxFilesPerTrigger", max_files_per_batch).parquet(folder)

    one_each = latest_per_key(stays.select("icu_stay_id", "row_id", "out_time"), ["icu_stay_id"], ["row_id"])
    closing = one_each.select("icu_stay_id", F.unix_micros((F.col("out_time") + F.expr(CLOSES_AFTER)).cast("timestamp")).alias("closes_us"))
    events = stay_events(arriving(intake_folder, "input_events_mv"), arriving(output_folder, "output_events"), items)

    def write(batch: DataFrame, batch_id: int) -> None:
        last = spark.read.schema(WRITTEN).parquet(f"{target}/batch={batch_id - 1}") if batch_id else spark.createDataFrame([], WRITTEN)
        before = last.where("status = 'clock'").agg(F.max("last_us")).first()[0]
        now = max((t for t in (before, batch.agg(F.max("stored_us")).first()[0]) if t is not None), default=None)
        clock = spark.createDataFrame([("clock", now)], "status string, last_us long")
        left = follow_stays(last.where("status = 'open'"), batch, closing, before, now)
        left.unionByName(clock, allowMissingColumns=True).write.mode("overwrite").parquet(f"{target}/batch={batch_id}")

    events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()
    delivered = [spark.read.schema(SOURCES[t].ddl).parquet(f) for f, t in ((intake_folder, "input_events_mv"), (output_folder, "output_events"))]
    return read_summaries(spark, target, one_each, stay_events(*delivered, items))


def read_summaries(spark: SparkSession, target: str, stays: DataFrame, delivered: DataFrame) -> DataFrame:
    """One row per stay: the stream's totals, or for stays with events after they closed, those of ``delivered``."""
    written = spark.read.schema(f"{WRITTEN}, batch long").parquet(target)
    newest = written.agg(F.max("batch")).first()[0]
    late = written.where("status = 'late'").select("icu_stay_id").distinct()
    kept = written.where((F.col("status") == "closed") | ((F.col("status") == "open") & (F.col("batch") == newest))).join(late, "icu_stay_id", "left_anti")
    anew = delivered.join(late, "icu_stay_id", "left_semi").dropDuplicates(["event_id"])
    totals = summed(kept.select("icu_stay_id", *TOTALS).unionByName(anew.select("icu_stay_id", *TOTALS)), "icu_stay_id")
    time = lambda c: F.timestamp_micros(c).cast("timestamp_ntz")
    none = {"intake_rows": 0, "output_rows": 0, "total_input_ml": 0.0, "total_output_ml": 0.0}
    return stays.select("icu_stay_id").join(totals, "icu_stay_id", "left").fillna(none).select(
        "icu_stay_id", "intake_rows", "output_rows", time("first_us").alias("first_event_time"), time("last_us").alias("last_event_time"), "total_input_ml", "total_output_ml")


# Reference SQL (DuckDB) over the source tables.
ICU_STAY_SUMMARIES_SQL = """
WITH i AS (SELECT item_id, lower(arg_max(coalesce(category, ''), row_id)) AS c FROM d_items GROUP BY item_id),
e AS (SELECT icu_stay_id, 1 AS n_in, 0 AS n_out, start_time AS t, coalesce(total_amount, 0) * ((c LIKE '%intake%')::INT + (c LIKE '%blood%')::INT) AS ml_in, 0 AS ml_out
      FROM (SELECT DISTINCT ON (row_id) * FROM input_events_mv) LEFT JOIN i USING (item_id)
      UNION ALL SELECT icu_stay_id, 0, 1, chart_time, 0, coalesce(value, 0) * ((c LIKE '%urine%')::INT + (c LIKE '%drain%')::INT)
      FROM (SELECT DISTINCT ON (row_id) * FROM output_events) LEFT JOIN i USING (item_id))
SELECT icu_stay_id, coalesce(sum(n_in), 0) AS intake_rows, coalesce(sum(n_out), 0) AS output_rows, min(t) AS first_event_time, max(t) AS last_event_time,
       coalesce(sum(ml_in), 0)::DOUBLE AS total_input_ml, coalesce(sum(ml_out), 0)::DOUBLE AS total_output_ml
FROM (SELECT DISTINCT icu_stay_id FROM icu_stays) LEFT JOIN e USING (icu_stay_id) GROUP BY icu_stay_id
"""
