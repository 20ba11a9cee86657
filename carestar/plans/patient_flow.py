"""Where patients were and what happened to them: event logs of admissions, ward occupancy, survival after intensive care."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carestar.operators.keys import first_per_key, latest_per_key
from carestar.operators.ordered import ranged_rows, running_by_key
from carestar.session import configure
from carestar.sources.reader import SourceReader
from carestar.sources.schemas import SOURCES

FOLLOWED_UNTIL = dt.date(2013, 12, 31)


def admission_event_log(sources, bed_requests: DataFrame) -> DataFrame:
    """Every dated event of each admission in order, numbered, with the minutes since the one before.

    Events at the same time are ordered by activity and then by their source row.  Events without a time or without a
    known admission are left out.  ``bed_requests`` is one delivery of the callout table, with ``line_id``.
    """
    def events(rows: DataFrame, key: str, times: dict[str, str], detail=None) -> DataFrame:
        """One row for each activity of ``times``, which names the column that says when it happened."""
        pairs = [F.struct(F.lit(activity).alias("activity"), F.col(time).alias("event_time")) for activity, time in times.items()]
        detail = F.lit(None).cast("string") if detail is None else F.col(detail)
        return rows.select("hadm_id", F.col(key).alias("source_key"), detail.alias("detail"), F.explode(F.array(*pairs)).alias("e")).select(
            "hadm_id", "source_key", "detail", "e.*").where(F.col("event_time").isNotNull())

    stays, moves = sources["icu_stays"], sources["transfers"].where(F.lower(F.trim("event_type")) == "transfer")
    labels = latest_per_key(sources["d_items"].select("item_id", "row_id", "label"), ["item_id"], ["row_id"]).select("item_id", "label")
    log = reduce(DataFrame.unionByName, [
        events(sources["admissions"], "row_id", {"ed_arrival": "ed_reg_time", "ed_departure": "ed_out_time", "admission": "admit_time",
                                                 "death": "death_time", "discharge": "disch_time"}),
        events(stays, "row_id", {"icu_in": "in_time"}, "first_care_unit"),
        events(stays, "row_id", {"icu_out": "out_time"}, "last_care_unit"),
        events(moves, "row_id", {"transfer": "in_time"}, "curr_careunit"),
        events(sources["services"], "row_id", {"service": "transfer_time"}, "curr_service"),
        events(bed_requests, "line_id", {"bed_request": "create_time"}, "callout_service"),
        events(bed_requests, "line_id", {"bed_outcome": "outcome_time"}, "callout_outcome"),
        events(sources["procedure_events_mv"].join(labels, "item_id", "left"), "row_id", {"procedure": "start_time"}, "label"),
    ]).join(sources["admissions"].select("hadm_id"), "hadm_id", "left_semi")
    ordered = ranged_rows(log.withColumn("one", F.lit(1)), "hadm_id", ["event_time", "activity", "source_key"])
    ordered = running_by_key(ordered, "hadm_id", "one", "sum", "number", inclusive=True)
    ordered = running_by_key(ordered, "hadm_id", "event_time", "max", "previous", inclusive=False)
    return ordered.select("hadm_id", F.col("number").cast("int").alias("event_number"), "event_time", "activity", "detail",
                          F.timestamp_diff("MINUTE", F.col("previous"), F.col("event_time")).alias("minutes_since_previous"))


def ward_peak_occupancy(transfers: DataFrame, admissions: DataFrame) -> DataFrame:
    """The most patients present at once in each ward and month, when that was first reached, and the patient days.

    A presence without an end lasts until the admission's discharge.  Overlapping rows of one patient count once: each
    row adds only the time that the patient's earlier rows don't cover.  Arrivals and departures are summed per instant
    before the running count, so a busy ward is spread over many tasks.
    """
    ends = latest_per_key(admissions.select("hadm_id", "row_id", "disch_time"), ["hadm_id"], ["row_id"]).select("hadm_id", "disch_time")
    present = (transfers.where(F.col("curr_ward_id").isNotNull() & F.col("in_time").isNotNull()).join(ends, "hadm_id", "left")
               .select(F.struct(F.col("curr_ward_id").alias("ward_id"), "subject_id").alias("who"), "in_time", F.coalesce("out_time", "disch_time").alias("until"))
               .where(F.col("until") > F.col("in_time")))
    pieces = running_by_key(ranged_rows(present, "who", ["in_time", "until"]), "who", "until", "max", "covered", inclusive=False).select(
        "who.ward_id", F.greatest("in_time", "covered").alias("since"), "until").where(F.col("until") > F.col("since"))
    months = F.sequence(F.trunc("since", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    monthly = pieces.withColumn("month", F.explode(months)).select(
        F.struct("ward_id", "month").alias("ward_month"), F.greatest("since", F.col("month").cast("timestamp_ntz")).alias("since"),
        F.least("until", F.add_months("month", 1).cast("timestamp_ntz")).alias("until")).where(F.col("until") > F.col("since"))
    stayed = F.timestamp_diff("MICROSECOND", F.col("since"), F.col("until"))
    changes = monthly.select("ward_month", F.explode(F.array(
        F.struct(F.col("since").alias("at"), F.lit(1).alias("change"), stayed.alias("stayed")),
        F.struct(F.col("until").alias("at"), F.lit(-1).alias("change"), F.lit(0).cast("long").alias("stayed")))).alias("c")).groupBy(
        "ward_month", "c.at").agg(F.sum("c.change").alias("change"), F.sum("c.stayed").alias("stayed"))
    counted = running_by_key(ranged_rows(changes, "ward_month", ["at"]), "ward_month", "change", "sum", "patients", inclusive=True)
    return counted.groupBy("ward_month").agg(
        F.max("patients").alias("peak_patients"), F.min_by("at", F.struct(-F.col("patients"), F.col("at"))).alias("peak_start"),
        (F.sum("stayed") / 86_400_000_000).alias("patient_days")).select(
        "ward_month.ward_id", F.year("ward_month.month").alias("year"), F.month("ward_month.month").alias("month"), "peak_patients", "peak_start", "patient_days")


def survival_after_icu_admission(stays: DataFrame, patients: DataFrame, until: dt.date = FOLLOWED_UNTIL) -> DataFrame:
    """Kaplan-Meier survival after each patient's first ICU admission, per care unit and day with a death.

    Patients who were alive at ``until`` count as long as they were followed.  Patients are counted per unit and day
    first; only these counts, at most one for each day of the calendar, are ordered.
    """
    first = first_per_key(stays.where(F.col("in_time").isNotNull()).select("subject_id", "row_id", "in_time", "first_care_unit"), ["subject_id"], ["in_time", "row_id"])
    died = latest_per_key(patients.select("subject_id", "row_id", "dod"), ["subject_id"], ["row_id"]).select("subject_id", F.to_date("dod").alias("died"))
    followed = first.join(died, "subject_id").select(
        F.upper(F.trim("first_care_unit")).alias("care_unit"), F.to_date("in_time").alias("since"), F.when(F.col("died") <= F.lit(until), F.col("died")).alias("died"))
    days = followed.withColumn("day", F.datediff(F.coalesce("died", F.lit(until)), "since")).where("day >= 0").groupBy("care_unit", "day").agg(
        F.count(F.lit(1)).alias("leaving"), F.count("died").alias("deaths"))
    unit = Window.partitionBy("care_unit")
    at_risk = days.withColumn("at_risk", F.sum("leaving").over(unit.orderBy(F.desc("day")))).where("deaths > 0")
    survival = F.product(1 - F.col("deaths") / F.col("at_risk")).over(unit.orderBy("day"))
    return at_risk.select("care_unit", "day", "at_risk", "deaths", survival.alias("survival"))


def admission_event_log_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The event log, with bed requests as the second delivery of the callout table has them."""
    requests = configure(spark).read.schema(f"line_id bigint, {SOURCES['callout'].ddl}, extract_no int").parquet(f"{source_dir.rstrip('/')}/callout.parquet")
    return admission_event_log(SourceReader(spark, source_dir), requests.where("extract_no = 2"))


def ward_peak_occupancy_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = SourceReader(configure(spark), source_dir)
    return ward_peak_occupancy(sources["transfers"], sources["admissions"])


def survival_after_icu_admission_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = SourceReader(configure(spark), source_dir)
    return survival_after_icu_admission(sources["icu_stays"], sources["patients"])


# Reference SQL (DuckDB) over the source tables.
ADMISSION_EVENT_LOG_SQL = """
WITH e AS (
  SELECT hadm_id, row_id AS k, ed_reg_time AS event_time, 'ed_arrival' AS activity, NULL AS detail FROM admissions
  UNION ALL SELECT hadm_id, row_id, ed_out_time, 'ed_departure', NULL FROM admissions
  UNION ALL SELECT hadm_id, row_id, admit_time, 'admission', NULL FROM admissions
  UNION ALL SELECT hadm_id, row_id, death_time, 'death', NULL FROM admissions
  UNION ALL SELECT hadm_id, row_id, disch_time, 'discharge', NULL FROM admissions
  UNION ALL SELECT hadm_id, row_id, in_time, 'icu_in', first_care_unit FROM icu_stays
  UNION ALL SELECT hadm_id, row_id, out_time, 'icu_out', last_care_unit FROM icu_stays
  UNION ALL SELECT hadm_id, row_id, in_time, 'transfer', curr_careunit FROM transfers WHERE lower(trim(event_type)) = 'transfer'
  UNION ALL SELECT hadm_id, row_id, transfer_time, 'service', curr_service FROM services
  UNION ALL SELECT hadm_id, line_id, create_time, 'bed_request', callout_service FROM callout WHERE extract_no = 2
  UNION ALL SELECT hadm_id, line_id, outcome_time, 'bed_outcome', callout_outcome FROM callout WHERE extract_no = 2
  UNION ALL SELECT hadm_id, p.row_id, start_time, 'procedure', label FROM procedure_events_mv p
    LEFT JOIN (SELECT item_id, arg_max(label, row_id) AS label FROM d_items GROUP BY item_id) i ON i.item_id = p.item_id)
SELECT hadm_id, row_number() OVER w AS event_number, event_time, activity, detail,
       (epoch_us(event_time) - epoch_us(lag(event_time) OVER w)) // 60000000 AS minutes_since_previous
FROM e WHERE event_time IS NOT NULL AND hadm_id IN (SELECT hadm_id FROM admissions)
WINDOW w AS (PARTITION BY hadm_id ORDER BY event_time, activity, k)
"""

WARD_PEAK_OCCUPANCY_SQL = """
WITH a AS (SELECT hadm_id, arg_max(disch_time, row_id) AS disch_time FROM admissions GROUP BY hadm_id),
p AS (SELECT curr_ward_id AS ward_id, subject_id, in_time AS lo, coalesce(out_time, disch_time) AS hi
      FROM transfers LEFT JOIN a USING (hadm_id) WHERE curr_ward_id IS NOT NULL AND coalesce(out_time, disch_time) > in_time),
m AS (SELECT ward_id, subject_id, month, greatest(lo, month) AS lo, least(hi, month + INTERVAL 1 MONTH) AS hi
      FROM (SELECT *, unnest(generate_series(date_trunc('month', lo)::TIMESTAMP, hi, INTERVAL 1 MONTH)) AS month FROM p) WHERE month < hi),
c AS (SELECT s.ward_id, s.month, s.lo, count(DISTINCT o.subject_id) AS n FROM (SELECT DISTINCT ward_id, month, lo FROM m) s
      JOIN m o ON o.ward_id = s.ward_id AND o.month = s.month AND o.lo <= s.lo AND o.hi > s.lo GROUP BY ALL),
u AS (SELECT ward_id, month, sum(greatest(0, epoch_us(hi) - greatest(epoch_us(lo), coalesce(covered, 0)))) / 86400000000 AS patient_days
      FROM (SELECT *, max(epoch_us(hi)) OVER (PARTITION BY ward_id, month, subject_id ORDER BY lo, hi ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered FROM m)
      GROUP BY ALL)
SELECT ward_id, year(month) AS year, month(month) AS month, max(n) AS peak_patients, arg_min(lo, (-n, lo)) AS peak_start, any_value(patient_days) AS patient_days
FROM c JOIN u USING (ward_id, month) GROUP BY ward_id, c.month
"""

SURVIVAL_AFTER_ICU_ADMISSION_SQL = """
WITH f AS (SELECT * FROM icu_stays WHERE in_time IS NOT NULL QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY in_time, row_id) = 1),
p AS (SELECT subject_id, arg_max(dod, row_id)::DATE AS dod FROM (SELECT subject_id, row_id, coalesce(dod, '9999-01-01'::TIMESTAMP) AS dod FROM patients) GROUP BY subject_id),
d AS (SELECT upper(trim(first_care_unit)) AS care_unit, least(dod, DATE '2013-12-31') - in_time::DATE AS day, dod <= DATE '2013-12-31' AS died
      FROM f JOIN p USING (subject_id) WHERE least(dod, DATE '2013-12-31') >= in_time::DATE),
r AS (SELECT x.care_unit, x.day, (SELECT count(*) FROM d y WHERE y.care_unit = x.care_unit AND y.day >= x.day) AS at_risk, count(*) AS deaths
      FROM d x WHERE died GROUP BY x.care_unit, x.day)
SELECT a.care_unit, a.day, a.at_risk, a.deaths, product(1 - b.deaths / b.at_risk) AS survival
FROM r a JOIN r b ON a.care_unit = b.care_unit AND b.day <= a.day GROUP BY ALL
"""
