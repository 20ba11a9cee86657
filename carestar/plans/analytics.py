"""Questions answered straight from the source extracts: latest records,
distributions, census, flows, diagnosis prevalence and co-occurrence,
laboratory statistics and outliers, care episodes, unit paths, ventilation
periods and late-arrival measurement.

Every function takes source DataFrames and returns a DataFrame; repeated
extract rows are collapsed by row id first.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carestar.functions.calendar import elapsed_hours, elapsed_minutes
from carestar.functions.text import clean_trailing_cr, norm_text
from carestar.operators.keys import distinct_rows, first_per_key, latest_per_key
from carestar.operators.merge import START_OF_TIME
from carestar.operators.ordered import ranged_rows, running_by_key
from carestar.plans.dimensions import CALENDAR_END, CALENDAR_START, UNKNOWN_MEMBERS


def latest_admission_per_patient(admissions: DataFrame) -> DataFrame:
    """Each patient's admission with the greatest admit time (NULL lowest),
    ties to the highest row id."""
    adm = admissions.select("subject_id", "admit_time", "row_id", "hadm_id", "insurance", "ethnicity")
    return latest_per_key(adm, ["subject_id"], ["admit_time", "row_id"]).select(
        "subject_id", "hadm_id", "admit_time", "insurance", "ethnicity")


def length_of_stay_by_admission_type(admissions: DataFrame) -> DataFrame:
    """Length-of-stay distribution (days, from elapsed minutes) per admission type."""
    adm = first_per_key(admissions.select("hadm_id", "row_id", "admission_type", "admit_time", "disch_time"),
                        ["hadm_id"], ["row_id"])
    adm = adm.where(F.col("admit_time").isNotNull() & F.col("disch_time").isNotNull())
    los = (elapsed_minutes("admit_time", "disch_time") / F.lit(1440.0)).alias("los")
    return adm.select("admission_type", los).groupBy("admission_type").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.avg("los").alias("mean_los_days"),
        F.median("los").alias("median_los_days"),
        F.max("los").alias("max_los_days"),
    )


def icu_daily_census(stays: DataFrame) -> DataFrame:
    """Stays and patients present in each care unit on each calendar day.

    Each stay expands to the days it spans (open stays run to the calendar
    end), clipped to the calendar, so the work is proportional to stay-days.
    """
    s = first_per_key(stays.select("icu_stay_id", "row_id", "subject_id", "first_care_unit", "in_time", "out_time"),
                      ["icu_stay_id"], ["row_id"])
    lo = F.greatest(F.to_date("in_time"), F.lit(CALENDAR_START.isoformat()).cast("date"))
    hi = F.least(F.coalesce(F.to_date("out_time"), F.lit(CALENDAR_END.isoformat()).cast("date")),
                 F.lit(CALENDAR_END.isoformat()).cast("date"))
    days = s.where(lo <= hi).select(
        "icu_stay_id", "subject_id", F.upper(F.trim("first_care_unit")).alias("care_unit"),
        F.explode(F.sequence(lo, hi)).alias("census_date"))
    return days.groupBy("care_unit", "census_date").agg(
        F.count(F.lit(1)).alias("stays"), F.count_distinct("subject_id").alias("patients"))


def _unit(c):
    u = F.upper(F.trim(F.col(c)))
    return F.when(u.isNull() | (u == ""), F.lit("WARD")).otherwise(u)


def ward_transfer_flows(transfers: DataFrame) -> DataFrame:
    """Movements between care locations per year (no unit means a ward)."""
    # Repeated rows are exact copies, so filtering before collapsing them is
    # equivalent and shrinks the shuffle by row id.
    t = transfers.select("row_id", "event_type", "in_time", "prev_careunit", "curr_careunit")
    t = distinct_rows(t.where((F.lower(F.trim("event_type")) == "transfer") & F.col("in_time").isNotNull()))
    return t.groupBy(F.year("in_time").alias("year"), _unit("prev_careunit").alias("from_unit"),
                     _unit("curr_careunit").alias("to_unit")).agg(F.count(F.lit(1)).alias("movements"))


def known_admission_codes(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """(hadm_id, subject_id, icd9_code) with codes cleaned as in staging and
    matched to the dictionary ignoring case and trailing spaces."""
    dx = diagnoses.select("hadm_id", "subject_id", norm_text(clean_trailing_cr("icd9_code"), None).alias("_code"))
    dictionary = codes.select(norm_text("icd9_code", None).alias("_code"), "icd9_code", "short_title").dropDuplicates(
        ["_code"])
    return dx.join(dictionary, "_code", "inner").drop("_code")


def diagnosis_prevalence(diagnoses: DataFrame, codes: DataFrame) -> DataFrame:
    """Admissions and patients carrying each known code."""
    k = known_admission_codes(diagnoses, codes)
    return k.groupBy("icd9_code", "short_title").agg(
        F.count_distinct("hadm_id").alias("admissions"), F.count_distinct("subject_id").alias("patients"))


def comorbidity_pairs(diagnoses: DataFrame, codes: DataFrame, min_admissions: int = 5) -> DataFrame:
    """Code pairs shared by at least ``min_admissions`` admissions, with lift.

    Only codes present in at least ``min_admissions`` admissions can be part
    of such a pair, so the (admission, code) set is pruned to those codes
    before the self-join on admission.  The join is an equi-join on
    admission id; AQE splits an admission with unusually many codes.
    """
    pairs_in = known_admission_codes(diagnoses, codes).where(F.col("hadm_id").isNotNull()).select(
        "hadm_id", "icd9_code").distinct()
    per_code = pairs_in.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("n_code"))
    n_all = pairs_in.select("hadm_id").distinct().count()
    frequent = pairs_in.join(per_code.where(F.col("n_code") >= min_admissions).select("icd9_code"), "icd9_code",
                             "left_semi")
    a = frequent.select("hadm_id", F.col("icd9_code").alias("code_a"))
    b = frequent.select("hadm_id", F.col("icd9_code").alias("code_b"))
    together = a.join(b, "hadm_id").where(F.col("code_a") < F.col("code_b")).groupBy("code_a", "code_b").agg(
        F.count(F.lit(1)).alias("admissions")).where(F.col("admissions") >= min_admissions)
    na = per_code.select(F.col("icd9_code").alias("code_a"), F.col("n_code").alias("n_a"))
    nb = per_code.select(F.col("icd9_code").alias("code_b"), F.col("n_code").alias("n_b"))
    return together.join(na, "code_a").join(nb, "code_b").select(
        "code_a", "code_b", "admissions",
        (F.col("admissions") * F.lit(n_all) / (F.col("n_a") * F.col("n_b"))).cast("double").alias("lift"))


def numeric_labs(labs: DataFrame, *conditions) -> DataFrame:
    """Distinct results with a numeric value (and any extra conditions),
    filtered before the row-id shuffle that collapses repeated rows."""
    cond = F.col("value_num").isNotNull()
    for c in conditions:
        cond = cond & c
    return distinct_rows(labs.where(cond))


def lab_value_stats_by_item_month(labs: DataFrame) -> DataFrame:
    """Monthly count, mean, sample standard deviation, minimum and maximum of
    numeric results per test."""
    l = numeric_labs(labs.select("row_id", "item_id", "chart_time", "value_num"), F.col("chart_time").isNotNull())
    return l.groupBy("item_id", F.year("chart_time").alias("year"), F.month("chart_time").alias("month")).agg(
        F.count(F.lit(1)).alias("results"), F.avg("value_num").alias("mean_value"),
        F.stddev_samp("value_num").alias("stddev_value"), F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"))


def lab_outliers(labs: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Numeric results more than ``threshold`` population standard
    deviations from their test's mean.  Per-test moments are an aggregation
    (combined map-side, so a test holding many rows is not one task) joined
    back to the results."""
    l = numeric_labs(labs).select("row_id", "patient_id", "item_id", "value_num")
    stats = l.groupBy("item_id").agg(F.avg("value_num").alias("_mean"), F.stddev_pop("value_num").alias("_sd"))
    j = l.join(stats.where(F.col("_sd") > 0), "item_id")
    z = (F.col("value_num") - F.col("_mean")) / F.col("_sd")
    return j.where(F.abs(F.col("value_num") - F.col("_mean")) > F.lit(threshold) * F.col("_sd")).select(
        "row_id", "patient_id", "item_id", "value_num", z.alias("z"))


def latest_lab_per_admission(labs: DataFrame) -> DataFrame:
    """The latest result of each test within each admission (ties to the
    highest row id)."""
    l = labs.select("admission_id", "item_id", "chart_time", "row_id", "value", "value_num")
    l = distinct_rows(l.where(F.col("admission_id").isNotNull() & F.col("chart_time").isNotNull()))
    return latest_per_key(l, ["admission_id", "item_id"], ["chart_time", "row_id"]).select(
        "admission_id", "item_id", "row_id", "chart_time", "value", "value_num")


def readmission_episodes(admissions: DataFrame, gap_days: int = 30, store=None) -> DataFrame:
    """Care episodes: an admission continues the current episode when it
    starts at most ``gap_days`` after the latest discharge seen so far.

    Because admissions are in admit order, the latest discharge of all
    earlier admissions equals that of the current episode whenever it
    matters, so a running maximum replaces the episode-by-episode fold.  The
    running maximum and the episode count are computed on range partitions
    with carries between them, so a patient with very many admissions is
    spread over many tasks.
    """
    adm = first_per_key(admissions.select("hadm_id", "row_id", "subject_id", "admit_time", "disch_time"),
                        ["hadm_id"], ["row_id"])
    adm = adm.where(F.col("admit_time").isNotNull() & F.col("disch_time").isNotNull())
    r = ranged_rows(adm, "subject_id", ["admit_time", "row_id"], store)
    r = running_by_key(r, "subject_id", "disch_time", "max", "_latest", inclusive=False)
    opens = F.col("_latest").isNull() | (F.col("admit_time") > F.col("_latest") + F.expr(f"INTERVAL {gap_days * 24} HOURS"))
    r = r.withColumn("_new", opens.cast("long"))
    r = running_by_key(r, "subject_id", "_new", "sum", "_episode", inclusive=True)
    r = r.withColumn("episode_number", F.col("_episode").cast("int"))
    episodes = r.groupBy("subject_id", "episode_number").agg(
        F.min("admit_time").alias("episode_start"), F.count(F.lit(1)).cast("int").alias("admissions_in_episode"))
    return r.select("hadm_id", "subject_id", "episode_number").join(
        episodes, ["subject_id", "episode_number"]).select(
        "hadm_id", "subject_id", "episode_number", "episode_start", "admissions_in_episode")


def icu_stay_unit_path(transfers: DataFrame) -> DataFrame:
    """The ordered ICU care units of each stay, consecutive repeats collapsed."""
    t = transfers.select("row_id", "icu_stay_id", "in_time", F.upper(F.trim("curr_careunit")).alias("unit")).where(
        F.col("icu_stay_id").isNotNull() & F.col("in_time").isNotNull() & F.col("unit").isNotNull()
        & (F.col("unit") != ""))
    t = distinct_rows(t)
    steps = t.groupBy("icu_stay_id").agg(F.sort_array(F.collect_list(F.struct("in_time", "row_id", "unit"))).alias("s"))
    units = F.transform("s", lambda x: x["unit"])
    kept = F.filter(F.sequence(F.lit(1), F.size(units)),
                    lambda i: (i == 1) | (F.element_at(units, i) != F.element_at(units, i - 1)))
    collapsed = F.transform(kept, lambda i: F.element_at(units, i))
    return steps.select("icu_stay_id", collapsed.alias("units")).withColumn("moves", (F.size("units") - 1).cast("int"))


def ventilation_periods(procedures: DataFrame, items: DataFrame, store=None) -> DataFrame:
    """Merge each stay's overlapping or touching ventilation procedures."""
    vent_items = items.where(F.coalesce(F.col("category").ilike("%respiratory%"), F.lit(False))).select("item_id")
    p = procedures.select("row_id", "icu_stay_id", "item_id", "start_time", "end_time").where(
        F.col("icu_stay_id").isNotNull() & F.col("start_time").isNotNull() & F.col("end_time").isNotNull()
        & (F.col("end_time") >= F.col("start_time")))
    p = distinct_rows(p.join(vent_items, "item_id", "left_semi"))
    # Running end of the earlier intervals and the period count, on range
    # partitions with carries, so one very long stay is not one task.
    r = ranged_rows(p, "icu_stay_id", ["start_time", "end_time", "row_id"], store)
    r = running_by_key(r, "icu_stay_id", "end_time", "max", "_running_end", inclusive=False)
    r = r.withColumn("_new", (F.col("_running_end").isNull() | (F.col("start_time") > F.col("_running_end"))).cast(
        "long"))
    p = running_by_key(r, "icu_stay_id", "_new", "sum", "_period", inclusive=True).withColumn(
        "period_number", F.col("_period").cast("int"))
    return p.groupBy("icu_stay_id", "period_number").agg(
        F.min("start_time").alias("period_start"), F.max("end_time").alias("period_end"),
        F.count(F.lit(1)).cast("int").alias("procedures")).withColumn(
        "hours", elapsed_hours("period_start", "period_end")).select(
        "icu_stay_id", "period_number", "period_start", "period_end", "hours", "procedures")


def first_day_lab_summary(stays: DataFrame, labs: DataFrame) -> DataFrame:
    """Numeric results in the first 24 hours of each stay, per test: count,
    minimum, maximum and the first value (earliest, ties to lowest row id).
    Results join stays on admission (an equi-join) and the time window is a
    filter on the joined rows."""
    s = first_per_key(stays.select("icu_stay_id", "row_id", "hadm_id", "in_time"), ["icu_stay_id"], ["row_id"])
    l = numeric_labs(labs.select("row_id", "admission_id", "item_id", "chart_time", "value_num"),
                     F.col("chart_time").isNotNull(), F.col("admission_id").isNotNull()).withColumnRenamed(
        "admission_id", "hadm_id")
    j = l.join(s.select("icu_stay_id", "hadm_id", "in_time"), "hadm_id").where(
        (F.col("chart_time") >= F.col("in_time"))
        & (F.col("chart_time") <= F.col("in_time") + F.expr("INTERVAL 24 HOURS")))
    return j.groupBy("icu_stay_id", "item_id").agg(
        F.count(F.lit(1)).alias("results"), F.min("value_num").alias("min_value"),
        F.max("value_num").alias("max_value"),
        F.min_by("value_num", F.struct("chart_time", "row_id")).alias("first_value"))


def late_arrival_report(intake: DataFrame, outputs: DataFrame, procedures: DataFrame) -> DataFrame:
    """Rows stored more than a day after their event time, per table and month."""
    feeds = [
        ("input_events_mv", intake, "start_time"),
        ("output_events", outputs, "chart_time"),
        ("procedure_events_mv", procedures, "start_time"),
    ]
    parts = [
        distinct_rows(df.select("row_id", F.col(col).alias("event_time"), "store_time").where(
            F.col("event_time").isNotNull() & F.col("store_time").isNotNull())).select(
            F.lit(name).alias("table_name"), "event_time", "store_time")
        for name, df, col in feeds
    ]
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    delay = elapsed_hours("event_time", "store_time")
    return rows.groupBy("table_name", F.year("event_time").alias("year"), F.month("event_time").alias("month")).agg(
        F.count(F.lit(1)).alias("event_rows"), F.count_if(delay > 24).alias("late_rows"),
        F.max(delay).alias("max_delay_hours"))


def approx_distinct_patients_per_lab_item(labs: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per test: exact result count and a HyperLogLog++ estimate of distinct
    patients (relative standard deviation ``rsd``)."""
    l = distinct_rows(labs.select("row_id", "item_id", "patient_id"))
    return l.groupBy("item_id").agg(F.count(F.lit(1)).alias("results"),
                                    F.approx_count_distinct("patient_id", rsd).cast("double").alias("approx_patients"))


def approx_lab_value_quantiles(labs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per test: result count and approximate median and 90th percentile
    (Greenwald-Khanna summaries merged across partitions; rank error about
    n / ``accuracy``).  Returned values are actual results."""
    l = numeric_labs(labs.select("row_id", "item_id", "value_num"))
    q = F.percentile_approx("value_num", [0.5, 0.9], accuracy)
    return l.groupBy("item_id").agg(F.count(F.lit(1)).alias("results"), q.alias("_q")).select(
        "item_id", "results", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def top_diagnosis_codes(diagnoses: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Codes making up at least ``min_share`` of coded diagnosis rows.

    Per-code counts are a map-side combined aggregation whose state is one
    counter per distinct code, so counting exactly costs no more than a
    sketch here; the threshold is applied to the exact counts.
    """
    d = distinct_rows(diagnoses.select("row_id", "icd9_code")).select(clean_trailing_cr("icd9_code").alias("icd9_code"))
    d = d.where(F.col("icd9_code").isNotNull())
    counts = d.groupBy("icd9_code").agg(F.count(F.lit(1)).alias("approx_rows"))
    n = counts.agg(F.sum("approx_rows").alias("n")).collect()[0]["n"] or 0
    return counts.where(F.col("approx_rows") >= F.lit(min_share * n)).select("icd9_code", "approx_rows")


def hospital_service_days(services: DataFrame, admissions: DataFrame) -> DataFrame:
    """Patient days and admissions of each hospital service per calendar month.

    A service cares for an admission from its transfer time to the next change or the discharge, whichever is first.
    Spells that cross months are split at midnight on the first.  An admission changes its service a few times at
    most, so the window over one stays small.
    """
    stays = latest_per_key(admissions.select("hadm_id", "row_id", "disch_time"), ["hadm_id"], ["row_id"]).select("hadm_id", "disch_time")
    following = F.lead("transfer_time").over(Window.partitionBy("hadm_id").orderBy("transfer_time", "row_id"))
    spells = (services.where(F.col("transfer_time").isNotNull()).withColumn("next", following).join(stays, "hadm_id")
              .withColumn("until", F.least("next", "disch_time")).where(F.col("disch_time").isNotNull() & (F.col("until") > F.col("transfer_time"))))
    months = F.sequence(F.trunc("transfer_time", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))
    split = spells.select("hadm_id", "curr_service", "transfer_time", "until", F.explode(months).alias("first"))
    days = elapsed_hours(F.greatest("transfer_time", F.col("first").cast("timestamp_ntz")),
                         F.least("until", F.add_months("first", 1).cast("timestamp_ntz"))) / 24
    name = F.upper(F.trim("curr_service"))
    return (split.select(F.when(name != "", name).otherwise("UNKNOWN").alias("service"), F.year("first").alias("year"), F.month("first").alias("month"),
                         "hadm_id", days.alias("days")).where("days > 0")
            .groupBy("service", "year", "month").agg(F.sum("days").alias("patient_days"), F.count_distinct("hadm_id").alias("admissions")))


#: Tables of charted ICU events, each with the column that says when an event happened.
CHARTED_EVENTS = {"input_events_mv": "start_time", "input_events_cv": "chart_time", "output_events": "chart_time", "procedure_events_mv": "start_time"}


def caregiver_as_of(sources, dim_caregiver: DataFrame) -> DataFrame:
    """Each charted event with the caregiver version valid at its time, or the unknown caregiver.

    Versions of a caregiver don't overlap, so an event meets one at most.
    """
    events = reduce(DataFrame.unionByName, [distinct_rows(sources[t].select("row_id", "cg_id", F.col(time).alias("time"))).withColumn("table_name", F.lit(t))
                                            for t, time in CHARTED_EVENTS.items()])
    versions = dim_caregiver.where("caregiver_id != -1")
    valid = (F.col("cg_id") == F.col("caregiver_id")) & (F.col("time") >= F.col("validfrom")) & (F.col("time") < F.col("validto"))
    known = F.col("caregiver_sk").isNotNull()
    return events.join(versions, valid, "left").select(
        "table_name", "row_id", "cg_id", F.coalesce("validfrom", F.lit(START_OF_TIME).cast("timestamp_ntz")).alias("valid_from"),
        F.when(known, F.col("label")).otherwise(UNKNOWN_MEMBERS["dim_caregiver"]["label"]).alias("label"),
        F.when(known, F.col("description")).otherwise(UNKNOWN_MEMBERS["dim_caregiver"]["description"]).alias("description"))



# Reference SQL (DuckDB) over the source tables.
LATEST_ADMISSION_PER_PATIENT_SQL = """
SELECT subject_id, hadm_id, admit_time, insurance, ethnicity FROM (SELECT DISTINCT * FROM admissions)
QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admit_time DESC NULLS LAST, row_id DESC) = 1
"""

LENGTH_OF_STAY_BY_ADMISSION_TYPE_SQL = """
WITH a AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id) = 1),
l AS (SELECT admission_type, (epoch_us(disch_time) - epoch_us(admit_time)) / 60000000.0 / 1440.0 AS los
      FROM a WHERE admit_time IS NOT NULL AND disch_time IS NOT NULL)
SELECT admission_type, count(*) AS admissions, avg(los) AS mean_los_days, median(los) AS median_los_days,
       max(los) AS max_los_days
FROM l GROUP BY admission_type
"""

ICU_DAILY_CENSUS_SQL = """
WITH s AS (SELECT * FROM icu_stays QUALIFY row_number() OVER (PARTITION BY icu_stay_id ORDER BY row_id) = 1),
b AS (SELECT icu_stay_id, subject_id, upper(trim(first_care_unit)) AS care_unit,
             greatest(CAST(in_time AS DATE), DATE '2001-01-01') AS lo,
             least(coalesce(CAST(out_time AS DATE), DATE '2013-12-31'), DATE '2013-12-31') AS hi FROM s),
d AS (SELECT icu_stay_id, subject_id, care_unit,
             CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE)
               AS census_date
      FROM b WHERE lo <= hi)
SELECT care_unit, census_date, count(DISTINCT icu_stay_id) AS stays, count(DISTINCT subject_id) AS patients
FROM d GROUP BY care_unit, census_date
"""

WARD_TRANSFER_FLOWS_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
u AS (SELECT CAST(year(in_time) AS INTEGER) AS year,
             CASE WHEN upper(trim(prev_careunit)) IS NULL OR upper(trim(prev_careunit)) = '' THEN 'WARD'
                  ELSE upper(trim(prev_careunit)) END AS from_unit,
             CASE WHEN upper(trim(curr_careunit)) IS NULL OR upper(trim(curr_careunit)) = '' THEN 'WARD'
                  ELSE upper(trim(curr_careunit)) END AS to_unit
      FROM t WHERE lower(trim(event_type)) = 'transfer' AND in_time IS NOT NULL)
SELECT year, from_unit, to_unit, count(*) AS movements FROM u GROUP BY ALL
"""

KNOWN_ADMISSION_CODES_SQL = """
SELECT dx.hadm_id, dx.subject_id, c.icd9_code, c.short_title
FROM diagnoses_icd dx
JOIN d_icd_diagnoses c
  ON lower(rtrim(CASE WHEN dx.icd9_code LIKE '%' || chr(13) THEN replace(dx.icd9_code, chr(13), '')
                      ELSE dx.icd9_code END)) = lower(rtrim(c.icd9_code))
"""

DIAGNOSIS_PREVALENCE_SQL = f"""
SELECT icd9_code, short_title, count(DISTINCT hadm_id) AS admissions, count(DISTINCT subject_id) AS patients
FROM ({KNOWN_ADMISSION_CODES_SQL}) GROUP BY icd9_code, short_title
"""

COMORBIDITY_PAIRS_SQL = f"""
WITH k AS (SELECT DISTINCT hadm_id, icd9_code FROM ({KNOWN_ADMISSION_CODES_SQL}) WHERE hadm_id IS NOT NULL),
n AS (SELECT count(DISTINCT hadm_id) AS n_all FROM k),
c AS (SELECT icd9_code, count(*) AS n_code FROM k GROUP BY icd9_code),
p AS (SELECT a.icd9_code AS code_a, b.icd9_code AS code_b, count(*) AS admissions
      FROM k a JOIN k b ON a.hadm_id = b.hadm_id AND a.icd9_code < b.icd9_code GROUP BY 1, 2 HAVING count(*) >= 5)
SELECT code_a, code_b, admissions, CAST(admissions * n_all AS DOUBLE) / (ca.n_code * cb.n_code) AS lift
FROM p JOIN c ca ON ca.icd9_code = code_a JOIN c cb ON cb.icd9_code = code_b, n
"""

NUMERIC_LABS_SQL = "SELECT DISTINCT * FROM lab_events WHERE value_num IS NOT NULL"

LAB_VALUE_STATS_BY_ITEM_MONTH_SQL = f"""
SELECT item_id, CAST(year(chart_time) AS INTEGER) AS year, CAST(month(chart_time) AS INTEGER) AS month,
       count(*) AS results, avg(value_num) AS mean_value, stddev_samp(value_num) AS stddev_value,
       min(value_num) AS min_value, max(value_num) AS max_value
FROM ({NUMERIC_LABS_SQL}) WHERE chart_time IS NOT NULL GROUP BY ALL
"""

LAB_OUTLIERS_SQL = f"""
WITH l AS ({NUMERIC_LABS_SQL}),
s AS (SELECT item_id, avg(value_num) AS m, stddev_pop(value_num) AS sd FROM l GROUP BY item_id)
SELECT row_id, patient_id, item_id, value_num, (value_num - m) / sd AS z
FROM l JOIN s USING (item_id) WHERE sd > 0 AND abs(value_num - m) > 3 * sd
"""

LATEST_LAB_PER_ADMISSION_SQL = """
SELECT admission_id, item_id, row_id, chart_time, value, value_num
FROM (SELECT DISTINCT * FROM lab_events WHERE admission_id IS NOT NULL AND chart_time IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY admission_id, item_id ORDER BY chart_time DESC, row_id DESC) = 1
"""

READMISSION_EPISODES_SQL = """
WITH a AS (SELECT * FROM admissions QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id) = 1),
b AS (SELECT *, max(disch_time) OVER (PARTITION BY subject_id ORDER BY admit_time, row_id
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
      FROM a WHERE admit_time IS NOT NULL AND disch_time IS NOT NULL),
c AS (SELECT *, CAST(sum(CASE WHEN latest IS NULL OR admit_time > latest + INTERVAL 720 HOURS THEN 1 ELSE 0 END)
                     OVER (PARTITION BY subject_id ORDER BY admit_time, row_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS episode_number FROM b)
SELECT hadm_id, subject_id, episode_number,
       min(admit_time) OVER (PARTITION BY subject_id, episode_number) AS episode_start,
       CAST(count(*) OVER (PARTITION BY subject_id, episode_number) AS INTEGER) AS admissions_in_episode
FROM c
"""

LATE_ARRIVAL_REPORT_SQL = """
WITH e AS (
  SELECT 'input_events_mv' AS table_name, start_time AS event_time, store_time
  FROM (SELECT DISTINCT * FROM input_events_mv)
  UNION ALL SELECT 'output_events', chart_time, store_time FROM (SELECT DISTINCT * FROM output_events)
  UNION ALL SELECT 'procedure_events_mv', start_time, store_time FROM (SELECT DISTINCT * FROM procedure_events_mv))
SELECT table_name, CAST(year(event_time) AS INTEGER) AS year, CAST(month(event_time) AS INTEGER) AS month,
       count(*) AS event_rows,
       count(*) FILTER (WHERE (epoch_us(store_time) - epoch_us(event_time)) / 3600000000.0 > 24) AS late_rows,
       max((epoch_us(store_time) - epoch_us(event_time)) / 3600000000.0) AS max_delay_hours
FROM e WHERE event_time IS NOT NULL AND store_time IS NOT NULL GROUP BY ALL
"""

ICU_STAY_UNIT_PATH_SQL = """
WITH t AS (SELECT DISTINCT row_id, icu_stay_id, in_time, upper(trim(curr_careunit)) AS unit FROM transfers
           WHERE icu_stay_id IS NOT NULL AND in_time IS NOT NULL AND trim(curr_careunit) <> ''),
c AS (SELECT *, lag(unit) OVER (PARTITION BY icu_stay_id ORDER BY in_time, row_id) AS prev FROM t)
SELECT icu_stay_id, list(unit ORDER BY in_time, row_id) AS units, CAST(count(*) - 1 AS INTEGER) AS moves
FROM c WHERE prev IS NULL OR prev <> unit GROUP BY icu_stay_id
"""

VENTILATION_PERIODS_SQL = """
WITH p AS (SELECT DISTINCT e.row_id, e.icu_stay_id, e.start_time, e.end_time FROM procedure_events_mv e
           JOIN d_items i ON i.item_id = e.item_id AND i.category ILIKE '%respiratory%'
           WHERE e.icu_stay_id IS NOT NULL AND e.start_time IS NOT NULL AND e.end_time IS NOT NULL
             AND e.end_time >= e.start_time),
r AS (SELECT *, max(end_time) OVER (PARTITION BY icu_stay_id ORDER BY start_time, end_time, row_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS running_end FROM p),
g AS (SELECT *, CAST(sum(CASE WHEN running_end IS NULL OR start_time > running_end THEN 1 ELSE 0 END)
                     OVER (PARTITION BY icu_stay_id ORDER BY start_time, end_time, row_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS period_number FROM r)
SELECT icu_stay_id, period_number, min(start_time) AS period_start, max(end_time) AS period_end,
       (epoch_us(max(end_time)) - epoch_us(min(start_time))) / 3600000000.0 AS hours,
       CAST(count(*) AS INTEGER) AS procedures
FROM g GROUP BY icu_stay_id, period_number
"""

FIRST_DAY_LAB_SUMMARY_SQL = """
WITH s AS (SELECT * FROM icu_stays QUALIFY row_number() OVER (PARTITION BY icu_stay_id ORDER BY row_id) = 1),
l AS (SELECT DISTINCT * FROM lab_events WHERE value_num IS NOT NULL AND chart_time IS NOT NULL)
SELECT s.icu_stay_id, l.item_id, count(*) AS results, min(l.value_num) AS min_value, max(l.value_num) AS max_value,
       first(l.value_num ORDER BY l.chart_time, l.row_id) AS first_value
FROM l JOIN s ON l.admission_id = s.hadm_id
WHERE l.chart_time >= s.in_time AND l.chart_time <= s.in_time + INTERVAL 24 HOURS
GROUP BY s.icu_stay_id, l.item_id
"""

HOSPITAL_SERVICE_DAYS_SQL = """
WITH adm AS (SELECT hadm_id, disch_time FROM admissions QUALIFY row_number() OVER (PARTITION BY hadm_id ORDER BY row_id DESC) = 1),
spells AS (SELECT s.*, lead(transfer_time) OVER (PARTITION BY hadm_id ORDER BY transfer_time, row_id) AS following FROM services s),
ends AS (SELECT hadm_id, transfer_time AS a, least(following, disch_time) AS b,
                coalesce(nullif(upper(trim(curr_service)), ''), 'UNKNOWN') AS service
         FROM spells JOIN adm USING (hadm_id) WHERE disch_time IS NOT NULL),
months AS (SELECT *, unnest(generate_series(date_trunc('month', a), b, INTERVAL 1 MONTH)) AS m FROM ends WHERE b > a),
parts AS (SELECT service, year(m) AS year, month(m) AS month, hadm_id,
                 (epoch_us(least(b, m + INTERVAL 1 MONTH)) - epoch_us(greatest(a, m))) / 86400000000.0 AS days FROM months)
SELECT service, CAST(year AS INTEGER) AS year, CAST(month AS INTEGER) AS month, sum(days) AS patient_days, count(DISTINCT hadm_id) AS admissions
FROM parts WHERE days > 0 GROUP BY ALL
"""

CAREGIVER_AS_OF_SQL = """
WITH lists AS (SELECT *, lower(rtrim(coalesce(label, ''))) || chr(0) || lower(rtrim(coalesce(description, ''))) AS said FROM caregivers
               QUALIFY row_number() OVER (PARTITION BY cg_id, extract_time ORDER BY row_id DESC) = 1),
marked AS (SELECT *, lag(said) OVER (PARTITION BY cg_id ORDER BY extract_time) AS before FROM lists),
versions AS (SELECT cg_id, label, description, extract_time FROM marked WHERE said IS DISTINCT FROM before),
events AS (SELECT DISTINCT 'input_events_mv' AS table_name, row_id, cg_id, start_time AS t FROM input_events_mv
           UNION ALL SELECT DISTINCT 'input_events_cv', row_id, cg_id, chart_time FROM input_events_cv
           UNION ALL SELECT DISTINCT 'output_events', row_id, cg_id, chart_time FROM output_events
           UNION ALL SELECT DISTINCT 'procedure_events_mv', row_id, cg_id, start_time FROM procedure_events_mv)
SELECT table_name, row_id, e.cg_id, coalesce(extract_time, TIMESTAMP '1900-01-01') AS valid_from,
       CASE WHEN extract_time IS NULL THEN 'Unknown' ELSE label END AS label,
       CASE WHEN extract_time IS NULL THEN 'Unknown Caregiver' ELSE description END AS description
FROM events e ASOF LEFT JOIN versions v ON e.cg_id = v.cg_id AND e.t >= v.extract_time
"""
