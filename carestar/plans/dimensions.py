"""Dimension loads: calendar, unknown members, diagnosis (type 1), patient
(type 1), laboratory test and caregiver (type 2) and facility (insert-only)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carestar.functions.calendar import date_key
from carestar.functions.text import norm_text
from carestar.operators.keys import assign_keys, latest_per_key, with_unknown
from carestar.operators.merge import END_OF_TIME, START_OF_TIME, changes, insert_new, scd2, upsert

CALENDAR_START = dt.date(2001, 1, 1)
CALENDAR_END = dt.date(2013, 12, 31)

DIM_DATE_DDL = (
    "date_sk int, fulldate date, year int, quarter int, month int, monthname string, day int, dayofweek int, "
    "dayname string, isweekend boolean"
)
DIM_PATIENT_DDL = (
    "patient_sk int, patient_id bigint, gender string, ethnicity string, insurance string, "
    "date_of_birth timestamp_ntz, date_of_death timestamp_ntz"
)
DIM_DIAGNOSIS_DDL = "diagnosis_sk int, icd9_code string, short_title string, long_title string"
DIM_CAREGIVER_DDL = (
    "caregiver_sk int, caregiver_id bigint, label string, description string, validfrom timestamp_ntz, "
    "validto timestamp_ntz, iscurrent boolean"
)
DIM_FACILITY_DDL = "facility_sk int, ward_id smallint, care_unit string"
DIM_LAB_ITEMS_DDL = (
    "labtest_key int, item_id bigint, label string, fluid string, category string, loinc_code string, "
    "validfrom timestamp_ntz, validto timestamp_ntz, iscurrent boolean"
)

# Unknown members: surrogate and natural key -1, placeholder attributes.
UNKNOWN_MEMBERS = {
    "dim_patient": {"patient_sk": -1, "patient_id": -1, "gender": "Unk", "ethnicity": "Unknown",
                    "insurance": "Unknown", "date_of_birth": None, "date_of_death": None},
    "dim_diagnosis": {"diagnosis_sk": -1, "icd9_code": "Unk", "short_title": "Unknown",
                      "long_title": "Unknown Diagnosis Code"},
    "dim_caregiver": {"caregiver_sk": -1, "caregiver_id": -1, "label": "Unknown", "description": "Unknown Caregiver",
                      "validfrom": dt.datetime(1900, 1, 1), "validto": dt.datetime(9999, 12, 31), "iscurrent": True},
    "dim_facility": {"facility_sk": -1, "ward_id": -1, "care_unit": "Unknown"},
    "dim_lab_items": {"labtest_key": -1, "item_id": -1, "label": "Unknown", "fluid": "Unknown",
                      "category": "Unknown", "loinc_code": "Unknown", "validfrom": dt.datetime(1900, 1, 1),
                      "validto": dt.datetime(9999, 12, 31), "iscurrent": True},
}
DIM_DDLS = {
    "dim_patient": DIM_PATIENT_DDL,
    "dim_diagnosis": DIM_DIAGNOSIS_DDL,
    "dim_caregiver": DIM_CAREGIVER_DDL,
    "dim_facility": DIM_FACILITY_DDL,
    "dim_lab_items": DIM_LAB_ITEMS_DDL,
}


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end``: yyyyMMdd key, date, year,
    quarter, month, month name, day, weekday (Sunday = 1), day name, weekend."""
    days = (end - start).days + 1
    d = F.date_add(F.lit(start.isoformat()).cast("date"), F.col("id").cast("int"))
    return spark.range(0, days).select(d.alias("fulldate")).select(
        date_key("fulldate").alias("date_sk"),
        "fulldate",
        F.year("fulldate").alias("year"),
        F.quarter("fulldate").alias("quarter"),
        F.month("fulldate").alias("month"),
        F.date_format("fulldate", "MMMM").alias("monthname"),
        F.dayofmonth("fulldate").alias("day"),
        F.dayofweek("fulldate").alias("dayofweek"),
        F.date_format("fulldate", "EEEE").alias("dayname"),
        F.dayofweek("fulldate").isin(1, 7).alias("isweekend"),
    )


def unknown_only(spark: SparkSession, dim: str) -> DataFrame:
    """A dimension holding only its unknown member."""
    ddl = DIM_DDLS[dim]
    return with_unknown(spark.createDataFrame([], ddl), UNKNOWN_MEMBERS[dim])


def initialize_dimensions(store, start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> None:
    """Create the calendar and seed the unknown members.  Idempotent: existing
    tables are left alone, so it is safe to call before every load."""
    spark = store.spark
    if not store.exists("dim_date"):
        store.write("dim_date", dim_date(spark, start, end).coalesce(1),
                    audit={"procedure": "initialize_dimensions"})
    for dim in UNKNOWN_MEMBERS:
        if not store.exists(dim):
            key = next(iter(UNKNOWN_MEMBERS[dim]))
            store.write(dim, unknown_only(spark, dim).coalesce(1), key_col=key,
                        audit={"procedure": "initialize_dimensions"})


def _fail_on_conflicts(df: DataFrame, key: str, attrs: list[str], what: str) -> None:
    """One natural key may carry only one attribute row."""
    bad = (
        df.groupBy(key).agg(F.count_distinct(F.struct(*[F.coalesce(F.col(a), F.lit("\u0000")) for a in attrs]))
                            .alias("n"))
        .where("n > 1").limit(1).collect()
    )
    if bad:
        raise ValueError(f"{what}: {key} {bad[0][key]!r} carries conflicting attribute rows")


# -- diagnosis (type 1) ------------------------------------------------------
def load_dim_diagnosis(store, staged_codes: DataFrame) -> int:
    """Type 1 load keyed by ICD-9 code, as written.  A changed title overwrites
    the old one in place; case, trailing-space and NULL-versus-'' differences
    of titles are not changes; new codes get keys above the current maximum in
    code order."""
    src = staged_codes.select("icd9_code", "short_title", "long_title").where(F.col("icd9_code").isNotNull()).distinct()
    _fail_on_conflicts(src, "icd9_code", ["short_title", "long_title"], "dim_diagnosis")
    target = store.read("dim_diagnosis") if store.exists("dim_diagnosis") else unknown_only(store.spark, "dim_diagnosis")
    merged, labelled = upsert(
        target, src, keys=["icd9_code"], compare=["short_title", "long_title"], update=["short_title", "long_title"],
        key_col="diagnosis_sk", order_by=["icd9_code"], store=store, key_start=store.key_start("dim_diagnosis", "diagnosis_sk"),
    )
    return store.write("dim_diagnosis", merged, key_col="diagnosis_sk",
                       audit={"procedure": "load_dim_diagnosis", "action": "MERGE", "rows": labelled.count()})


# -- patient (type 1) --------------------------------------------------------
PATIENT_TRACKED = ["gender", "ethnicity", "insurance", "date_of_birth", "date_of_death"]


def decode_gender(c) -> F.Column:
    g = norm_text(c, None)
    return F.when(g == "m", "Male").when(g == "f", "Female").otherwise("Unk")


def patient_source(staged_patients: DataFrame, staged_admissions: DataFrame | None) -> DataFrame:
    """One row per patient: decoded gender, birth and death dates, and the
    insurance and ethnicity of the latest admission (NULL when none)."""
    patients = latest_per_key(staged_patients.select("subject_id", "row_id", "gender", "dob", "dod"),
                              ["subject_id"], ["row_id"])
    out = patients.select(
        F.col("subject_id").alias("patient_id"),
        decode_gender("gender").alias("gender"),
        F.col("dob").alias("date_of_birth"),
        F.col("dod").alias("date_of_death"),
    )
    if staged_admissions is None:
        return out.withColumn("ethnicity", F.lit(None).cast("string")).withColumn("insurance", F.lit(None).cast("string"))
    latest = latest_per_key(
        staged_admissions.select("subject_id", "admit_time", "row_id", "insurance", "ethnicity"),
        ["subject_id"], ["admit_time", "row_id"],
    ).select(F.col("subject_id").alias("patient_id"), "insurance", "ethnicity")
    return out.join(latest, "patient_id", "left")


def load_dim_patient(store, staged_patients: DataFrame, staged_admissions: DataFrame | None,
                     tracked: list[str] | None = None) -> DataFrame:
    """Type 1 load keyed by patient id; returns the labelled changes
    (INSERT / UPDATE).  New patients get keys above the current maximum in
    ascending patient id; updates keep their key and keep gender decoded."""
    tracked = tracked or (PATIENT_TRACKED if staged_admissions is not None
                          else ["gender", "date_of_birth", "date_of_death"])
    src = patient_source(staged_patients, staged_admissions)
    target = store.read("dim_patient") if store.exists("dim_patient") else unknown_only(store.spark, "dim_patient")
    merged, labelled = upsert(target, src, keys=["patient_id"], compare=tracked, update=tracked,
                              key_col="patient_sk", order_by=["patient_id"], store=store,
                              key_start=store.key_start("dim_patient", "patient_sk"))
    store.write("dim_patient", merged, key_col="patient_sk",
                audit={"procedure": "load_dim_patient", "action": "MERGE", "rows": labelled.count()})
    return labelled


# -- type 2 dimensions -----------------------------------------------------------
def load_dim_lab_items(store, staged_items: DataFrame, as_of: str) -> int:
    """Type 2 load keyed by item id, tracking label, fluid, category and LOINC
    code.  Changed tests are closed at ``as_of`` and get a new current row;
    new tests get a first row from ``as_of``; vanished tests stay current."""
    attrs = ["label", "fluid", "category", "loinc_code"]
    src = staged_items.select("item_id", *attrs).distinct()
    _fail_on_conflicts(src, "item_id", attrs, "dim_lab_items")
    target = store.read("dim_lab_items") if store.exists("dim_lab_items") else unknown_only(store.spark, "dim_lab_items")
    new = scd2(target, src, ["item_id"], attrs, as_of, "labtest_key", store=store,
               key_start=store.key_start("dim_lab_items", "labtest_key"))
    return store.write("dim_lab_items", new, key_col="labtest_key",
                       audit={"procedure": "load_dim_lab_items", "action": "MERGE"})


def load_dim_caregiver(store, staged_caregivers: DataFrame, as_of: str) -> int:
    """Type 2 load keyed by caregiver id, tracking label and description.
    Only current rows are matched, so a caregiver whose rows were all closed
    comes back with a new version."""
    attrs = ["label", "description"]
    src = staged_caregivers.select(F.col("cg_id").alias("caregiver_id"), *attrs)
    src = latest_per_key(src.withColumn("_r", F.lit(0)), ["caregiver_id"], [F.struct(*attrs)]).drop("_r")
    target = store.read("dim_caregiver") if store.exists("dim_caregiver") else unknown_only(store.spark, "dim_caregiver")
    new = scd2(target, src, ["caregiver_id"], attrs, as_of, "caregiver_sk", store=store,
               key_start=store.key_start("dim_caregiver", "caregiver_sk"))
    return store.write("dim_caregiver", new, key_col="caregiver_sk",
                       audit={"procedure": "load_dim_caregiver", "action": "MERGE"})


def caregiver_versions(lists: DataFrame) -> DataFrame:
    """``caregiver_id, label, description, validfrom, validto, iscurrent`` from all dated caregiver lists.

    A caregiver's first list starts a version, and a later one only if label or description changed, letter case
    and trailing spaces aside.  A list that lacks a caregiver changes nothing.  Of several rows in one list the one
    with the highest row id counts.  A caregiver has one row per list, so the windows stay small.
    """
    listed = latest_per_key(lists.select(F.col("cg_id").alias("caregiver_id"), F.col("extract_time").alias("validfrom"),
                                         "row_id", "label", "description"), ["caregiver_id", "validfrom"], ["row_id"])
    by_time = Window.partitionBy("caregiver_id").orderBy("validfrom")
    said = F.struct(norm_text("label").alias("label"), norm_text("description").alias("description"))
    versions = (listed.withColumn("said", said).withColumn("before", F.lag("said").over(by_time))
                .where(~F.col("before").eqNullSafe(F.col("said"))).withColumn("next", F.lead("validfrom").over(by_time)))
    return versions.select("caregiver_id", "label", "description", "validfrom",
                           F.coalesce("next", F.lit(END_OF_TIME).cast("timestamp_ntz")).alias("validto"), F.col("next").isNull().alias("iscurrent"))


def build_dim_caregiver(store, lists: DataFrame) -> int:
    """Replace the caregiver dimension by the versions that all dated lists give."""
    keyed = assign_keys(caregiver_versions(lists), ["caregiver_id", "validfrom"], "caregiver_sk", 0, store=store)
    unknown = unknown_only(store.spark, "dim_caregiver")
    return store.write("dim_caregiver", unknown.unionByName(keyed.select(*unknown.columns)), key_col="caregiver_sk",
                       audit={"procedure": "build_dim_caregiver", "action": "INSERT"})


# -- facility (insert-only) ----------------------------------------------------
def ward_units(staged_transfers: DataFrame, staged_stays: DataFrame) -> DataFrame:
    """The most recently seen care unit of every ward.

    Four feeds of (ward, unit, time): a transfer's current and previous ward
    at its out time (else in time), and a stay's first ward at its in time
    and last ward at its out time (else in time).  Units are trimmed and cut
    to 20 characters; empty units and NULL wards are dropped.  The latest
    time wins, NULL times rank lowest, and ties go to the smallest unit.
    """
    t_time = F.coalesce("out_time", "in_time")
    feeds = [
        staged_transfers.select(F.col("curr_ward_id").alias("ward_id"), F.col("curr_careunit").alias("unit"), t_time.alias("t")),
        staged_transfers.select(F.col("prev_ward_id").alias("ward_id"), F.col("prev_careunit").alias("unit"), t_time.alias("t")),
        staged_stays.select(F.col("first_ward_id").alias("ward_id"), F.col("first_care_unit").alias("unit"), F.col("in_time").alias("t")),
        staged_stays.select(F.col("last_ward_id").alias("ward_id"), F.col("last_care_unit").alias("unit"),
                            F.coalesce("out_time", "in_time").alias("t")),
    ]
    seen = feeds[0].unionByName(feeds[1]).unionByName(feeds[2]).unionByName(feeds[3])
    seen = seen.select(F.col("ward_id").cast("smallint").alias("ward_id"),
                       F.substring(F.trim(F.col("unit")), 1, 20).alias("care_unit"), "t")
    seen = seen.where(F.col("ward_id").isNotNull() & F.col("care_unit").isNotNull() & (F.col("care_unit") != ""))
    # Few wards, many rows: reduce to one row per (ward, unit) map-side first.
    per_unit = seen.groupBy("ward_id", "care_unit").agg(F.max("t").alias("t"), F.count(F.lit(1)).alias("n"))
    # Latest time first; among equal times the smallest unit (encoded by a
    # descending rank over units of the ward, computed on the small table).
    ranked = per_unit.withColumn(
        "_unit_rank", F.dense_rank().over(Window.partitionBy("ward_id").orderBy(F.col("care_unit").desc()))
    )
    return latest_per_key(ranked.select("ward_id", "care_unit", "t", "_unit_rank"), ["ward_id"],
                          ["t", "_unit_rank"]).select("ward_id", "care_unit")


def load_dim_facility(store, staged_transfers: DataFrame, staged_stays: DataFrame) -> int:
    """Insert wards not yet present; a known ward never changes."""
    target = store.read("dim_facility") if store.exists("dim_facility") else unknown_only(store.spark, "dim_facility")
    new = insert_new(target, ward_units(staged_transfers, staged_stays), ["ward_id"])
    new = assign_keys(new, ["ward_id"], "facility_sk", store.key_start("dim_facility", "facility_sk"), store=store)
    merged = target.unionByName(new.select(*target.columns))
    return store.write("dim_facility", merged, key_col="facility_sk", audit={"procedure": "load_dim_facility"})


# Reference SQL (DuckDB) for first loads, over the source tables.
DIM_DIAGNOSIS_SQL = """
SELECT -1 AS diagnosis_sk, 'Unk' AS icd9_code, 'Unknown' AS short_title, 'Unknown Diagnosis Code' AS long_title
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY icd9_code) AS INTEGER), icd9_code, short_title, long_title
FROM (SELECT DISTINCT icd9_code, short_title, long_title FROM d_icd_diagnoses)
"""

DIM_PATIENT_SQL = """
WITH sp AS (SELECT DISTINCT row_id, subject_id, gender, dob, dod FROM patients),
p AS (SELECT * FROM sp QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1),
sa AS (SELECT DISTINCT row_id, subject_id, admit_time, insurance, ethnicity FROM admissions
       WHERE admit_time > TIMESTAMP '2001-01-01 00:00:00'),
a AS (SELECT * FROM sa QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY admit_time DESC, row_id DESC) = 1)
SELECT -1 AS patient_sk, CAST(-1 AS BIGINT) AS patient_id, 'Unk' AS gender, 'Unknown' AS ethnicity,
       'Unknown' AS insurance, CAST(NULL AS TIMESTAMP) AS date_of_birth, CAST(NULL AS TIMESTAMP) AS date_of_death
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY p.subject_id) AS INTEGER), p.subject_id,
       CASE lower(rtrim(p.gender)) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'Unk' END,
       a.ethnicity, a.insurance, p.dob, p.dod
FROM p LEFT JOIN a ON a.subject_id = p.subject_id
"""

DIM_LAB_ITEMS_SQL = """
SELECT -1 AS labtest_key, CAST(-1 AS BIGINT) AS item_id, 'Unknown' AS label, 'Unknown' AS fluid,
       'Unknown' AS category, 'Unknown' AS loinc_code, TIMESTAMP '1900-01-01 00:00:00' AS validfrom,
       TIMESTAMP '9999-12-31 00:00:00' AS validto, true AS iscurrent
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY item_id) AS INTEGER), item_id, label, fluid, category, loinc_code,
       TIMESTAMP '2014-01-01 00:00:00', TIMESTAMP '9999-12-31 00:00:00', true
FROM (SELECT DISTINCT item_id, label, fluid, category, coalesce(loinc_code, 'Unknown') AS loinc_code
      FROM d_lab_items)
"""

DIM_FACILITY_SQL = """
WITH t AS (SELECT DISTINCT * FROM transfers),
seen AS (
  SELECT curr_ward_id AS ward_id, curr_careunit AS unit, coalesce(out_time, in_time) AS t FROM t
  UNION ALL SELECT prev_ward_id, prev_careunit, coalesce(out_time, in_time) FROM t
  UNION ALL SELECT first_ward_id, first_care_unit, in_time FROM (SELECT DISTINCT * FROM icu_stays)
  UNION ALL SELECT last_ward_id, last_care_unit, coalesce(out_time, in_time) FROM (SELECT DISTINCT * FROM icu_stays)
),
clean AS (SELECT ward_id, substr(trim(unit), 1, 20) AS care_unit, t FROM seen
          WHERE ward_id IS NOT NULL AND unit IS NOT NULL AND trim(unit) <> ''),
best AS (SELECT ward_id, care_unit FROM clean
         QUALIFY row_number() OVER (PARTITION BY ward_id ORDER BY t DESC NULLS LAST, care_unit ASC) = 1)
SELECT -1 AS facility_sk, CAST(-1 AS SMALLINT) AS ward_id, 'Unknown' AS care_unit
UNION ALL
SELECT CAST(row_number() OVER (ORDER BY ward_id) AS INTEGER), ward_id, care_unit FROM best
"""
