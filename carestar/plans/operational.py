"""Operational mart: the admissions fact, the admission-to-diagnosis bridge
and the ICU bed coordination fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.calendar import boundary_diff, date_key, ts_literal
from carestar.functions.numeric import div_round2
from carestar.functions.text import norm_text
from carestar.operators.incremental import affected_history
from carestar.operators.keys import latest_per_key, lookup_key
from carestar.operators.merge import insert_new, upsert
from carestar.operators.ordered import next_in_group

FACT_ADMISSIONS_DDL = (
    "admission_sk int, admission_id bigint, patient_sk int, admit_date_sk int, disch_date_sk int, "
    "diagnosis_group_sk bigint, length_of_stay_days decimal(10,2), is_hospital_mortality boolean, "
    "is_readmission_30_days boolean, days_until_next_admission decimal(10,2), total_icu_stays_count int, "
    "total_ward_transfers_count int"
)
BRIDGE_DDL = (
    "diagnosis_group_sk bigint, diagnosis_sk int, icd9_code string, sequence_number int, is_primary_diagnosis boolean"
)
FACT_BED_DDL = (
    "callout_sk bigint, patient_sk int, admission_id bigint, create_date_sk int, submit_ward_sk int, "
    "callout_ward_sk int, callout_service string, callout_status string, callout_outcome string, "
    "admin_acknowledge_delay_minutes int, bed_placement_delay_hours decimal(10,2), is_unacknowledged_flag boolean, "
    "is_severe_bed_block_flag boolean"
)


# -- admissions fact ---------------------------------------------------------------
def admission_rows(admissions: DataFrame, transfers: DataFrame, dim_patient: DataFrame,
                   as_written: bool = False, store=None) -> DataFrame:
    """Measures of each admission (without the surrogate key).

    ``next`` is the patient's following admission by admit time, then row
    id.  Only a next admission that starts at or after this discharge counts:
    then days to it are ``diff(hour)/24`` and it is a readmission when
    ``diff(day) <= 30``.  ``as_written`` keeps only admissions with such a
    next admission, which drops each patient's last admission.  The next
    admission is found without a per-patient window, so a patient with a
    very large number of admissions does not become one task.
    """
    adm = admissions.select("row_id", "subject_id", "hadm_id", "admit_time", "disch_time", "hospital_expire_flag")
    adm = next_in_group(adm, "subject_id", ["admit_time", "row_id"], ["admit_time"], prefix="_next_", store=store)
    adm = adm.withColumnRenamed("_next_admit_time", "_next")
    follows = F.col("_next").isNotNull() & (F.col("_next") >= F.col("disch_time"))
    if as_written:
        adm = adm.where(follows)
    counts = transfers.groupBy("hadm_id").agg(
        F.count_distinct("icu_stay_id").cast("int").alias("_stays"), F.count(F.lit(1)).cast("int").alias("_moves")
    )
    adm = lookup_key(adm, dim_patient.where(F.col("patient_id") != -1), {"subject_id": "patient_id"},
                     "patient_sk", "patient_sk", missing="drop")
    adm = adm.join(counts, "hadm_id", "left")
    return adm.select(
        F.col("hadm_id").alias("admission_id"),
        F.col("patient_sk").cast("int").alias("patient_sk"),
        date_key("admit_time").alias("admit_date_sk"),
        date_key("disch_time").alias("disch_date_sk"),
        F.col("hadm_id").alias("diagnosis_group_sk"),
        div_round2(boundary_diff("minute", "admit_time", "disch_time"), 1440).alias("length_of_stay_days"),
        F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("is_hospital_mortality"),
        (follows & (boundary_diff("day", "disch_time", "_next") <= 30)).alias("is_readmission_30_days"),
        F.when(follows, div_round2(boundary_diff("hour", "disch_time", "_next"), 24)).alias("days_until_next_admission"),
        F.coalesce("_stays", F.lit(0)).alias("total_icu_stays_count"),
        F.coalesce("_moves", F.lit(0)).alias("total_ward_transfers_count"),
    )


ADMISSION_UPDATABLE = [
    "patient_sk", "disch_date_sk", "length_of_stay_days", "is_hospital_mortality", "is_readmission_30_days",
    "days_until_next_admission", "total_icu_stays_count", "total_ward_transfers_count",
]


def load_fact_admissions(store, admissions: DataFrame, transfers: DataFrame, dim_patient: DataFrame,
                         as_written: bool = False, target: str = "fact_hospital_admissions") -> int:
    """Upsert the admissions fact on admission id.

    The first run computes every admission.  Later runs take admissions past
    the stored admit-time watermark and transfers past the stored transfer
    marks, then recompute every admission of each patient concerned, so the
    neighbouring admission's readmission flag stays right.  Admit date and
    group keys are never updated.  Watermarks are stored after the write.
    """
    state = store.get_state(target)
    tr_state = store.get_state(f"{target}.transfers") or {}
    if state is None or not store.exists(target):
        adm, tr = admissions, transfers
    else:
        mark = state.get("last_modified_timestamp")
        new_adm = admissions.where(F.col("admit_time") > ts_literal(mark)) if mark is not None else admissions
        tr_id, tr_time = tr_state.get("last_processed_id") or 0, tr_state.get("last_modified_timestamp")
        new_tr = transfers.where(
            (F.col("row_id") > F.lit(tr_id)) | F.col("in_time").isNull()
            | (F.col("in_time") > ts_literal(tr_time) if tr_time is not None else F.lit(True))
        )
        # Admissions that found no patient in an earlier run may find one now.
        loaded = store.read(target).select(F.col("admission_id").alias("hadm_id"))
        patients = new_adm.select("subject_id").unionByName(new_tr.select("subject_id")).unionByName(
            admissions.join(loaded, "hadm_id", "left_anti").select("subject_id"))
        adm = affected_history(admissions, patients, ["subject_id"])
        tr = transfers.join(adm.select("hadm_id"), "hadm_id", "left_semi")
    rows = admission_rows(adm, tr, dim_patient, as_written, store=store)
    current = store.read_or(target, FACT_ADMISSIONS_DDL)
    merged, labelled = upsert(current, rows, ["admission_id"], ADMISSION_UPDATABLE, ADMISSION_UPDATABLE,
                              key_col="admission_sk", order_by=["admission_id"], store=store,
                              key_start=store.key_start(target, "admission_sk"))
    store.write(target, merged, key_col="admission_sk")
    written = labelled.count()
    marks = admissions.agg(F.max("admit_time").alias("a")).collect()[0]
    tmarks = transfers.agg(F.max("row_id").alias("i"), F.max("in_time").alias("t")).collect()[0]
    store.set_states(
        {target: {"last_modified_timestamp": marks["a"] or (state or {}).get("last_modified_timestamp")},
         f"{target}.transfers": {"last_processed_id": tmarks["i"] or 0, "last_modified_timestamp": tmarks["t"]}},
        audit=[{"procedure": f"load_{target}", "action": "MERGE", "obj": target, "rows": written}])
    return written


# -- diagnosis bridge -------------------------------------------------------------
def bridge_rows(diagnoses: DataFrame, dim_diagnosis: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Bridge rows and the rows that found no known code.

    Codes match the dimension ignoring case and trailing spaces; the unknown
    member is never matched.  Per admission and code the highest row id wins,
    even when a discarded row was the primary one.
    """
    dx = diagnoses.where(F.col("hadm_id").isNotNull()).withColumn("_code", norm_text("icd9_code", None))
    dims = dim_diagnosis.where(F.col("diagnosis_sk") != -1).select(
        norm_text("icd9_code", None).alias("_code"), "diagnosis_sk", F.col("icd9_code").alias("_dim_code"))
    matched = dx.join(dims, "_code", "inner")
    unmatched = dx.where(F.col("_code").isNotNull()).join(dims.select("_code"), "_code", "left_anti").drop("_code")
    best = latest_per_key(matched.select("hadm_id", "diagnosis_sk", "row_id", "seq_num", "_dim_code"),
                          ["hadm_id", "diagnosis_sk"], ["row_id"])
    rows = best.select(
        F.col("hadm_id").alias("diagnosis_group_sk"),
        F.col("diagnosis_sk").cast("int").alias("diagnosis_sk"),
        F.col("_dim_code").alias("icd9_code"),
        F.col("seq_num").cast("int").alias("sequence_number"),
        F.coalesce(F.col("seq_num") == 1, F.lit(False)).alias("is_primary_diagnosis"),
    )
    return rows, unmatched


def load_bridge_diagnosis(store, diagnoses: DataFrame, dim_diagnosis: DataFrame,
                          target: str = "bridge_diagnosis_group") -> int:
    """Insert new (admission, diagnosis) pairs; existing pairs never change.

    Rows past the stored row-id watermark are processed together with the
    rows earlier runs could not match, so a code that reaches the dimension
    later is picked up.  Rows that still match nothing are kept for the next
    run.  The watermark is stored after the write.
    """
    state = store.get_state(target) or {}
    mark = state.get("last_processed_id") or 0
    fresh = diagnoses.where(F.col("row_id") > F.lit(mark))
    if store.exists(f"{target}_pending"):
        fresh = fresh.unionByName(store.read(f"{target}_pending").select(*diagnoses.columns))
    rows, unmatched = bridge_rows(fresh, dim_diagnosis)
    current = store.read_or(target, BRIDGE_DDL)
    new = insert_new(current, rows, ["diagnosis_group_sk", "diagnosis_sk"])
    written = store.write(target, new, mode="append")
    store.write(f"{target}_pending", unmatched.dropDuplicates(["row_id"]))
    top = diagnoses.agg(F.max("row_id").alias("m")).collect()[0]["m"]
    store.set_state(target, last_processed_id=max(int(top or 0), int(mark)),
                    audit=[{"procedure": f"load_{target}", "action": "INSERT", "obj": target, "rows": written}])
    return written


# -- bed coordination -------------------------------------------------------------
def bed_coordination_rows(callouts: DataFrame, dim_patient: DataFrame, dim_facility: DataFrame) -> DataFrame:
    """One row per callout (ICU discharge request), keyed by its row id.

    Patient and both wards are left lookups (-1 on a miss).  The
    acknowledgement delay is ``diff(minute)`` to the acknowledgement (NULL if
    none); the placement delay is ``diff(minute)/60`` to the outcome; a
    severe bed block is a placement delay over 360 minutes.
    """
    fac = dim_facility.select(F.col("ward_id").cast("bigint").alias("ward_id"), "facility_sk")
    c = lookup_key(callouts, dim_patient, {"subject_id": "patient_id"}, "patient_sk", "patient_sk", missing="unknown")
    c = lookup_key(c, fac, {"submit_ward_id": "ward_id"}, "facility_sk", "submit_ward_sk", missing="unknown")
    c = lookup_key(c, fac, {"callout_ward_id": "ward_id"}, "facility_sk", "callout_ward_sk", missing="unknown")
    placement = boundary_diff("minute", "create_time", "outcome_time")
    return c.select(
        F.col("row_id").alias("callout_sk"),
        F.col("patient_sk").cast("int"),
        F.col("hadm_id").alias("admission_id"),
        date_key("create_time").alias("create_date_sk"),
        F.col("submit_ward_sk").cast("int"),
        F.col("callout_ward_sk").cast("int"),
        "callout_service",
        "callout_status",
        "callout_outcome",
        F.when(F.col("acknowledge_time").isNotNull(),
               boundary_diff("minute", "create_time", "acknowledge_time")).cast("int").alias(
            "admin_acknowledge_delay_minutes"),
        div_round2(placement, 60).alias("bed_placement_delay_hours"),
        F.coalesce(norm_text("acknowledge_status", None) == "unacknowledged", F.lit(False)).alias(
            "is_unacknowledged_flag"),
        F.coalesce(placement > 360, F.lit(False)).alias("is_severe_bed_block_flag"),
    )


BED_COMPARED = ["callout_status", "callout_outcome", "admin_acknowledge_delay_minutes", "bed_placement_delay_hours",
                "is_unacknowledged_flag", "is_severe_bed_block_flag"]


def load_fact_bed_coordination(store, callouts: DataFrame, dim_patient: DataFrame, dim_facility: DataFrame,
                               target: str = "fact_icu_bed_coordination") -> int:
    """Upsert callouts on the callout id.

    Callouts created past the stored watermark are inserted.  Those already in
    the fact are compared whenever they were created, because status, outcome
    and delays change later; other callouts stay out.  Of several rows of one
    callout the one updated last counts.
    """
    state = store.get_state(target) or {}
    mark = state.get("last_modified_timestamp")
    current = store.read_or(target, FACT_BED_DDL)
    latest = latest_per_key(callouts, ["row_id"], ["update_time", "outcome_time", "acknowledge_time", "callout_status"])
    if mark is not None:
        known = current.select(F.col("callout_sk").alias("row_id"), F.lit(True).alias("_known"))
        latest = latest.join(known, "row_id", "left").where(F.col("_known") | (F.col("create_time") > ts_literal(mark))).drop("_known")
    rows = bed_coordination_rows(latest, dim_patient, dim_facility)
    merged, labelled = upsert(current, rows, ["callout_sk"], BED_COMPARED, BED_COMPARED + ["patient_sk"], store=store,
                              nulls_differ=True)
    store.write(target, merged)
    written = labelled.count()
    top = callouts.agg(F.max("create_time").alias("m")).collect()[0]["m"]
    store.set_state(target, last_modified_timestamp=max(filter(None, (top, mark)), default=None),
                    audit=[{"procedure": f"load_{target}", "action": "MERGE", "obj": target, "rows": written}])
    return written


# Reference SQL (DuckDB) over the source tables, for a first load.
def _round2(n: str, d: int) -> str:
    """n / d rounded half away from zero to two places, in exact integer arithmetic."""
    return f"CAST(sign({n}) * ((abs({n}) * 200 + {d}) // ({2 * d})) * 0.01 AS DECIMAL(10,2))"


def _fact_admissions_sql(as_written: bool) -> str:
    from carestar.plans.dimensions import DIM_PATIENT_SQL

    follows = "(nxt IS NOT NULL AND nxt >= disch_time)"
    keep = f"WHERE {follows}" if as_written else ""
    return f"""
WITH dim_patient AS ({DIM_PATIENT_SQL}),
adm AS (SELECT DISTINCT row_id, subject_id, hadm_id, admit_time, disch_time, hospital_expire_flag FROM admissions
        WHERE admit_time > TIMESTAMP '2001-01-01 00:00:00'),
nx AS (SELECT *, lead(admit_time) OVER (PARTITION BY subject_id ORDER BY admit_time, row_id) AS nxt FROM adm),
tr AS (SELECT hadm_id, count(DISTINCT icu_stay_id) AS stays, count(*) AS moves
       FROM (SELECT DISTINCT * FROM transfers) GROUP BY hadm_id),
rows AS (
  SELECT nx.hadm_id AS admission_id, CAST(d.patient_sk AS INTEGER) AS patient_sk,
         CAST(strftime(admit_time, '%Y%m%d') AS INTEGER) AS admit_date_sk,
         CAST(strftime(disch_time, '%Y%m%d') AS INTEGER) AS disch_date_sk,
         nx.hadm_id AS diagnosis_group_sk,
         {_round2("date_diff('minute', admit_time, disch_time)", 1440)} AS length_of_stay_days,
         coalesce(hospital_expire_flag = 1, false) AS is_hospital_mortality,
         coalesce({follows} AND date_diff('day', disch_time, nxt) <= 30, false) AS is_readmission_30_days,
         CASE WHEN {follows} THEN {_round2("date_diff('hour', disch_time, nxt)", 24)} END AS days_until_next_admission,
         CAST(coalesce(tr.stays, 0) AS INTEGER) AS total_icu_stays_count,
         CAST(coalesce(tr.moves, 0) AS INTEGER) AS total_ward_transfers_count
  FROM nx JOIN dim_patient d ON d.patient_id = nx.subject_id AND d.patient_id <> -1
  LEFT JOIN tr ON tr.hadm_id = nx.hadm_id
  {keep}
)
SELECT CAST(row_number() OVER (ORDER BY admission_id) AS INTEGER) AS admission_sk, * FROM rows
"""


FACT_HOSPITAL_ADMISSIONS_SQL = _fact_admissions_sql(False)
FACT_HOSPITAL_ADMISSIONS_AS_WRITTEN_SQL = _fact_admissions_sql(True)

BRIDGE_DIAGNOSIS_GROUP_SQL = """
WITH dx AS (SELECT DISTINCT row_id, hadm_id, seq_num,
                   CASE WHEN icd9_code LIKE '%' || chr(13) THEN replace(icd9_code, chr(13), '') ELSE icd9_code END
                     AS icd9_code
            FROM diagnoses_icd WHERE row_id > 0 AND hadm_id IS NOT NULL),
dim AS (SELECT CAST(row_number() OVER (ORDER BY icd9_code) AS INTEGER) AS diagnosis_sk, icd9_code
        FROM (SELECT DISTINCT icd9_code FROM d_icd_diagnoses)),
m AS (SELECT dx.hadm_id, dim.diagnosis_sk, dim.icd9_code, dx.seq_num, dx.row_id
      FROM dx JOIN dim ON lower(rtrim(dx.icd9_code)) = lower(rtrim(dim.icd9_code)))
SELECT hadm_id AS diagnosis_group_sk, diagnosis_sk, icd9_code, seq_num AS sequence_number,
       coalesce(seq_num = 1, false) AS is_primary_diagnosis
FROM m QUALIFY row_number() OVER (PARTITION BY hadm_id, diagnosis_sk ORDER BY row_id DESC) = 1
"""
