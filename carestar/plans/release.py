"""Admissions for researchers, without dates, source ids or recognisable patients."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.keys import latest_per_key
from carestar.operators.ordered import ranged_rows, running_by_key
from carestar.plans.dimensions import decode_gender
from carestar.session import configure, scratch_path
from carestar.sources.reader import SourceReader

SMALLEST_GROUP, WITHHELD = 5, "WITHHELD"
SHARED = ["age_band", "gender", "ethnicity"]


class NotAnonymous(RuntimeError):
    """A release in which too few patients share their age band, gender and ethnicity."""


def patient_profiles(admissions: DataFrame, patients: DataFrame, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """``subject_id``, first admission and what is told about each patient: ``age_band``, ``gender`` and ``ethnicity``.

    Age is counted at the first admission, and ethnicity is that of the latest one.  Where fewer than
    ``smallest_group`` patients share all three, ethnicity is withheld; patients who are still too few are left out.
    """
    known = latest_per_key(patients.select("subject_id", "row_id", "dob", "gender"), ["subject_id"], ["row_id"])
    order = F.struct("admit_time", "row_id")
    seen = admissions.groupBy("subject_id").agg(F.min("admit_time").alias("first_time"), F.upper(F.trim(F.max_by("ethnicity", order))).alias("ethnicity"))
    age = F.year("first_time") - F.year("dob")
    decade = (F.floor(age / 10) * 10).cast("int")
    band = F.when(age >= 90, "90+").when(age >= 0, F.concat_ws("-", decade, decade + 9)).otherwise("unknown")
    people = seen.join(known, "subject_id").select("subject_id", "first_time", band.alias("age_band"), decode_gender("gender").alias("gender"), "ethnicity")

    def shared_by(rows: DataFrame) -> DataFrame:
        sizes = rows.groupBy(*[F.col(c).alias(f"_{c}") for c in SHARED]).agg(F.count(F.lit(1)).alias("patients"))
        return rows.join(sizes, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHARED]).drop(*[f"_{c}" for c in SHARED])

    few = F.col("patients") < smallest_group
    people = shared_by(people).withColumn("ethnicity", F.when(few, WITHHELD).otherwise(F.col("ethnicity"))).drop("patients")
    return shared_by(people).where(~few).drop("patients")


def research_extract(admissions: DataFrame, patients: DataFrame, path: str, smallest_group: int = SMALLEST_GROUP) -> DataFrame:
    """Write the release to the new folder ``path``, and return it once its groups are large enough.

    Patient keys are hashes with a secret that is made for this release and kept nowhere, so they can't be traced back
    or linked to another release.  Raises :class:`NotAnonymous` if a group of the written rows is too small.
    """
    secret = secrets.token_hex(32)
    ordered = running_by_key(ranged_rows(admissions.withColumn("one", F.lit(1)), "subject_id", ["admit_time", "row_id"]), "subject_id", "one", "sum", "number", inclusive=True)
    days = lambda a, b: F.datediff(F.to_date(b), F.to_date(a))
    released = ordered.join(patient_profiles(admissions, patients, smallest_group).withColumnRenamed("ethnicity", "told_ethnicity"), "subject_id").select(
        F.sha2(F.concat_ws(":", F.lit(secret), "subject_id"), 256).alias("patient_key"), F.col("number").cast("int").alias("admission_number"),
        days("first_time", "admit_time").alias("days_since_first"), days("admit_time", "disch_time").alias("length_of_stay_days"),
        "age_band", "gender", F.col("told_ethnicity").alias("ethnicity"), "admission_type", F.coalesce(F.col("hospital_expire_flag") == 1, F.lit(False)).alias("died"))
    # Rows in order of the random keys: their place tells nothing about the source.
    released.repartitionByRange("patient_key").sortWithinPartitions("patient_key", "admission_number").write.parquet(path)
    written = admissions.sparkSession.read.parquet(path)
    small = written.groupBy(*SHARED).agg(F.count_distinct("patient_key").alias("patients")).where(F.col("patients") < smallest_group)
    if not small.isEmpty():
        raise NotAnonymous(f"fewer than {smallest_group} patients share their age band, gender and ethnicity in {path}")
    return written


def research_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    sources = SourceReader(configure(spark), source_dir)
    return research_extract(sources["admissions"], sources["patients"], scratch_path(spark, "research-extract"))


# Reference SQL (DuckDB) over the source tables; patient keys are random, so it leaves them out.
RESEARCH_EXTRACT_SQL = """
WITH p AS (SELECT * FROM patients QUALIFY row_number() OVER (PARTITION BY subject_id ORDER BY row_id DESC) = 1),
a AS (SELECT subject_id, min(admit_time) AS first_time, upper(trim(arg_max(ethnicity, (admit_time, row_id)))) AS ethnicity FROM admissions GROUP BY subject_id),
g AS (SELECT subject_id, first_time, ethnicity, year(first_time) - year(dob) AS age,
             CASE WHEN age >= 90 THEN '90+' WHEN age >= 0 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) ELSE 'unknown' END AS age_band,
             CASE lower(rtrim(gender)) WHEN 'm' THEN 'Male' WHEN 'f' THEN 'Female' ELSE 'Unk' END AS gender FROM a JOIN p USING (subject_id)),
w AS (SELECT * REPLACE (CASE WHEN count(*) OVER (PARTITION BY age_band, gender, ethnicity) < 5 THEN 'WITHHELD' ELSE ethnicity END AS ethnicity) FROM g),
k AS (SELECT * FROM w QUALIFY count(*) OVER (PARTITION BY age_band, gender, ethnicity) >= 5)
SELECT row_number() OVER (PARTITION BY subject_id ORDER BY admit_time, row_id) AS admission_number, admit_time::DATE - first_time::DATE AS days_since_first,
       disch_time::DATE - admit_time::DATE AS length_of_stay_days, age_band, gender, k.ethnicity, admission_type, coalesce(hospital_expire_flag = 1, false) AS died
FROM admissions JOIN k USING (subject_id)
"""
