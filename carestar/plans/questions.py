"""Jobs that answer a question straight from an extract folder:
``(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carestar.plans import analytics, checks, jobs
from carestar.session import configure
from carestar.sources.reader import SourceReader


def _src(spark: SparkSession, source_dir: str) -> SourceReader:
    configure(spark)
    return SourceReader(spark, source_dir)


def latest_admission_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.latest_admission_per_patient(_src(spark, source_dir)["admissions"])


def length_of_stay_by_admission_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.length_of_stay_by_admission_type(_src(spark, source_dir)["admissions"])


def icu_daily_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.icu_daily_census(_src(spark, source_dir)["icu_stays"])


def ward_transfer_flows(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.ward_transfer_flows(_src(spark, source_dir)["transfers"])


def diagnosis_prevalence(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.diagnosis_prevalence(s["diagnoses_icd"], s["d_icd_diagnoses"])


def comorbidity_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.comorbidity_pairs(s["diagnoses_icd"], s["d_icd_diagnoses"])


def lab_value_stats_by_item_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_value_stats_by_item_month(_src(spark, source_dir)["lab_events"])


def lab_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lab_outliers(_src(spark, source_dir)["lab_events"])


def latest_lab_per_admission(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.latest_lab_per_admission(_src(spark, source_dir)["lab_events"])


def readmission_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.readmission_episodes(_src(spark, source_dir)["admissions"])


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.late_arrival_report(s["input_events_mv"], s["output_events"], s["procedure_events_mv"])


def icu_stay_unit_path(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.icu_stay_unit_path(_src(spark, source_dir)["transfers"])


def ventilation_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.ventilation_periods(s["procedure_events_mv"], s["d_items"])


def first_day_lab_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.first_day_lab_summary(s["icu_stays"], s["lab_events"])


def approx_distinct_patients_per_lab_item(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_patients_per_lab_item(_src(spark, source_dir)["lab_events"])


def approx_lab_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_lab_value_quantiles(_src(spark, source_dir)["lab_events"])


def approx_top_diagnosis_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.top_diagnosis_codes(_src(spark, source_dir)["diagnoses_icd"])


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.primary_key_violations(_src(spark, source_dir))


def check_unique_natural_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.unique_key_violations(_src(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.foreign_key_violations(_src(spark, source_dir))


def check_required_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.required_column_nulls(_src(spark, source_dir))


def check_string_lengths_admin(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.length_violations(_src(spark, source_dir), checks.ADMIN_TABLES)


def check_string_lengths_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return checks.length_violations(_src(spark, source_dir), checks.EVENT_TABLES)


def quarantine_lab_results(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the clean and quarantine tables; return the quarantined row ids
    with their reasons."""
    s = _src(spark, source_dir)
    store = jobs.new_warehouse(spark, "lab-quarantine")
    checks.quarantine_lab_results(store, s["lab_events"], s["d_lab_items"], s["patients"])
    return store.read("lab_events_quarantine").select("row_id", "reasons")


def mortality_risk_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from carestar.plans import models

    s = _src(spark, source_dir)
    return models.mortality_risk_model(s["admissions"], s["patients"])


def length_of_stay_model(spark: SparkSession, source_dir: str) -> DataFrame:
    from carestar.plans import models

    s = _src(spark, source_dir)
    return models.length_of_stay_model(s["admissions"], s["patients"], s["lab_events"])


def hospital_service_days(spark: SparkSession, source_dir: str) -> DataFrame:
    s = _src(spark, source_dir)
    return analytics.hospital_service_days(s["services"], s["admissions"])
