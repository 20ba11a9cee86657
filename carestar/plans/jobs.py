"""End-to-end jobs over one extract folder.

Each job stages what it needs into a fresh warehouse under the cluster's
checkpoint folder, runs the loads, and returns the resulting table as a
DataFrame.  They are the entry points a scheduler or a notebook calls.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.store import Warehouse
from carestar.plans import analytics, clinical, dimensions, operational, pipeline, reports, staging
from carestar.session import configure, scratch_path
from carestar.sources.reader import SourceReader, latest_delivery

FIRST_LOAD_AS_OF = "2014-01-01 00:00:00"


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    configure(spark)
    return Warehouse(spark, scratch_path(spark, name), new=True)


def staged(store: Warehouse, sources: SourceReader, *names: str) -> dict[str, DataFrame]:
    """Stage the named source tables (once per store) and return them."""
    out = {}
    for name in names:
        target = staging.stage_name(name)
        if not store.exists(target):
            staging.stage_table(store, name, sources[name])
        out[name] = store.read(target)
    return out


def patient_dimension(store: Warehouse, sources: SourceReader) -> DataFrame:
    s = staged(store, sources, "patients", "admissions")
    if not store.loaded("dim_patient"):
        dimensions.load_dim_patient(store, s["patients"], s["admissions"])
    return store.read("dim_patient")


def lab_item_dimension(store: Warehouse, sources: SourceReader, as_of: str = FIRST_LOAD_AS_OF) -> DataFrame:
    s = staged(store, sources, "d_lab_items")
    if not store.loaded("dim_lab_items"):
        dimensions.load_dim_lab_items(store, s["d_lab_items"], as_of)
    return store.read("dim_lab_items")


# -- staging -------------------------------------------------------------------------
def stage_job(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Stage one source table into an empty staging table."""
    store = new_warehouse(spark, f"stage-{name}")
    return staged(store, SourceReader(spark, source_dir), name)[name]


# -- dimensions ----------------------------------------------------------------------
def dim_diagnosis_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "dim-diagnosis")
    s = staged(store, SourceReader(spark, source_dir), "d_icd_diagnoses")
    dimensions.load_dim_diagnosis(store, s["d_icd_diagnoses"])
    return store.read("dim_diagnosis")


def dim_patient_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "dim-patient")
    return patient_dimension(store, SourceReader(spark, source_dir))


def dim_lab_items_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "dim-lab-items")
    return lab_item_dimension(store, SourceReader(spark, source_dir))


def dim_facility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "dim-facility")
    s = staged(store, SourceReader(spark, source_dir), "transfers", "icu_stays")
    dimensions.load_dim_facility(store, s["transfers"], s["icu_stays"])
    return store.read("dim_facility")


def caregiver_dimension(store: Warehouse, source_dir: str) -> DataFrame:
    """The versioned caregiver dimension, from all dated lists that the caregivers table holds."""
    lists = store.spark.read.schema("row_id bigint, cg_id bigint, label string, description string, extract_time timestamp_ntz")
    dimensions.build_dim_caregiver(store, lists.parquet(f"{source_dir}/caregivers.parquet"))
    return store.read("dim_caregiver")


def dim_caregiver_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return caregiver_dimension(new_warehouse(spark, "dim-caregiver"), source_dir)


def caregiver_as_of_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every charted ICU event with the caregiver version that was valid at its time."""
    dim = caregiver_dimension(new_warehouse(spark, "caregiver-lookup"), source_dir)
    return analytics.caregiver_as_of(SourceReader(spark, source_dir), dim)


# -- operational facts ------------------------------------------------------------------
def admissions_fact(store: Warehouse, sources: SourceReader, as_written: bool = False) -> DataFrame:
    target = "fact_hospital_admissions_as_written" if as_written else "fact_hospital_admissions"
    if not store.exists(target):
        dim_patient = patient_dimension(store, sources)
        s = staged(store, sources, "admissions", "transfers")
        operational.load_fact_admissions(store, s["admissions"], s["transfers"], dim_patient, as_written, target)
    return store.read(target)


def fact_hospital_admissions_job(spark: SparkSession, source_dir: str, as_written: bool = False) -> DataFrame:
    store = new_warehouse(spark, "fact-admissions")
    return admissions_fact(store, SourceReader(spark, source_dir), as_written)


def fact_hospital_admissions_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_hospital_admissions_job(spark, source_dir, as_written=True)


def bridge_fact(store: Warehouse, sources: SourceReader) -> DataFrame:
    if not store.exists("bridge_diagnosis_group"):
        s = staged(store, sources, "diagnoses_icd", "d_icd_diagnoses")
        if not store.loaded("dim_diagnosis"):
            dimensions.load_dim_diagnosis(store, s["d_icd_diagnoses"])
        operational.load_bridge_diagnosis(store, s["diagnoses_icd"], store.read("dim_diagnosis"))
    return store.read("bridge_diagnosis_group")


def bridge_diagnosis_group_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "bridge")
    return bridge_fact(store, SourceReader(spark, source_dir))


def bed_fact(store: Warehouse, source_dir: str) -> DataFrame:
    """The ICU bed coordination fact, from the newest extract of the callout table."""
    sources = SourceReader(store.spark, source_dir)
    dim_patient = patient_dimension(store, sources)
    s = staged(store, sources.with_frames(callout=latest_delivery(store.spark, source_dir, "callout", "extract_no", "int")),
               "transfers", "icu_stays", "callout")
    dimensions.load_dim_facility(store, s["transfers"], s["icu_stays"])
    operational.load_fact_bed_coordination(store, s["callout"], dim_patient, store.read("dim_facility"))
    return store.read("fact_icu_bed_coordination")


def fact_bed_coordination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return bed_fact(new_warehouse(spark, "fact-beds"), source_dir)


def bed_delay_report_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "bed-report")
    return reports.bed_delay_report(bed_fact(store, source_dir), store.read("dim_facility"))


# -- clinical facts ------------------------------------------------------------------------
def lab_fact(store: Warehouse, sources: SourceReader) -> DataFrame:
    if not store.exists("fact_lab_event"):
        dim_patient = patient_dimension(store, sources)
        dim_items = lab_item_dimension(store, sources)
        s = staged(store, sources, "lab_events")
        clinical.load_fact_lab_event(store, s["lab_events"], dim_patient, dim_items)
    return store.read("fact_lab_event")


def fact_lab_event_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "fact-lab")
    return lab_fact(store, SourceReader(spark, source_dir))


def daily_fact(store: Warehouse, sources: SourceReader, as_written: bool = False,
               as_of: dt.date = dt.date(2014, 1, 1)) -> DataFrame:
    target = "fact_daily_icu_status_as_written" if as_written else "fact_daily_icu_status"
    if not store.exists(target):
        dim_patient = patient_dimension(store, sources)
        s = staged(store, sources, "input_events_mv", "output_events", "d_items", "icu_stays")
        clinical.load_fact_daily_icu(store, s["input_events_mv"], s["output_events"], s["d_items"], s["icu_stays"],
                                     dim_patient, as_of, as_written=as_written, target=target)
    return store.read(target)


def fact_daily_icu_status_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "fact-daily")
    return daily_fact(store, SourceReader(spark, source_dir))


def fact_daily_icu_status_both_systems_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The daily ICU fluid balance with the intake that the older charting system recorded."""
    store, sources = new_warehouse(spark, "fact-daily-both"), SourceReader(spark, source_dir)
    dim_patient = patient_dimension(store, sources)
    s = staged(store, sources, "input_events_mv", "input_events_cv", "output_events", "d_items", "icu_stays")
    clinical.load_fact_daily_icu(store, s["input_events_mv"], s["output_events"], s["d_items"], s["icu_stays"], dim_patient,
                                 dt.date(2014, 1, 1), older_intake=s["input_events_cv"])
    return store.read("fact_daily_icu_status")


def fact_daily_icu_status_as_written_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "fact-daily-legacy")
    return daily_fact(store, SourceReader(spark, source_dir), as_written=True)


def journey_fact(store: Warehouse, sources: SourceReader) -> DataFrame:
    if not store.exists("fact_icu_clinical_journey"):
        dim_patient = patient_dimension(store, sources)
        s = staged(store, sources, "icu_stays", "admissions", "procedure_events_mv", "input_events_mv", "d_items")
        clinical.load_fact_icu_journey(store, s["icu_stays"], s["admissions"], s["procedure_events_mv"],
                                       s["input_events_mv"], s["d_items"], dim_patient)
    return store.read("fact_icu_clinical_journey")


def fact_icu_clinical_journey_job(spark: SparkSession, source_dir: str) -> DataFrame:
    store = new_warehouse(spark, "fact-journey")
    return journey_fact(store, SourceReader(spark, source_dir))


# -- staging jobs, one per source table ------------------------------------------------
def stage_admissions(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "admissions")


def stage_diagnoses_icd(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "diagnoses_icd")


def stage_input_events_mv(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "input_events_mv")


def stage_transfers(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "transfers")


def stage_output_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "output_events")


def stage_procedure_events_mv(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "procedure_events_mv")


def stage_lab_events(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "lab_events")


def stage_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "patients")


def stage_d_icd_diagnoses(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "d_icd_diagnoses")


def stage_d_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "d_items")


def stage_icu_stays(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "icu_stays")


def stage_d_lab_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "d_lab_items")


def stage_input_events_cv(spark: SparkSession, source_dir: str) -> DataFrame:
    return stage_job(spark, source_dir, "input_events_cv")


def stage_callout(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the newest extract of the ICU discharge requests."""
    newest = latest_delivery(spark, source_dir, "callout", "extract_no", "int")
    return staged(new_warehouse(spark, "stage-callout"), SourceReader(spark, callout=newest), "callout")["callout"]


def stage_caregivers_and_services(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the newest caregiver list and the service changes; returns the rows of each table."""
    store = new_warehouse(spark, "stage-caregivers")
    newest = latest_delivery(spark, source_dir, "caregivers", "extract_time", "timestamp_ntz")
    staged(store, SourceReader(spark, source_dir, caregivers=newest), "caregivers", "services")
    return pipeline.table_counts(store, ["stage_caregivers", "stage_services"])
