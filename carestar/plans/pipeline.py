"""The full warehouse load: staging, dimensions, then the operational and
clinical facts, in order, stopping at the first failure.

Every load is idempotent against the stored state, so the job can simply be
rerun after a failure: appends skip rows already written, merges find
nothing to change, and the snapshot window is recomputed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from carestar.plans import clinical, dimensions, operational, staging
from carestar.sources.schemas import CORE_TABLES, SOURCES

STAGING_ORDER = (
    "patients", "d_icd_diagnoses", "services", "d_items", "caregivers", "icu_stays", "d_lab_items",
    "admissions", "diagnoses_icd", "input_events_mv", "callout", "transfers", "input_events_cv", "output_events",
    "procedure_events_mv", "lab_events",
)


class LoadFailed(RuntimeError):
    """A load failed; ``phase`` and ``load`` name where the job stopped."""

    def __init__(self, phase: str, load: str, cause: BaseException):
        super().__init__(f"warehouse load stopped in phase {phase!r} at {load!r}: {cause}")
        self.phase, self.load, self.cause = phase, load, cause


def _run(store, phase: str, load: str, target: str, fn):
    try:
        return fn()
    except Exception as exc:
        store.mark_failed(target, f"{type(exc).__name__}: {exc}", procedure=load)
        raise LoadFailed(phase, load, exc) from exc


def load_warehouse(store, sources, as_of: dt.datetime = dt.datetime(2014, 1, 1), tables: tuple[str, ...] | None = None) -> DataFrame:
    """Run the whole load and return (table_name, row_count) per table written.

    ``tables`` names the source tables to load; by default these are the core tables and every optional feed that was
    delivered.  Dimensions and facts of feeds that are left out are not built.
    """
    as_of_text = as_of.strftime("%Y-%m-%d %H:%M:%S")
    written: list[str] = []

    for name in STAGING_ORDER:
        if name in tables if tables is not None else name in CORE_TABLES or sources.has(name):  # a missing core table fails the load
            target = staging.stage_name(name)
            _run(store, "staging", f"stage_{name}", target,
                 lambda name=name: staging.stage_table(store, name, sources[name]))
            written.append(target)

    def st(name):
        return store.read(staging.stage_name(name))

    _run(store, "dimensions", "initialize_dimensions", "dim_date", lambda: dimensions.initialize_dimensions(store))
    written.append("dim_date")
    _run(store, "dimensions", "load_dim_diagnosis", "dim_diagnosis",
         lambda: dimensions.load_dim_diagnosis(store, st("d_icd_diagnoses")))
    _run(store, "dimensions", "load_dim_patient", "dim_patient",
         lambda: dimensions.load_dim_patient(store, st("patients"), st("admissions")))
    if store.exists("stage_caregivers"):
        _run(store, "dimensions", "load_dim_caregiver", "dim_caregiver",
             lambda: dimensions.load_dim_caregiver(store, st("caregivers"), as_of_text))
        written.append("dim_caregiver")
    _run(store, "dimensions", "load_dim_lab_items", "dim_lab_items",
         lambda: dimensions.load_dim_lab_items(store, st("d_lab_items"), as_of_text))
    _run(store, "dimensions", "load_dim_facility", "dim_facility",
         lambda: dimensions.load_dim_facility(store, st("transfers"), st("icu_stays")))
    written += ["dim_diagnosis", "dim_patient", "dim_lab_items", "dim_facility"]

    _run(store, "operational facts", "load_fact_hospital_admissions", "fact_hospital_admissions",
         lambda: operational.load_fact_admissions(store, st("admissions"), st("transfers"), store.read("dim_patient")))
    _run(store, "operational facts", "load_bridge_diagnosis_group", "bridge_diagnosis_group",
         lambda: operational.load_bridge_diagnosis(store, st("diagnoses_icd"), store.read("dim_diagnosis")))
    written += ["fact_hospital_admissions", "bridge_diagnosis_group"]
    if store.exists("stage_callout"):
        _run(store, "operational facts", "load_fact_icu_bed_coordination", "fact_icu_bed_coordination",
             lambda: operational.load_fact_bed_coordination(store, st("callout"), store.read("dim_patient"),
                                                            store.read("dim_facility")))
        written.append("fact_icu_bed_coordination")

    _run(store, "clinical facts", "load_fact_lab_event", "fact_lab_event",
         lambda: clinical.load_fact_lab_event(store, st("lab_events"), store.read("dim_patient"),
                                              store.read("dim_lab_items")))
    _run(store, "clinical facts", "load_fact_daily_icu_status", "fact_daily_icu_status",
         lambda: clinical.load_fact_daily_icu(store, st("input_events_mv"), st("output_events"), st("d_items"),
                                              st("icu_stays"), store.read("dim_patient"), as_of.date(),
                                              older_intake=st("input_events_cv") if store.exists("stage_input_events_cv") else None))
    _run(store, "clinical facts", "load_fact_icu_clinical_journey", "fact_icu_clinical_journey",
         lambda: clinical.load_fact_icu_journey(store, st("icu_stays"), st("admissions"), st("procedure_events_mv"),
                                                st("input_events_mv"), st("d_items"), store.read("dim_patient")))
    written += ["fact_lab_event", "fact_daily_icu_status", "fact_icu_clinical_journey"]
    return table_counts(store, written)


def table_counts(store, tables: list[str]) -> DataFrame:
    """(table_name, row_count) for the given tables, counted from Parquet metadata."""
    rows = [(t, int(store.count(t))) for t in dict.fromkeys(tables)]
    return store.spark.createDataFrame(rows, "table_name string, row_count bigint")


def load_warehouse_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the core tables into empty targets with as_of 2014-01-01."""
    from carestar.plans.jobs import new_warehouse
    from carestar.sources.reader import SourceReader

    store = new_warehouse(spark, "warehouse")
    return load_warehouse(store, SourceReader(spark, source_dir), tables=CORE_TABLES)


def check_warehouse_constraints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load a warehouse, then count the rows that break its references and keys."""
    from carestar.plans.checks import warehouse_violations
    from carestar.plans.jobs import new_warehouse
    from carestar.sources.reader import SourceReader

    store = new_warehouse(spark, "warehouse-checks")
    load_warehouse(store, SourceReader(spark, source_dir), tables=CORE_TABLES)
    return warehouse_violations(store)


__all__ = ["LoadFailed", "load_warehouse", "load_warehouse_job", "table_counts", "SOURCES"]


def _load_counts_sql() -> str:
    """Reference SQL (DuckDB): the row count of every table a first full load
    writes, from the reference SQL of each load."""
    from carestar.plans.clinical import (
        FACT_DAILY_ICU_STATUS_SQL, FACT_ICU_CLINICAL_JOURNEY_SQL, FACT_LAB_EVENT_SQL,
    )
    from carestar.plans.dimensions import DIM_DIAGNOSIS_SQL, DIM_FACILITY_SQL, DIM_LAB_ITEMS_SQL, DIM_PATIENT_SQL
    from carestar.plans.operational import BRIDGE_DIAGNOSIS_GROUP_SQL, FACT_HOSPITAL_ADMISSIONS_SQL
    from carestar.plans.staging import STAGED_TABLE_SQL
    from carestar.sources.schemas import CORE_TABLES

    parts = [(f"stage_{t}", STAGED_TABLE_SQL[t]) for t in CORE_TABLES] + [
        ("dim_diagnosis", DIM_DIAGNOSIS_SQL), ("dim_patient", DIM_PATIENT_SQL), ("dim_lab_items", DIM_LAB_ITEMS_SQL),
        ("dim_facility", DIM_FACILITY_SQL), ("fact_hospital_admissions", FACT_HOSPITAL_ADMISSIONS_SQL),
        ("bridge_diagnosis_group", BRIDGE_DIAGNOSIS_GROUP_SQL), ("fact_lab_event", FACT_LAB_EVENT_SQL),
        ("fact_daily_icu_status", FACT_DAILY_ICU_STATUS_SQL),
        ("fact_icu_clinical_journey", FACT_ICU_CLINICAL_JOURNEY_SQL),
    ]
    counts = [f"SELECT '{name}' AS table_name, CAST(count(*) AS BIGINT) AS row_count FROM ({sql})" for name, sql in parts]
    counts.append("SELECT 'dim_date' AS table_name, CAST(4748 AS BIGINT) AS row_count")
    return "\nUNION ALL\n".join(counts)


LOAD_WAREHOUSE_COUNTS_SQL = _load_counts_sql()
