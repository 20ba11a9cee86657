"""Loads that stop half-way, run again, or read tables stored as folders of part files."""

from decimal import Decimal

import pytest
from carestar.operators import Warehouse
from carestar.plans import checks, dimensions, models, operational, staging
from carestar.session import qualified, scratch_path
from carestar.sources import SourceReader
from helpers import frame, ts


def test_folder_tables_are_read_like_files(spark, tmp_path):
    for i, table in enumerate(("patients", "lab_events")):
        rows = frame(spark, table, [{"row_id": 1}, {"row_id": 1 + i}])
        rows.repartition(2).write.parquet(str(tmp_path / f"{table}.parquet"))
    sources = SourceReader(spark, str(tmp_path))
    assert sources.has("patients") and not sources.has("callout")
    found = checks.primary_key_violations(sources, ["patients", "lab_events"]).collect()
    assert {r.table_name for r in found} == {"patients"}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        checks.primary_key_violations(sources, ["admissions"])


def lab(row_id, time):
    return {"row_id": row_id, "patient_id": 1, "item_id": 1, "chart_time": ts(time), "flag": "abnormal"}


def test_staging_recovers_a_mark_lost_between_data_and_control_row(spark):
    store = Warehouse(spark, scratch_path(spark, "test-mark"), new=True)

    def stop(targets):
        raise RuntimeError("stopped")

    store.before_state = stop
    with pytest.raises(RuntimeError):
        staging.stage_table(store, "lab_events", frame(spark, "lab_events", [lab(1, "2010-01-01"), lab(2, "2010-06-01")]))
    store = Warehouse(spark, store.root)  # what a new process finds
    later = frame(spark, "lab_events", [lab(1, "2010-01-01"), lab(2, "2010-06-01"), lab(3, "2010-02-01")])
    assert staging.stage_table(store, "lab_events", later) == 0
    assert store.get_state("stage_lab_events")["last_modified_timestamp"] == ts("2010-06-01")


def test_model_features_know_no_later_discharge(spark):
    stays = [("2010-01-01", "2010-01-10"), ("2010-01-05", "2010-03-01"), ("2010-02-01", "2010-02-03")]
    admissions = frame(spark, "admissions", [{"row_id": i, "subject_id": 1, "hadm_id": i, "admit_time": ts(a), "disch_time": ts(d), "hospital_expire_flag": 0} for i, (a, d) in enumerate(stays)])
    patients = frame(spark, "patients", [{"row_id": 1, "subject_id": 1, "gender": "F", "dob": ts("1900-01-01")}])
    store = Warehouse(spark, scratch_path(spark, "test-features"), new=True)
    got = {r.hadm_id: r for r in models.admission_features(admissions, patients, store).collect()}
    assert [got[i].days_since_last_discharge for i in range(3)] == [-1.0, -1.0, 22.0]
    assert [got[i].prior_admissions for i in range(3)] == [0.0, 1.0, 2.0] and got[0].age > 105


def test_paths_without_a_scheme_get_the_default_file_system(spark, tmp_path):
    assert qualified(spark, str(tmp_path)) == f"file://{tmp_path}"
    assert Warehouse(spark, str(tmp_path / "wh"), new=True).root.startswith("file:///")


def test_callouts_changed_after_their_first_load_are_updated_in_place(spark):
    store = Warehouse(spark, scratch_path(spark, "test-callouts"), new=True)
    patients, wards = (dimensions.unknown_only(spark, d) for d in ("dim_patient", "dim_facility"))

    def callout(row_id, created, status, outcome=None):
        return {"row_id": row_id, "subject_id": 1, "create_time": ts(created), "callout_status": status, "outcome_time": outcome and ts(outcome)}

    first = [callout(1, "2010-01-01 00:00", "Active"), callout(2, "2010-01-05 00:00", "Inactive", "2010-01-05 01:00")]
    later = [callout(1, "2010-01-01 00:00", "Inactive", "2010-01-01 02:30"), callout(2, "2010-01-05 00:00", "INACTIVE", "2010-01-05 01:00"),
             callout(3, "2010-01-04 00:00", "Active"), callout(4, "2010-01-06 00:00", "Active")]
    assert operational.load_fact_bed_coordination(store, frame(spark, "callout", first), patients, wards) == 2
    assert operational.load_fact_bed_coordination(store, frame(spark, "callout", later), patients, wards) == 2
    got = {r.callout_sk: (r.callout_status, r.bed_placement_delay_hours) for r in store.read("fact_icu_bed_coordination").collect()}
    assert got == {1: ("Inactive", Decimal("2.50")), 2: ("Inactive", Decimal("1.00")), 4: ("Active", None)}


def test_codes_that_differ_in_case_stay_apart_on_a_second_load(spark):
    store = Warehouse(spark, scratch_path(spark, "test-codes"), new=True)
    codes = frame(spark, "d_icd_diagnoses", [{"row_id": i, "icd9_code": c, "short_title": "a", "long_title": "b"} for i, c in enumerate(("v10", "V10"))])
    for _ in range(2):
        dimensions.load_dim_diagnosis(store, codes)
    assert sorted((r.diagnosis_sk, r.icd9_code) for r in store.read("dim_diagnosis").collect()) == [(-1, "Unk"), (1, "V10"), (2, "v10")]


def test_warehouse_constraints_count_missing_references_and_repeated_keys(spark):
    store = Warehouse(spark, scratch_path(spark, "test-constraints"), new=True)
    for dim in {d for _, _, d, _ in checks.WAREHOUSE_REFERENCES}:
        store.write(dim, spark.createDataFrame([(-1,), (1,)], f"{next(k for _, _, d, k in checks.WAREHOUSE_REFERENCES if d == dim)} int"))
    for table in {t for t, _, _, _ in checks.WAREHOUSE_REFERENCES} - {"bridge_diagnosis_group"}:
        columns = [c for t, c, _, _ in checks.WAREHOUSE_REFERENCES if t == table]
        store.write(table, spark.createDataFrame([[v] * len(columns) for v in (1, 1, -1, 7, None)], ", ".join(f"{c} int" for c in columns)))
    store.write("bridge_diagnosis_group", spark.createDataFrame([(5, 1), (5, 1), (5, -1), (None, 1)], "diagnosis_group_sk bigint, diagnosis_sk int"))
    got = {(r.table_name, r.column_name): (r.checked_rows, r.violating_rows) for r in checks.warehouse_violations(store).collect()}
    assert got.pop(("bridge_diagnosis_group", "diagnosis_group_sk, diagnosis_sk")) == (4, 3)
    assert got.pop(("bridge_diagnosis_group", "diagnosis_sk")) == (4, 0)
    assert len(got) == 10 and set(got.values()) == {(5, 2)}
