import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from carestar.operators import Warehouse
from carestar.plans import clinical, dimensions, operational
from carestar.session import scratch_path
from helpers import frame, ts


@pytest.fixture()
def store(spark):
    return Warehouse(spark, scratch_path(spark, "test-facts"), new=True)


def patients_dim(spark, store, ids):
    pats = frame(spark, "patients", [dict(row_id=i, subject_id=i, gender="F", expire_flag=0) for i in ids])
    dimensions.load_dim_patient(store, pats.select("row_id", "subject_id", "gender", "dob", "dod"), None)
    return store.read("dim_patient")


def test_admissions_fact_rules(spark, store):
    dim = patients_dim(spark, store, [1, 2, 3])
    adm = frame(spark, "admissions", [
        dict(row_id=1, subject_id=1, hadm_id=100, admit_time=ts("2007-12-31 10:00:00"),
             disch_time=ts("2008-01-01 00:01:00"), hospital_expire_flag=0),
        dict(row_id=2, subject_id=1, hadm_id=101, admit_time=ts("2008-01-31 23:59:00"),
             disch_time=ts("2008-01-31 23:59:00") + dt.timedelta(minutes=36), hospital_expire_flag=None),
        dict(row_id=3, subject_id=2, hadm_id=200, admit_time=ts("2007-12-31 10:00:00"),
             disch_time=ts("2008-01-01 00:01:00"), hospital_expire_flag=0),
        dict(row_id=4, subject_id=2, hadm_id=201, admit_time=ts("2008-02-01 00:00:00"),
             disch_time=ts("2008-02-02 00:00:00"), hospital_expire_flag=0),
        dict(row_id=5, subject_id=3, hadm_id=300, admit_time=ts("2008-03-01 00:00:00"),
             disch_time=ts("2008-03-02 00:00:00"), hospital_expire_flag=1),
        dict(row_id=6, subject_id=9, hadm_id=900, admit_time=ts("2008-03-01 00:00:00"),
             disch_time=ts("2008-03-02 00:00:00"), hospital_expire_flag=1),
    ]).select("row_id", "subject_id", "hadm_id", "admit_time", "disch_time", "hospital_expire_flag")
    tr = frame(spark, "transfers", [dict(row_id=i, subject_id=1, hadm_id=100, icu_stay_id=s)
                                    for i, s in ((1, 7), (2, 7), (3, None))])
    operational.load_fact_admissions(store, adm, tr, dim)
    fact = {r.admission_id: r for r in store.read("fact_hospital_admissions").collect()}
    assert sorted(fact) == [100, 101, 200, 201, 300]
    assert (fact[100].is_readmission_30_days, fact[100].days_until_next_admission) == (True, Decimal("30.96"))
    assert (fact[200].is_readmission_30_days, fact[200].days_until_next_admission) == (False, Decimal("31.00"))
    assert fact[101].length_of_stay_days == Decimal("0.03") and fact[101].is_hospital_mortality is False
    assert fact[300].is_hospital_mortality and fact[300].days_until_next_admission is None
    assert (fact[100].total_icu_stays_count, fact[100].total_ward_transfers_count) == (1, 3)
    assert [fact[k].admission_sk for k in sorted(fact)] == [1, 2, 3, 4, 5]

    legacy = operational.admission_rows(adm, tr, dim, as_written=True)
    assert sorted(r.admission_id for r in legacy.collect()) == [100, 200]


def test_admissions_fact_second_run_updates_the_previous_admission(spark, store):
    dim = patients_dim(spark, store, [1])
    first = frame(spark, "admissions", [dict(row_id=1, subject_id=1, hadm_id=100, admit_time=ts("2008-01-01 00:00:00"),
                                             disch_time=ts("2008-01-05 00:00:00"))]).select(
        "row_id", "subject_id", "hadm_id", "admit_time", "disch_time", "hospital_expire_flag")
    tr = frame(spark, "transfers", [])
    operational.load_fact_admissions(store, first, tr, dim)
    both = first.unionByName(frame(spark, "admissions", [
        dict(row_id=2, subject_id=1, hadm_id=50, admit_time=ts("2008-01-20 00:00:00"),
             disch_time=ts("2008-01-22 00:00:00"))]).select(*first.columns))
    operational.load_fact_admissions(store, both, tr, dim)
    fact = {r.admission_id: r for r in store.read("fact_hospital_admissions").collect()}
    assert fact[100].is_readmission_30_days and fact[100].admission_sk == 1 and fact[50].admission_sk == 2
    assert operational.load_fact_admissions(store, both, tr, dim) == 0


def test_bridge_keeps_latest_row_and_retries_unknown_codes(spark, store):
    codes = frame(spark, "d_icd_diagnoses", [dict(row_id=1, icd9_code="4019", short_title="a", long_title="b")])
    dimensions.load_dim_diagnosis(store, codes)
    dx = frame(spark, "diagnoses_icd", [dict(row_id=1, subject_id=1, hadm_id=5, seq_num=1, icd9_code="4019"),
                                        dict(row_id=2, subject_id=1, hadm_id=5, seq_num=4, icd9_code="4019 "),
                                        dict(row_id=3, subject_id=1, hadm_id=5, seq_num=2, icd9_code="9999"),
                                        dict(row_id=4, subject_id=1, hadm_id=None, seq_num=1, icd9_code="4019")])
    operational.load_bridge_diagnosis(store, dx, store.read("dim_diagnosis"))
    assert [(r.diagnosis_group_sk, r.sequence_number, r.is_primary_diagnosis)
            for r in store.read("bridge_diagnosis_group").collect()] == [(5, 4, False)]
    more = frame(spark, "d_icd_diagnoses", [dict(row_id=1, icd9_code="4019", short_title="a", long_title="b"),
                                            dict(row_id=2, icd9_code="9999", short_title="c", long_title="d")])
    dimensions.load_dim_diagnosis(store, more)
    operational.load_bridge_diagnosis(store, dx, store.read("dim_diagnosis"))
    assert store.count("bridge_diagnosis_group") == 2


def test_bed_coordination_delays(spark, store):
    dim = patients_dim(spark, store, [1])
    fac = dimensions.unknown_only(spark, "dim_facility")
    c = frame(spark, "callout", [
        dict(row_id=1, subject_id=1, hadm_id=1, submit_ward_id=3, callout_ward_id=3, callout_service="MED",
             callout_status="Inactive", callout_outcome="Discharged", acknowledge_status="Acknowledged",
             create_time=ts("2008-01-01 00:00:00"), acknowledge_time=ts("2008-01-01 00:10:00"),
             outcome_time=ts("2008-01-01 06:00:00")),
        dict(row_id=2, subject_id=8, hadm_id=1, callout_service="MED", callout_status="Inactive",
             callout_outcome="Discharged", acknowledge_status="Unacknowledged",
             create_time=ts("2008-01-01 00:00:00"), outcome_time=ts("2008-01-01 06:01:00"))])
    rows = {r.callout_sk: r for r in operational.bed_coordination_rows(c, dim, fac).collect()}
    assert (rows[1].bed_placement_delay_hours, rows[1].is_severe_bed_block_flag) == (Decimal("6.00"), False)
    assert (rows[2].bed_placement_delay_hours, rows[2].is_severe_bed_block_flag) == (Decimal("6.02"), True)
    assert rows[1].admin_acknowledge_delay_minutes == 10 and rows[2].admin_acknowledge_delay_minutes is None
    assert rows[2].is_unacknowledged_flag and (rows[2].patient_sk, rows[1].submit_ward_sk) == (-1, -1)


def lab_setup(spark, store):
    dim = patients_dim(spark, store, [1])
    items = frame(spark, "d_lab_items", [dict(row_id=1, item_id=7, label="k", fluid="Blood", category="Chem",
                                              loinc_code="Unknown")])
    dimensions.load_dim_lab_items(store, items, "2014-01-01 00:00:00")
    dimensions.load_dim_lab_items(store, items.withColumn("label", F.lit("k2")), "2014-02-01 00:00:00")
    labs = frame(spark, "lab_events", [
        dict(row_id=1, patient_id=1, item_id=7, chart_time=ts("2008-01-01 10:00:00"), flag="abnormal"),
        dict(row_id=2, patient_id=1, item_id=7, chart_time=ts("2014-01-02 10:00:00")),
        dict(row_id=3, patient_id=99, item_id=7, chart_time=ts("2008-01-02 10:00:00"))])
    return dim, labs


def test_lab_fact_joins_the_current_version_and_counts_drops(spark, store):
    dim, labs = lab_setup(spark, store)
    out = clinical.load_fact_lab_event(store, labs, dim, store.read("dim_lab_items"))
    assert out == {"written": 1, "dropped": 2}
    logged = store.read("etl_log").where("object_name = 'fact_lab_event'").collect()
    assert [(r.action_name, r.message) for r in logged] == [("INSERT", "2 rows dropped")]
    assert store.get_state("fact_lab_event")["last_modified_timestamp"] == dt.datetime(2014, 1, 2, 10)
    assert [r.labtest_sk for r in store.read("fact_lab_event").collect()] == [2]
    assert clinical.load_fact_lab_event(store, labs, dim, store.read("dim_lab_items"))["written"] == 0


def test_lab_fact_as_written_loads_once_per_version(spark, store):
    dim, labs = lab_setup(spark, store)
    clinical.load_fact_lab_event(store, labs, dim, store.read("dim_lab_items"), as_written=True)
    assert sorted(r.labtest_sk for r in store.read("fact_lab_event").collect()) == [1, 2]


def fluid_setup(spark):
    items = frame(spark, "d_items", [dict(row_id=i, item_id=i, category=c) for i, c in
                                     ((1, "Fluids/Intake"), (2, "Blood Products"), (3, "Urine Output"), (4, "Drains"),
                                      (5, "Medications"))])
    stays = frame(spark, "icu_stays", [dict(row_id=1, subject_id=1, hadm_id=1, icu_stay_id=10,
                                            in_time=ts("2008-01-01 08:00:00"))])
    intake = frame(spark, "input_events_mv", [
        dict(row_id=1, subject_id=1, icu_stay_id=10, start_time=ts("2008-01-01 09:00:00"), item_id=1, total_amount=100.0),
        dict(row_id=2, subject_id=1, icu_stay_id=10, start_time=ts("2008-01-01 10:00:00"), item_id=2, total_amount=50.0),
        dict(row_id=3, subject_id=1, icu_stay_id=10, start_time=ts("2008-01-02 10:00:00"), item_id=5, total_amount=None),
        dict(row_id=4, subject_id=1, icu_stay_id=None, start_time=ts("2008-01-02 10:00:00"), item_id=1,
             total_amount=5.0)])
    outputs = frame(spark, "output_events", [
        dict(row_id=1, subject_id=1, icu_stay_id=10, chart_time=ts("2008-01-01 11:00:00"), item_id=3, value=30.0),
        dict(row_id=2, subject_id=1, icu_stay_id=10, chart_time=ts("2008-01-01 12:00:00"), item_id=4, value=10.0)])
    return items, stays, intake, outputs


@pytest.mark.parametrize("as_written,expected", [(False, (150.0, 40.0, 110.0)), (True, (300.0, 80.0, 220.0))])
def test_daily_fluid_balance(spark, store, as_written, expected):
    dim = patients_dim(spark, store, [1])
    items, stays, intake, outputs = fluid_setup(spark)
    rows = clinical.daily_fluid_rows(intake, outputs, items, stays, dim, dt.date(2001, 1, 1), dt.date(2013, 12, 31),
                                     as_written)
    got = {r.date_sk: r for r in rows.collect()}
    day1 = got[20080101]
    assert (day1.total_input_ml, day1.total_output_ml, day1.net_fluid_ml) == expected
    assert day1.los_icu_day is None and got[20080102].los_icu_day == 1
    assert got[20080102].net_fluid_ml == 0.0


def test_daily_fluid_balance_broadcasts_neither_stays_nor_patients(spark, store, capsys):
    dim = patients_dim(spark, store, [1])
    items, stays, intake, outputs = fluid_setup(spark)
    clinical.daily_fluid_rows(intake, outputs, items, stays, dim, dt.date(2008, 1, 1), dt.date(2008, 1, 3)).explain()
    plan = capsys.readouterr().out
    joins = [line for line in plan.splitlines() if "Join [" in line]
    assert len([j for j in joins if "icu_stay_id" in j or "subject_id" in j]) == 2
    assert all("SortMergeJoin" in j for j in joins if "item_id" not in j), plan


def test_nightly_window_replaces_only_its_days(spark, store):
    dim = patients_dim(spark, store, [1])
    items, stays, _, _ = fluid_setup(spark)
    stays = frame(spark, "icu_stays", [dict(row_id=1, subject_id=1, hadm_id=1, icu_stay_id=10,
                                            in_time=ts("2008-01-01 00:00:00"))])
    day = lambda d, v: dict(row_id=d, subject_id=1, icu_stay_id=10, start_time=ts(f"2008-01-{d:02d} 10:00:00"),
                            item_id=1, total_amount=v)
    empty_out = frame(spark, "output_events", [])
    first = frame(spark, "input_events_mv", [day(7, 1.0), day(8, 1.0), day(9, 1.0), day(10, 1.0)])
    clinical.load_fact_daily_icu(store, first, empty_out, items, stays, dim, dt.date(2008, 1, 11))
    assert store.get_state("fact_daily_icu_status")["last_processed_date"] == dt.date(2008, 1, 10)
    second = frame(spark, "input_events_mv", [day(7, 5.0), day(8, 5.0), day(11, 5.0), day(12, 5.0)])
    out = clinical.load_fact_daily_icu(store, second, empty_out, items, stays, dim, dt.date(2008, 1, 12))
    assert out["window"] == (dt.date(2008, 1, 8), dt.date(2008, 1, 11))
    got = sorted((r.date_sk, r.fluid_input_ml) for r in store.read("fact_daily_icu_status").collect())
    assert got == [(20080107, 1.0), (20080108, 5.0), (20080111, 5.0)]


def test_journey_milestones(spark, store):
    dim = patients_dim(spark, store, [1])
    items = frame(spark, "d_items", [dict(row_id=1, item_id=1, category="Respiratory", label="Vent"),
                                     dict(row_id=2, item_id=2, category="Medications", label="Antibiotic X"),
                                     dict(row_id=3, item_id=3, category="Dialysis", label="hemoDIALYSIS")])
    stays = frame(spark, "icu_stays", [dict(row_id=1, subject_id=1, hadm_id=5, icu_stay_id=10,
                                            in_time=ts("2008-01-01 10:59:00"), out_time=ts("2008-01-03 10:00:00"))])
    adm = frame(spark, "admissions", [dict(row_id=1, subject_id=1, hadm_id=5, hospital_expire_flag=1)])
    procs = frame(spark, "procedure_events_mv", [
        dict(row_id=1, subject_id=1, hadm_id=5, icu_stay_id=10, item_id=1, start_time=ts("2008-01-01 11:01:00"),
             end_time=ts("2008-01-02 11:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=5, icu_stay_id=10, item_id=3)])
    intake = frame(spark, "input_events_mv", [dict(row_id=1, subject_id=1, icu_stay_id=10, item_id=2,
                                                   start_time=ts("2008-01-01 12:00:00"))])
    rows = clinical.journey_rows(stays, adm, clinical.journey_milestones(procs, intake, items), dim).collect()
    r = rows[0]
    assert (r.time_to_vent_hours, r.vent_duration_hours, r.time_to_antibiotic_hours) == (1.0, 24.0, 2.0)
    assert (r.ventilated_flag, r.sepsis_suspected_flag, r.dialysis_flag, r.mortality_flag) == (1, 1, 1, 1)
    assert r.dialysis_start_time is None
