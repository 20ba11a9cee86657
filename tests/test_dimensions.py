import datetime as dt

import pytest

from carestar.operators import Warehouse
from carestar.plans import dimensions
from carestar.session import scratch_path
from helpers import frame, ts


@pytest.fixture()
def store(spark):
    return Warehouse(spark, scratch_path(spark, "test-dims"), new=True)


def test_calendar(spark):
    cal = dimensions.dim_date(spark)
    assert cal.count() == 4748
    row = cal.where("date_sk = 20010107").first()
    assert (row.dayofweek, row.dayname, row.isweekend, row.monthname, row.quarter) == (1, "Sunday", True, "January", 1)


def test_initialize_is_idempotent(spark, store):
    dimensions.initialize_dimensions(store)
    dimensions.initialize_dimensions(store)
    assert store.count("dim_patient") == 1 and store.count("dim_date") == 4748


def test_patient_gender_stays_decoded_on_rerun(spark, store):
    pats = frame(spark, "patients", [dict(row_id=1, subject_id=5, gender="M", expire_flag=0),
                                     dict(row_id=2, subject_id=6, gender="f ", expire_flag=0),
                                     dict(row_id=3, subject_id=7, gender="U", expire_flag=0)])
    adm = frame(spark, "admissions", [dict(row_id=1, subject_id=5, hadm_id=1, admit_time=ts("2005-01-01 00:00:00"),
                                           insurance="Medicare", ethnicity="WHITE"),
                                      dict(row_id=2, subject_id=5, hadm_id=2, admit_time=ts("2006-01-01 00:00:00"),
                                           insurance="Private", ethnicity="WHITE")])
    staged_p = pats.select("row_id", "subject_id", "gender", "dob", "dod")
    dimensions.load_dim_patient(store, staged_p, adm)
    changes = dimensions.load_dim_patient(store, staged_p, adm)
    assert changes.count() == 0
    got = sorted((r.patient_sk, r.patient_id, r.gender, r.insurance) for r in store.read("dim_patient").collect())
    assert got == [(-1, -1, "Unk", "Unknown"), (1, 5, "Male", "Private"), (2, 6, "Female", None), (3, 7, "Unk", None)]


def test_diagnosis_title_changes(spark, store):
    codes = frame(spark, "d_icd_diagnoses", [dict(row_id=1, icd9_code="V10", short_title=None, long_title="x"),
                                             dict(row_id=2, icd9_code="401", short_title="HTN", long_title="y")])
    dimensions.load_dim_diagnosis(store, codes)
    changed = frame(spark, "d_icd_diagnoses", [dict(row_id=1, icd9_code="V10", short_title="", long_title="X "),
                                               dict(row_id=2, icd9_code="401", short_title="HTN2", long_title="y"),
                                               dict(row_id=3, icd9_code="250", short_title="DM", long_title="z")])
    dimensions.load_dim_diagnosis(store, changed)
    got = sorted((r.diagnosis_sk, r.icd9_code, r.short_title) for r in store.read("dim_diagnosis").collect())
    assert got == [(-1, "Unk", "Unknown"), (1, "401", "HTN2"), (2, "V10", None), (3, "250", "DM")]


def test_conflicting_titles_fail(spark, store):
    codes = frame(spark, "d_icd_diagnoses", [dict(row_id=1, icd9_code="V10", short_title="a", long_title="x"),
                                             dict(row_id=2, icd9_code="V10", short_title="b", long_title="x")])
    with pytest.raises(ValueError):
        dimensions.load_dim_diagnosis(store, codes)


def test_facility_latest_unit_and_insert_only(spark, store):
    tr = frame(spark, "transfers", [
        dict(row_id=1, subject_id=1, hadm_id=1, curr_ward_id=14, curr_careunit="MICU", in_time=ts("2005-01-01 00:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=1, curr_ward_id=14, curr_careunit=" SICU ",
             in_time=ts("2005-01-02 00:00:00")),
        dict(row_id=3, subject_id=1, hadm_id=1, curr_ward_id=14, curr_careunit="  ", in_time=ts("2005-01-03 00:00:00")),
        dict(row_id=4, subject_id=1, hadm_id=1, curr_ward_id=57, curr_careunit="CCU", in_time=None),
        dict(row_id=5, subject_id=1, hadm_id=1, curr_ward_id=57, curr_careunit="AAA", in_time=None),
    ])
    stays = frame(spark, "icu_stays", [])
    dimensions.load_dim_facility(store, tr, stays)
    later = frame(spark, "transfers", [dict(row_id=6, subject_id=1, hadm_id=1, curr_ward_id=14, curr_careunit="CCU",
                                            in_time=ts("2006-01-01 00:00:00"))])
    dimensions.load_dim_facility(store, later, stays)
    got = sorted((r.facility_sk, r.ward_id, r.care_unit) for r in store.read("dim_facility").collect())
    assert got == [(-1, -1, "Unknown"), (1, 14, "SICU"), (2, 57, "AAA")]


def test_lab_items_versions(spark, store):
    items = frame(spark, "d_lab_items", [dict(row_id=i, item_id=i, label=f"t{i}", fluid="Blood", category="Chem",
                                              loinc_code="Unknown") for i in (1, 2, 3)])
    dimensions.load_dim_lab_items(store, items, "2014-01-01 00:00:00")
    run2 = frame(spark, "d_lab_items", [dict(row_id=1, item_id=1, label="t1", fluid="Blood", category="Chem",
                                             loinc_code="Unknown"),
                                        dict(row_id=2, item_id=2, label="t2 rev", fluid="Blood", category="Chem",
                                             loinc_code="Unknown"),
                                        dict(row_id=4, item_id=4, label="t4", fluid="Blood", category="Chem",
                                             loinc_code="Unknown")])
    dimensions.load_dim_lab_items(store, run2, "2014-02-01 00:00:00")
    dim = store.read("dim_lab_items")
    t2 = dt.datetime(2014, 2, 1)
    got = sorted((r.labtest_key, r.item_id, r.label, r.iscurrent, r.validto == t2) for r in dim.collect())
    assert got == [(-1, -1, "Unknown", True, False), (1, 1, "t1", True, False), (2, 2, "t2", False, True),
                   (3, 3, "t3", True, False), (4, 2, "t2 rev", True, False), (5, 4, "t4", True, False)]


def test_keys_follow_code_order_when_seeded_first(spark, store, sf001):
    import duckdb

    dimensions.initialize_dimensions(store)
    codes = spark.read.parquet(f"{sf001}/d_icd_diagnoses.parquet")
    dimensions.load_dim_diagnosis(store, codes)
    got = sorted(map(tuple, store.read("dim_diagnosis").collect()))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW d_icd_diagnoses AS SELECT * FROM read_parquet('{sf001}/d_icd_diagnoses.parquet')")
    assert got == sorted(con.sql(dimensions.DIM_DIAGNOSIS_SQL).fetchall())
