import pytest
from pyspark.sql import functions as F

from carestar.operators import Warehouse
from carestar.plans import staging
from carestar.session import scratch_path
from helpers import frame, ts


@pytest.fixture()
def store(spark):
    return Warehouse(spark, scratch_path(spark, "test-staging"), new=True)


def test_incremental_staging_keeps_only_rows_past_the_mark(spark, store):
    first = frame(spark, "admissions", [
        dict(row_id=1, subject_id=1, hadm_id=10, admit_time=ts("2001-01-01 00:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=11, admit_time=ts("2008-01-01 10:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=11, admit_time=ts("2008-01-01 10:00:00")),
        dict(row_id=3, subject_id=2, hadm_id=12, admit_time=None),
    ])
    assert staging.stage_incremental(store, "admissions", first) == 1
    second = first.unionByName(frame(spark, "admissions", [
        dict(row_id=4, subject_id=2, hadm_id=13, admit_time=ts("2008-01-01 09:00:00")),
        dict(row_id=5, subject_id=2, hadm_id=14, admit_time=ts("2008-01-01 10:00:00")),
        dict(row_id=6, subject_id=2, hadm_id=15, admit_time=ts("2008-01-01 10:01:00")),
    ]))
    assert staging.stage_incremental(store, "admissions", second) == 1
    assert staging.stage_incremental(store, "admissions", second) == 0
    assert sorted(r.row_id for r in store.read("stage_admissions").collect()) == [2, 6]
    assert len(store.read("stage_admissions").columns) == 12


def test_rerun_after_a_lost_watermark_adds_no_duplicates(spark, store):
    labs = frame(spark, "lab_events", [dict(row_id=i, patient_id=1, item_id=1, chart_time=ts(f"2008-01-0{i} 00:00:00"))
                                       for i in range(1, 6)])
    store.before_state = lambda targets: (_ for _ in ()).throw(RuntimeError("stop"))
    with pytest.raises(RuntimeError):
        staging.stage_incremental(store, "lab_events", labs)
    restarted = Warehouse(spark, store.root)
    assert restarted.count("stage_lab_events") == 5
    assert staging.stage_incremental(restarted, "lab_events", labs) == 0
    assert restarted.count("stage_lab_events") == 5


def test_diagnosis_codes_lose_trailing_carriage_returns(spark, store):
    dx = frame(spark, "diagnoses_icd", [dict(row_id=1, subject_id=1, hadm_id=1, seq_num=1, icd9_code="4019\r"),
                                        dict(row_id=2, subject_id=1, hadm_id=1, seq_num=None, icd9_code="40\r19"),
                                        dict(row_id=3, subject_id=1, hadm_id=1, seq_num=2, icd9_code=None)])
    staging.stage_incremental(store, "diagnoses_icd", dx)
    got = sorted((r.row_id, r.icd9_code, r.seq_num) for r in store.read("stage_diagnoses_icd").collect())
    assert got == [(1, "4019", 1), (2, "40\r19", None), (3, None, 2)]


def test_full_reload_replaces_and_fills_loinc(spark, store):
    items = frame(spark, "d_lab_items", [dict(row_id=1, item_id=1, label="a", fluid="f", category="c"),
                                         dict(row_id=2, item_id=2, label="b", fluid="f", category="c",
                                              loinc_code=" ")])
    staging.stage_full(store, "d_lab_items", items)
    staging.stage_full(store, "d_lab_items", items.where("row_id = 1"))
    got = [(r.row_id, r.loinc_code) for r in store.read("stage_d_lab_items").collect()]
    assert got == [(1, "Unknown")]
    staging.stage_full(store, "d_lab_items", items)
    assert sorted(r.loinc_code for r in store.read("stage_d_lab_items").collect()) == [" ", "Unknown"]
    log = store.read("etl_log").where(F.col("object_name") == "stage_d_lab_items").count()
    assert log == 3


@pytest.mark.parametrize("name", ["admissions", "lab_events", "transfers", "diagnoses_icd", "patients", "d_items"])
def test_staging_matches_reference_sql(spark, store, sf001, name):
    import duckdb

    staging.stage_table(store, name, spark.read.parquet(f"{sf001}/{name}.parquet"))
    got = sorted(map(repr, map(tuple, store.read(f"stage_{name}").collect())))
    con = duckdb.connect()
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{sf001}/{name}.parquet')")
    exp = sorted(map(repr, con.sql(staging.STAGED_TABLE_SQL[name]).fetchall()))
    assert got == exp
