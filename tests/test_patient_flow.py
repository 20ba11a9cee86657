import os

import duckdb
import pytest
from helpers import frame, ts

from carestar.operators.snapshots import change_log
from carestar.plans import deliveries, patient_flow, release


def expected(folder, sql, columns):
    """Rows of the reference SQL over the tables of a folder."""
    con = duckdb.connect()
    for file in os.listdir(folder):
        con.execute(f"CREATE VIEW {file.removesuffix('.parquet')} AS SELECT * FROM read_parquet('{folder}/{file}')")
    return sorted(map(repr, con.sql(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()))


def found(df, columns):
    return sorted(repr(tuple(r)) for r in df.select(*columns).collect())


@pytest.mark.parametrize("job, sql, columns", [
    (patient_flow.admission_event_log_job, patient_flow.ADMISSION_EVENT_LOG_SQL, "hadm_id event_number event_time activity detail minutes_since_previous"),
    (patient_flow.ward_peak_occupancy_job, patient_flow.WARD_PEAK_OCCUPANCY_SQL, "ward_id year month peak_patients peak_start round(patient_days,6)"),
    (patient_flow.survival_after_icu_admission_job, patient_flow.SURVIVAL_AFTER_ICU_ADMISSION_SQL, "care_unit day at_risk deaths round(survival,9)"),
    (deliveries.extract_change_log, deliveries.EXTRACT_CHANGE_LOG_SQL, "table_name extract record_id action changed_columns"),
    (release.research_extract_job, release.RESEARCH_EXTRACT_SQL, "admission_number days_since_first length_of_stay_days age_band gender ethnicity admission_type died"),
])
def test_jobs_equal_their_sql_on_odd_tables(spark, odd_dir, job, sql, columns):
    columns = columns.split()
    got = job(spark, odd_dir)
    assert found(got.selectExpr(*[f"{c} as `{c}`" for c in columns]), [f"`{c}`" for c in columns]) == expected(odd_dir, sql, columns)


def test_a_patient_with_overlapping_rows_counts_once(spark):
    stays = [(1, "2008-01-30", "2008-02-02"), (1, "2008-01-31", "2008-02-01"), (2, "2008-01-31", "2008-02-01"), (3, "2008-02-01", None), (4, "2008-02-05", "2008-02-05")]
    moves = frame(spark, "transfers", [dict(row_id=i, subject_id=s, hadm_id=s, curr_ward_id=7, in_time=ts(a), out_time=ts(b)) for i, (s, a, b) in enumerate(stays)])
    admissions = frame(spark, "admissions", [dict(row_id=1, hadm_id=3, disch_time=ts("2008-02-01 12:00"))])
    got = [tuple(r) for r in patient_flow.ward_peak_occupancy(moves, admissions).orderBy("month").collect()]
    assert got == [(7, 2008, 1, 2, ts("2008-01-31"), 3.0), (7, 2008, 2, 2, ts("2008-02-01"), 1.5)]


def test_changes_between_deliveries(spark):
    rows = [(1, 10, 1, "a", 1), (1, 40_000, 2, "b", None), (1, 80_000, 3, "c", 1), (1, 80_000, 4, "d", 1), (1, -5, 5, "e", None), (1, None, 6, "x", 1),
            (2, 10, 7, "A ", 1), (2, 50_000, 8, "b", None), (2, 80_000, 9, "d", 1), (2, 80_000, 10, "c", 1), (2, -5, 11, None, 1)]
    table = spark.createDataFrame(rows, "day int, id long, line long, name string, size int")
    got = {(r.extract, r.record_id): (r.action, r.changed_columns) for r in change_log(table, "day", "id", "line", ["size", "name"]).collect()}
    # Record 80000 has the same rows in both deliveries, but another one counts.
    assert got == {(2, 40_000): ("DELETE", None), (2, 50_000): ("INSERT", None), (2, 80_000): ("UPDATE", ["name"]), (2, -5): ("UPDATE", ["name", "size"])}
    assert change_log(table.where("day = 1"), "day", "id", "line", ["name"]).isEmpty() and change_log(table.limit(0), "day", "id", "line", ["name"]).isEmpty()


def test_release_withholds_and_leaves_out_small_groups(spark):
    # Made-up patients: six share everything, two share age and gender only, and one is alone.
    people = [(i, "M", "1950-01-01", "white ") for i in range(6)] + [(10, "F", "1950-01-01", "Asian")] + [(20 + i, "M", "1950-01-01", f"group {i}") for i in range(5)]
    patients = frame(spark, "patients", [dict(row_id=i, subject_id=i, gender=g, dob=ts(d)) for i, g, d, _ in people])
    admissions = frame(spark, "admissions", [dict(row_id=100 * k + i, subject_id=i, hadm_id=i, admit_time=ts(f"200{5 + k}-01-02"), ethnicity=e) for i, _, _, e in people for k in range(2)])
    got = release.patient_profiles(admissions, patients).collect()
    assert {(r.subject_id, r.age_band, r.ethnicity) for r in got} == {(i, "50-59", "WHITE") for i in range(6)} | {(20 + i, "50-59", release.WITHHELD) for i in range(5)}
