import duckdb
import pytest

from carestar.plans import analytics, checks
from carestar.sources.reader import SourceReader
from helpers import frame, ts


def test_foreign_key_reports_only_missing_non_null_references(spark):
    parent = frame(spark, "patients", [dict(row_id=1, subject_id=1, gender="F", expire_flag=0)])
    child = frame(spark, "admissions", [dict(row_id=r, subject_id=s, hadm_id=r) for r, s in ((1, 1), (2, 9), (3, None))])
    from carestar.operators.quality import check_foreign_key

    got = check_foreign_key(child, "subject_id", parent, "subject_id", "admissions").collect()
    assert [(r.row_id, r.key_value) for r in got] == [(2, "9")]


def test_primary_key_and_length_checks(spark):
    labs = frame(spark, "lab_events", [dict(row_id=1, patient_id=1, item_id=1, value="x" * 201),
                                       dict(row_id=1, patient_id=1, item_id=1, value="x" * 201),
                                       dict(row_id=None, patient_id=1, item_id=1, flag="é" * 20)])
    src = SourceReader(spark, None, lab_events=labs)
    pk = sorted((r.row_id or 0, r.occurrences) for r in checks.primary_key_violations(src, ["lab_events"]).collect())
    assert pk == [(0, 1), (1, 2)]
    lengths = [(r.column_name, r.row_id, r.length) for r in checks.length_violations(src, ["lab_events"]).collect()]
    assert lengths == [("value", 1, 201)]


def test_quarantine_lists_every_reason(spark):
    labs = frame(spark, "lab_events", [
        dict(row_id=1, patient_id=1, item_id=1, chart_time=ts("2008-01-01 00:00:00")),
        dict(row_id=2, patient_id=5, item_id=9, chart_time=None, value="v" * 201),
        dict(row_id=3, patient_id=1, item_id=1, chart_time=ts("2014-01-01 00:00:00"))])
    items = frame(spark, "d_lab_items", [dict(row_id=1, item_id=1, label="a", fluid="b", category="c")])
    pats = frame(spark, "patients", [dict(row_id=1, subject_id=1, gender="F", expire_flag=0)])
    got = {r.row_id: r.reasons for r in checks.classify_lab_results(labs, items, pats).collect()}
    assert got == {1: [], 2: ["null_chart_time", "unknown_item", "unknown_patient", "value_too_long"],
                   3: ["outside_calendar"]}


def test_episodes_chain_on_latest_discharge(spark):
    adm = frame(spark, "admissions", [
        dict(row_id=1, subject_id=1, hadm_id=1, admit_time=ts("2008-01-01 00:00:00"), disch_time=ts("2008-03-01 00:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=2, admit_time=ts("2008-01-10 00:00:00"), disch_time=ts("2008-01-12 00:00:00")),
        dict(row_id=3, subject_id=1, hadm_id=3, admit_time=ts("2008-03-31 00:00:00"), disch_time=ts("2008-04-01 00:00:00")),
        dict(row_id=4, subject_id=1, hadm_id=4, admit_time=ts("2008-05-01 00:00:01"), disch_time=ts("2008-05-02 00:00:00"))])
    got = sorted((r.hadm_id, r.episode_number, r.admissions_in_episode) for r in
                 analytics.readmission_episodes(adm).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 2, 1)]


def test_ventilation_periods_merge_touching_intervals(spark):
    items = frame(spark, "d_items", [dict(row_id=1, item_id=1, category="Respiratory")])
    p = frame(spark, "procedure_events_mv", [
        dict(row_id=1, subject_id=1, hadm_id=1, icu_stay_id=5, item_id=1, start_time=ts("2008-01-01 00:00:00"),
             end_time=ts("2008-01-01 10:00:00")),
        dict(row_id=2, subject_id=1, hadm_id=1, icu_stay_id=5, item_id=1, start_time=ts("2008-01-01 10:00:00"),
             end_time=ts("2008-01-01 12:00:00")),
        dict(row_id=3, subject_id=1, hadm_id=1, icu_stay_id=5, item_id=1, start_time=ts("2008-01-01 02:00:00"),
             end_time=ts("2008-01-01 03:00:00")),
        dict(row_id=4, subject_id=1, hadm_id=1, icu_stay_id=5, item_id=1, start_time=ts("2008-01-02 00:00:00"),
             end_time=ts("2008-01-02 01:30:00"))])
    got = sorted((r.period_number, r.hours, r.procedures) for r in analytics.ventilation_periods(p, items).collect())
    assert got == [(1, 12.0, 3), (2, 1.5, 1)]


def test_unit_path_collapses_repeats(spark):
    t = frame(spark, "transfers", [
        dict(row_id=i, subject_id=1, hadm_id=1, icu_stay_id=5, curr_careunit=u, in_time=ts(f"2008-01-0{i} 00:00:00"))
        for i, u in ((1, "MICU"), (2, " micu"), (3, "SICU"), (4, ""), (5, "MICU"))])
    got = analytics.icu_stay_unit_path(t).collect()
    assert [(r.units, r.moves) for r in got] == [(["MICU", "SICU", "MICU"], 2)]


SQL_CASES = [
    ("latest_admission_per_patient", lambda s: analytics.latest_admission_per_patient(s["admissions"]),
     analytics.LATEST_ADMISSION_PER_PATIENT_SQL),
    ("icu_daily_census", lambda s: analytics.icu_daily_census(s["icu_stays"]), analytics.ICU_DAILY_CENSUS_SQL),
    ("comorbidity_pairs", lambda s: analytics.comorbidity_pairs(s["diagnoses_icd"], s["d_icd_diagnoses"]),
     analytics.COMORBIDITY_PAIRS_SQL),
    ("lab_outliers", lambda s: analytics.lab_outliers(s["lab_events"]), analytics.LAB_OUTLIERS_SQL),
    ("readmission_episodes", lambda s: analytics.readmission_episodes(s["admissions"]),
     analytics.READMISSION_EPISODES_SQL),
    ("first_day_lab_summary", lambda s: analytics.first_day_lab_summary(s["icu_stays"], s["lab_events"]),
     analytics.FIRST_DAY_LAB_SUMMARY_SQL),
    ("check_foreign_keys", checks.foreign_key_violations, checks.CHECK_FOREIGN_KEYS_SQL),
    ("check_required_columns", checks.required_column_nulls, checks.CHECK_REQUIRED_COLUMNS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,build,sql", SQL_CASES, ids=[c[0] for c in SQL_CASES])
def test_matches_reference_sql(spark, data_dir, folder, name, build, sql):
    path = f"{data_dir}/{folder}"
    df = build(SourceReader(spark, path))
    con = duckdb.connect()
    for table in ("admissions", "patients", "icu_stays", "transfers", "diagnoses_icd", "d_icd_diagnoses", "d_items",
                  "d_lab_items", "input_events_mv", "output_events", "procedure_events_mv", "lab_events"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}/{table}.parquet')")
    cols = ", ".join(f'"{c}"' for c in df.columns)
    norm = lambda row: tuple(round(v, 6) if isinstance(v, float) else (tuple(v) if isinstance(v, list) else v)
                             for v in row)
    got = sorted(map(repr, map(norm, df.collect())))
    exp = sorted(map(repr, map(norm, con.sql(f"SELECT {cols} FROM ({sql})").fetchall())))
    assert got == exp
