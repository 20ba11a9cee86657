import datetime as dt

import pytest

from carestar.operators import Warehouse
from carestar.plans import analytics, clinical, dimensions, staging
from carestar.sources.reader import SourceReader, latest_delivery
from helpers import frame, ts


def test_service_days_split_at_months_changes_and_discharge(spark):
    services = frame(spark, "services", [
        {"row_id": 4, "hadm_id": 1, "transfer_time": ts("2008-01-30 12:00"), "curr_service": " med "},
        {"row_id": 3, "hadm_id": 1, "transfer_time": ts("2008-02-02 00:00"), "curr_service": "SURG"},
        {"row_id": 2, "hadm_id": 1, "transfer_time": ts("2008-03-01 00:00"), "curr_service": "late"},
        {"row_id": 1, "hadm_id": 2, "transfer_time": ts("2008-02-10 00:00"), "curr_service": None},
        {"row_id": 5, "hadm_id": 9, "transfer_time": ts("2008-02-10 00:00"), "curr_service": "MED"}])
    admissions = frame(spark, "admissions", [
        {"row_id": 1, "hadm_id": 1, "disch_time": ts("2009-01-01")}, {"row_id": 2, "hadm_id": 1, "disch_time": ts("2008-02-04 06:00")},
        {"row_id": 3, "hadm_id": 2, "disch_time": ts("2008-02-11 00:00")}])
    got = {tuple(r) for r in analytics.hospital_service_days(services, admissions).collect()}
    assert got == {("MED", 2008, 1, 1.5, 1), ("MED", 2008, 2, 1.0, 1), ("SURG", 2008, 2, 2.25, 1), ("UNKNOWN", 2008, 2, 1.0, 1)}


@pytest.fixture
def caregiver_lists(spark):
    rows = [(1, 7, "RN", None, "2001-01-01"), (2, 7, "rn ", "", "2004-01-01"), (3, 7, "MD", "Doctor", "2007-01-01"), (9, 7, "RT", "Doctor", "2007-01-01"),
            (4, 8, None, "New", "2004-01-01"), (5, 7, "RT", "doctor", "2010-01-01")]
    return spark.createDataFrame([(*r[:4], ts(r[4])) for r in rows], "row_id long, cg_id long, label string, description string, extract_time timestamp_ntz")


def test_events_meet_the_caregiver_version_of_their_time(spark, tmp_path, caregiver_lists):
    store = Warehouse(spark, str(tmp_path / "w"), new=True)
    assert dimensions.build_dim_caregiver(store, caregiver_lists) == 4  # with the unknown member
    events = [(1, 7, "2000-12-31 23:59"), (2, 7, "2006-12-31 23:59"), (3, 7, "2007-01-01 00:00"), (3, 7, "2007-01-01 00:00"), (4, 8, "2012-01-01"), (5, 99, "2012-01-01"),
              (6, None, "2012-01-01"), (7, 7, None)]
    rows = [{"row_id": i, "cg_id": c, "chart_time": ts(t)} for i, c, t in events]
    sources = SourceReader(spark, output_events=frame(spark, "output_events", rows), **{t: frame(spark, t, []) for t in analytics.CHARTED_EVENTS if t != "output_events"})
    got = {r.row_id: (r.valid_from.year, r.label, r.description) for r in analytics.caregiver_as_of(sources, store.read("dim_caregiver")).collect()}
    unknown = (1900, "Unknown", "Unknown Caregiver")
    assert got == {1: unknown, 2: (2001, "RN", None), 3: (2007, "RT", "Doctor"), 4: (2004, None, "New"), 5: unknown, 6: unknown, 7: unknown}


def test_newest_delivery_of_a_table(spark, tmp_path, caregiver_lists):
    caregiver_lists.write.parquet(str(tmp_path / "caregivers.parquet"))
    newest = latest_delivery(spark, str(tmp_path), "caregivers", "extract_time", "timestamp_ntz")
    assert [tuple(r) for r in newest.collect()] == [(5, 7, "RT", "doctor")]


def test_both_intake_systems_and_outputs_sum_into_one_day(spark):
    items = frame(spark, "d_items", [{"item_id": 1, "category": "Fluids/Intake"}, {"item_id": 2, "category": "Blood Products"}, {"item_id": 3, "category": "Urine"}])
    stays = frame(spark, "icu_stays", [{"icu_stay_id": 5, "in_time": ts("2008-01-01 10:00")}])
    patients = spark.createDataFrame([(3, 1)], "patient_sk int, patient_id long")
    row = lambda i, item, time, column, amount, at="chart_time": {"row_id": i, "subject_id": 1, "icu_stay_id": 5, "item_id": item, at: ts(time), column: amount}
    newer = frame(spark, "input_events_mv", [row(1, 1, "2008-01-02 10:00", "total_amount", 100.0, "start_time")])
    older = frame(spark, "input_events_cv", [row(1, 1, "2008-01-02 11:00", "amount", 10.0), row(2, 2, "2008-01-02 12:00", "amount", 5.0),
                                             row(3, 1, "2008-01-02 12:00", "amount", None), row(4, 1, "2008-01-03 01:00", "amount", 7.0)])
    # An output row whose category names an intake counts towards no measure.
    outputs = frame(spark, "output_events", [row(1, 3, "2008-01-02 13:00", "value", 40.0), row(2, 1, "2008-01-02 13:00", "value", 900.0)])
    rows = clinical.daily_fluid_rows(newer, outputs, items, stays, patients, dt.date(2008, 1, 1), dt.date(2008, 1, 31), older_intake=older).collect()
    got = {r.date_sk: (r.fluid_input_ml, r.blood_input_ml, r.urine_output_ml, r.drain_output_ml, r.net_fluid_ml) for r in rows}
    assert got == {20080102: (110.0, 5.0, 40.0, 0.0, 75.0), 20080103: (7.0, 0.0, 0.0, 0.0, 7.0)}


def test_backfill_loads_late_results_once(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "w"), new=True)
    patients = spark.createDataFrame([(1, 1)], "patient_sk int, patient_id long")
    tests = spark.createDataFrame([(1, 10, True)], "labtest_key int, item_id long, iscurrent boolean")
    row = lambda i, time, item=10: {"row_id": i, "patient_id": 1, "item_id": item, "chart_time": ts(time)}
    first = frame(spark, "lab_events", [row(1, "2008-05-01")])
    everything = frame(spark, "lab_events", [row(1, "2008-05-01"), row(2, "2008-03-01"), row(2, "2008-03-01"), row(3, "2008-04-01", 99), row(4, None), row(5, "2000-01-01")])
    for labs in (first, everything):
        staging.stage_incremental(store, "lab_events", labs)
    clinical.load_fact_lab_event(store, store.read("stage_lab_events"), patients, tests)
    mark = store.get_state("fact_lab_event")["last_modified_timestamp"]
    found = clinical.backfill_lab_events(store, everything, patients, tests).collect()
    assert {(r.row_id, r.in_fact) for r in found} == {(2, True), (3, False)} and len(found) == 2
    assert {(r.row_id, r.lab_event_sk) for r in store.read("fact_lab_event").collect()} == {(1, 1), (2, 2)}
    assert sorted(r.row_id for r in store.read("stage_lab_events").collect()) == [1, 2, 3]
    assert store.get_state("fact_lab_event")["last_modified_timestamp"] == mark
    assert clinical.backfill_lab_events(store, everything, patients, tests).count() == 0
