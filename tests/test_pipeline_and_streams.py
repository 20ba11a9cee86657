import os
import uuid

import pytest
from pyspark.sql import functions as F
from carestar.operators import Warehouse
from carestar.plans import pipeline
from carestar.session import scratch_path
from carestar.sources.csv import IngestError, ingest_csv, read_csv
from carestar.sources.reader import SourceReader
from carestar.streaming import stays
from helpers import frame, ts


def contents(store, tables):
    return {t: sorted(map(repr, store.read(t).drop(*[c for c in store.read(t).columns if c.endswith("_sk")
                                                     or c == "labtest_key"]).collect())) for t in tables}


def test_load_twice_and_restart_after_stops(spark, data_dir):
    sources = SourceReader(spark, f"{data_dir}/sf0.001")
    clean = Warehouse(spark, scratch_path(spark, "test-pipeline"), new=True)
    counts = {r.table_name: r.row_count for r in pipeline.load_warehouse(clean, sources).collect()}
    assert counts["dim_date"] == 4748 and counts["fact_lab_event"] > 0
    first = contents(clean, list(counts))
    again = {r.table_name: r.row_count for r in pipeline.load_warehouse(clean, sources).collect()}
    assert again == counts and contents(clean, list(counts)) == first

    store = Warehouse(spark, scratch_path(spark, "test-restart"), new=True)

    class Stop(Exception):
        pass

    for stop_at in ("fact_lab_event", "fact_daily_icu_status"):
        store.before_state = lambda targets, s=stop_at: (_ for _ in ()).throw(Stop(s)) if s in targets else None
        with pytest.raises(pipeline.LoadFailed) as failure:
            pipeline.load_warehouse(store, sources)
        assert failure.value.phase == "clinical facts" and failure.value.load == f"load_{stop_at}"
        store = Warehouse(spark, store.root)
        assert store.get_state(stop_at)["last_run_status"] == "FAILED"
    resumed = {r.table_name: r.row_count for r in pipeline.load_warehouse(store, sources).collect()}
    assert resumed == counts and contents(store, list(counts)) == first
    assert store.read("fact_lab_event").groupBy("row_id").count().where("count > 1").count() == 0
    failed = store.read("etl_log").where("status = 'FAILED'").count()
    assert failed == 2


def write_files(spark, folder, table, batches):
    for rows in batches:
        frame(spark, table, rows).coalesce(1).write.mode("append").parquet(folder)


def test_csv_reading_rules(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("csv"))
    # Made-up rows for the test: a quoted comma, doubled quotes, a code ending in CR, an embedded
    # line break and an empty field.
    text = ('row_id,icd9_code,short_title,long_title\r\n'
            '1,"40,1","a ""q"", b",\r\n'
            '2,250,"two\nlines","x\r"\r\n'
            '3,"4019\r",t,plain\r\n')
    with open(f"{folder}/D_ICD_DIAGNOSES.csv", "w", newline="") as fh:
        fh.write(text)
    store = Warehouse(spark, f"{folder}/wh", new=True)
    loaded = ingest_csv(spark, folder, store, ["d_icd_diagnoses"]).collect()
    assert [(r.table_name, r.rows_loaded) for r in loaded] == [("d_icd_diagnoses", 3)]
    rows = sorted(map(tuple, store.read("d_icd_diagnoses").collect()))
    assert rows == [(1, "40,1", 'a "q", b', None), (2, "250", "two\nlines", "x\r"), (3, "4019\r", "t", "plain")]
    with open(f"{folder}/PATIENTS.csv", "w", newline="") as fh:
        fh.write("row_id,subject_id,gender,dob,dod,dod_hosp,dod_ssn,expire_flag\r\nx,1,M,,,,,0\r\n")
    with pytest.raises(IngestError, match="PATIENTS.csv"):
        ingest_csv(spark, folder, store, ["patients"])


def test_closed_stays_are_forgotten_and_corrected(spark):
    root = scratch_path(spark, "test-stays")
    items = frame(spark, "d_items", [dict(row_id=1, item_id=1, category="Intake/Blood"), dict(row_id=2, item_id=2, category="Urine")])
    known = frame(spark, "icu_stays", [dict(row_id=1, icu_stay_id=1, out_time=ts("2008-01-02")), dict(row_id=2, icu_stay_id=2), dict(row_id=3, icu_stay_id=3)])
    taken = lambda i, stay, day, ml: dict(row_id=i, icu_stay_id=stay, item_id=1, start_time=ts(day), store_time=ts(day), total_amount=ml)
    lost = lambda i, stay, day, ml: dict(row_id=i, icu_stay_id=stay, item_id=2, chart_time=ts(day), store_time=ts(day), value=ml)

    def deliver(intake, outputs):
        write_files(spark, f"{root}/in", "input_events_mv", [intake])
        write_files(spark, f"{root}/out", "output_events", [outputs])
        got = stays.stay_summaries_stream(spark, f"{root}/in", f"{root}/out", known, items, f"{root}/summaries", f"{root}/progress").collect()
        return {r.icu_stay_id: (r.intake_rows, r.output_rows, r.last_event_time, r.total_input_ml, r.total_output_ml) for r in got}

    def statuses():
        return {r.status for r in spark.read.parquet(f"{root}/summaries").where("icu_stay_id = 1").collect()}

    first = deliver([taken(1, 1, "2008-01-01", 5.0), taken(1, 1, "2008-01-01", 5.0), taken(2, 2, "2008-01-01", None)], [lost(1, 1, "2008-01-01", 3.0)])
    assert first == {1: (1, 1, ts("2008-01-01"), 10.0, 3.0), 2: (1, 0, ts("2008-01-01"), 0.0, 0.0), 3: (0, 0, None, 0.0, 0.0)} and statuses() == {"open"}
    second = deliver([taken(2, 2, "2008-01-01", None), taken(3, 2, "2008-03-01", 1.0)], [lost(2, 9, "2008-03-01", 3.0)])
    assert second == first | {2: (2, 0, ts("2008-03-01"), 2.0, 0.0)} and statuses() == {"open", "closed"}
    # An event of the closed stay arrives together with a copy of one that was counted.
    third = deliver([taken(1, 1, "2008-01-01", 5.0), taken(4, 1, "2008-01-01 12:00", 1.0)], [lost(3, 2, "2008-03-02", 1.0)])
    assert third == second | {1: (2, 1, ts("2008-01-01 12:00"), 12.0, 3.0), 2: (2, 1, ts("2008-03-02"), 2.0, 1.0)} and "late" in statuses()


def test_a_batch_leaves_events_of_open_stays_only(spark):
    events = spark.createDataFrame([(stay, event, 1, 0, event, event, 2.0, 0.0) for stay, event in [(1, 10), (1, 11), (1, 11), (2, 20), (3, 30), (3, 31), (9, 90)]],
                                   f"icu_stay_id long, event_id long, {stays.TOTALS_DDL}")
    closing = spark.createDataFrame([(1, 150), (2, None), (3, 50)], "icu_stay_id long, closes_us long")
    held = spark.createDataFrame([(1, 10, "open", 1, 0, 10, 10, 2.0, 0.0), (2, 21, "open", 1, 0, 21, 21, 2.0, 0.0)], stays.WRITTEN)
    left = stays.follow_stays(held, events, closing, before=100, now=200)
    assert sorted((r.icu_stay_id, r.event_id or 0, r.status, r.intake_rows) for r in left.collect()) == [
        (1, 0, "closed", 2), (2, 20, "open", 1), (2, 21, "open", 1), (3, 0, "late", 2)]


def test_large_csv_files_are_read_by_many_tasks(spark, tmp_path):
    # Made-up rows for the test: quoted commas and quotes, codes that end in CR, spaces at both ends, an empty last field.
    rows = [(i, f"{i}\r", f' a "{i}", b ', None if i % 3 else f"{i}\r") for i in range(20000)]
    lines = [f'{i},"{code}"," a ""{i}"", b ",' + (f'"{last}"' if last else "") for i, code, _, last in rows]
    (tmp_path / "codes.csv").write_bytes("\r\n".join(["row_id,icd9_code,short_title,long_title", *lines, ""]).encode())
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = read_csv(spark, str(tmp_path / "codes.csv"), "row_id long, icd9_code string, short_title string, long_title string")
        assert read.select(F.spark_partition_id()).distinct().count() > 3 and sorted(map(tuple, read.collect()))[:50] == rows[:50] and read.count() == 20000
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
