"""Source checks over a whole extract, and the laboratory quarantine."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.calendar import ts_literal
from carestar.operators.keys import distinct_rows
from carestar.operators.quality import (
    check_foreign_key, check_length, check_not_null, check_primary_key, check_unique, text_key,
)
from carestar.plans.dimensions import CALENDAR_END, CALENDAR_START
from carestar.sources.schemas import CORE_TABLES, FOREIGN_KEYS, SOURCES, TEXT_KEYS

ADMIN_TABLES = ("patients", "admissions", "icu_stays", "transfers", "diagnoses_icd", "d_icd_diagnoses", "d_items",
                "d_lab_items")
EVENT_TABLES = ("input_events_mv", "output_events", "procedure_events_mv", "lab_events")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _present(sources, names):
    """The tables to check: all of an extract folder, where a missing one is an error, or those that were given."""
    return [n for n in names if sources.source_dir is not None or sources.has(n)]


def primary_key_violations(sources, tables=CORE_TABLES) -> DataFrame:
    """NULL or repeated row ids in every source table."""
    return _union([check_primary_key(sources[t], "row_id", t) for t in _present(sources, tables)])


def unique_key_violations(sources, tables=CORE_TABLES) -> DataFrame:
    """Declared-unique natural keys that occur more than once."""
    frames = [check_unique(sources[t], k, t, as_text=(t, k) in TEXT_KEYS)
              for t in _present(sources, tables) for k in SOURCES[t].unique]
    return _union(frames)


def foreign_key_violations(sources, tables=CORE_TABLES) -> DataFrame:
    """Child rows whose non-NULL reference has no parent, per declared relationship."""
    present = set(_present(sources, tables))
    frames = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        if child in present and parent in present:
            norm = text_key if (child, col) in TEXT_KEYS else None
            frames.append(check_foreign_key(sources[child], col, sources[parent], pcol, child, norm))
    return _union(frames)


def required_column_nulls(sources, tables=CORE_TABLES) -> DataFrame:
    """NULL counts in required columns."""
    return _union([check_not_null(sources[t], list(SOURCES[t].required), t) for t in _present(sources, tables)])


def length_violations(sources, tables) -> DataFrame:
    """Text values longer than their declared limits."""
    return _union([check_length(sources[t], SOURCES[t].lengths, t) for t in _present(sources, tables)])


QUARANTINE_REASONS = ("null_chart_time", "outside_calendar", "unknown_item", "unknown_patient", "value_too_long")


def classify_lab_results(labs: DataFrame, lab_items: DataFrame, patients: DataFrame) -> DataFrame:
    """Every distinct result with the sorted list of reasons it cannot load
    (empty when it is loadable)."""
    l = distinct_rows(labs)
    items = lab_items.select(F.col("item_id").alias("_item")).distinct().withColumn("_known_item", F.lit(True))
    pats = patients.select(F.col("subject_id").alias("_pat")).distinct().withColumn("_known_pat", F.lit(True))
    j = l.join(items, l["item_id"] == items["_item"], "left").join(pats, l["patient_id"] == pats["_pat"], "left")
    day_ok = (F.col("chart_time") >= ts_literal(CALENDAR_START)) & (
        F.col("chart_time") < ts_literal(CALENDAR_END + dt.timedelta(days=1)))
    reasons = F.array(
        F.when(F.col("chart_time").isNull(), F.lit("null_chart_time")),
        F.when(F.col("chart_time").isNotNull() & ~day_ok, F.lit("outside_calendar")),
        F.when(F.col("_known_item").isNull(), F.lit("unknown_item")),
        F.when(F.col("_known_pat").isNull(), F.lit("unknown_patient")),
        F.when(F.char_length("value") > 200, F.lit("value_too_long")),
    )
    clean = F.array_sort(F.filter(reasons, lambda r: r.isNotNull()))
    return j.select(*labs.columns, clean.alias("reasons"))


def quarantine_lab_results(store, labs: DataFrame, lab_items: DataFrame, patients: DataFrame) -> dict:
    """Split results into a clean table and a quarantine with reasons."""
    classified = store.checkpoint(classify_lab_results(labs, lab_items, patients), "lab-quarantine")
    clean = store.write("lab_events_clean", classified.where(F.size("reasons") == 0).drop("reasons"),
                        audit={"procedure": "quarantine_lab_results"})
    bad = store.write("lab_events_quarantine", classified.where(F.size("reasons") > 0),
                      audit={"procedure": "quarantine_lab_results", "action": "QUARANTINE"})
    return {"loadable": clean, "quarantined": bad}


#: What each fact and bridge column of the warehouse refers to: (table, column, dimension, its key).
WAREHOUSE_REFERENCES = (
    ("fact_lab_event", "date_sk", "dim_date", "date_sk"),
    ("fact_lab_event", "patient_sk", "dim_patient", "patient_sk"),
    ("fact_lab_event", "labtest_sk", "dim_lab_items", "labtest_key"),
    ("fact_daily_icu_status", "date_sk", "dim_date", "date_sk"),
    ("fact_daily_icu_status", "patient_sk", "dim_patient", "patient_sk"),
    ("fact_icu_clinical_journey", "patient_sk", "dim_patient", "patient_sk"),
    ("fact_icu_clinical_journey", "admit_date_sk", "dim_date", "date_sk"),
    ("fact_hospital_admissions", "patient_sk", "dim_patient", "patient_sk"),
    ("fact_hospital_admissions", "admit_date_sk", "dim_date", "date_sk"),
    ("fact_hospital_admissions", "disch_date_sk", "dim_date", "date_sk"),
    ("bridge_diagnosis_group", "diagnosis_sk", "dim_diagnosis", "diagnosis_sk"),
)
BRIDGE_KEY = ("diagnosis_group_sk", "diagnosis_sk")


def warehouse_violations(store) -> DataFrame:
    """(table_name, column_name, checked_rows, violating_rows) for every constraint of a loaded warehouse.

    A reference is violated by a NULL or a value without a dimension row, the bridge's key by a NULL part or a
    repeated pair.  Facts are counted per value before they meet a dimension, so a frequent value costs one row.
    """
    def counted(values: DataFrame, bad, table: str, columns: str) -> DataFrame:
        total = lambda n: F.coalesce(F.sum(n), F.lit(0)).cast("long")
        return values.agg(total(F.col("n")).alias("checked_rows"), total(F.when(bad, F.col("n"))).alias("violating_rows")).select(
            F.lit(table).alias("table_name"), F.lit(columns).alias("column_name"), "checked_rows", "violating_rows")

    frames = []
    for table, column, dim, key in WAREHOUSE_REFERENCES:
        values = store.read(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        known = store.read(dim).select(F.col(key).alias("value")).distinct().withColumn("known", F.lit(True))
        frames.append(counted(values.join(known, "value", "left"), F.col("known").isNull(), table, column))
    pairs = store.read("bridge_diagnosis_group").groupBy(*BRIDGE_KEY).agg(F.count(F.lit(1)).alias("n"))
    incomplete = F.col(BRIDGE_KEY[0]).isNull() | F.col(BRIDGE_KEY[1]).isNull()
    return _union([*frames, counted(pairs, incomplete | (F.col("n") > 1), "bridge_diagnosis_group", ", ".join(BRIDGE_KEY))])


# Reference SQL (DuckDB) over the source tables, generated from the declared
# contracts like the checks themselves.
def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _text(col: str) -> str:
    return f"lower(rtrim({col}))"


CHECK_PRIMARY_KEYS_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, row_id, count(*) AS occurrences FROM {t} GROUP BY row_id "
    f"HAVING row_id IS NULL OR count(*) > 1" for t in CORE_TABLES])

CHECK_UNIQUE_NATURAL_KEYS_SQL = _union_sql([
    (f"SELECT '{t}' AS table_name, '{k}' AS column_name, arg_min({k}, row_id) AS key_value, count(*) AS occurrences "
     f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {_text(k)} HAVING count(*) > 1")
    if (t, k) in TEXT_KEYS else
    (f"SELECT '{t}' AS table_name, '{k}' AS column_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences "
     f"FROM {t} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1")
    for t in CORE_TABLES for k in SOURCES[t].unique])

CHECK_FOREIGN_KEYS_SQL = _union_sql([
    f"SELECT DISTINCT '{c}' AS child_table, '{col}' AS child_column, row_id, CAST({col} AS VARCHAR) AS key_value "
    f"FROM {c} x WHERE {col} IS NOT NULL AND NOT EXISTS (SELECT 1 FROM {p} y WHERE "
    + (f"{_text('y.' + pcol)} = {_text('x.' + col)})" if (c, col) in TEXT_KEYS else f"y.{pcol} = x.{col})")
    for c, col, p, pcol in FOREIGN_KEYS if c in CORE_TABLES and p in CORE_TABLES])

CHECK_REQUIRED_COLUMNS_SQL = "SELECT * FROM (" + _union_sql([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows FROM {t}"
    for t in CORE_TABLES for c in SOURCES[t].required]) + ") WHERE null_rows > 0"


def _lengths_sql(tables) -> str:
    return _union_sql([
        f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, row_id, CAST(length({c}) AS INTEGER) AS length "
        f"FROM {t} WHERE length({c}) > {n}" for t in tables for c, n in SOURCES[t].lengths.items()])


CHECK_STRING_LENGTHS_ADMIN_SQL = _lengths_sql(ADMIN_TABLES)
CHECK_STRING_LENGTHS_EVENTS_SQL = _lengths_sql(EVENT_TABLES)

QUARANTINE_LAB_RESULTS_SQL = """
WITH l AS (SELECT DISTINCT * FROM lab_events),
r AS (SELECT row_id, list_sort(list_filter([
        CASE WHEN chart_time IS NULL THEN 'null_chart_time' END,
        CASE WHEN chart_time IS NOT NULL AND (chart_time < TIMESTAMP '2001-01-01'
                  OR chart_time >= TIMESTAMP '2014-01-01') THEN 'outside_calendar' END,
        CASE WHEN item_id NOT IN (SELECT item_id FROM d_lab_items WHERE item_id IS NOT NULL) THEN 'unknown_item' END,
        CASE WHEN patient_id NOT IN (SELECT subject_id FROM patients WHERE subject_id IS NOT NULL)
             THEN 'unknown_patient' END,
        CASE WHEN length(value) > 200 THEN 'value_too_long' END], lambda x: x IS NOT NULL)) AS reasons
      FROM l)
SELECT row_id, reasons FROM r WHERE len(reasons) > 0
"""
