"""Staging loads: copy each source table into its staging table.

Seven dictionaries and person tables are fully reloaded; nine event tables
are loaded incrementally past a high-water mark on one column.  Every load
writes one audit row with the rows it wrote.

Incremental rule: a row is staged when its watermark column is strictly
greater than the largest value staged so far (``floor`` before the first
run).  Late rows at or below the mark are never staged; that is the
documented behaviour of the source system, and a user who wants every row
can choose ``row_id`` as the column.  The mark is stored only after the data
write, and a rerun after a crash between the two skips rows already written
(an anti-join limited to staged rows above the stored mark), so reruns never
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.functions.text import clean_trailing_cr
from carestar.operators.keys import distinct_rows
from carestar.sources.schemas import SOURCES

TIME_FLOOR = "2001-01-01 00:00:00"
ID_FLOOR = 0


def stage_name(source: str) -> str:
    return f"stage_{source}"


def _prepare(name: str, df: DataFrame) -> DataFrame:
    """Column projection and the per-table cleaning rules."""
    table = SOURCES[name]
    df = df.select(*table.staged)
    if name == "diagnoses_icd":
        df = df.withColumn("icd9_code", clean_trailing_cr("icd9_code"))
    if name == "d_lab_items":
        df = df.withColumn("loinc_code", F.coalesce("loinc_code", F.lit("Unknown")))
    return df


def stage_full(store, name: str, source: DataFrame) -> int:
    """Replace the staging table with every distinct row of the source."""
    return store.write(stage_name(name), _prepare(name, distinct_rows(source)),
                       audit={"procedure": f"stage_{name}", "layer": "staging"})


def stage_incremental(store, name: str, source: DataFrame, column: str | None = None, floor=None) -> int:
    """Append source rows past the staged high-water mark on ``column``."""
    table = SOURCES[name]
    column = column or table.watermark
    target = stage_name(name)
    if floor is None:
        floor = ID_FLOOR if column == "row_id" else TIME_FLOOR
    is_id = column == "row_id"
    state = store.get_state(target) or {}
    mark = state.get("last_processed_id") if is_id else state.get("last_modified_timestamp")
    if mark is None or (is_id and not store.exists(target)):
        mark = floor
    after = lambda value: F.col(column) > (F.lit(value) if is_id else F.lit(str(value)).cast("timestamp_ntz"))

    def newest():
        """The mark, or the newest staged value past it: a run that was stopped before it stored its mark left some."""
        top = store.read(target).where(after(mark)).agg(F.max(column)).first()[0] if store.exists(target) else None
        return mark if top is None else top

    mark = newest()
    rows = store.write(target, _prepare(name, distinct_rows(source.where(after(mark)))), mode="append", sort_by=[column],
                       audit={"procedure": f"stage_{name}", "layer": "staging"})
    new_mark = newest()
    if is_id:
        store.set_state(target, last_processed_id=int(new_mark))
    else:
        store.set_state(target, last_modified_timestamp=new_mark if not isinstance(new_mark, str) else None)
    return rows


def stage_table(store, name: str, source: DataFrame, **kwargs) -> int:
    """Stage one source table with its declared mode."""
    if SOURCES[name].mode == "full":
        return stage_full(store, name, source)
    return stage_incremental(store, name, source, **kwargs)


def stage_all(store, sources, names=None) -> dict[str, int]:
    """Stage every available source table: full loads first, then incremental."""
    names = list(names or SOURCES)
    order = [n for n in names if SOURCES[n].mode == "full"] + [n for n in names if SOURCES[n].mode != "full"]
    return {n: stage_table(store, n, sources[n]) for n in order if sources.has(n)}


# Reference SQL (DuckDB) for a first run into empty staging tables, over the
# source tables registered under their own names.
def _staged_sql(name: str) -> str:
    table = SOURCES[name]
    cols = ", ".join(table.staged)
    if name == "diagnoses_icd":
        cols = cols.replace("icd9_code", "CASE WHEN icd9_code LIKE '%' || chr(13) THEN replace(icd9_code, chr(13), '') "
                                         "ELSE icd9_code END AS icd9_code")
    if name == "d_lab_items":
        cols = cols.replace("loinc_code", "coalesce(loinc_code, 'Unknown') AS loinc_code")
    where = ""
    if table.mode == "incremental":
        floor = "0" if table.watermark == "row_id" else f"TIMESTAMP '{TIME_FLOOR}'"
        where = f" WHERE {table.watermark} > {floor}"
    return f"SELECT DISTINCT {cols} FROM {name}{where}"


STAGED_TABLE_SQL = {name: _staged_sql(name) for name in SOURCES}
