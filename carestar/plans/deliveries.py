"""What changed between successive deliveries of the tables that arrive as dated full lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.operators.snapshots import change_log
from carestar.session import configure
from carestar.sources.schemas import SOURCES

#: Columns of a bed request that say nothing about the request itself.
REQUEST_BOOKKEEPING = ("row_id", "update_time")
REQUEST_COLUMNS = [c for c in SOURCES["callout"].columns if c not in REQUEST_BOOKKEEPING]
CAREGIVER_COLUMNS = ["label", "description"]


def extract_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every bed request and caregiver that was added, changed or removed from one delivery to the next."""
    def deliveries(name: str, more: str) -> DataFrame:
        return configure(spark).read.schema(f"{SOURCES[name].ddl}, {more}").parquet(f"{source_dir.rstrip('/')}/{name}.parquet")

    requests = change_log(deliveries("callout", "line_id bigint, extract_no int"), "extract_no", "row_id", "line_id", REQUEST_COLUMNS)
    caregivers = change_log(deliveries("caregivers", "extract_time timestamp_ntz"), "extract_time", "cg_id", "row_id", CAREGIVER_COLUMNS)
    return requests.select(F.lit("callout").alias("table_name"), "*").unionByName(caregivers.select(F.lit("caregivers").alias("table_name"), "*"))


# Reference SQL (DuckDB) over the source tables.
def _changes_sql(table: str, delivery: str, record: str, order: str, compare: list[str]) -> str:
    text = {"submit_care_unit", "curr_care_unit", "callout_service", "callout_status", "callout_outcome", "acknowledge_status", "label", "description"}
    differs = ", ".join(f"CASE WHEN {f'lower(rtrim(n.{c}))' if c in text else f'n.{c}'} IS DISTINCT FROM {f'lower(rtrim(o.{c}))' if c in text else f'o.{c}'} THEN '{c}' END" for c in sorted(compare))
    return f"""
SELECT '{table}' AS table_name, extract, record_id, action, CASE WHEN action = 'UPDATE' THEN changed END AS changed_columns FROM (
  SELECT coalesce(n.x, o.x + 1) AS extract, coalesce(n.{record}, o.{record}) AS record_id, list_filter([{differs}], lambda c: c IS NOT NULL) AS changed,
         CASE WHEN o.x IS NULL THEN 'INSERT' WHEN n.x IS NULL THEN 'DELETE' WHEN len(changed) > 0 THEN 'UPDATE' END AS action
  FROM (SELECT * FROM {table}_rows) n FULL JOIN {table}_rows o ON n.x = o.x + 1 AND n.{record} = o.{record})
WHERE action IS NOT NULL AND extract BETWEEN 2 AND (SELECT max(x) FROM {table}_rows)"""


def _rows_sql(table: str, delivery: str, record: str, order: str) -> str:
    return (f"{table}_rows AS (SELECT *, dense_rank() OVER (ORDER BY {delivery}) AS x FROM {table} "
            f"QUALIFY row_number() OVER (PARTITION BY {delivery}, {record} ORDER BY {order} DESC) = 1)")


_CALLOUT, _CAREGIVERS = ("callout", "extract_no", "row_id", "line_id"), ("caregivers", "extract_time", "cg_id", "row_id")
EXTRACT_CHANGE_LOG_SQL = (f"WITH {_rows_sql(*_CALLOUT)}, {_rows_sql(*_CAREGIVERS)} {_changes_sql(*_CALLOUT, REQUEST_COLUMNS)} "
                          f"UNION ALL {_changes_sql(*_CAREGIVERS, CAREGIVER_COLUMNS)}")
