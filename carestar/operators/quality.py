"""Constraint checks as Spark jobs that return the violating rows, in place
of write-time enforcement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, key: str, table: str) -> DataFrame:
    """(table_name, key value, occurrences) for NULL or repeated key values."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(
        F.col(key).isNull() | (F.col("occurrences") > 1)).select(
        F.lit(table).alias("table_name"), F.col(key).alias(key), "occurrences")


def check_unique(df: DataFrame, key: str, table: str, as_text: bool = False) -> DataFrame:
    """Non-NULL natural key values occurring in more than one row.

    Text keys compare ignoring case and trailing spaces and are reported as
    spelled in the row with the lowest row id.
    """
    if as_text:
        grouped = df.where(F.col(key).isNotNull()).groupBy(F.lower(F.rtrim(key)).alias("_k")).agg(
            F.count(F.lit(1)).alias("occurrences"), F.min_by(F.col(key), F.col("row_id")).alias("key_value"))
    else:
        grouped = df.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("_k")).agg(
            F.count(F.lit(1)).alias("occurrences")).withColumn("key_value", F.col("_k").cast("string"))
    return grouped.where(F.col("occurrences") > 1).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("column_name"), "key_value", "occurrences")


def check_foreign_key(child: DataFrame, column: str, parent: DataFrame, parent_column: str, child_table: str,
                      normalise=None) -> DataFrame:
    """Child rows whose non-NULL reference has no parent (a left anti-join).
    Rows are returned once per row id."""
    norm = normalise or (lambda c: c)
    parents = parent.select(norm(F.col(parent_column)).alias("_ref")).where(F.col("_ref").isNotNull()).distinct()
    refs = child.select("row_id", F.col(column).alias("_raw")).where(F.col("_raw").isNotNull()).withColumn(
        "_ref", norm(F.col("_raw")))
    missing = refs.join(parents, "_ref", "left_anti").dropDuplicates(["row_id"])
    return missing.select(F.lit(child_table).alias("child_table"), F.lit(column).alias("child_column"), "row_id",
                          F.col("_raw").cast("string").alias("key_value"))


def check_not_null(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """(table_name, column_name, null_rows) for required columns holding NULLs,
    counted in one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])).alias("s"))
    return stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows").where("null_rows > 0")


def check_length(df: DataFrame, limits: dict[str, int], table: str) -> DataFrame:
    """(table_name, column_name, row_id, length) for text longer than its limit
    (characters, i.e. code points).  Repeated rows report once."""
    cols = list(limits)
    if not cols:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, row_id bigint, length int")
    per_col = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(F.col(c)).alias("length"), F.lit(n).alias("limit"))
        for c, n in limits.items()])).alias("v")
    out = df.select("row_id", per_col).where(F.col("v.length") > F.col("v.limit")).select(
        F.lit(table).alias("table_name"), "v.column_name", "row_id", F.col("v.length").cast("int").alias("length"))
    return out.dropDuplicates(["column_name", "row_id"])


def text_key(c: Column) -> Column:
    """Comparison form of a text key: lower case, trailing spaces removed."""
    return F.lower(F.rtrim(c))
