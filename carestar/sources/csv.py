"""CSV extracts: one ``<TABLE>.csv`` per source table, header row skipped,
fields bound by position to the declared types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from carestar.sources.schemas import SOURCES


class IngestError(RuntimeError):
    """A CSV extract did not parse to its declared schema."""


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV files after their headers, as they are but for the line feed."""
    # Without quotes, and with a separator that no text has, a line is one field.
    return (spark.read.schema("line string").option("header", True).option("enforceSchema", True).option("lineSep", "\n").option("sep", "\x01\x02\x03")
            .option("quote", "").option("mode", "FAILFAST").csv(path))


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a comma-separated extract with a declared schema.

    Quoted fields may hold commas, doubled quotes, CR and LF, so records may
    span lines.  CRLF and LF line ends are both recognised and never reach
    the last field; a CR inside a quoted value is kept.  (The parser stores a
    CRLF pair inside a quoted value as LF.)  An empty field, quoted or not, is
    NULL.  Fields are parsed as text and cast to the declared types; a row
    with the wrong number of fields or a value that does not parse fails the
    read, naming the file.

    A large file is read by many tasks, unless one of its values holds a line
    feed; then a line may start inside a value, and one task reads the file.
    """
    typed = StructType.fromDDL(ddl) if hasattr(StructType, "fromDDL") else spark.createDataFrame([], ddl).schema
    as_text = StructType([StructField(f.name, StringType()) for f in typed.fields])
    lines = _lines(spark, path)
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    if lines.where(quotes % 2 == 1).isEmpty():
        fields = F.from_csv(F.regexp_replace("line", "\r$", ""), as_text.simpleString()[len("struct<"):-1].replace(":", " "), {"quote": '"', "escape": '"', "mode": "FAILFAST"})
        raw = lines.select(fields.alias("fields")).select("fields.*")
    else:
        raw = (
            spark.read.schema(as_text)
            .option("header", True)
            .option("multiLine", True)
            .option("quote", '"')
            .option("escape", '"')
            .option("mode", "FAILFAST")
            .csv(path)
        )
    cols = []
    for f in typed.fields:
        text = F.when(F.col(f.name) == "", F.lit(None)).otherwise(F.col(f.name))
        if isinstance(f.dataType, StringType):
            cols.append(text.alias(f.name))
            continue
        value = text.try_cast(f.dataType)
        bad = F.raise_error(F.concat(F.lit(f"{path}: column {f.name} cannot be read as {f.dataType.simpleString()}: "),
                                     text))
        cols.append(F.when(text.isNotNull() & value.isNull(), bad).otherwise(value).alias(f.name))
    return raw.select(cols)


def ingest_csv(spark: SparkSession, csv_dir: str, store, tables=None, file_pattern: str = "{TABLE}.csv") -> DataFrame:
    """Load ``<csv_dir>/<TABLE>.csv`` for each table into the store as typed
    source tables named after the table.  Returns (table_name, rows_loaded).
    ``file_pattern`` names each table's file (or folder of part files).

    Each table is one scan and one write; executors read the files in
    parallel.  A malformed row fails that table's load with the file named.
    """
    names = list(tables or SOURCES)
    results = []
    for name in names:
        path = f"{csv_dir.rstrip('/')}/{file_pattern.format(TABLE=name.upper(), table=name)}"
        try:
            rows = store.write(name, read_csv(spark, path, SOURCES[name].ddl), mode="overwrite",
                               audit={"procedure": "ingest_csv", "layer": "source"})
        except Exception as exc:
            raise IngestError(f"failed to load {path}: {exc}") from exc
        results.append((name, int(rows)))
    return spark.createDataFrame(results, "table_name string, rows_loaded bigint")
