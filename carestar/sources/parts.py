"""Large CSV extracts that arrive as many part files, with lines that may not fit the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from carestar.operators.monthly import stored_months as stored

REJECTED = "_rejected_line"
REPORT = "file string, loaded_lines long, rejected_lines long"


def load_parts(spark: SparkSession, folder: str, ddl: str, target: str) -> DataFrame:
    """Load the part files of ``folder`` that aren't in ``target`` yet; returns ``file, loaded_lines, rejected_lines`` of these.

    Every part has its own header.  Lines with the declared number of fields, all of which parse to their types, go to
    the table, and the others are kept with their text (see :func:`loaded_rows` and :func:`rejected_lines`).  Empty
    text is null.  A file is known by its name and never loaded twice: its rows lie in a folder of their own, which a
    load that was stopped halfway writes anew, and it is recorded once they are complete.  Parts are read in parallel,
    each in one task, because quoted values may hold line breaks.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", F.col("_metadata.file_name").alias("file"))
    recorded = stored(spark, f"{target}/files")
    if recorded is not None:
        files = files.join(recorded.select("file"), "file", "left_anti")
    new = files.collect()  # one row for each part file
    if not new:
        return spark.createDataFrame([], REPORT)
    parsed = (spark.read.schema(f"{ddl}, {REJECTED} string").option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", REJECTED).option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").csv([r.path for r in new]))
    texts = {f.name: F.nullif(F.col(f.name), F.lit("")) for f in parsed.schema if isinstance(f.dataType, StringType) and f.name != REJECTED}
    rows = parsed.withColumn("file", F.col("_metadata.file_name")).withColumns(texts).withColumn("fits", F.col(REJECTED).isNull())
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fits", "file").parquet(f"{target}/lines")
    lines = spark.read.schema("fits boolean, file string").parquet(f"{target}/lines")
    written = lines.groupBy("file").agg(F.count_if("fits").alias("loaded_lines"), F.count_if(~F.col("fits")).alias("rejected_lines"))
    names = spark.createDataFrame([(r.file,) for r in new], "file string")
    # A part may hold nothing but its header.
    report = spark.createDataFrame(names.join(written, "file", "left").fillna(0).collect(), REPORT)
    report.coalesce(1).write.mode("append").parquet(f"{target}/files")
    return report


def loaded_rows(spark: SparkSession, ddl: str, target: str) -> DataFrame:
    """The typed table that :func:`load_parts` keeps in ``target``."""
    lines = spark.read.schema(f"{ddl}, {REJECTED} string, fits boolean, file string").parquet(f"{target}/lines")
    return lines.where("fits").drop(REJECTED, "fits", "file")


def rejected_lines(spark: SparkSession, target: str) -> DataFrame:
    """``file, line`` of every line that doesn't fit the table."""
    return spark.read.schema(f"{REJECTED} string, fits boolean, file string").parquet(f"{target}/lines").where("NOT fits").select("file", F.col(REJECTED).alias("line"))
