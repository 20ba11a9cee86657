"""Read source extracts stored as ``<dir>/<table>.parquet``."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carestar.sources.schemas import SOURCES


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One source table with its declared column types.

    The declared schema is applied at the scan, so only the columns a plan
    uses are read and filters reach the Parquet reader.
    """
    table = SOURCES[name]
    return spark.read.schema(table.ddl).parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def latest_delivery(spark: SparkSession, source_dir: str, name: str, column: str, column_type: str) -> DataFrame:
    """The newest of several deliveries that one table holds, told apart by ``column``."""
    rows = spark.read.schema(f"{SOURCES[name].ddl}, {column} {column_type}").parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    newest = rows.agg(F.max(column).cast("string")).first()[0]
    return rows.where(F.col(column) == F.lit(newest).cast(column_type)).drop(column)


class SourceReader:
    """Lazy access to the source tables of one extract folder.

    Tables can be overridden with DataFrames, which is how a run is given a
    subset of an extract (for example, the rows stored before a cut-off).
    """

    def __init__(self, spark: SparkSession, source_dir: str | None = None, **frames: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self.frames = dict(frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.frames:
            if self.source_dir is None:
                raise KeyError(name)
            self.frames[name] = read_source(self.spark, self.source_dir, name)
        return self.frames[name]

    def has(self, name: str) -> bool:
        """Whether the table was given or lies in the folder, as one file or as a folder of part files."""
        try:
            self[name]
        except KeyError:
            return False
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return False
        return True

    def with_frames(self, **frames: DataFrame) -> "SourceReader":
        merged = dict(self.frames)
        merged.update(frames)
        return SourceReader(self.spark, self.source_dir, **merged)
