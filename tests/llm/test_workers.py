import pandas as pd
from pyspark.sql import functions as F

from carestar.llm.jobs import table
from carestar.llm.workers import kept


def test_long_texts_reach_workers_in_small_batches(spark, tmp_path):
    spark.range(400).select(F.col("id").alias("doc_id"), F.repeat(F.lit("word "), 20_000).alias("text")).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    @F.pandas_udf("long")
    def size(texts: pd.Series) -> pd.Series:
        return pd.Series([texts.str.len().sum()] * len(texts))

    largest = table(spark, str(tmp_path), "documents").select(size("text").alias("size")).agg(F.max("size")).first()[0]
    assert largest <= 8_000_000


def test_a_worker_keeps_only_the_last_object():
    first = kept("first", lambda: ["first"])
    assert kept("first", list) is first
    assert kept("second", lambda: ["second"]) == ["second"]
    assert kept("first", lambda: ["new"]) == ["new"]
