"""Benchmark passages inside training documents, by containment of word shingles.

A test item is short and a document long, so their Jaccard similarity says nothing; what counts is the share of
the item's shingles that the document contains.  An item with n shingles may miss n - ceil(c * n) of them at
containment c, so a MinHash sketch of one more than that, its shingles with the lowest hashes, must have at least one
in every document that contains the item.  Documents that meet a sketch and are long enough for its item are
candidates; the containment of all shingles then decides.

Items are partitioned by size, so that what is broadcast has a bound in bytes: small sizes share a block, and a size
with very many items is split over several.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import scratch_path

SHINGLE_WORDS, CONTAINMENT = 5, 0.8
#: Size of the sketches and items that are broadcast together; a larger benchmark is searched in more blocks.
BYTES_PER_BLOCK = 64 << 20
#: About what a hash takes in an item, and what a row takes in a broadcast table.
HASH_BYTES, ROW_BYTES = 8, 64
WORDS = r"[^\s\p{Punct}]+"


def shingles(text: Column, words: int) -> Column:
    """Distinct hashes of the text's word shingles, letter case and punctuation aside; a shorter text has one."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORDS), F.lit(0))
    return F.transform(F.array(found), lambda w: F.array_distinct(F.when(F.size(w) >= words, F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(w) - words, F.lit(0))), lambda i: F.xxhash64(*[F.get(w, i + k) for k in range(words)])))
        .when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))))[0]


def blocks_of(classes: list[tuple[int, int]], limit: int) -> list[tuple[list[int], int, int]]:
    """``(size classes, part, parts)`` of each block, from the bytes of each class in ascending order.

    Neighbouring classes share a block as long as they fit; a class above ``limit`` is split into parts by itself.
    """
    blocks, filled = [], limit
    for size_class, size in classes:
        if size > limit:
            parts = -(-size // limit)
            blocks += [([size_class], part, parts) for part in range(parts)]
            filled = limit
        elif filled + size <= limit:
            blocks[-1][0].append(size_class)
            filled += size
        else:
            blocks.append(([size_class], 0, 1))
            filled = size
    return blocks


def find_passages(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, words: int = SHINGLE_WORDS,
                  doc_id: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  bytes_per_block: int = BYTES_PER_BLOCK) -> DataFrame:
    """``doc_id, item_id, containment`` for each document that contains ``containment`` or more of an item's shingles.

    Items without words are found nowhere, and items shorter than a shingle only where a document consists of the
    same words.  Null texts count as empty.  A pair of ids is returned once, with its highest containment, however
    often its rows repeat; null ids are kept.
    """
    spark, size = docs.sparkSession, F.size("item")
    sized = (items.select(F.col(item_id).alias("item_id"), F.sort_array(shingles(F.col(item_text), words)).alias("item")).where(size > 0).distinct()
             .withColumn("needed", F.ceil(size * F.lit(containment) - 1e-9).cast("int")).withColumn("key", F.xxhash64("item"))
             .withColumn("size_class", F.floor(F.log2(size)).cast("int")))
    weight = size * HASH_BYTES + (size - F.col("needed") + 2) * ROW_BYTES
    # One row for each power of two.
    classes = sorted(map(tuple, sized.groupBy("size_class").agg(F.sum(weight)).collect()))
    blocks = blocks_of(classes, bytes_per_block) or [([], 0, 1)]
    hashed = docs.select(F.col(doc_id).alias("doc_id"), shingles(F.col(text), words).alias("doc"))
    if len(blocks) > 1:  # split the documents into shingles once, not for every block
        path = scratch_path(spark, "document-shingles")
        hashed.write.parquet(path)
        hashed = spark.read.parquet(path)

    def search(block: tuple[list[int], int, int]) -> DataFrame:
        of_sizes, part, parts = block
        of_block = sized.where(F.col("size_class").isin(of_sizes) & (F.pmod("key", F.lit(parts)) == part))
        sketches = of_block.select("key", "needed", F.explode(F.slice("item", 1, size - F.col("needed") + 1)).alias("hash")).distinct()
        long_enough = F.size("doc") >= F.col("needed")
        met = hashed.select("doc_id", "doc", F.explode("doc").alias("hash")).join(F.broadcast(sketches), "hash").where(long_enough)
        share = F.size(F.array_intersect("item", "doc")) / size
        return met.join(F.broadcast(of_block.select("key", "item_id", "item")), "key").select("doc_id", "item_id", share.alias("containment")).where(
            F.col("containment") >= containment)

    return reduce(DataFrame.unionAll, map(search, blocks)).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
