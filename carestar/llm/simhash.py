"""Near-duplicate documents by the Hamming distance of their SimHash fingerprints.

Fingerprints are compared on a ring of bit segments.  If two of them differ in at most d of 64 bits, some segment
starts a chain in which every first l of m segments hold at most l*d/m differences.  The first segments of that
chain must be equal, which makes a join key; the rest of the chain discards most candidates before the full
distance is counted.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carestar.llm.components import components
from carestar.session import checkpoint_root

SEGMENTS = 5
#: Fingerprints that may share a key before they are linked without comparing them in pairs.
CROWDED = 32
#: Shingles turned into bits at a time, which bounds the memory a very long text takes.
BLOCK = 1 << 16
_hash = partial(xxh64_intdigest, seed=42)


def simhash(text: str | None, words_per_shingle: int) -> int:
    """The fingerprint as a signed 64-bit integer; a text without words has 0."""
    words = (text or "").encode().lower().split()  # both treat only ASCII letters and white space
    if not words:
        return 0
    n = max(1, len(words) - words_per_shingle + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)))) if len(words) >= words_per_shingle else [b" ".join(words)]
    hashes = np.fromiter(map(_hash, shingles), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for i in range(0, n, BLOCK):
        ones += np.unpackbits(hashes[i:i + BLOCK].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0])


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask).cast("long")


def _chain(start: int, length: int, segments: int) -> int:
    """The bits of ``length`` neighbouring segments of the ring."""
    edges = [64 * i // segments for i in range(segments + 1)]
    return sum(((1 << edges[s + 1]) - (1 << edges[s])) for s in {(start + i) % segments for i in range(length)})


def links(fingerprints: DataFrame, max_distance: int, segments: int = SEGMENTS, crowded: int = CROWDED) -> DataFrame:
    """Links ``a, b`` between distinct values of ``fingerprint`` that join all pairs within ``max_distance`` bits.

    Keys that more than ``crowded`` fingerprints share would need too many comparisons.  Their fingerprints are
    listed under every code within half the distance instead.  Two fingerprints meet under a code exactly when they
    are close, and at most 65 fit under one, so nothing is lost and nothing grows with the square of a group.
    """
    if not 0 <= max_distance <= 2 or segments <= max_distance:
        raise ValueError("the distance must be 0, 1 or 2 bits, and below the number of segments")
    allowed = [length * max_distance // segments for length in range(segments + 1)]
    equal = max(length for length in range(1, segments + 1) if allowed[length] == 0)
    keys = F.array(*[F.col("fingerprint").bitwiseAND(_signed(_chain(s, equal, segments))) for s in range(segments)])
    entries = fingerprints.select("fingerprint", F.posexplode(keys).alias("start", "key"))
    shared = entries.groupBy("start", "key").agg(F.count("*").alias("n")).where("n > 1")
    entries = entries.join(shared, ["start", "key"])

    some = entries.where(F.col("n") <= crowded)
    pairs = some.withColumnRenamed("fingerprint", "a").join(some.select("start", "key", F.col("fingerprint").alias("b")), ["start", "key"]).where("a < b")
    differ = F.col("a").bitwiseXOR(F.col("b"))
    near = F.lit(False)
    for start in range(segments):
        within = F.col("start") == start
        for length in range(equal + 1, segments + 1):
            within &= F.bit_count(differ.bitwiseAND(_signed(_chain(start, length, segments)))) <= allowed[length]
        near |= within

    codes = F.array(F.struct(F.lit(True).alias("core"), F.col("fingerprint").alias("code")),
                    *[F.struct(F.lit(max_distance == 2).alias("core"), F.col("fingerprint").bitwiseXOR(_signed(1 << i)).alias("code")) for i in range(64)])
    listed = entries.where(F.col("n") > crowded).select("fingerprint").distinct().select("fingerprint", F.inline(codes))
    met = listed.groupBy("code").agg(F.min(F.when(F.col("core"), F.col("fingerprint"))).alias("a"), F.collect_set("fingerprint").alias("all"))
    met = met.where(F.col("a").isNotNull() & (F.size("all") > 1)).select("a", F.explode("all").alias("b"))
    return pairs.where(near).select("a", "b").unionAll(met.where("a != b")) if max_distance else pairs.where(near).select("a", "b")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 3, max_distance: int = 2, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs``.

    ``fingerprint`` is 16 hexadecimal digits.  ``component_id`` is the smallest document id that can be reached
    over documents whose fingerprints differ by at most ``max_distance`` bits.  Equal fingerprints are joined
    before any comparison.  Null, empty and blank texts share the fingerprint 0.  Rows with a null id get a
    component too, but never name one unless no other id is in it; repeated rows are returned as often as given.
    """
    checkpoint_root(docs.sparkSession)

    @F.pandas_udf("long")
    def hashed(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words_per_shingle) for t in texts], dtype="int64")

    marked = docs.select(F.col(doc_id).alias("doc_id"), hashed(F.col(text).cast("string")).alias("fingerprint")).checkpoint()
    codes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")).checkpoint()
    reached = components(links(codes.select("fingerprint"), max_distance))
    codes = codes.join(reached, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    named = codes.groupBy("root").agg(F.min("first").alias("component_id"))
    named = codes.join(named, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
