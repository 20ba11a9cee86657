"""Near-duplicate documents by the Jaccard similarity of their word shingles, found with SuperMinHash signatures.

Every shingle ranks all places of a signature in a random order of its own, and each place keeps the lowest rank it gets
(with random digits behind it, so that there are no ties).  The ranks of one shingle exclude each other, which makes
estimates vary less than independent minima do.  A document is finished once no later rank can be lower than what its
places have, which long documents reach after a few of them.

Signatures are cut into bands, and documents that share a band are compared on their full shingle sets.  A band that
very many share is compared in blocks, each of which reports only the links that join groups of its own union-find.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from carestar.llm.components import components
from carestar.session import scratch_path

#: Keys of a document, and the places of its signature in each: of two documents that are 85 % equal, one pair in 80,000 shares none.
BANDS, ROWS = 24, 6
PLACES = BANDS * ROWS
#: Shingles ranked at a time, texts read at a time, and columns compared at a time.
BLOCK, TEXTS, COLUMNS = 1 << 15, 200, 1 << 12
#: Documents and letters compared in one block.
MEMBERS, LETTERS = 500, 4_000_000
_hash = partial(xxh64_intdigest, seed=0)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers spread over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_sets(texts: list[str | None], words_per_shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of all texts as hashes, and where each text's begin and end; letter case of A to Z is ignored."""
    words = [(t or "").encode().lower().split() for t in texts]
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    flat = np.fromiter((_hash(w) for some in words for w in some), np.uint64, sizes.sum())
    owner = np.repeat(np.arange(len(words)), sizes)
    n = max(0, len(flat) - words_per_shingle + 1)
    found = np.zeros(n, np.uint64)
    for i in range(words_per_shingle):
        found = mixed(found * _GOLDEN + flat[i:i + n])
    inside = owner[:n] == owner[words_per_shingle - 1:] if n else np.zeros(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < words_per_shingle))
    found = np.concatenate([found[inside], np.fromiter((_hash(b" ".join(words[i])) for i in short), np.uint64, len(short))])
    owner = np.concatenate([owner[:n][inside], short])
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
    return found[new], np.searchsorted(owner[new], np.arange(len(texts) + 1))


def signatures(shingles: np.ndarray, edges: np.ndarray, places: int = PLACES) -> np.ndarray:
    """A row of ``places`` numbers for each set of shingles, rank first and random digits after it."""
    lowest = np.full((len(edges) - 1, places), np.iinfo(np.uint64).max)
    flat, owner = lowest.reshape(-1), np.repeat(np.arange(len(edges) - 1), np.diff(edges))
    for at in range(0, len(shingles), BLOCK):
        some, of = shingles[at:at + BLOCK], owner[at:at + BLOCK]
        order = np.tile(np.arange(places, dtype=np.uint8 if places <= 256 else np.int32), (len(some), 1))
        for rank in range(places):
            docs = np.unique(of)
            open_docs = np.zeros(len(lowest), bool)
            open_docs[docs] = lowest[docs].max(axis=1) >= np.uint64(rank << 32)
            if not (going := open_docs[of]).all():
                some, of, order = some[going], of[going], order[going]
            if not len(some):
                break
            drawn, row = mixed(some ^ mixed(np.full(1, rank + 1, np.uint64))), np.arange(len(some))
            pick = rank + ((drawn >> np.uint64(32)) * np.uint64(places - rank) >> np.uint64(32)).astype(np.int64)
            place = order[row, pick]
            order[row, pick] = order[:, rank]
            np.minimum.at(flat, of * places + place, np.uint64(rank << 32) | (drawn & np.uint64(0xFFFFFFFF)))
    return lowest


def band_keys(lowest: np.ndarray, bands: int = BANDS) -> np.ndarray:
    parts = lowest.reshape(len(lowest), bands, -1)
    keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), parts.shape[:2])
    for i in range(parts.shape[2]):
        keys = mixed(keys * _GOLDEN + parts[:, :, i])
    return keys.view(np.int64)


def sketches(texts: list[str | None], words_per_shingle: int) -> pd.DataFrame:
    """Each text's number of distinct shingles, a digest of the set, and its band keys; texts without words have no digest."""
    shingles, edges = shingle_sets(texts, words_per_shingle)
    sizes, sums = np.diff(edges), []
    for salt in (1, 2):  # a sum of random numbers doesn't depend on the order, and 128 bits tell all sets apart
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingles + np.uint64(salt) * _GOLDEN))])
        sums.append(total[edges[1:]] - total[edges[:-1]])
    digests = np.column_stack(sums)
    keys = band_keys(signatures(shingles, edges))
    return pd.DataFrame({"n_shingles": sizes, "content": [d.tobytes() if n else None for d, n in zip(digests, sizes)],
                         "bands": [k if n else None for k, n in zip(keys, sizes)]})


def linked(texts: list[str], words_per_shingle: int, percent: int) -> np.ndarray:
    """For all pairs of texts, whether the union of their shingle sets is shared by ``percent`` or more."""
    shingles, edges = shingle_sets(texts, words_per_shingle)
    owner, sizes = np.repeat(np.arange(len(texts)), np.diff(edges)), np.diff(edges)
    _, column, times = np.unique(shingles, return_inverse=True, return_counts=True)
    often = times > 1
    column, owner = (np.cumsum(often) - 1)[column[keep := often[column]]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    shared = np.zeros((len(texts), len(texts)), np.int64)
    for at in range(0, int(often.sum()), COLUMNS):
        low, high = np.searchsorted(column, [at, at + COLUMNS])
        has = np.zeros((len(texts), COLUMNS), np.float32)
        has[owner[low:high], column[low:high] - at] = 1
        shared += (has @ has.T).astype(np.int64)
    return 100 * shared >= percent * (sizes[:, None] + sizes - shared)


def spanning(pairs: np.ndarray, size: int) -> list[tuple[int, int]]:
    """The pairs that join two groups when all are united in turn."""
    root, kept = list(range(size)), []

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in pairs.tolist():
        if (a := find(i)) != (b := find(j)):
            root[max(a, b)] = min(a, b)
            kept.append((i, j))
    return kept


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80, doc_id: str = "doc_id", text: str = "text",
                    members: int = MEMBERS) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``docs``.

    Two documents are linked if their distinct shingles are equal to ``percent`` of the union or more.  A text with
    fewer words than a shingle has all of them as its only one; null, empty and blank texts have none and are linked
    with nothing.  ``component_id`` is the smallest document id that links reach, and ``kept`` marks the row that has
    it.  A row with a null id can be linked, but never names a component unless no other id is in it; it is kept only
    then.  Repeated rows are returned as often as given.  Of pairs just at the limit of 85 %, one in 80,000 is missed,
    of those at 80 % one in 1,500; of more similar ones fewer.
    """
    spark = docs.sparkSession
    columns = "doc_id long, text string, n_shingles long, content binary, bands array<long>"

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                some = batch.iloc[at:at + TEXTS].reset_index(drop=True)
                yield pd.concat([some, sketches(some["text"].tolist(), words_per_shingle)], axis=1)

    place = scratch_path(spark, "shingles")
    (docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInPandas(sketch, columns).write.parquet(place))
    known = spark.read.schema(columns).parquet(place)
    # Equal sets are one node, so copies are never compared.
    nodes = (known.where("content is not null").groupBy("content")
             .agg(F.min("doc_id").alias("first"), F.min("bands").alias("bands"), F.max(F.length("text")).alias("letters")).checkpoint())
    entries = nodes.select("content", "letters", F.explode("bands").alias("band"))
    blocks = F.ceil(F.greatest(F.count("*") / members, F.sum("letters") / LETTERS)).cast("int").alias("blocks")
    # Similar documents share many bands; bands with the same members are compared once.
    meeting = (entries.groupBy("band").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("content")).alias("who"), blocks).where("n > 1")
               .groupBy("n", "who", "blocks").agg(F.min("band").alias("band")).select("band", "blocks"))
    entries = entries.join(meeting, "band").select("band", "content", "blocks", F.pmod(F.xxhash64("content"), "blocks").cast("int").alias("block")).checkpoint()
    texts = known.join(entries.select("content").distinct(), "content", "left_semi").groupBy("content").agg(F.min("text").alias("text"))
    # Each pair of blocks is compared once, the lower number first.
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    dealt = (entries.select("band", "content", "block", other).join(texts, "content")
             .select("band", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "content", "text"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False, name=None))
        for (_, low, high), group in groupby(rows, key=lambda row: row[:3]):
            _, _, _, block, content, text = zip(*group)
            near = np.triu(linked(list(text), words_per_shingle, percent), 1)
            if low != high:
                near &= np.not_equal.outer(block, block)
            found = [(content[i], content[j]) for i, j in spanning(np.argwhere(near), len(text))]
            if found:
                yield pd.DataFrame(found, columns=["a", "b"])

    links = (dealt.repartition("band", "low", "high").sortWithinPartitions("band", "low", "high").mapInPandas(compare, "a binary, b binary"))
    roots = components(links.distinct())
    named = nodes.join(roots, F.col("content") == F.col("node"), "left").select("content", "first", F.coalesce("root", "content").alias("root"))
    named = named.join(named.groupBy("root").agg(F.min("first").alias("component_id")), "root").select("content", "component_id")
    result = known.select("doc_id", "n_shingles", "content").join(named, "content", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
