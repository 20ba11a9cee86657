"""Document quality: base rules, and likeness to trusted text against the whole corpus.

Tokens and pairs of tokens are hashed into buckets.  Two multinomials count them, one over trusted documents and one
over all.  A document's mean log-likelihood ratio per token and pair says which of the two it resembles, whatever
its length; one threshold decides for every document alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root

BUCKETS = 10_000
#: Trusted documents counted at most, chosen by the hash of their ids.
TRUSTED_DOCUMENTS = 20_000
#: Least mean log-likelihood ratio of a document that is kept.
THRESHOLD = -0.2
MIN_WORDS, MAX_REPEATED_PERCENT, WINDOW_WORDS = 50, 50, 3
SYMBOLS = r"[#*$%&|<>]"
TOKENS = r"[^\s\p{Punct}]+|\p{Punct}+"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _repeated(hashes: Column) -> Column:
    """Words inside windows that occur twice or more in the text, from the hashes of all windows.

    Most texts repeat none, which the number of distinct hashes tells.  For the others, windows are sorted by hash and
    place, so equal ones become neighbours; the places of the repeated ones, sorted again, cover up to three words each.
    """
    def covered(windows: Column) -> Column:
        same = F.filter(windows, lambda w, i: (F.get(windows, i - 1)["h"] == w["h"]) | (F.get(windows, i + 1)["h"] == w["h"]))
        return F.transform(F.array(F.sort_array(F.transform(same, lambda w: w["i"]))), lambda at: F.aggregate(
            F.transform(at, lambda p, i: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get(at, i + 1) - p, F.lit(WINDOW_WORDS)))),
            F.lit(0), lambda total, n: total + n))[0]

    placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(F.transform(F.array(F.sort_array(placed)), covered)[0])


def _counted(words: Column) -> Column:
    """The number of words, their characters, and the words in repeated windows."""
    windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, WINDOW_WORDS)])),
                      F.lit(1), F.greatest(F.size(words) - WINDOW_WORDS + 1, F.lit(0)))
    return F.struct(F.size(words).alias("n"), F.length(F.array_join(words, "")).alias("chars"), F.transform(F.array(windows), _repeated)[0].alias("repeated"))


def measured(docs: DataFrame, text: str) -> DataFrame:
    """``docs`` with the base measures of each whole text: words, their characters, symbols, repeated lines and words."""
    whole = F.coalesce(F.col(text).cast("string"), F.lit(""))
    words = F.filter(F.split(whole, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda s: s.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.withColumn("_words", F.transform(F.array(words), _counted)[0])
    measures = (F.col("_words.n"), F.col("_words.chars"), F.length(whole) - F.length(F.regexp_replace(whole, SYMBOLS, "")),
                F.transform(F.array(lines), lambda s: F.size(s) - F.size(F.array_distinct(s)))[0], F.col("_words.repeated"))
    return counted.withColumns({name: m.cast("long") for name, m in zip(BASE, measures)}).drop("_words")


def grams(text: Column) -> Column:
    """A hash for every token and every pair of neighbouring tokens."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text.cast("string"), F.lit(""))), F.lit(TOKENS), F.lit(0))
    pair = lambda h: F.transform(h, lambda x, i: x.bitwiseXOR(F.shiftrightunsigned(F.get(h, i - 1), 1)))
    return F.transform(F.array(F.transform(found, lambda w: F.xxhash64(w))), lambda h: F.concat(h, pair(h)))[0]


def _bucket() -> Column:
    return F.pmod(F.col("gram"), F.lit(BUCKETS)).cast("int").alias("bucket")


def fit(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text", most: int = TRUSTED_DOCUMENTS) -> DataFrame:
    """``bucket, weight``: the log-likelihood ratio of each of the ``BUCKETS`` buckets, trusted against all documents.

    ``trusted`` holds ids of documents; ``most`` of them are counted at most.  Counts are smoothed by one, so buckets
    that no document uses are neutral.
    """
    checkpoint_root(docs.sparkSession)
    chosen = trusted.select(F.col(doc_id).alias("key")).where("key is not null").distinct().orderBy(F.xxhash64("key"), "key").limit(most)
    marked = docs.select(F.col(doc_id).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen.withColumn("trusted", F.lit(1))), "key", "left")
    counts = marked.select("trusted", F.explode(grams(F.col("text"))).alias("gram")).where("gram is not null").select("trusted", _bucket()).groupBy("bucket").agg(F.count("trusted").alias("t"), F.count("*").alias("r"))
    counts = docs.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left").fillna(0, ["t", "r"]).checkpoint()
    all_t, all_r = counts.agg(F.sum("t"), F.sum("r")).first()
    return counts.select("bucket", F.log((F.col("t") + 1) / (all_t + BUCKETS) / ((F.col("r") + 1) / (all_r + BUCKETS))).alias("weight"))


def judge(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", text: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, the base measures, ``likeness``, ``base_failed`` and ``kept`` for every row of ``docs``.

    A document fails the base rules with fewer than 50 words, or with more than half of its words in repeated
    windows.  It is kept if it passes them and its likeness reaches ``threshold``.  Null and empty texts have no
    words, likeness 0 and fail.  Rows are judged one by one, so repeated or null ids don't matter.
    """
    rows = measured(docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text")), "text")
    scored = (rows.select("row", "doc_id", *BASE, F.explode_outer(grams(F.col("text"))).alias("gram")).select("row", "doc_id", *BASE, _bucket())
              .join(F.broadcast(weights), "bucket", "left")
              .groupBy("row", "doc_id", *BASE).agg(F.coalesce(F.avg("weight"), F.lit(0.0)).alias("likeness")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return scored.drop("row").withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("likeness") >= threshold))
