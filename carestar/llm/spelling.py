"""Spelling variants: words that differ by one letter, grouped under the most frequent spelling.

A word is a vector of how often each group of letters occurs in it.  One inserted, deleted or replaced letter raises at
most one of these counts by one and lowers at most one other.  The vectors form a trie, one level a group, which is
searched depth first with that budget: one surplus, one deficit.  Only the words at the leaves that it reaches are
compared letter by letter.  The trie's upper levels are a shuffle key, so every task holds a few small subtrees.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import checkpoint_root

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
#: Letter groups, level by level; the last level counts all letters that are in none.
LEVELS = ("e", "a", "i", "n", "r", "t", "s", "o", "l", "d", "u", "c", "m", "p", "g", "h", "b", "vf", "ky", "wz")
#: Levels that make up the shuffle key.
SPLIT = 6
#: Words in one task's subtree; larger subtrees are dealt over several.
SUBTREE = 20_000
#: Distinct words a task counts before it hands them on; searched words and pairs a task works on at a time.
COUNTED, ASKED, PAIRS = 500_000, 10_000, 1_000_000
#: A node is a leaf once it holds at most this many pairs of a searched word and a word of the trie.
LEAF = 1_000
_LEVEL = np.full(256, len(LEVELS), np.int64)
for _i, _group in enumerate(LEVELS):
    _LEVEL[list(_group.encode())] = _i
#: The largest number whose first i of eight bytes are zero.
_BEYOND = np.array([(1 << 8 * (8 - i)) - 1 for i in range(9)], np.uint64)
_FACTORS = np.array([0x9E3779B97F4A7C15 * (2 * i + 1) ** 5 % (1 << 64) for i in range(SPLIT)], np.uint64)


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """``word, n`` of all runs of letters, A to Z in lower case; null texts have none."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for t in batch["text"]:
                if t:
                    seen.update(RUNS.findall(t.encode().lower().decode()))
                    if len(seen) > COUNTED:
                        yield pd.DataFrame(seen.items(), columns=["word", "n"])
                        seen.clear()
        yield pd.DataFrame(seen.items(), columns=["word", "n"]).astype({"word": object, "n": "int64"})

    return docs.select(F.col(text).cast("string").alias("text")).mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def vectors(words: list[str]) -> np.ndarray:
    """A row for each word: how often each letter group occurs in it."""
    rows = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    letters = np.frombuffer("".join(words).encode("latin-1", "replace"), np.uint8)
    width = len(LEVELS) + 1
    return np.bincount(rows * width + _LEVEL[letters], minlength=len(words) * width).reshape(-1, width)


def subtrees(counts: np.ndarray) -> list[np.ndarray]:
    """For each vector the key of its own subtree, then the higher keys of the others that its budget reaches.

    Of two words in different subtrees, only the one with the lower key visits the other.
    """
    upper = counts[:, :SPLIT].astype(np.uint64)
    own = upper @ _FACTORS
    changes = np.concatenate([[np.uint64(0)], _FACTORS])
    keys = (own[:, None, None] + changes[None, :, None] - changes[None, None, :]).view(np.int64)
    possible = np.concatenate([np.ones((len(own), 1), bool), upper > 0], axis=1)[:, None, :] & (keys > own.view(np.int64)[:, None, None])
    return [np.concatenate([[o], np.unique(k[p])]) for o, k, p in zip(own.view(np.int64), keys, possible)]


def one_edit(a: str, b: str) -> bool:
    """Whether two words differ by exactly one inserted, deleted or replaced letter."""
    if len(a) < len(b):
        a, b = b, a
    if a == b or len(a) - len(b) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(b))
    return a[i + 1:] == b[i + (len(a) == len(b)):]


def _ends(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The first eight letters of each word and, from the end, the last eight, as numbers; and half its length, at most 8."""
    raw = [w.encode("latin-1", "replace") for w in words]
    number = lambda some: np.array(some, "S8").view(">u8").astype(np.uint64)
    return number(raw), number([r[::-1] for r in raw]), np.minimum(np.fromiter(map(len, raw), np.int64, len(raw)) // 2, 8)


class Trie:
    """Words in the order of their vectors; a node is a range of them whose first counts are equal."""

    def __init__(self, words: list[str], counts: list[int]):
        found = vectors(words)
        order = np.lexsort(found.T[::-1])
        self.vectors = found[order]
        self.words, self.counts = [words[i] for i in order], [counts[i] for i in order]
        self.ends = _ends(self.words)

    def near(self, words: list[str]) -> Iterator[tuple[int, int]]:
        """Pairs (place in ``words``, place in the trie) of words that differ by one edit."""
        asked, (first, last, half) = vectors(words), _ends(words)
        open_nodes = [(0, len(self.words), 0, np.arange(len(words)), np.ones(len(words), bool), np.ones(len(words), bool))]
        reached, held = [], 0
        while open_nodes:
            low, high, level, who, surplus, deficit = open_nodes.pop()
            if level == asked.shape[1] or len(who) * (high - low) <= LEAF:
                reached.append((np.repeat(who, high - low), np.tile(np.arange(low, high), len(who))))
                held += len(reached[-1][0])
            else:
                column, wanted = self.vectors[low:high, level], asked[who, level]
                edges = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), high - low]
                for start, end in zip(edges, edges[1:]):
                    over = column[start] - wanted
                    go = np.flatnonzero((over == 0) | (over == 1) & surplus | (over == -1) & deficit)
                    if len(go):
                        over = over[go]
                        open_nodes.append((low + start, low + end, level + 1, who[go], surplus[go] & (over != 1), deficit[go] & (over != -1)))
            if reached and (held > PAIRS or not open_nodes):
                a, b = map(np.concatenate, zip(*reached))
                # One edit leaves the first or the last half of the shorter word alone.
                rest = _BEYOND[np.minimum(half[a], self.ends[2][b])]
                alike = np.flatnonzero(((first[a] ^ self.ends[0][b]) <= rest) | ((last[a] ^ self.ends[1][b]) <= rest))
                yield from ((i, j) for i, j in zip(a[alike].tolist(), b[alike].tolist()) if one_edit(words[i], self.words[j]))
                reached, held = [], 0


def near_words(words: DataFrame, subtree: int = SUBTREE) -> DataFrame:
    """``word, n, near, near_n`` for every ordered pair of ``words(word, n)`` that differ by one letter; words are distinct."""
    checkpoint_root(words.sparkSession)

    @F.pandas_udf("array<long>")
    def keys(some: pd.Series) -> pd.Series:
        return pd.Series(subtrees(vectors(some.tolist())), dtype=object)

    routed = words.select("word", "n", keys("word").alias("keys")).checkpoint()
    own = F.get("keys", F.lit(0))
    parts = routed.groupBy(own.alias("key")).agg(F.ceil(F.count("*") / subtree).cast("int").alias("parts"))
    # Role 0 makes up the trie, 1 searches its own subtree, and 2 visits another.
    held = routed.select(own.alias("key"), "word", "n").join(parts, "key").select("key", F.pmod(F.xxhash64("word"), "parts").cast("int").alias("part"), F.lit(0).alias("role"), "word", "n")
    asking = routed.select(F.posexplode("keys").alias("role", "key"), "word", "n").join(parts, "key")
    asking = asking.select("key", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.least(F.col("role") + 1, F.lit(2)).alias("role"), "word", "n")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, trie, some = None, None, []
        for batch in batches:
            where = batch[["key", "part", "role"]].to_numpy()
            edges = np.flatnonzero((np.diff(where, axis=0) != 0).any(axis=1)) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                key, part, role = where[start].tolist()
                words, counts = batch["word"].iloc[start:end].tolist(), batch["n"].iloc[start:end].tolist()
                if (key, part) != place:
                    place, trie, some = (key, part), None, []
                if role == 0:
                    some += zip(words, counts)
                    continue
                if some and trie is None:
                    trie = Trie(*map(list, zip(*some)))
                for at in range(0, len(words) if trie else 0, ASKED):
                    pairs = [(words[at + i], counts[at + i], trie.words[j], trie.counts[j]) for i, j in trie.near(words[at:at + ASKED])
                             if role == 2 or words[at + i] < trie.words[j]]
                    yield pd.DataFrame(pairs + [(c, d, a, b) for a, b, c, d in pairs], columns=["word", "n", "near", "near_n"])

    return (held.unionAll(asking).repartition("key", "part").sortWithinPartitions("key", "part", "role")
            .mapInPandas(search, "word string, n long, near string, near_n long"))


def spelling_variants(words: DataFrame, min_letters: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the ``words(word, n)`` that are long and frequent enough.

    ``n_near`` counts the words one letter away.  ``form`` is the most frequent of them (of equal ones the first in
    code point order) if it occurs at least ``times`` as often as the word, else null.  ``root`` is where the forms
    lead in the end: the word itself if it has none.  Rows of a repeated word are added up; null words are left out.
    """
    checkpoint_root(words.sparkSession)
    words = (words.where(F.length("word") >= min_letters).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
             .where(F.col("n") >= min_count).checkpoint())
    # The smallest struct has the highest count and, of equal ones, the first word.
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    form_n = -F.col("best.less")
    known = words.join(near, "word", "left").withColumn("led", form_n >= times * F.col("n"))
    known = known.select("word", F.when(F.col("led"), F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                         F.when(F.col("led"), form_n).alias("form_n")).checkpoint()
    # Each round doubles how far a root lies ahead; counts grow along the way, so it ends.
    roots = known.where("form is not null").select("word", F.col("form").alias("root")).checkpoint()
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        roots = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
