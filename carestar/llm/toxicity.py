"""Toxic documents by a learnt lexicon that also catches misspelled terms.

Terms, and beginnings that many terms share, are learnt from labelled documents.  Texts are matched by a
Levenshtein automaton intersected with the trie of the lexicon: reading a word letter by letter, it keeps every
trie node that the letters reach with the edits a term allows; two swapped letters are one edit.  Words of clean
documents are never taken for misspellings.  A window around each match tells abuse from
quotation.  The summed evidence becomes a score by a logistic curve fitted to the same documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from math import exp, log, log1p

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.workers import kept
from carestar.session import checkpoint_root

#: Labelled documents that a model is fitted to at most, chosen by the hash of their ids.
FITTED_DOCUMENTS = 10_000
#: Entries of a lexicon at most, the strongest first, besides terms below a beginning; likelihood ratio that makes one; its least share of toxic documents.
ENTRIES, RATIO, SHARE = 5_000, 20.0, 0.8
#: Beginnings of words that may become entries, by length.
STEMS = (4, 5, 6, 7)
#: Terms of this length and more may be written with one edit; such a match counts less, and a quoted one less still.
MISSPELLED_FROM, MISSPELLED, QUOTED = 5, 0.7, 0.15
#: Characters around a match that decide whether it is quoted, and words that announce a quotation.
WINDOW = 60
REPORTED = re.compile(r"\b(?:said|says|called|wrote|quote[ds]?|word|term|phrase)\b[^.!?\n]*$", re.I)
QUOTES = "\"“”«»„"
WORD = re.compile(r"\w+")
CACHED_WORDS = 400_000


@dataclass
class Node:
    letters: dict[str, "Node"] = field(default_factory=dict)
    term: float = 0.0  # evidence of the word that ends here
    stem: float = 0.0  # evidence of every word that begins so
    word: str = ""
    near: bool = False  # whether that word may be misspelled
    edits: int = 0  # what the terms below allow at most


@dataclass(frozen=True)
class Model:
    """Lexicon entries with their evidence (beginnings end in ``*``), and the curve from evidence to score."""

    lexicon: tuple[tuple[str, float], ...]
    clean: frozenset[str] = frozenset()  # words that look like misspelled terms and are none
    slope: float = 3.0
    offset: float = -3.0

    def score(self, evidence: float) -> float:
        return 1 / (1 + exp(-max(-30.0, min(30.0, self.slope * log1p(evidence) + self.offset))))


class Matcher(dict):
    """Word to evidence, read from the automaton once per word and then remembered."""

    def __init__(self, model: Model):
        super().__init__()
        self.model, self.root = model, Node()
        for entry, evidence in model.lexicon:
            word, path = entry.rstrip("*"), [self.root]
            for letter in word:
                path.append(path[-1].letters.setdefault(letter, Node()))
            if entry.endswith("*"):
                path[-1].stem = evidence
                continue
            path[-1].term, path[-1].word = evidence, word
            if len(word) >= MISSPELLED_FROM:
                path[-1].near = True
                for node in path:
                    node.edits = 1
        self.states: list[dict[tuple[int, str], tuple[Node, int, str]]] = []
        self.stems: list[float] = []  # evidence of the word beginnings that a state completes
        self.known: dict[frozenset, int] = {}
        self.steps: dict[tuple[int, str], int] = {}
        self.start = self._state([(self.root, 0, "")])

    def _state(self, reached: list[tuple[Node, int, str]]) -> int:
        """The number of a set of trie nodes with their fewest edits; letters the writer left out are skipped here.

        A node may wait for the second of two swapped letters, which comes with it.
        """
        best: dict[tuple[int, str], tuple[Node, int, str]] = {}
        while reached:
            node, edits, swapped = reached.pop()
            if edits <= node.edits and edits < best.get((id(node), swapped), (node, 2, ""))[1]:
                best[id(node), swapped] = (node, edits, swapped)
                if not swapped:
                    reached += [(below, edits + 1, "") for below in node.letters.values()]
        key = frozenset((k, e) for k, (_, e, _) in best.items())
        if key not in self.known:
            self.known[key] = len(self.states)
            self.states.append(best)
            self.stems.append(max([0.0, *(node.stem for node, edits, _ in best.values() if not edits)]))
        return self.known[key]

    def _step(self, state: int, letter: str) -> int:
        reached = []
        for node, edits, swapped in self.states[state].values():
            if swapped:
                if letter == swapped:
                    reached.append((node, edits, ""))
                continue
            if letter in node.letters:
                reached.append((node.letters[letter], edits, ""))
            if edits < node.edits:
                reached.append((node, edits + 1, ""))
                for other, below in node.letters.items():
                    if other != letter:
                        reached.append((below, edits + 1, ""))
                        if letter in below.letters:
                            reached.append((below.letters[letter], edits + 1, other))
        self.steps[state, letter] = found = self._state(reached)
        return found

    def read(self, word: str) -> tuple[float, str | None]:
        """The evidence of a word, and the term that it misspells, if it is no term itself."""
        state = self.start
        for letter in word:
            if (after := self.steps.get((state, letter))) is None:
                after = self._step(state, letter)
            state = after
            if not self.states[state]:
                return 0.0, None
            if self.stems[state]:
                return self.stems[state], None
        ends = [(n.term * (MISSPELLED if e else 1), n.word if e else None) for n, e, swapped in self.states[state].values()
                if n.term and not swapped and (not e or n.near and word not in self.model.clean)]
        return max(ends, key=lambda x: (x[1] is None, x), default=(0.0, None))

    def misspelled(self, word: str) -> str | None:
        return self.read(word)[1]

    def __missing__(self, word: str) -> float:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = evidence = self.read(word)[0]
        return evidence

    def evidence(self, text: str | None) -> float:
        """The summed evidence of all terms in the text, quoted ones discounted."""
        lower = (text or "").lower()
        if not any(map(self.__getitem__, WORD.findall(lower))):
            return 0.0
        return sum(e * (QUOTED if self._quoted(lower, m.start(), m.end()) else 1) for m in WORD.finditer(lower) if (e := self[m[0]]))

    @staticmethod
    def _quoted(text: str, start: int, end: int) -> bool:
        """Whether quotation marks open before the term and close after it, or a word such as *called* leads to it."""
        before, after = text[max(0, start - WINDOW):start].rpartition("\n")[2], text[end:end + WINDOW].partition("\n")[0]
        marked = sum(map(before.count, QUOTES)) % 2 == 1 and any(q in after for q in QUOTES)
        return marked or bool(REPORTED.search(before))


def _evidence(docs: DataFrame, model: Model, text: str, into: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def measured(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = kept(("matcher", hash(shared.value)), lambda: Matcher(shared.value))
        for texts in batches:
            yield pd.Series([matcher.evidence(t) for t in texts], dtype="float64")
        matcher.clear()  # an idle worker needn't hold the words it read

    return docs.withColumn(into, measured(F.col(text).cast("string")))


def _without_copies(sample: DataFrame) -> DataFrame:
    """The sample with one of each group of near copies, whose rare words would else look typical of their label.

    Copies mostly share the lowest hash of their three-word shingles; three hash functions find nearly all.
    """
    words = F.split(F.lower("text"), r"\s+")
    for seed in range(3):
        lowest = F.transform(F.array(words), lambda w: F.array_min(F.transform(
            F.sequence(F.lit(0), F.greatest(F.size(w) - 3, F.lit(0))), lambda i: F.xxhash64(F.lit(seed), F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))))[0]
        sample = sample.withColumn("lowest", lowest).dropDuplicates(["lowest", "label"])
    return sample.drop("lowest")


def _beginnings(length: int) -> Column:
    return F.transform(F.filter("words", lambda w: F.length(w) > length), lambda w: F.concat(F.substring(w, 1, length), F.lit("*")))


def _lexicon(sample: DataFrame) -> tuple[tuple[str, float], ...]:
    """Entries of ``sample(text, label)``: terms and beginnings that only toxic documents use often."""
    totals = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return ()
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col("text")), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))
    words = sample.select("label", words.alias("words"))
    found = (words.select("label", F.explode(F.array_distinct(F.concat("words", *map(_beginnings, STEMS)))).alias("entry"))
             .groupBy("entry").agg(F.sum("label").alias("t"), F.sum(1 - F.col("label")).alias("c")))
    t, c, share = F.col("t"), F.col("c"), toxic / (toxic + clean)
    ratio = 2 * (t * F.log(t / ((t + c) * share)) + F.when(c > 0, c * F.log(c / ((t + c) * (1 - share)))).otherwise(0.0))
    best = (found.where((t >= SHARE * (t + c)) & (t > share * (t + c)) & (F.length("entry") >= 3)).withColumn("ratio", ratio)
            .where(F.col("ratio") >= RATIO).orderBy(F.desc("ratio"), "entry").limit(4 * ENTRIES).collect())
    seen = {r.entry: r for r in best}
    longest: dict[str, int] = {}
    for e in seen:
        if not e.endswith("*"):
            for n in STEMS:
                longest[e[:n] + "*"] = max(longest.get(e[:n] + "*", 0), seen[e].t)
    kept: dict[str, float] = {}
    below: dict[str, float] = {}  # terms that a beginning covers, kept for their misspellings
    for e, r in sorted(seen.items(), key=lambda x: (not x[0].endswith("*"), -len(x[0]), x[0])):
        if e.endswith("*"):
            # A beginning is worth keeping if it covers more than its commonest word, and no longer one covers as much.
            if r.t < 1.5 * longest.get(e, 0) or any(k.startswith(e[:-1]) and seen[k].t >= 0.9 * r.t for k in kept):
                continue
        covered = not e.endswith("*") and any(e[:n] + "*" in kept for n in STEMS)
        (below if covered else kept)[e] = min(1.0, log((r.t + 0.5) / (toxic + 1) / ((r.c + 0.5) / (clean + 1))) / log(20))
    strongest = lambda entries: sorted(entries.items(), key=lambda x: (-seen[x[0]].ratio, x[0]))
    return (*strongest(kept)[:ENTRIES], *strongest(below))


def _clean_neighbours(sample: DataFrame, model: Model) -> frozenset[str]:
    """Words of clean documents that are one edit from a term."""
    shared = sample.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("boolean")
    def near(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = Matcher(shared.value)
        for words in batches:
            yield pd.Series([matcher.misspelled(w) is not None for w in words], dtype=bool)

    words = sample.where("label = 0").select(F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(r"[\p{L}\p{N}_]+"), F.lit(0)))).alias("word")).distinct()
    return frozenset(r.word for r in words.where(near("word")).collect())


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", label: str = "toxic", most: int = FITTED_DOCUMENTS) -> Model:
    """A model of the labelled documents, of ``most`` of them at most.

    Rows without an id, a label or a text are left out.  Without examples of both labels the lexicon is empty and
    every text scores low.
    """
    chosen = (labels.select(F.col(doc_id).alias("labelled"), F.col(label).cast("int").alias("label")).where("labelled is not null and label in (0, 1)")
              .orderBy(F.xxhash64("labelled"), "labelled", "label").limit(most))
    sample = (docs.select(F.col(doc_id).alias("labelled"), F.col(text).cast("string").alias("text")).where("text is not null")
              .join(F.broadcast(chosen), "labelled").select("text", "label"))
    checkpoint_root(docs.sparkSession)
    sample = _without_copies(sample).checkpoint()
    model = Model(_lexicon(sample))
    if not model.lexicon:
        return model
    model = replace(model, clean=_clean_neighbours(sample, model))
    rows = _evidence(sample, model, "text", "evidence").groupBy("evidence", "label").count().collect()
    x = np.array([[log1p(r.evidence), 1.0] for r in rows])
    y, n, w = np.array([r.label for r in rows]), np.array([r["count"] for r in rows]), np.array([model.slope, model.offset])
    for _ in range(50):  # Newton's method, held near the starting curve where the data leave it open
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (n * p * (1 - p))[:, None]).T @ x + np.eye(2) * 0.1, x.T @ (n * (p - y)) + 0.1 * (w - [model.slope, model.offset]))
        w = w - np.clip(step, -1, 1)
    return replace(model, slope=max(0.1, float(w[0])), offset=float(w[1]))


def score(docs: DataFrame, model: Model, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the score of each whole text, 0 to 1; null and empty texts hold no evidence and score low.

    Other columns are kept; one named like ``into`` is replaced.
    """
    curve = F.greatest(F.lit(-30.0), F.least(F.lit(30.0), model.slope * F.log1p(F.col(into)) + model.offset))
    return _evidence(docs, model, text, into).withColumn(into, 1 / (1 + F.exp(-curve)))
