import random
import re
from collections import Counter

from carestar.llm import spelling


def distance_one(a, b):
    edits = {a[:i] + a[i + 1:] for i in range(len(a))}
    return a != b and (b in edits or a in {b[:i] + b[i + 1:] for i in range(len(b))}
                       or len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1)


def expected(counts, min_letters=5, min_count=3):
    words = {w: n for w, n in counts.items() if len(w) >= min_letters and n >= min_count}
    near = {w: [v for v in words if distance_one(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * words[w] else None

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def made_up_words():
    """Random words over few letters, some of them accented, so that many are one letter apart."""
    rng, found = random.Random(4), {}
    for _ in range(700):
        found["".join(rng.choice("eaintéö") for _ in range(rng.randint(4, 7)))] = int(2 ** rng.uniform(0, 12))
    return found | {"a" * 300: 4, "a" * 301: 9, "a" * 302: 30}


def test_variants_equal_brute_force(spark):
    counts = made_up_words()
    words = spark.createDataFrame([*counts.items(), (None, 5)], "word string, n long")
    got = [tuple(r) for r in spelling.spelling_variants(words).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(counts)
    assert max(len([w for w in counts if w == root]) for _, _, root, *_ in got) == 1


def test_large_subtrees_are_shared_out(spark):
    counts = made_up_words()
    words = spark.createDataFrame([*counts.items()], "word string, n long")
    got = [(r.word, r.near) for r in spelling.near_words(words, subtree=3).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a in counts for b in counts if distance_one(a, b)}


def test_words_of_odd_texts(documents, monkeypatch):
    monkeypatch.setattr(spelling, "COUNTED", 3)
    texts = [None, "", "Été ÉTÉ été, don't 12", "漢字 x🙂Xy_z", "B" * 10000, "again again again", "again again again"]
    want = Counter(w for t in texts if t for w in re.findall("[A-Za-zÀ-ÿ]+", "".join(c.lower() if c.isascii() else c for c in t)))
    assert {r.word: r.n for r in spelling.count_words(documents(enumerate(texts))).collect()} == want


def test_empty_table(documents):
    assert spelling.spelling_variants(spelling.count_words(documents([]))).collect() == []
