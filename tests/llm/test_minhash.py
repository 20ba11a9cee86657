import random

import numpy as np

from carestar.llm import minhash


def shingles(text, n):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def expected(rows, n, percent):
    """Number of shingles and component of each row, by comparing all pairs."""
    sets, root = [shingles(t, n) for _, t in rows], list(range(len(rows)))

    def find(i):
        return i if root[i] == i else find(root[i])

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[find(i)] = find(j)
    names = {}
    for i, (k, _) in enumerate(rows):
        if k is not None:
            names[find(i)] = min(k, names.get(find(i), k))
    return [(k, len(s), names.get(find(i))) for i, ((k, _), s) in enumerate(zip(rows, sets))]


def made_up_documents():
    """Random texts, each with copies in which more and more words differ."""
    rng, rows = random.Random(2), []
    for _ in range(12):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.randint(30, 200))]
        for _ in range(rng.randint(1, 12)):
            rows.append((rng.randrange(10 ** 9), " ".join(text)))
            text[rng.randrange(len(text))] = f"changed{rng.random()}"
    return rows


def test_components_equal_brute_force(documents):
    rows = made_up_documents()
    rows += [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE "), (6, "one two"), (7, "é É"), (8, "é é"), (9, "a b c"), (9, "a b c"), (9, "d e f"), (None, "a b c"), (None, "only here")]
    for members in (500, 2):  # with one block and with many
        got = minhash.near_duplicates(documents(rows), words_per_shingle=3, percent=85, members=members).collect()
        assert sorted(((r.doc_id, r.n_shingles, r.component_id) for r in got), key=str) == sorted(expected(rows, 3, 85), key=str)
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 2 ** 63, 400).astype(np.uint64)
    for shared in (0, 200, 320, 400):
        other = np.concatenate([one[:shared], rng.integers(0, 2 ** 63, 400 - shared).astype(np.uint64)])
        both = minhash.signatures(np.concatenate([one, other]), np.array([0, 400, 800]), 1024)
        assert abs((both[0] == both[1]).mean() - shared / (800 - shared)) < 0.06


def test_early_stopping_changes_nothing(monkeypatch):
    rng = np.random.default_rng(3)
    some = rng.integers(0, 2 ** 63, 5000).astype(np.uint64)
    edges = np.array([0, 0, 3, 40, 5000])
    whole = minhash.signatures(some, edges)
    monkeypatch.setattr(minhash, "BLOCK", 7)
    assert (minhash.signatures(some[:300], np.array([0, 0, 3, 40, 300]))[:3] == whole[:3]).all()
    assert (whole[2] >> np.uint64(32)).max() < 144 and (whole[0] == np.iinfo(np.uint64).max).all()


def test_empty_table(documents):
    assert minhash.near_duplicates(documents([])).collect() == []
