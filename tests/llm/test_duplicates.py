import random

import numpy as np

from carestar.llm import simhash
from carestar.llm.components import components


def groups(edges):
    root = {}

    def find(x):
        while root.setdefault(x, x) != x:
            x = root[x]
        return x

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {x: find(x) for x in root}


def test_components_of_chains_stars_and_cycles(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 201), (201, 202), (202, 200), (300, 300)]
    got = {r.node: r.root for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {k: v for k, v in groups(edges).items() if k != 300}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_join_exactly_the_close_fingerprints(spark):
    rng = random.Random(5)
    codes = {rng.getrandbits(64) for _ in range(60)}
    for c in list(codes)[:20]:
        codes |= {c ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(12)}
    signed = [c - (1 << 64) if c >> 63 else c for c in codes]
    frame = spark.createDataFrame([(c,) for c in signed], "fingerprint long")
    near = lambda a, b, d: bin((a ^ b) & (1 << 64) - 1).count("1") <= d
    for distance in (0, 1, 2):
        want = groups([(a, b) for a in signed for b in signed if a < b and near(a, b, distance)])
        for crowded in (3, 1000):  # with and without listing codes
            links = [(r.a, r.b) for r in simhash.links(frame, distance, crowded=crowded).collect()]
            assert all(near(a, b, distance) for a, b in links)
            assert groups(links) == want


def test_near_duplicates_with_odd_rows(documents):
    text = " ".join(f"word{i}" for i in range(300))
    docs = documents([(5, text), (3, text.upper()), (9, None), (8, ""), (7, " \n"), (None, text), (1, "short text"), (1, "short text"), (2, "other words entirely here")])
    got = [(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (9, 7), (8, 7), (7, 7), (None, 3), (1, 1), (1, 1), (2, 2)], key=str)


def words(seed, n):
    return [f"w{random.Random(seed * 7919 + i).randrange(10**6)}" for i in range(n)]


def similar(a, b):
    """Whether 50 words or more of two texts, from an equal word to an equal word, are four fifths equal, tried at every shift."""
    for shift in range(-len(b), len(a)):
        at = np.array([i for i in range(max(0, shift), min(len(a), len(b) + shift)) if a[i] == b[i - shift]])
        if len(at) >= 40:
            length = at[None, :] - at[:, None] + 1
            equal = np.arange(len(at))[None, :] - np.arange(len(at))[:, None] + 1
            if ((length >= 50) & (equal >= 0.8 * length)).any():
                return True
    return False
