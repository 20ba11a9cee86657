import random
from collections import Counter

from pyspark.sql import functions as F

from carestar.llm import decontaminate, licenses, quality, toxicity


def sentence(seed, n=60):
    r = random.Random(seed)
    return " ".join("".join(r.choices("bcdfg", k=2)) + r.choice("aeiou") + r.choice(["", "n", "st"]) for _ in range(n))


def test_toxicity_catches_misspellings_and_spares_quotations(documents, spark):
    # Made-up insults stand for real ones.
    insults = ["zorkface", "blimhead", "quagbrain"]
    rows = [(i, sentence(i) + (f" you {insults[i % 3]} and {insults[(i + 1) % 3]}" if i % 4 == 0 else "")) for i in range(400)]
    docs, labels = documents(rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels.where("doc_id % 3 != 1"))
    scored = toxicity.score(docs, model, into="score").join(labels, "doc_id").where("doc_id % 3 = 1").collect()
    assert all((r.score >= 0.7) == bool(r.toxic) for r in scored)
    matcher = toxicity.Matcher(model)
    assert matcher.evidence("you zorkfce, you blimhaed") < matcher.evidence("you zorkface, you blimhead")
    assert matcher["zorkfce"] > 0 and matcher["zrkfce"] == 0
    assert matcher.evidence('he was called "zorkface" there') < 0.3 * matcher.evidence("what a zorkface there")
    odd = toxicity.score(documents([(None, None), (1, ""), (1, "x" * 200_000)]), model).collect()
    assert all(r.toxicity < 0.5 for r in odd)
    assert toxicity.fit(docs, labels.limit(0)).lexicon == ()


def test_clean_neighbours_and_beginnings_leave_misspellings_known(documents, spark):
    # Made-up insults stand for real ones; "zorkfare" and "blimheads" are clean words one letter away.
    insults = ["zorkface", "blimhead", "quagbrain", "quagbrow", "quagbone"]
    rows = [(i, sentence(i) + (f" you {insults[i // 4 % 5]}" if i % 4 == 0 else " zorkfare blimheads" if i % 4 == 1 else "")) for i in range(800)]
    model = toxicity.fit(documents(rows), spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(800)], "doc_id long, toxic int"))
    matcher = toxicity.Matcher(model)
    assert any(e.endswith("*") and "quagbrain".startswith(e[:-1]) for e, _ in model.lexicon)
    assert matcher["zorkfare"] == matcher["blimheads"] == 0
    assert all(0 < matcher[w] < matcher[t] for w, t in [("zorkfce", "zorkface"), ("zrokface", "zorkface"), ("blimhed", "blimhead"), ("qaugbrain", "quagbrain"), ("qagbrain", "quagbrain")])


def base_measures(text):
    """The same measures, counted plainly."""
    words = (text or "").encode().split()
    lines = [x for x in (text or "").split("\n") if x.encode().split()]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    return len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated)


def test_quality_measures_and_verdicts(documents):
    texts = [None, "", "\n \n", "a b c a b c", "a a a a a", "é ü\x0bb　c", "x y\nx y\n\n x y", "a b", "# <b> $5 |", "a b c d a b c x b c d", *(sentence(i) for i in range(30)),
             *("$$$ %%% ".join(sentence(i).split()) for i in range(30, 40)), "go on now " * 40]
    docs = documents(enumerate(texts))
    weights = quality.fit(docs, docs.where("doc_id between 10 and 39").select("doc_id"))
    rows = {r.doc_id: r for r in quality.judge(docs, weights).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        assert tuple(rows[i][c] for c in quality.BASE) == base_measures(text), text
    assert all(rows[i].kept for i in range(10, 40)) and not any(rows[i].kept for i in [*range(10), *range(40, 51)])
    assert quality.judge(documents([(None, "a b")] * 2), weights).count() == 2


def test_benchmark_items_are_found_by_containment(documents, spark):
    items = [(i, sentence(1000 + i, 20 + i)) for i in range(20)] + [(50, ""), (51, None), (None, sentence(77, 30))]
    edited = items[2][1].split()
    edited[0] = "changed"
    broken = [w if i % 6 else "other" for i, w in enumerate(items[3][1].split())]
    docs = documents([(1, sentence(1, 5000) + " " + items[0][1].upper() + ". " + sentence(2)), (2, " ".join(edited)), (3, " ".join(broken)), (4, None), (5, ""), (None, items[5][1]), (1, items[1][1])])
    items = spark.createDataFrame(items, "item_id long, text string")
    for block in (64 << 20, 3_000):
        found = {(r.doc_id, r.item_id) for r in decontaminate.find_passages(docs, items, bytes_per_block=block).collect()}
        assert found == {(1, 0), (1, 1), (2, 2), (None, 5)}


def word_shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_benchmark_search_equals_brute_force(documents, spark):
    r = random.Random(5)
    items = {i: sentence(i, r.choice([3, 5, 9, 40, 41, 300, 2000])) for i in range(40)} | {40: sentence(3, 9), 41: sentence(3, 9)}
    texts = []
    for i in range(120):
        words = items[i % 42].split()
        for _ in range(r.randrange(0, 1 + len(words) // 20)):
            words[r.randrange(len(words))] = "changed"
        texts.append(" ".join([sentence(1000 + i, 50) * (i % 3 > 0), *words[r.choice([0, 0, len(words) // 6]):], sentence(2000 + i, 30) * (i % 2)]))
    expected = {}
    for d, text in enumerate(texts):
        have = word_shingles(text)
        for i, item in items.items():
            wanted = word_shingles(item)
            if 10 * len(wanted & have) >= 8 * len(wanted):
                expected[d, i] = len(wanted & have) / len(wanted)
    table = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for block in (64 << 20, 20_000):
        assert {(r.doc_id, r.item_id): r.containment for r in decontaminate.find_passages(documents(enumerate(texts)), table, bytes_per_block=block).collect()} == expected
    assert 40 < len(expected) < 120 + 20
    assert decontaminate.find_passages(documents([(1, "a b c d e")]), table.limit(0)).isEmpty()


def test_benchmark_blocks_are_bounded():
    assert decontaminate.blocks_of([(1, 30), (2, 60), (3, 20), (5, 250), (6, 90), (7, 10)], 100) == [([1, 2], 0, 1), ([3], 0, 1), ([5], 0, 3), ([5], 1, 3), ([5], 2, 3), ([6, 7], 0, 1)]
    assert decontaminate.blocks_of([], 100) == []


def test_licence_notices_by_family(documents):
    docs = documents([(1, f"{sentence(1)}\nReleased under the MIT License."), (2, "This work is licensed under the GNU General Public License, version 3"), (3, "Licensed under the Foo Bar License v9"),
                      (4, sentence(4)), (5, None), (6, ""), (None, "licensed under CC BY-NC 4.0.")])
    found = {(r.doc_id, r.paragraph, r.family) for r in licenses.find_notices(docs, licenses.fit(docs)).collect()}
    assert found == {(1, 1, "MIT"), (2, 0, "GPL"), (3, 0, licenses.UNKNOWN), (None, 0, "CC-BY-NC")}


def test_known_notices_get_their_own_family(documents):
    model = licenses.fit(documents([(i, sentence(i)) for i in range(50)]))
    assert all(model.classify(t)[0] == k for k, ts in licenses.TEMPLATES.items() for t in ts)


def test_standard_texts_wrapped_notices_and_identifiers(documents):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:"
    lesser = "# This library is free software; you can redistribute it and/or\n# modify it under the terms of the GNU Lesser General Public\n# License as published by the Free Software Foundation; either\n# version 2.1 of the License, or (at your option) any later version."
    bsd = "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following conditions are met:"
    texts = [f"{sentence(1)}\n\n{mit}", lesser, bsd, "Licensed under the Apache License,\nVersion 2.0.", "// SPDX-License-Identifier: MIT OR GPL-2.0-only", "SPDX-License-Identifier: Zlib",
             "Licensed under the Foo Bar License v9\nReleased under the MIT License."]
    docs = documents(enumerate(texts))
    found = [(r.doc_id, r.paragraph, r.family) for r in licenses.find_notices(docs, licenses.fit(docs)).collect()]
    assert sorted(found) == [(0, 2, "MIT"), (1, 0, "LGPL"), (2, 0, "BSD"), (3, 0, "Apache-2.0"), (4, 0, "GPL"), (4, 0, "MIT"), (5, 0, licenses.UNKNOWN), (6, 0, licenses.UNKNOWN), (6, 1, "MIT")]
