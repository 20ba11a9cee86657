"""Licence notices in documents, and the family that each belongs to.

A logistic regression over pairs of neighbouring words is trained on variants of known notices and on ordinary
paragraphs of the corpus.  Words that occur in no notice have no weight, so a paragraph costs one look-up per word.
A paragraph that reads like a licence, but reaches no family's calibrated probability or doesn't share enough of
that family's template, is reported as unknown.

Lines are read one by one, and notices that are wrapped over lines also together.  The standard texts of licences are
known by the share of their word pairs in a block of lines, and SPDX lines by their identifiers.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Notices by which works state their licence, by family.
TEMPLATES = {
    "MIT": ["Released under the MIT License.", "Licensed under the MIT license", "This project is licensed under the terms of the MIT license."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "Released under the Apache 2.0 license", "You may not use this file except in compliance with the Apache License"],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "Distributed under the terms of the GNU General Public License", "Released under the GPL v3 license"],
    "LGPL": ["Licensed under the GNU Lesser General Public License", "Released under the LGPL license"],
    "AGPL": ["Licensed under the GNU Affero General Public License", "Released under the AGPL license"],
    "BSD": ["Released under the BSD License.", "Licensed under the BSD 3 Clause license", "Use of this source code is governed by a BSD style license"],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0.", "Licensed under the Mozilla Public License"],
    "CC-BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution ShareAlike License"],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License"],
    "CC0": ["Released under CC0 1.0.", "This work is dedicated to the public domain under the Creative Commons CC0 waiver"],
    "all-rights-reserved": ["All rights reserved.", "Copyright, all rights reserved by the authors"],
}
#: Notices of licences outside the families, which teach the class *unknown*.
OTHERS = ["Licensed under the Community Data License", "Released under the terms of the Artistic License", "This work is licensed under a custom license",
          "Licensed under the Example Source License, version 1.", "Distributed under the Zlib License", "Released under the vendor software license agreement"]
#: Standard headers and paragraphs of licences, by family.
TEXTS = {
    "MIT": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
            "The software is provided as is, without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
                   "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License."],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
            "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
            "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
            "This software is provided by the copyright holders and contributors as is and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "CC-BY": ["By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution 4.0 International Public License (Public License)."],
    "CC-BY-SA": ["By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-ShareAlike 4.0 International Public License (Public License)."],
    "CC-BY-NC": ["By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this Creative Commons Attribution-NonCommercial 4.0 International Public License (Public License)."],
    "CC0": ["To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this software to the public domain worldwide. This software is distributed without any warranty."],
    "all-rights-reserved": ["No part of this publication may be reproduced, distributed, or transmitted in any form or by any means, including photocopying, recording, or other electronic or mechanical methods, without the prior written permission of the copyright holder."],
}
for _family, _name in (("GPL", "GNU General Public License"), ("LGPL", "GNU Lesser General Public License"), ("AGPL", "GNU Affero General Public License")):
    TEXTS[_family] = [f"This program is free software: you can redistribute it and/or modify it under the terms of the {_name} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
                      f"This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {_name} for more details.",
                      f"You should have received a copy of the {_name} along with this program. If not, see https://www.gnu.org/licenses/."]
#: Every standard text has one of these words.
MARKS = re.compile("licen[sc]e|copyright|redistribution", re.I)
SPDX = re.compile(r"SPDX-License-Identifier:\s*([\w.+() -]+)", re.I)
IDENTIFIERS = {"MIT": "MIT", "Apache-2.0": r"Apache-2\.0", "GPL": r"GPL-\d.*", "LGPL": r"LGPL-\d.*", "AGPL": r"AGPL-\d.*", "BSD": r"(BSD-\d.*|0BSD)", "MPL-2.0": r"MPL-2\.0.*",
               "CC-BY": r"CC-BY-\d.*", "CC-BY-SA": r"CC-BY-SA-\d.*", "CC-BY-NC": r"CC-BY-NC-\d.*", "CC0": r"CC0-1\.0"}
#: Lines over which a short notice may be wrapped.
WRAPPED = 3
NONE, UNKNOWN = "none", "unknown"
#: Ordinary paragraphs that a model is trained on at most.
ORDINARY = 2_000
#: Least share of a template's word pairs, and the share of known notices whose probability a family must reach.
SHARED, CALIBRATED = 0.6, 0.02
WORD = re.compile(r"\w+")


def pairs(paragraph: str) -> set[tuple[str, str]]:
    words = ["", *WORD.findall(paragraph.lower()), ""]
    return set(zip(words, words[1:]))


def _variants(notice: str) -> list[str]:
    """The notice, with each word left out, and inside a sentence."""
    words = notice.split()
    return [notice, notice.upper(), f"Note: {notice} See the file for details.", *[" ".join(words[:i] + words[i + 1:]) for i in range(len(words))]]


@dataclass
class Model:
    classes: list[str]
    features: dict[tuple[str, str], int]
    weights: np.ndarray  # a row per feature, then the offsets
    least: dict[str, float]  # probability that a family's known notices reach

    def probabilities(self, found: list[int]) -> np.ndarray:
        z = self.weights[found].sum(axis=0) + self.weights[-1]
        e = np.exp(z - z.max())
        return e / e.sum()

    def classify(self, paragraph: str) -> tuple[str, float, float] | None:
        """Family, probability and share of the closest template; None for a paragraph that is no notice."""
        words = WORD.findall(paragraph.lower())
        found = {f for f in map(self.features.get, zip(["", *words], [*words, ""])) if f is not None}
        if not found:
            return None
        p = self.probabilities(sorted(found))
        if p[self.classes.index(NONE)] >= 0.5:
            return None
        seen, of = pairs(paragraph), dict(zip(self.classes, map(float, p)))
        family = max(TEMPLATES, key=of.__getitem__)
        sure, share = of[family], max(share_of(t, seen) for t in TEMPLATES[family])
        if sure < self.least[family] or share < SHARED:
            return UNKNOWN, 1 - of[NONE], share
        return family, sure, share


    def notices(self, text: str) -> list[tuple[int, str, float, float]]:
        """First line, family, probability and template share of each notice in a text."""
        lines = text.split("\n")
        named = {i: identified(m[1]) for i, line in enumerate(lines) if (m := SPDX.search(line))}
        found = {i: f for i, line in enumerate(lines) if i not in named and (f := self.classify(line))}
        if found or MARKS.search(text):
            start = 0
            for end in [*(i for i, line in enumerate(lines) if i in named or not WORD.search(line)), len(lines)]:
                self._join(lines, start, end, found)
                start = end + 1
        return sorted([(i, *f) for i, f in found.items()] + [(i, f, 1.0, 1.0) for i, fs in named.items() for f in fs])

    def _join(self, lines: list[str], start: int, end: int, found: dict[int, tuple[str, float, float]]) -> None:
        """Put what the lines of a block say together in place of what their parts seem to say."""
        for n in range(2, WRAPPED + 1):
            for i in range(start, end - n + 1):
                parts = [found[k] for k in range(i, i + n) if k in found]
                if not parts or not (whole := self.classify(" ".join(lines[i:i + n]))) or whole[0] == UNKNOWN:
                    continue
                if whole[2] > max((share for family, _, share in parts if family != UNKNOWN), default=0.0):
                    for k in range(i, i + n):
                        found.pop(k, None)
                    found[i] = whole
        if not MARKS.search(block := "\n".join(lines[start:end])):
            return
        seen, taken = pairs(block), set()
        for share, family, text in sorted(((len(t & seen) / len(t), k, t) for k, t in STANDARD), key=lambda x: -x[0]):
            if share < SHARED:
                break
            inner = {i: {p for p in pairs(lines[i]) if all(p)} for i in range(start, end)}
            parts = [i for i, own in inner.items() if own and (len(own & text) >= SHARED * len(own) or len(own & text) >= SHARED * len(text))]
            if parts and not taken.intersection(parts):
                taken.update(parts)
                for i in parts:
                    found.pop(i, None)
                found[parts[0]] = family, share, share


def identified(expression: str) -> list[str]:
    """The families that an SPDX expression names."""
    names = re.split(r"\s+(?:AND|OR)\s+", re.sub(r"[()]|\s+WITH\s+\S+", "", expression).strip(), flags=re.I)
    return sorted({next((k for k, v in IDENTIFIERS.items() if re.fullmatch(v, name.split()[0], re.I)), UNKNOWN) for name in names if name.strip()})


def share_of(template: str, seen: set[tuple[str, str]]) -> float:
    inner = {p for p in pairs(template) if all(p)}
    return len(inner & seen) / len(inner)


STANDARD = [(k, {p for p in pairs(t) if all(p)}) for k, ts in TEXTS.items() for t in ts]


def fit(docs: DataFrame, text: str = "text", most: int = ORDINARY) -> Model:
    """A model trained on the known notices and on ``most`` paragraphs of ``docs``, chosen by their hash."""
    lines = docs.select(F.explode(F.split(F.col(text).cast("string"), "\n")).alias("line")).where("length(line) > 0")
    ordinary = [r.line for r in lines.orderBy(F.xxhash64("line"), "line").limit(most).collect()]
    notices = [(k, v) for k, ts in (*TEMPLATES.items(), (UNKNOWN, OTHERS)) for t in ts for v in _variants(t)]
    rows = notices + [(NONE, x) for x in ["", *ordinary] if max(share_of(t, pairs(x)) for ts in (*TEMPLATES.values(), OTHERS) for t in ts) < SHARED / 2]
    classes = [*TEMPLATES, UNKNOWN, NONE]
    features = {f: i for i, f in enumerate(sorted({p for _, v in notices for p in pairs(v)}))}
    x = np.zeros((len(rows), len(features) + 1))
    x[:, -1] = 1
    for i, (_, v) in enumerate(rows):
        x[i, [features[p] for p in pairs(v) if p in features]] = 1
    y = np.array([[k == c for c in classes] for k, _ in rows], float)
    w = np.zeros((x.shape[1], len(classes)))
    weight = 1 / y.sum(axis=0)[y.argmax(axis=1)][:, None]  # every class counts alike
    for _ in range(400):
        z = x @ w
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        w -= 0.5 * (x.T @ (weight * (p - y)) + 1e-4 * w)
    reached = {k: float(np.quantile(p[y[:, i] == 1, i], CALIBRATED)) for i, k in enumerate(classes) if k in TEMPLATES}
    return Model(classes, features, w, {k: min(0.5, v) for k, v in reached.items()})


def find_notices(docs: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, paragraph, family, probability, template_share``: a row for each licence notice.

    ``paragraph`` is the notice's first line, counted from 0; each paragraph of a standard text is a notice.  Null and empty texts hold no notice.  Repeated rows and null
    ids are scanned like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("array<struct<paragraph int, family string, probability double, template_share double>>")
    def scanned(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = shared.value
        for texts in batches:
            yield pd.Series([[dict(zip(("paragraph", "family", "probability", "template_share"), n)) for n in model.notices(t or "")] for t in texts], dtype=object)

    return docs.select(F.col(doc_id).alias("doc_id"), scanned(F.col(text).cast("string")).alias("found")).select("doc_id", F.inline("found"))
