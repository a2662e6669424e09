"""Find licence notices and licence texts inside documents.

Texts are normalised to lower-case words.  A passage matches a licence template
if the Dice coefficient of their word pairs is high enough.  Since that bounds
how many pairs they share and how much their lengths differ, most templates are
ruled out by counting, and only passages of a fitting length are compared.
Licences that differ by a word or a version number have nearly the same notices,
so the words that tell them apart must stand in the passage or right beside it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.sources.feed import read_table

MIN_DICE = 0.8
#: Keeps passages exactly at the limit.
ROUNDING = 1e-9
WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")

#: Words beside a passage that may hold its telling words.
BESIDE = 4
#: Templates whose names end so are notices: all their words but FILLER tell which licence is meant.
NOTICE = ("notice", "identifier", "wording")
FILLER = frozenset("a an available distributed identifier international is it licence license licensed of released spdx terms the "
                   "this under unported v version work".split())

#: Licence or notice -> its text.  The texts are those that the licences' authors publish.
TEMPLATES = {
    "Apache-2.0 notice": "Licensed under the Apache License, Version 2.0.",
    "Apache-2.0 header": (
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
        "compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, "
        "software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR "
        "CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing "
        "permissions and limitations under the License."),
    "MIT notice": "Released under the MIT License.",
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all copies "
        "or substantial portions of the Software. THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND, "
        "EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
        "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, "
        "DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN "
        "CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies. "
        "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE "
        "INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR "
        "ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF "
        "USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF "
        "OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."),
    "GPL-3.0 notice": "This work is licensed under the GNU General Public License, version 3.",
    "GPL-3.0 header": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the "
        "GNU General Public License for more details."),
    "CC-BY-4.0 notice": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0 notice": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0 notice": "Licensed under CC BY-SA 4.0.",
    "All rights reserved": "All rights reserved.",
}
#: Licence -> how notices name it.
NAMES = {
    "Apache-2.0": "Apache License, Version 2.0", "MIT": "MIT License", "ISC": "ISC License",
    "BSD-2-Clause": "BSD 2-Clause License", "BSD-3-Clause": "BSD 3-Clause License", "Unlicense": "Unlicense",
    "MPL-1.1": "Mozilla Public License, version 1.1", "MPL-2.0": "Mozilla Public License, version 2.0",
    "GPL-1.0": "GNU General Public License, version 1", "GPL-2.0": "GNU General Public License, version 2",
    "GPL-3.0": "GNU General Public License, version 3", "AGPL-3.0": "GNU Affero General Public License, version 3",
    "LGPL-2.0": "GNU Library General Public License, version 2",
    "LGPL-2.1": "GNU Lesser General Public License, version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License, version 3",
    "CC0-1.0": "CC0 1.0 Universal",
}
for _licence, _name in NAMES.items():
    TEMPLATES.setdefault(f"{_licence} notice", f"This work is licensed under the {_name}.")
    TEMPLATES[f"{_licence} identifier"] = f"SPDX-License-Identifier: {_licence}"
#: Other ways to say it; {} is one of the licence's names.
WORDINGS = ("Licensed under {}", "Licensed under the {}", "Released under the {}", "Distributed under the {}",
            "Available under the {}", "Under the terms of the {}")
for _licence, _name in NAMES.items():
    _short = _name.replace(", version", "").replace(", Version", "")  # GNU General Public License 2
    _names = dict.fromkeys([_name, _short, _short.replace("License ", "") + " License" if "License " in _short else _short])
    for _n, _text in enumerate((w.format(n) for n in _names for w in WORDINGS), 1):
        if _text + "." not in TEMPLATES.values():
            TEMPLATES[f"{_licence} wording {_n}"] = _text
for _licence in ("GPL-1.0", "GPL-2.0", "GPL-3.0", "AGPL-3.0", "LGPL-2.1", "LGPL-3.0"):
    _family, _version = _licence.removesuffix(".0").split("-")
    TEMPLATES[f"{_licence} short notice"] = f"Licensed under the {_family}v{_version} License."
    TEMPLATES.setdefault(f"{_licence} header", TEMPLATES["GPL-3.0 header"].replace("version 3", f"version {_version}").replace(
        "GNU General Public License", NAMES[_licence].partition(",")[0]))
TEMPLATES["MPL-2.0 header"] = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.")
for _terms, _name in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                      "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _version, _scope in {"2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}.items():
        _long = f"This work is licensed under a Creative Commons {_name} {_version} {_scope} License."
        _short = f"Licensed under CC {_terms} {_version}."
        _licence = f"CC-{_terms}-{_version}"
        if _short not in TEMPLATES.values():
            TEMPLATES[f"{_licence} short notice"] = _short
        if _long not in TEMPLATES.values():
            TEMPLATES[f"{_licence} long notice" if f"{_licence} notice" in TEMPLATES else f"{_licence} notice"] = _long
for _file in sorted(resources.files("hirescope.llm").joinpath("licence_texts").iterdir(), key=lambda f: f.name):
    TEMPLATES[_file.name.removesuffix(".txt")] = _file.read_text("utf-8")
RESULT = "array<struct<licence:string,dice:double,first_word:int,words:int>>"


def normalised_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def telling_words(words: list[str], notice: bool) -> set[str]:
    """The words of a template without which a passage means another licence: its version, in a notice also its name."""
    if notice:
        return {w.removesuffix(".0") for w in words if w not in FILLER}
    return {b.removesuffix(".0") for a, b in zip(words, words[1:]) if a in ("v", "version") and b[0].isdigit()}


@dataclass(frozen=True)
class Match:
    """A passage of ``words`` words from ``first_word`` (counted from 0) that matches a licence."""

    licence: str
    dice: float
    first_word: int
    words: int


class LicenceFinder:
    """Compares passages with templates of at least two words."""

    def __init__(self, templates: Mapping[str, str] = TEMPLATES, min_dice: float = MIN_DICE) -> None:
        self.min_dice = min_dice
        words = {name: normalised_words(text) for name, text in templates.items()}
        self.telling = {name: telling_words(own, name.rstrip(" 0123456789").endswith(NOTICE)) for name, own in words.items()}
        self.pairs = {name: Counter(zip(own, own[1:])) for name, own in words.items()}
        self.known: dict[tuple[str, str], list[str]] = {}
        for name, own in self.pairs.items():
            for pair in own:
                self.known.setdefault(pair, []).append(name)

    def passages(self, name: str, places: list[int], pairs: list[tuple[str, str]]) -> list[Match]:
        """Passages that match one template; ``places`` are those of ``pairs`` that the template has as well.

        The best passages begin and end with a shared pair, since dropping
        another one at its edge only raises the coefficient.
        """
        own, found = self.pairs[name], []
        size = own.total()
        longest = size * (2 - self.min_dice) / self.min_dice
        least_shared = size * self.min_dice / (2 - self.min_dice) - ROUNDING
        if len(places) < least_shared:
            return found
        # A pair counts in a passage unless the template's number of them already stands between its start and the pair.
        seen: dict[tuple[str, str], list[int]] = {}
        full_from = np.empty(len(places), np.int64)
        for i, place in enumerate(places):
            earlier = seen.setdefault(pairs[place], [])
            full_from[i] = earlier[-own[pairs[place]]] if len(earlier) >= own[pairs[place]] else -1
            earlier.append(i)
        at, end = np.array(places), 0
        for i, first in enumerate(places):
            end = max(end, i)
            while end < len(places) and places[end] - first < longest:
                end += 1
            if end - i < least_shared:
                continue
            dice = 2 * np.cumsum(full_from[i:end] < i) / (size + at[i:end] - first + 1)
            best = int(dice.argmax())
            if dice[best] >= self.min_dice:
                found.append(Match(name, float(dice[best]), first, places[i + best] - first + 2))
        return found

    def means(self, match: Match, words: list[str]) -> bool:
        """Whether the words that tell a template from others stand in a passage or beside it."""
        near = words[max(0, match.first_word - BESIDE):match.first_word + match.words + BESIDE]
        return self.telling[match.licence] <= {w.removesuffix(".0") for w in near}

    def find(self, text: str | None) -> list[Match]:
        """The best matches of a text that do not overlap, in their order."""
        words = normalised_words(text)
        pairs = list(zip(words, words[1:]))
        places: dict[str, list[int]] = {}
        for at, pair in enumerate(pairs):
            for name in self.known.get(pair, ()):
                places.setdefault(name, []).append(at)
        found = [m for name, at in places.items() for m in self.passages(name, at, pairs) if self.means(m, words)]
        kept: list[Match] = []
        taken: set[int] = set()
        for match in sorted(found, key=lambda m: (-m.dice, -m.words, m.first_word, m.licence)):
            span = range(match.first_word, match.first_word + match.words)
            if taken.isdisjoint(span):
                taken.update(span)
                kept.append(match)
        return sorted(kept, key=lambda m: m.first_word)


def licence_matches(text: Column, templates: Mapping[str, str] = TEMPLATES, min_dice: float = MIN_DICE) -> Column:
    """An array of the licences found in a text; empty for a null text."""

    finder = LicenceFinder(templates, min_dice)

    @F.arrow_udf(RESULT)
    def matches(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("dice", pa.float64()), ("first_word", pa.int32()),
                                   ("words", pa.int32())]))
        return pa.array([[vars(m) for m in finder.find(t.as_py())] for t in texts], kind)

    return matches.asNondeterministic()(text)  # so that the planner does not run it once for each use


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence notice and text in the documents: which one, how close, and where in the text."""
    docs = read_table(spark, folder, "documents")
    return docs.select("doc_id", F.explode(licence_matches(F.col("text"))).alias("found")).select("doc_id", "found.*")
