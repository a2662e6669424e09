"""Licence matches against a comparison of all passages with all templates."""

import random
from collections import Counter

from hirescope.llm import licences as x


def all_passages(text, finder):
    """Every (licence, first word, words) whose Dice coefficient is high enough, with the template's telling words nearby."""
    words = x.normalised_words(text)
    pairs = list(zip(words, words[1:]))
    for name, own in finder.pairs.items():
        for i in range(len(pairs)):
            for j in range(i, len(pairs)):
                dice = 2 * (Counter(pairs[i:j + 1]) & own).total() / (own.total() + j - i + 1)
                near = {w.removesuffix(".0") for w in words[max(0, i - x.BESIDE):j + 2 + x.BESIDE]}
                if dice >= finder.min_dice and not finder.telling[name] - near:
                    yield dice, name, i, j - i + 2


def test_best_passage_of_each_licence_is_found():
    short = {n: t for n, t in x.TEMPLATES.items() if len(t) < 120}
    finder = x.LicenceFinder(short)
    pick = random.Random(4)
    for _ in range(60):
        words = x.normalised_words(pick.choice(list(short.values())))
        for _ in range(pick.randint(0, 3)):
            words.insert(pick.randrange(len(words) + 1), pick.choice(["the", "work", "license", "3"]))
        text = " ".join(["some", "work", *words, "is", "the", "end"])
        every, got = list(all_passages(text, finder)), finder.find(text)
        assert bool(every) == bool(got)
        assert not every or max(m.dice for m in got) == max(e[0] for e in every)
        assert {(m.dice, m.licence, m.first_word, m.words) for m in got} <= set(every)


def test_whole_licences_and_notices_in_a_long_text():
    finder = x.LicenceFinder()
    text = "Once upon a time. " * 500 + "\n".join(["/* " + t.upper() + " */\nvalue = 1;" for t in x.TEMPLATES.values()])
    assert [m.licence for m in finder.find(text)] == list(x.TEMPLATES)
    assert all(m.dice == 1 for m in finder.find(text))
    assert finder.find(x.TEMPLATES["MIT"].replace("charge", "cost").replace("Software", "Program"))[0].licence == "MIT"
    assert not finder.find("The license of the driver was released under the bridge. Version 2.0 of the software.")


def test_versions_and_names_must_agree():
    finder = x.LicenceFinder()
    found = lambda text: [m.licence for m in finder.find(text)]
    work = "This work is licensed under the "
    assert found(work + "GNU General Public License, version 2.") == ["GPL-2.0 notice"]
    assert found(work + "GNU General Public License, version 3.0.") == ["GPL-3.0 notice"]
    assert found(work + "GNU General Public License, version 7.") == found(work + "terms below.") == []
    assert found("Licensed under the GPLv2.") == ["GPL-2.0 short notice"]
    assert found("# SPDX-License-Identifier: GPL-2.0-or-later") == ["GPL-2.0 identifier"]
    assert found("# SPDX-License-Identifier: Zlib") == []
    assert found("Licensed under CC BY-NC-SA 3.0.") == ["CC-BY-NC-SA-3.0 short notice"]
    assert found(x.TEMPLATES["GPL-3.0 header"].replace("version 3", "version 2")) == ["GPL-2.0 header"]


def test_common_wordings():
    finder = x.LicenceFinder()
    wordings = {
        "Apache-2.0": ["Licensed under Apache License, Version 2.0", "Licensed under the Apache License, 2.0", "available under the Apache 2.0 license",
                       "distributed under the Apache License 2.0", "under the terms of the Apache License, Version 2.0", "(released under the Apache 2.0 license)"],
        "MIT": ["under the terms of the MIT license", "Licensed under the MIT license", "Distributed under the MIT License", "released under the MIT licence"],
        "BSD-3-Clause": ["Released under the BSD 3-Clause License", "licensed under the BSD 3-Clause license"],
        "BSD-2-Clause": ["available under the BSD 2-clause license", "under the terms of the BSD 2-Clause License"],
        "GPL-3.0": ["under the terms of the GNU General Public License version 3", "released under the GNU General Public License, version 3"],
        "GPL-2.0": ["distributed under the GNU General Public License 2.0", "licensed under the GNU General Public License version 2"],
        "MPL-2.0": ["under the terms of the Mozilla Public License 2.0", "Licensed under the Mozilla Public License, version 2.0"],
        "LGPL-2.1": ["released under the GNU Lesser General Public License version 2.1", "under the terms of the GNU Lesser General Public License 2.1"],
        "ISC": ["Licensed under the ISC license", "Available under the ISC License"],
    }
    for licence, texts in wordings.items():
        for text in texts:
            found = finder.find(f"This tool sorts lists. It is {text}. More below.")
            assert [m.licence.split()[0] for m in found] == [licence], text
    for text in ("He was licensed under the old rules to drive a version of the bus.", "Under the terms of the treaty, the general public was admitted.",
                 "The apache helicopter was released under the bridge.", "A degree from MIT is no license to talk."):
        assert not finder.find(text)


def test_licences_under_other_holders_and_without_their_titles():
    finder = x.LicenceFinder()
    for name in ("BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "Apache-2.0", "GPL-2.0", "LGPL-2.1", "Unlicense", "CC0-1.0"):
        text = x.TEMPLATES[name].replace("COPYRIGHT HOLDER", "REGENTS").replace("the copyright holder", "Acme Inc.")
        assert [m.licence for m in finder.find("Some code.\n" + text + "\nMore code.")] == [name]


def test_documents(spark, tmp_path):
    rows = [(1, None), (2, ""), (3, "word"), (4, "x\nReleased under the MIT License.\ny All rights reserved."), (4, "none")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = x.document_licences(spark, str(tmp_path)).collect()
    assert sorted((r.doc_id, r.licence, r.dice, r.first_word, r.words) for r in got) == [
        (4, "All rights reserved", 1.0, 7, 3), (4, "MIT notice", 1.0, 1, 5)]
