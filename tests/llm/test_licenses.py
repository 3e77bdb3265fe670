"""License findings: base phrases against a plain search, and how overlaps resolve."""

import re

import pytest
from odd import ALNUM, ODD_TEXTS, documents, lower_ascii
from pyspark.sql import functions as F

from patchwork.llm import licenses

TEXTS = [
    *ODD_TEXTS,
    "Released under the MIT License. Under the MIT license!",
    "CC-BY-NC cc by nc; xcc by nc cc by ncx",
    "Apache License, Version 2.0 and apache  license\nversion 2",
    "under the mit license " * 500,
    "under the É mit license",
]


def found(spark, texts, column):
    numbered = licenses.numbered_words(F.col("text"))
    frame = documents(spark, texts).select("doc_id", numbered.alias("n")).select("doc_id", column(F.col("n")).alias("f"))
    return [r.f for r in frame.orderBy("doc_id").collect()]


def test_base_phrases_match_a_plain_search(spark):
    got = found(spark, TEXTS, licenses.base_findings)
    for text, findings in zip(TEXTS, got, strict=True):
        words = ALNUM.findall(lower_ascii(text))
        expected = sorted(
            (i, i + len(p.split()) - 1, label)
            for p, label in licenses.BASE_PHRASES.items()
            for i in range(len(words)) if words[i : i + len(p.split())] == p.split()
        )
        assert sorted((f["first"], f["last"], f["label"]) for f in findings) == expected


def test_word_counts(spark):
    rows = documents(spark, TEXTS).select("doc_id", licenses.word_count(F.col("text")).alias("n")).orderBy("doc_id").collect()
    assert [r.n for r in rows] == [len(ALNUM.findall(lower_ascii(t))) for t in TEXTS]


@pytest.mark.parametrize(("text", "expected"), [
    ("This is licensed under the terms of the GNU General Public License v3.", [("gpl-3", 3)]),
    ("SPDX-License-Identifier: Apache-2.0", [("apache-2", 4)]),
    ("see opensource.org/licenses/BSD-3-Clause", [("bsd-3-clause", 2)]),
    ("The Mozilla Public License 2.0 or the ISC license", [("mpl-2", 1), ("isc", 1)]),
    ("Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", [("cc-by-nc-sa", 1)]),
    ("GNU Lesser General Public License version 2.1", [("lgpl-2.1", 1)]),
    ("Licensed under CC BY-SA 4.0", [("cc-by-sa", 3)]),
    ("Released under Apache-2.0", [("apache-2", 3)]),
    ("Creative Commons Attribution-NoDerivs 3.0", [("cc-by-nd", 1)]),
    ("the MIT_No-Attribution terms", [("mit-0", 1)]),
    ("licensed under GPLv3", [("gpl-3", 3)]), ("GPL-2.0-or-later", [("gpl-2", 1)]), ("It is LGPLv2.1", [("lgpl-2.1", 1)]),
    ("GNU GPL version 3", [("gpl-3", 1)]), ("available under the AGPL v3", [("agpl-3", 3)]), ("a BSD-style license", [("bsd", 1)]),
    ("under the BSD License", [("bsd", 1)]), ("the new BSD license", [("bsd-3-clause", 1)]), ("CC BY 4.0 license", [("cc-by", 1)]),
    ("CC-BY-NC-SA 3.0 Unported", [("cc-by-nc-sa", 1)]), ("gpl alone, bsd alone and cc by itself", []),
    ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the", [("mit", 4)]),
    ("Redistribution and use in source and binary forms, with or without\n * modification, are permitted provided", [("bsd", 4)]),
    ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from\nthis software", [("bsd-3-clause", 4)]),
    ("under the terms of the GNU General Public License as published by\nthe Free Software Foundation, either version 3 of the License", [("gpl-3", 4)]),
    ("no terms are given here, and no license either", []),
])
def test_rules(spark, text, expected):
    assert [(f["label"], f["priority"]) for f in found(spark, [text], licenses.findings)[0]] == expected


def test_every_license_is_found_by_its_identifier(spark):
    labels = [label for label, (_, _, spdx) in licenses.LICENSES.items() if spdx.replace(" ", "").isalnum()]
    texts = ["SPDX-License-Identifier: " + licenses.LICENSES[x][2].replace(" ", "-") for x in labels]
    assert len(licenses.rules()) > 200
    assert [[f["label"] for f in fs] for fs in found(spark, texts, licenses.findings)] == [[x] for x in labels]


def shortest(pattern):
    """A text that a pattern of names or identifiers matches, without its optional parts."""
    text = re.sub(r"\([^()]*\)\?|.\?", "", pattern)
    return re.sub(r"\[(.)[^]]*\]", r"\1", re.sub(r"\(([^()|]*)[^()]*\)", r"\1", text)).strip()


@pytest.mark.parametrize(("form", "part", "priority"), [
    ("SPDX-License-Identifier: {}", 2, 4), ("Released under {}", 2, 3), ("It is available under the terms of the {}", 1, 3),
    ("https://spdx.org/licenses/{}", 2, 2), ("Here {}", 1, 1),
])
def test_every_form_finds_every_license(spark, form, part, priority):
    texts = [form.format(shortest(row[part]).upper().replace(" ", "-")) for row in licenses.LICENSES.values()]
    got = found(spark, texts, licenses.findings)
    missed = [(t, label, fs) for t, label, fs in zip(texts, licenses.LICENSES, got, strict=True) if (label, priority) not in [(f["label"], f["priority"]) for f in fs]]
    assert missed == []
