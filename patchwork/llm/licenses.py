"""License scans: ordered signature rules over word-numbered text.

Texts without the words that some rule needs are passed over. In the others every word gets
its number, each rule whose words occur is searched for, and overlaps are resolved:
a finding that lies within another of the same or a higher priority is dropped.

Everything is built-in functions. Words carry their number (`mit@3 license@4 `), so that
a match tells where it stands.
"""

from __future__ import annotations

import json
import re
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

# Phrases that name a license beyond doubt, and its label.
BASE_PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

# License label: a keyword that all its names hold, the pattern of its names, and the
# pattern of its SPDX identifier. Patterns are over words in lower case with one space
# between them, as in the phrases above.
LICENSES = {
    "0bsd": ("bsd", "(bsd zero clause|zero clause bsd)( license)?", "0bsd"),
    "afl-3": ("academic", "academic free license( version| v)?( 3| v3)( 0)?", "afl 3 0"),
    "agpl-3": ("affero", "(gnu )?affero general public licen[sc]e( as published| version 3| v3)?", "agpl 3 0( only| or later)?"),
    "apache-1.1": ("apache", "apache( software)? licen[sc]e( version| v)? 1 1", "apache 1 1"),
    "apache-2": ("apache", "apache( software)? licen[sc]e( version| v)?( 2| v2)( 0)?", "apache 2 0"),
    "apsl-2": ("apple", "apple public source licen[sc]e( version)?( 2 0)?", "apsl 2 0"),
    "artistic-2": ("artistic", "(perl )?artistic licen[sc]e( version)?( 2)?( 0)?", "artistic 2 0"),
    "beerware": ("beer", "(the )?beer ?ware licen[sc]e", "beerware"),
    "blueoak-1": ("oak", "blue oak model licen[sc]e( 1 0 0)?", "blueoak 1 0 0"),
    "bsd-2-clause": ("bsd", "(simplified bsd|freebsd|(2|two) clause bsd|bsd (2|two) clause)( licen[sc]e)?", "bsd 2 clause"),
    "bsd-3-clause": ("bsd", "((new|revised|modified) bsd|(3|three) clause bsd|bsd (3|three) clause)( licen[sc]e)?", "bsd 3 clause"),
    "bsd-4-clause": ("bsd", "((original|old) bsd|(4|four) clause bsd|bsd (4|four) clause)( licen[sc]e)?", "bsd 4 clause"),
    "bsl-1.1": ("business", "business source licen[sc]e( 1 1)?", "busl 1 1"),
    "bsl-1": ("boost", "boost software licen[sc]e( version)?( 1 0)?", "bsl 1 0"),
    "cc0": ("cc0", "(creative commons )?cc0( 1 0)?( universal)?( public domain dedication)?", "cc0 1 0"),
    "cc-by": ("attribution", "creative commons attribution( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by [1-4] [05]"),
    "cc-by-sa": ("sharealike", "creative commons attribution sharealike( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by sa( [1-4] [05])?"),
    "cc-by-nd": ("noderiv", "creative commons attribution noderiv(ative)?s( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by nd( [1-4] [05])?"),
    "cc-by-nc": ("noncommercial", "creative commons attribution noncommercial( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by nc( [1-4] [05])?"),
    "cc-by-nc-sa": ("noncommercial", "creative commons attribution noncommercial sharealike( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by nc sa( [1-4] [05])?"),
    "cc-by-nc-nd": ("noncommercial", "creative commons attribution noncommercial noderiv(ative)?s( [234] [05])?( international| unported)?( licen[sc]e)?", "cc by nc nd( [1-4] [05])?"),
    "cddl-1": ("distribution", "common development and distribution licen[sc]e( version)?( 1 [01])?", "cddl 1 [01]"),
    "cecill-2.1": ("cecill", "cecill( free software)?( licen[sc]e)?( agreement)?( 2 1)?", "cecill 2 1"),
    "cpl-1": ("common", "common public licen[sc]e( version)?( 1 0)?", "cpl 1 0"),
    "ecl-2": ("educational", "educational community licen[sc]e( version)?( 2 0)?", "ecl 2 0"),
    "elastic-2": ("elastic", "elastic licen[sc]e( 2 0| v2)?", "elastic 2 0"),
    "epl-1": ("eclipse", "eclipse public licen[sc]e( version| v)? (v ?)?1( 0)?", "epl 1 0"),
    "epl-2": ("eclipse", "eclipse public licen[sc]e( version| v)? (v ?)?2( 0)?", "epl 2 0"),
    "eupl-1.2": ("european", "european union public licen[sc]e( version| v)?( 1 2)?", "eupl 1 2"),
    "gfdl": ("documentation", "(gnu )?free documentation licen[sc]e( version)?( 1 [123])?", "gfdl 1 [123]( only| or later)?"),
    "gpl-2": ("general", "(gnu )?general public licen[sc]e( version| v)?( 2| v2)( 0)?( or later)?", "gpl 2 0( only| or later)?"),
    "gpl-3": ("general", "(gnu )?general public licen[sc]e( version| v)?( 3| v3)( 0)?( or later)?", "gpl 3 0( only| or later)?"),
    "hpnd": ("historical", "historical permission notice and disclaimer", "hpnd"),
    "isc": ("isc", "(the )?isc licen[sc]e", "isc"),
    "lgpl-2.1": ("lesser", "(gnu )?lesser general public licen[sc]e( version| v)?( 2 1| v2 1)( or later)?", "lgpl 2 1( only| or later)?"),
    "lgpl-3": ("lesser", "(gnu )?lesser general public licen[sc]e( version| v)?( 3| v3)( 0)?( or later)?", "lgpl 3 0( only| or later)?"),
    "lppl-1.3": ("latex", "latex project public licen[sc]e( version)?( 1 3c?)?", "lppl 1 3[ac]"),
    "mit": ("mit", "(the )?mit licen[sc]e", "mit"),
    "mit-0": ("attribution", "mit no attribution( licen[sc]e)?", "mit 0"),
    "mpl-1.1": ("mozilla", "mozilla public licen[sc]e( version| v)? 1 1", "mpl 1 1"),
    "mpl-2": ("mozilla", "mozilla public licen[sc]e( version| v)?( 2| v2)( 0)?", "mpl 2 0"),
    "ms-pl": ("microsoft", "microsoft public licen[sc]e", "ms pl"),
    "ms-rl": ("microsoft", "microsoft reciprocal licen[sc]e", "ms rl"),
    "mulan-2": ("mulan", "mulan permissive software licen[sc]e( version)?( 2)?", "mulanpsl 2 0"),
    "ncsa": ("illinois", "university of illinois( ncsa)? open source licen[sc]e", "ncsa"),
    "odbl-1": ("database", "open (data commons )?(open )?database licen[sc]e( v?1 0)?", "odbl 1 0"),
    "ofl-1.1": ("font", "(sil )?open font licen[sc]e( version)?( 1 1)?", "ofl 1 1"),
    "openssl": ("openssl", "(the )?openssl licen[sc]e", "openssl"),
    "osl-3": ("open", "open software licen[sc]e( version)?( 3 0)?", "osl 3 0"),
    "php-3": ("php", "php licen[sc]e( version)?( 3 0?1?)?", "php 3 01?"),
    "postgresql": ("postgresql", "(the )?postgresql licen[sc]e", "postgresql"),
    "psf-2": ("python", "python software foundation licen[sc]e( version)?( 2)?", "psf 2 0"),
    "public-domain": ("domain", "(released into|dedicated to|placed in|in) the public domain", "public domain"),
    "ruby": ("ruby", "(the )?ruby licen[sc]e", "ruby"),
    "sspl-1": ("server", "server side public licen[sc]e( version)?( 1)?", "sspl 1 0"),
    "unlicense": ("unlicense", "(the )?unlicense", "unlicense"),
    "upl-1": ("universal", "universal permissive licen[sc]e( version| v)?( 1 0)?", "upl 1 0"),
    "vim": ("vim", "(the )?vim licen[sc]e", "vim"),
    "w3c": ("w3c", "w3c software( notice)?( and)?( document)? licen[sc]e", "w3c"),
    "wtfpl": ("wtfpl", "(the )?wtfpl( licen[sc]e)?( version 2)?", "wtfpl"),
    "zlib": ("zlib", "(the )?zlib( libpng)? licen[sc]e", "zlib"),
    "zpl-2.1": ("zope", "zope public licen[sc]e( version)?( 2 1)?", "zpl 2 1"),
}

# Short names as people write them: label, keyword and pattern.
SHORT_NAMES = (
    ("agpl-3", "agpl", "(gnu )?(agplv3|agpl v3|agpl( version)? 3)( 0)?( or later)?( licen[sc]e)?"),
    ("gpl-2", "gpl", "(gnu )?(gplv2|gpl v2|gpl( version)? 2)( 0)?( or later)?( licen[sc]e)?"),
    ("gpl-3", "gpl", "(gnu )?(gplv3|gpl v3|gpl( version)? 3)( 0)?( or later)?( licen[sc]e)?"),
    ("lgpl-2.1", "lgpl", "(gnu )?(lgplv2|lgpl v2|lgpl( version)? 2) 1( or later)?( licen[sc]e)?"),
    ("lgpl-3", "lgpl", "(gnu )?(lgplv3|lgpl v3|lgpl( version)? 3)( 0)?( or later)?( licen[sc]e)?"),
    ("bsd", "bsd", "(the )?bsd( style)? licen[sc]e"),
    ("cc-by", "cc@", "cc by [1-4] [05]( international| unported)?( licen[sc]e)?"),
    ("cc-by-sa", "cc@", "cc by sa [1-4] [05]( international| unported)?( licen[sc]e)?"),
    ("cc-by-nd", "cc@", "cc by nd [1-4] [05]( international| unported)?( licen[sc]e)?"),
    ("cc-by-nc", "cc@", "cc by nc [1-4] [05]( international| unported)?( licen[sc]e)?"),
    ("cc-by-nc-sa", "cc@", "cc by nc sa [1-4] [05]( international| unported)?( licen[sc]e)?"),
    ("cc-by-nc-nd", "cc@", "cc by nc nd [1-4] [05]( international| unported)?( licen[sc]e)?"),
)

# Sentences of license texts and notices that only one license has: label, keyword, pattern.
WORDINGS = (
    ("mit", "obtaining", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("bsl-1", "obtaining", "permission is hereby granted free of charge to any person or organization obtaining a copy of the software"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd-3-clause", "endorse", "neither the names? of \\S+( \\S+){0,20} may be used to endorse or promote products derived from this software"),
    ("isc", "hereby", "permission to use copy modify and( or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("zlib", "misrepresented", "the origin of this software must not be misrepresented"),
    ("gpl-2", "published", "gnu general public licen[sc]e as published by the free software foundation either version 2"),
    ("gpl-3", "published", "gnu general public licen[sc]e as published by the free software foundation either version 3"),
    ("lgpl-2.1", "published", "gnu lesser general public licen[sc]e as published by the free software foundation either version 2 1"),
    ("lgpl-3", "published", "gnu lesser general public licen[sc]e as published by the free software foundation either version 3"),
)

# Forms in which a license is stated: priority from 1 (named) to 4 (declared), a part of a
# word that the form holds besides the license, and the pattern.
UNDER = (
    "(licen[sc]ed|released|distributed|available|provided|published|covered|redistribute it)( and or modify it)? "
    "under( the terms of)?( the)?( conditions of the)? "
)
FORMS = (
    (4, "licen", "spdx license identifier {id}"),
    (3, "under", UNDER + "{name}"),
    (3, "under", UNDER + "{id}( licen[sc]e)?"),
    (2, "licen", "(licen[sc]es?( is| are)?|opensource org licenses|spdx org licenses|creativecommons org licenses) {id}"),
    (1, "", "{name}"),
)

FINDING = "struct<first:int, last:int, label:string, priority:int>"
TOP = 4


def _numbered(pattern: str) -> str:
    """A pattern over numbered words: every word is followed by `@`, its number and a space."""
    return r"(?<![^ ])" + f"(?:{pattern})".replace(" ?", "\0").replace(" ", "@[0-9]+ ").replace("\0", "") + "@[0-9]+ "


def _signature(label: str, priority: int, context: str, keyword: str, pattern: str) -> dict:
    return {"label": label, "priority": priority, "context": context, "keyword": keyword, "pattern": _numbered(pattern)}


def rules() -> list[dict]:
    """All signatures, a rule for each license and form. What a rule finds holds both its
    context and its keyword; a keyword that ends in `@` ends a word."""
    found = []
    for priority, context, form in FORMS:
        for label, (keyword, name, spdx) in LICENSES.items():
            always = re.sub(r"\([^()]*\)\?", "", name)
            if "{id}" in form:
                found.append(_signature(label, priority, context, keyword if keyword in spdx else spdx.split()[0] + "@", form.format(id=spdx)))
            else:
                needed = context or ("licen" if "licen" in always else "")
                found.append(_signature(label, priority, needed, keyword, form.format(name=name)))
    for label, keyword, name in SHORT_NAMES:
        found += [_signature(label, 3, "under", keyword, UNDER + name), _signature(label, 1, "", keyword, name)]
    return found + [_signature(label, TOP, "", keyword, pattern) for label, keyword, pattern in WORDINGS]


def phrases() -> list[dict]:
    """The base phrases as signatures."""
    return [_signature(label, TOP, "", phrase.split()[0] + "@", phrase) for phrase, label in BASE_PHRASES.items()]


def _may_match(text: Column) -> Column:
    """Whether a text holds the context and keyword of some signature, or a base phrase."""
    keywords: dict[str, set[str]] = {"": {"[^a-z0-9]+".join(p.split()) for p in BASE_PHRASES}}
    for r in rules():
        whole = re.sub("(.+)@", r"(?<![a-z0-9])\1(?![a-z0-9])", r["keyword"])
        keywords.setdefault(r["context"], set()).add(whole)
    return reduce(or_, (text.rlike(f"(?i){c}") & text.rlike("(?i)" + "|".join(sorted(k))) for c, k in keywords.items()))


def word_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(WORD)).cast("long")


def numbered_words(text: Column) -> Column:
    """Words in lower case (A-Z only), each followed by `@`, its number from 0 and a space;
    an empty string for texts that no rule can match."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate(text, upper, upper.lower()), F.lit(WORD), F.lit(0))
    numbered = F.transform(words, lambda w, i: F.concat(w, F.lit("@"), i.cast("string"), F.lit(" ")))
    return F.when(_may_match(text), F.array_join(numbered, "")).otherwise("")


def _findings(numbered: Column, signatures: list[dict]) -> Column:
    table = F.from_json(F.lit(json.dumps(signatures)), "array<struct<label:string, priority:int, context:string, keyword:string, pattern:string>>")

    def search(rule):
        return F.transform(
            F.regexp_extract_all(numbered, rule["pattern"], F.lit(0)),
            lambda m: F.struct(
                F.regexp_extract(m, "@([0-9]+) ", 1).cast("int").alias("first"),
                F.regexp_extract(m, "@([0-9]+) $", 1).cast("int").alias("last"),
                rule["label"].alias("label"), rule["priority"].alias("priority"),
            ),
        )

    def needed(rule):
        return F.contains(numbered, rule["keyword"]) & F.contains(numbered, rule["context"])

    return F.flatten(F.transform(F.filter(table, needed), search))


def base_findings(numbered: Column) -> Column:
    """Where the base phrases stand: an array of first and last word, label and priority."""
    return F.when(numbered == "", F.array().cast(f"array<{FINDING}>")).otherwise(_findings(numbered, phrases()))


def findings(numbered: Column) -> Column:
    """What the rules find, without what lies in a finding of the same or a higher priority.

    In order of their first word, longest first, a finding is covered if an earlier one of
    enough priority reaches as far; `reach[p]` is how far those above priority p got. Of
    findings for the same words, the one with the higher priority stays, then the one whose
    label comes first."""
    found = F.array_sort(
        F.transform(_findings(numbered, rules()), lambda f: F.struct(
            f["first"].alias("first"), (-f["last"]).alias("back"), (-f["priority"]).alias("rank"), f["label"].alias("label")))
    )
    none = F.array().cast(f"array<{FINDING}>")

    def step(state, f):
        covered = F.element_at(state["reach"], -f["rank"]) >= -f["back"]
        kept = F.struct(f["first"].alias("first"), (-f["back"]).alias("last"), f["label"].alias("label"), (-f["rank"]).alias("priority"))
        reach = F.transform(state["reach"], lambda r, i: F.when(i < -f["rank"], F.greatest(r, -f["back"])).otherwise(r))
        return F.struct(reach.alias("reach"), F.when(covered, state["kept"]).otherwise(F.concat(state["kept"], F.array(kept))).alias("kept"))

    start = F.struct(F.array_repeat(F.lit(-1), TOP).alias("reach"), none.alias("kept"))
    return F.when(numbered == "", none).otherwise(F.aggregate(found, start, step, lambda s: s["kept"]))
