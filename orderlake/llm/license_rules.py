"""License names and the signature rules built from them.

Texts are compared as lower-case words with single spaces, so 2.0 reads "2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Label, the ways its name is written (regular expressions that begin with a plain
# word), and its versions.
LICENSES = [
    ("mit", ["mit", "expat"], []),
    ("apache", ["apache software", "apache"], ["1 0", "1 1", "2 0", "2"]),
    ("gpl", ["gnu general public", "general public", "gnu gpl", "gpl"], ["1 0", "2 0", "3 0", "1", "2", "3"]),
    ("lgpl", ["gnu lesser general public", "lesser general public", "gnu library general public",
              "library general public", "gnu lgpl", "lgpl"], ["2 0", "2 1", "3 0", "2", "3"]),
    ("agpl", ["gnu affero general public", "affero general public", "gnu agpl", "agpl"], ["1 0", "3 0", "3"]),
    ("fdl", ["gnu free documentation", "free documentation", "gfdl"], ["1 1", "1 2", "1 3"]),
    ("bsd-2-clause", ["2 clause bsd", "two clause bsd", "simplified bsd", "freebsd", "bsd 2 clause"], []),
    ("bsd-3-clause", ["3 clause bsd", "three clause bsd", "new bsd", "revised bsd", "modified bsd",
                      "bsd 3 clause"], []),
    ("bsd-4-clause", ["4 clause bsd", "four clause bsd", "original bsd", "bsd 4 clause"], []),
    ("bsd", ["berkeley software distribution", "bsd"], []),
    ("mpl", ["mozilla public", "mpl"], ["1 0", "1 1", "2 0"]),
    ("epl", ["eclipse public", "epl"], ["1 0", "2 0"]),
    ("edl", ["eclipse distribution"], ["1 0"]),
    ("cddl", ["common development and distribution", "cddl"], ["1 0", "1 1"]),
    ("cpl", ["common public", "cpl"], ["1 0"]),
    ("ipl", ["ibm public", "ipl"], ["1 0"]),
    ("eupl", ["european union public", "eupl"], ["1 0", "1 1", "1 2"]),
    ("artistic", ["perl artistic", "artistic"], ["1 0", "2 0"]),
    ("boost", ["boost software", "boost", "bsl"], ["1 0"]),
    ("isc", ["internet systems consortium", "isc"], []),
    ("zlib", ["zlib libpng", "zlib"], []),
    ("unlicense", ["unlicense"], []),
    ("wtfpl", ["do what the fuck you want to public", "wtfpl"], ["2"]),
    ("cc0", ["creative commons zero", "cc0"], ["1 0"]),
    ("cc-by-nc-sa", ["creative commons attribution non ?commercial share ?alike", "cc by nc sa"],
     ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc-nd", ["creative commons attribution non ?commercial no ?deriv(?:ative)?s?", "cc by nc nd"],
     ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nc", ["creative commons attribution non ?commercial", "cc by nc"], ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-sa", ["creative commons attribution share ?alike", "cc by sa"], ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by-nd", ["creative commons attribution no ?deriv(?:ative)?s?", "cc by nd"], ["2 0", "2 5", "3 0", "4 0"]),
    ("cc-by", ["creative commons attribution", "cc by"], ["2 0", "2 5", "3 0", "4 0"]),
    ("ofl", ["sil open font", "open font", "ofl"], ["1 0", "1 1"]),
    ("psf", ["python software foundation", "psf"], ["2 0", "2"]),
    ("php", ["php"], ["3 0", "3 01"]),
    ("ruby", ["ruby"], []),
    ("postgresql", ["postgresql"], []),
    ("ncsa", ["university of illinois ncsa open source", "ncsa"], []),
    ("x11", ["x11"], []),
    ("w3c", ["w3c software notice and", "w3c"], []),
    ("openssl", ["openssl"], []),
    ("sleepycat", ["sleepycat"], []),
    ("qpl", ["q public", "qt public", "qpl"], ["1 0"]),
    ("ms-pl", ["microsoft public", "ms pl"], []),
    ("ms-rl", ["microsoft reciprocal", "ms rl"], []),
    ("apsl", ["apple public source", "apsl"], ["1 0", "1 1", "1 2", "2 0"]),
    ("afl", ["academic free", "afl"], ["1 1", "1 2", "2 0", "2 1", "3 0"]),
    ("osl", ["open software", "osl"], ["1 0", "1 1", "2 0", "2 1", "3 0"]),
    ("odbl", ["open database", "odbl"], ["1 0"]),
    ("sspl", ["server side public", "sspl"], ["1 0", "1"]),
    ("busl", ["business source", "busl"], ["1 1"]),
    ("elastic", ["elastic"], ["2 0"]),
]

# Names that mean nothing but a license, so they need no other word beside them.
UNMISTAKABLE = {
    "gpl", "gnu gpl", "lgpl", "gnu lgpl", "agpl", "gnu agpl", "gfdl", "bsd 2 clause", "2 clause bsd", "two clause bsd",
    "bsd 3 clause", "3 clause bsd", "three clause bsd", "bsd 4 clause", "4 clause bsd", "four clause bsd", "cddl", "eupl",
    "unlicense", "wtfpl", "cc0", "cc by nc sa", "cc by nc nd", "cc by nc", "cc by sa", "cc by nd", "odbl", "sspl",
}

# Typical sentences of license texts. Those that a longer one begins with come last.
SENTENCES = [
    ("boost", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ncsa", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
             " documentation files(?: the software)? to deal with the software"),
    ("ofl", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("mit", "permission is hereby granted free of charge"),
    ("x11", "except as contained in this notice the name of the x consortium shall not be used"),
    ("isc", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("postgresql", "permission to use copy modify and distribute this software and its documentation for any purpose"
                   " without fee and without a written agreement"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "redistributions of source code must retain the above copyright notice"),
    ("bsd", "redistributions in binary form must reproduce the above copyright notice"),
    ("bsd-3-clause", "neither the names? of(?: [^ ]+){1,16} may be used to endorse or promote products"),
    ("bsd-4-clause", "all advertising materials mentioning features or use of this software must display"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors"),
    ("zlib", "the origin of this software must not be misrepresented"),
    ("apache", "you may not use this file except in compliance with the license"),
    ("apache", "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    ("mpl", "this source code form is subject to the terms of the mozilla public license"),
    ("mpl", "the contents of this file are subject to the mozilla public license"),
    ("epl", "the accompanying materials are made available under the terms of the eclipse public license"),
    ("gpl", "the licenses for most software(?: and other practical works)? are designed to take away your freedom"),
    ("gpl", "the gnu general public license is a free copyleft license"),
    ("lgpl", "this license the lesser general public license applies to some specially designated software"),
    ("lgpl", "this version of the gnu lesser general public license incorporates the terms and conditions"),
    ("agpl", "the gnu affero general public license is a free copyleft license"),
    ("fdl", "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation"),
    ("artistic", "the intent of this document is to state the conditions under which a package may be copied"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "you just do what the fuck you want to"),
    ("cc0", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("openssl", "this product includes software developed by the openssl project"),
    ("php", "this product includes php software"),
    ("ms-pl", "this license governs use of the accompanying software if you use the software you accept this license"),
]

LONGEST = 32  # words that a signature can span
BEFORE = 12  # words before a signature that can tell it from other uses of its words

_VERBS = "licen[cs]ed released distributed redistributed available published provided offered covered shared".split()
_UNDER = [*(f"{verb} under" for verb in _VERBS), "under the terms of"]
# What stands before a bare name: License: X, SPDX-License-Identifier: X, licensed under X.
_NAMING = (
    r"(?:\bspdx license identifier(?:(?: [^ ]+){1,8} (?:or|and))?"
    r"|(?<!\b(?:the|this|that|a|an|any|your|our|no|of) )\blicen[cs]e|\blicen[cs]e is|\blicen[cs]ed as"
    rf"|\b(?:{'|'.join(_UNDER)})(?: the)?(?: terms(?: and conditions)? of(?: the)?)?)$"
)


class Rule(NamedTuple):
    """A signature; a lower ``priority`` is more specific and wins over what it contains.

    ``before`` is what the words before must match, if anything. A text that the rule
    matches has at least one of the phrases ``needs``.
    """

    keyword: str
    priority: int
    label: str
    pattern: str
    needs: tuple[str, ...]
    before: str = ""


def rules() -> list[Rule]:
    """All signatures: terms on later versions, a version, sentences, and names alone."""
    found = []
    for label, names, versions in LICENSES:
        for name in names:
            keyword = name.split()[0]
            named = f"^{name}(?: licen[cs]e)?"
            published = "(?: as published by the free software foundation(?: inc)?)?(?: either)?"
            for version in versions:
                exact = f"{named}{published}(?: version| v)? v?{version}"
                title = f"{label}-{version.replace(' ', '.')}"
                later = "(?: of the licen[cs]e)?(?: or at your option)? (?:or|any)(?: any)? later"
                ahead = rf"\b(?:version |v ?){version}"
                found += [
                    Rule(keyword, 1, f"{title}-or-later", f"{exact}{later}(?: version)?\\b", (name,)),
                    Rule(keyword, 1, f"{title}-only", f"{exact} only\\b", (name,)),
                    Rule(keyword, 2, title, f"{exact}\\b(?! \\d)", (name,)),
                    Rule(keyword, 1, f"{title}-or-later", f"{named}\\b", (name,), f"{ahead} or(?: any)? later(?: version)? of the$"),
                    Rule(keyword, 2, title, f"{named}\\b", (name,), f"{ahead} of the$"),
                ]
                if " " not in name + version:
                    joined = f"{name}v{version}"
                    found.append(Rule(joined, 1, f"{title}-or-later", f"^{joined}{later}(?: version)?\\b", (name,)))
                    found.append(Rule(joined, 2, title, f"^{joined}\\b", (name,)))
            if name in UNMISTAKABLE:
                found.append(Rule(keyword, 3, label, f"{named}d?\\b", (name,)))
            else:
                found.append(Rule(keyword, 3, label, f"^{name} licen[cs]ed?\\b", ("licen[cs]e",)))
                found.append(Rule(keyword, 3, label, f"^{name}\\b", ("licen[cs]e", *_UNDER), _NAMING))
    for label, sentence in SENTENCES:
        start = " ".join(sentence.partition("(")[0].split()[:4])
        found.append(Rule(sentence.split()[0], 2, label, f"^{sentence}\\b", (start,)))
    return found


def any_needed() -> str:
    """A regular expression that finds something in every text that a rule matches."""
    by_letter: dict[str, list[str]] = {}
    for phrase in sorted({phrase for rule in rules() for phrase in rule.needs}):
        by_letter.setdefault(phrase[0], []).append(phrase[1:])
    return rf"\b(?:{'|'.join(f'{first}(?:{"|".join(rest)})' for first, rest in by_letter.items())})"
