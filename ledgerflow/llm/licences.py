"""Licence scan by ordered signature rules.

Texts are read as words in lower case, so line breaks and punctuation do not
matter. A rule is a regular expression over these words, and only runs where
one of its keys occurs. Detections are accepted by priority, then by length; one
that lies inside an accepted detection, or overlaps one of the same label, is
dropped. Base phrases are always reported.

The rules are the licences below, each in the ways in which texts refer to
one (``REFERENCES``), and the sentences by which licence texts and file headers
are known even where they do not name themselves (``SENTENCES``).
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerflow.llm.bytes import buffer, slices, words

#: Phrases whose every place counts, with their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Label, keys, and the names by which a licence goes, as a regular expression over words. Each name contains one of
#: the keys, which are divided by ``|``; a space in a key is the edge of a word, so ``gpl`` also stands for ``gplv3``.
LICENCES = [
    ("apache-1.1", "apache", r"apache(?: software)? licen[sc]e(?: version)? 1 1|apache 1 1"),
    ("apache-2", "apache", r"apache(?: software)? licen[sc]e(?: version)? 2(?: 0)?|apache 2(?: 0)?"),
    ("apache", "apache", r"apache(?: software)? licen[sc]e(?! (?:v|\d))"),
    ("gpl-2", " gpl", r"(?:gnu )?gpl ?v?(?:ersion )?2(?: 0)?(?: only| or later)?"),
    ("gpl-3", " gpl", r"(?:gnu )?gpl ?v?(?:ersion )?3(?: 0)?(?: only| or later)?"),
    ("gpl", " gpl", r"(?:gnu )?gpl(?! (?:v|\d))"),
    ("gpl-2", "general", r"gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?2(?: 0)?"),
    ("gpl-3", "general", r"gnu general public licen[sc]e(?: as published by the free software foundation)?(?: either)? v(?:ersion)? ?3(?: 0)?"),
    ("gpl", "general", r"gnu general public licen[sc]e(?! (?:v|\d|as published|either))"),
    ("lgpl-2.1", "lgpl", r"(?:gnu )?lgpl ?v?(?:ersion )?2 1(?: only| or later)?"),
    ("lgpl-3", "lgpl", r"(?:gnu )?lgpl ?v?(?:ersion )?3(?: 0)?(?: only| or later)?"),
    ("lgpl", "lgpl", r"(?:gnu )?lgpl(?! (?:v|\d))"),
    ("lgpl-2.1", "lesser", r"gnu lesser general public licen[sc]e v(?:ersion)? ?2 1"),
    ("lgpl-3", "lesser", r"gnu lesser general public licen[sc]e v(?:ersion)? ?3(?: 0)?"),
    ("lgpl", "lesser", r"gnu lesser general public licen[sc]e"),
    ("agpl-3", "agpl", r"(?:gnu )?agpl ?v?(?:ersion )?3(?: 0)?(?: only| or later)?"),
    ("agpl-3", "affero", r"gnu affero general public licen[sc]e"),
    ("bsd", " bsd ", r"bsd(?! \d)"),
    ("bsd-2-clause", "bsd", r"bsd 2 clause|simplified bsd"),
    ("bsd-3-clause", "bsd", r"bsd 3 clause|new bsd|modified bsd|revised bsd"),
    ("bsd-4-clause", "bsd", r"bsd 4 clause|original bsd"),
    ("0bsd", "bsd", r"0bsd|zero clause bsd"),
    ("mpl-1.1", " mpl ", r"mpl 1 1"),
    ("mpl-2", " mpl ", r"mpl 2(?: 0)?"),
    ("mpl-2", "mozilla", r"mozilla public licen[sc]e(?: version)? 2(?: 0)?"),
    ("epl-1", " epl ", r"epl 1(?: 0)?"),
    ("epl-2", " epl ", r"epl 2(?: 0)?"),
    ("epl", "eclipse", r"eclipse public licen[sc]e"),
    ("cddl", "cddl", r"cddl(?: 1 [01])?"),
    ("artistic-2", "artistic", r"artistic(?: licen[sc]e)? 2(?: 0)?"),
    ("bsl-1", "boost", r"boost software"),
    ("unlicense", "unlicense", r"unlicense"),
    ("wtfpl", "wtfpl", r"wtfpl"),
    ("python-2", "python|psf", r"python software foundation|psf 2 0"),
    ("ofl-1.1", " ofl ", r"(?:sil )?ofl 1 1"),
    ("ofl-1.1", "font", r"sil open font"),
    ("eupl-1.2", "eupl", r"eupl 1 2"),
    ("odbl", "odbl", r"odbl(?: 1 0)?"),
    ("odbl", "database", r"open database"),
    ("cc0", "cc0", r"cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", " cc by", r"cc by(?: \d \d)?(?! (?:nc|sa|nd)\b)"),
    ("cc-by-sa", " cc by", r"cc by sa(?: \d \d)?"),
    ("cc-by-nd", " cc by", r"cc by nd(?: \d \d)?"),
    ("cc-by-nc", " cc by", r"cc by nc(?: \d \d)?(?! (?:sa|nd)\b)"),
    ("cc-by-nc-sa", " cc by", r"cc by nc sa(?: \d \d)?"),
    ("cc-by-nc-nd", " cc by", r"cc by nc nd(?: \d \d)?"),
    ("cc-by", "commons", r"creative commons attribution(?: \d \d)?(?! (?:noncommercial|non|sharealike|share|noderiv\w*)\b)"),
    ("cc-by-sa", "commons", r"creative commons attribution share ?alike"),
    ("cc-by-nc", "commons", r"creative commons attribution non ?commercial(?! (?:share|no)\w*)"),
]

#: The same for names that are also products, institutions or ordinary words. A text must call these a licence.
NAMESAKES = [
    ("mit", " mit | expat ", r"mit|expat"),
    ("isc", " isc ", r"isc"),
    ("bsd-2-clause", "freebsd", r"freebsd"),
    ("zlib", "zlib", r"zlib(?: libpng)?"),
    ("postgresql", "postgresql", r"postgresql"),
]

#: Priority (higher wins), confidence, and how a text refers to the licence ``{}``.
REFERENCES = [
    (90, 1.0, r"spdx licen[sc]e identifier (?:{})"),
    (80, 0.95, r"(?:re)?licen[sc]ed under (?:the )?(?:terms of )?(?:the )?(?:{})(?: licen[sc]e)?"),
    (75, 0.9, r"(?:released|distributed|published|available|provided|used|shared) under (?:the )?(?:terms of )?(?:the )?(?:{})(?: licen[sc]e)?"),
    (70, 0.85, r"(?:terms|conditions|copy|text) of (?:the )?(?:{})(?: licen[sc]e)?"),
    (65, 0.8, r"licen[sc]e (?:is )?(?:the )?(?:{})"),
    (60, 0.7, r"(?:{}) licen[sc]e[sd]?"),
]

#: How a text refers to one of the namesakes. After "license", as in "License: MIT", the name must not be in small letters.
CLEAR_REFERENCES = [
    (priority, confidence, reference.replace("(?: licen[sc]e)?", " licen[sc]e") if priority < 80 else reference)
    for priority, confidence, reference in REFERENCES
]
_AS_A_NAME = 65

#: Sentences of licence texts and file headers: priority, confidence, label, keys, expression.
SENTENCES = [
    (88, 0.95, "mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software(?! and associated documentation files the software to deal with)"),
    (84, 0.9, "mit", "permission notice", r"the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software"),
    (88, 0.95, "ncsa", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with"),
    (88, 0.95, "bsl-1", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation"),
    (88, 0.95, "ofl-1.1", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    (88, 0.95, "isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted provided that"),
    (88, 0.95, "0bsd", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted the software is provided"),
    (88, 0.95, "postgresql", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    (88, 0.9, "hpnd", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any purpose(?: and)? without fee is hereby granted"),
    (82, 0.8, "bsd", "binary forms", r"redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    (86, 0.95, "bsd-2-clause", "with the distribution", r"materials provided with the distribution this software is provided"),
    (86, 0.95, "bsd-3-clause", "with the distribution", r"materials provided with the distribution (?:\w+ )?neither the names? of"),
    (86, 0.95, "bsd-3-clause", "with the distribution", r"materials provided with the distribution (?:\w+ )?the name of the author may not be used to endorse"),
    (86, 0.95, "bsd-4-clause", "advertising materials", r"all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    (86, 0.95, "apache-1.1", "end user documentation", r"the end user documentation included with the redistribution if any must include the following acknowledge?ment"),
    (88, 0.95, "apache-2", "apache org", r"apache org licenses license 2 0"),
    (84, 0.9, "apache-2", "each contributor", r"subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable"),
    (88, 1.0, "gpl-2", "general public", r"gnu general public licen[sc]e version 2 june 1991"),
    (88, 1.0, "gpl-3", "general public", r"gnu general public licen[sc]e version 3 29 june 2007"),
    (88, 1.0, "lgpl-2", "general public", r"gnu library general public licen[sc]e version 2 june 1991"),
    (88, 1.0, "lgpl-2.1", "general public", r"gnu lesser general public licen[sc]e version 2 1 february 1999"),
    (88, 1.0, "lgpl-3", "general public", r"gnu lesser general public licen[sc]e version 3 29 june 2007"),
    (88, 1.0, "agpl-3", "general public", r"gnu affero general public licen[sc]e version 3 19 november 2007"),
    (86, 0.95, "lgpl-2.1", "general public", r"gnu lesser general public licen[sc]e as published by the free software foundation(?: either)? version 2 1"),
    (86, 0.95, "lgpl-3", "general public", r"gnu lesser general public licen[sc]e as published by the free software foundation(?: either)? version 3"),
    (78, 0.8, "gpl", "general public", r"you should have received a copy of the gnu general public licen[sc]e"),
    (88, 0.95, "mpl-2", "source code form", r"this source code form is subject to the terms of the mozilla public licen[sc]e v 2 0"),
    (88, 0.95, "mpl-1.1", "mozilla", r"the contents of this file are subject to the mozilla public licen[sc]e version 1 1"),
    (88, 0.95, "epl-1", "eclipse", r"eclipse public licen[sc]e v(?:ersion)? ?1 0"),
    (88, 0.95, "epl-2", "eclipse", r"eclipse public licen[sc]e v(?:ersion)? ?2 0"),
    (88, 0.95, "cddl", "common development", r"subject to the terms of the common development and distribution licen[sc]e"),
    (88, 0.95, "unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    (88, 0.95, "zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the original software"),
    (88, 0.95, "artistic-2", "free software", r"this licen[sc]e establishes the terms under which a given free software package may be copied"),
    (88, 0.95, "artistic-1", "artistic", r"the copyright holder maintains some semblance of artistic control"),
    (88, 0.95, "python-2", "psf", r"psf is making python available to licensee on an as is basis"),
    (88, 0.95, "json", "not evil", r"the software shall be used for good not evil"),
    (88, 0.95, "cc0", "this deed", r"the person who associated a work with this deed has dedicated the work to the public domain"),
    (88, 0.95, "cc0", "creativecommons", r"creativecommons org publicdomain zero 1 0"),
    (88, 0.95, "cc-by", "creativecommons", r"creativecommons org licenses by \d \d"),
    (88, 0.95, "cc-by-sa", "creativecommons", r"creativecommons org licenses by sa \d \d"),
    (88, 0.95, "cc-by-nd", "creativecommons", r"creativecommons org licenses by nd \d \d"),
    (88, 0.95, "cc-by-nc", "creativecommons", r"creativecommons org licenses by nc \d \d"),
    (88, 0.95, "cc-by-nc-sa", "creativecommons", r"creativecommons org licenses by nc sa \d \d"),
    (88, 0.95, "cc-by-nc-nd", "creativecommons", r"creativecommons org licenses by nc nd \d \d"),
]

#: Notices that name no licence: priority, confidence, label, keys, expression.
NOTICES = [
    (50, 0.6, "all-rights-reserved", "reserved", r"all rights reserved"),
    (50, 0.6, "public-domain", "domain", r"(?:in|into|to) the public domain"),
    (50, 0.6, "proprietary", "proprietary", r"proprietary and confidential|confidential and proprietary"),
    (40, 0.4, "no-redistribution", "redistribution", r"redistribution (?:is )?(?:strictly )?prohibited"),
]


class Rule(NamedTuple):
    priority: int
    confidence: float
    label: str
    keys: tuple[bytes, ...]
    pattern: re.Pattern
    as_a_name: bool = False


class Detection(NamedTuple):
    """A licence reference over the words ``first`` to ``last``, counted from 0."""

    label: str
    first: int
    last: int
    confidence: float


def _rule(priority: int, confidence: float, label: str, keys: str, pattern: str) -> Rule:
    return Rule(priority, confidence, label, tuple(keys.encode().split(b"|")), re.compile(rf"(?<= )(?:{pattern})(?= )".encode()))


RULES = [_rule(100, 1.0, label, phrase, phrase) for phrase, label in BASE_PHRASES.items()]
N_BASE = len(RULES)
RULES += [_rule(priority, confidence, label, keys, reference.format(names))
          for priority, confidence, reference in REFERENCES for label, keys, names in LICENCES]
RULES += [_rule(priority, confidence, label, keys, reference.format(names))._replace(as_a_name=priority == _AS_A_NAME)
          for priority, confidence, reference in CLEAR_REFERENCES for label, keys, names in NAMESAKES]
RULES += [_rule(*rule) for rule in SENTENCES + NOTICES]

_KEYS = {key for rule in RULES for key in rule.keys}
#: One of these stands in every text that can match; a fast first test.
_STEMS = (b"licen", b"cc", b"under", b"reserved", b"domain", b"proprietary", b"prohibited",
          b"terms", b"conditions", b"copy", b"text", b"software", b"distribution", b"creativecommons", b"psf", b"deed")
_WORD = re.compile(rb"[0-9a-zA-Z\x80-\xff]+")


def suppress(candidates: list[tuple[int, int, int, str, float]]) -> list[Detection]:
    """The accepted detections among candidates, given as priority, first and last word, label and confidence.

    Higher priorities come first, then longer ones, then earlier ones.
    """
    accepted: list[Detection] = []
    over: dict[int, list[Detection]] = {}  # the accepted detections over each word
    for _, first, last, label, confidence in sorted(candidates, key=lambda c: (-c[0], c[1] - c[2], *c[1:])):
        span = range(first, last + 1)
        if not any(last <= d.last for d in over.get(first, ())) and not any(d.label == label for w in span for d in over.get(w, ())):
            accepted.append(Detection(label, first, last, confidence))
            for word in span:
                over.setdefault(word, []).append(accepted[-1])
    return sorted(accepted, key=lambda d: d.first)


def detect(text: str | None, rules: list[Rule] = RULES) -> tuple[list[tuple[str, int]], list[Detection]]:
    """Base phrases with their first words, and the accepted detections, in the order of the text."""
    written = _WORD.findall((text or "").encode())
    line = b" " + b" ".join(written).lower() + b" "
    present = {key for key in _KEYS if key in line}
    if not present:
        return [], []
    base, candidates = [], []
    for number, rule in enumerate(rules):
        if present.isdisjoint(rule.keys):
            continue
        at = counted = 0
        first = -1
        while match := rule.pattern.search(line, at):
            first += line.count(b" ", counted, match.start())
            counted = match.start()
            last = first + match.group().count(b" ")
            if number < N_BASE:
                base.append((rule.label, first))
            if not (rule.as_a_name and written[last].islower()):
                candidates.append((rule.priority, first, last, rule.label, rule.confidence))
            at = counted + 1  # the next place of the phrase may overlap this one
    return sorted(base, key=lambda b: b[1]), suppress(candidates)


_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()),
    ("base", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64())]))),
    ("detections", pa.list_(pa.struct([("label", pa.string()), ("first", pa.int64()), ("last", pa.int64()),
                                       ("confidence", pa.float64())]))),
])


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licence references in each whole text.

    Returns ``doc_id``, ``n_words``, ``base`` (every place of a base phrase)
    and ``detections``. A null text is empty, other columns are ignored and
    repeated rows stay.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, offsets = buffer(batch.column(1))
            count = np.bincount(words(data, offsets)[2], minlength=batch.num_rows)
            base, detections = [], []
            for text in batch.column(1).to_pylist():
                lower = (text or "").encode().lower()
                places, accepted = detect(text) if any(s in lower for s in _STEMS) else ([], [])
                base.append([{"label": label, "first": first} for label, first in places])
                detections.append([d._asdict() for d in accepted])
            columns = [batch.column(0), pa.array(count), base, detections]
            yield pa.RecordBatch.from_arrays(
                [c if isinstance(c, pa.Array) else pa.array(c, t) for c, t in zip(columns, _SCHEMA.types)], schema=_SCHEMA)

    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_words long, base array<struct<label string, first long>>, "
             "detections array<struct<label string, first long, last long, confidence double>>")
