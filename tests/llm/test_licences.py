"""Licence scan: base phrases against a word-by-word search, rules, and suppression."""

import random
import re

from ledgerflow.llm import licences


def word_by_word(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(label, i) for phrase, label in licences.BASE_PHRASES.items() for i in range(len(words))
              if words[i : i + len(phrase.split())] == phrase.split()]
    return len(words), sorted(places, key=lambda p: p[1])


def test_base_phrases_and_word_counts(documents):
    rng = random.Random(9)
    bits = ["under", "the", "MIT", "License", "apache", "LICENSE,", "version", "2", "2.0", "cc", "BY-NC", "by", "nc", "é", "\n", "--",
            "Under the MIT license", "Apache License, Version 2.0"]
    texts = [None, "", "...", "éa", "İCC BY NC", "x" * 9000] + [" ".join(rng.choices(bits, k=rng.randint(1, 60))) for _ in range(300)]
    rows = licences.scan_licences(documents(list(enumerate(texts)))).collect()
    for row in rows:
        n, places = word_by_word(texts[row.doc_id])
        assert row.n_words == n
        assert [(b.label, b.first) for b in row.base] == places
        assert {b.label for b in row.base} <= {d.label for d in row.detections}


def test_rules():
    found = lambda text: [(d.label, d.first, d.last) for d in licences.detect(text)[1]]
    assert found("This file is licensed under the terms of the GNU GPL v3 or later.") == [("gpl-3", 3, 13)]
    assert found("SPDX-License-Identifier: BSD-3-Clause") == [("bsd-3-clause", 0, 5)]
    assert found("Licensed under CC BY-NC-SA 4.0") == [("cc-by-nc-sa", 0, 7), ("cc-by-nc", 2, 4)]
    assert found("All rights reserved.") == [("all-rights-reserved", 0, 2)]
    assert found("He submitted the apache story under duress.") == []
    assert len(licences.RULES) > 250


def test_everyday_references():
    found = lambda text: {d.label for d in licences.detect(text)[1]}
    assert found("Licensed under the GNU General Public License v3.0") == {"gpl-3"}
    assert found("under the terms of the GNU General Public License v2") == {"gpl-2"}
    assert found("distributed under the GNU Lesser General Public License v2.1") == {"lgpl-2.1"}
    assert found("Licensed under the LGPL") == {"lgpl"}
    assert found("Licensed under GPL") == {"gpl"}
    assert found("Released under the BSD license") == {"bsd"}
    assert found("Licensed under the Apache License") == {"apache"}
    assert found("License: MIT") == {"mit"}
    assert found("You got a copy of the PostgreSQL License") == {"postgresql"}
    for text in ("eine Open-Source-License mit Copyleft", "Download a copy of PostgreSQL", "a copy of FreeBSD", "available under FreeBSD"):
        assert found(text) == set()


def test_suppression_against_a_plain_version():
    rng = random.Random(12)
    for _ in range(500):
        candidates = [(rng.choice([50, 60, 70]), first, first + rng.randrange(6), rng.choice("abc"), 1.0)
                      for first in (rng.randrange(20) for _ in range(rng.randrange(15)))]
        accepted = []
        for _, first, last, label, _ in sorted(candidates, key=lambda c: (-c[0], c[1] - c[2], c[1], c[2], c[3])):
            inside = any(f <= first and last <= l for _, f, l in accepted)
            twice = any(label == other and f <= last and first <= l for other, f, l in accepted)
            if not inside and not twice:
                accepted.append((label, first, last))
        assert sorted((d.label, d.first, d.last) for d in licences.suppress(candidates)) == sorted(accepted)


def spellings(names):
    """Every text that a regular expression of names allows, with 1 for each digit."""
    names = re.sub(r"\(\?!(?:[^()]|\([^()]*\))*\)", "", names).replace(r"\d", "1").replace("licen[sc]e", "license").replace("[01]", "1")
    names = re.sub(r"([ v])\?", r"(?:\1)?", names)
    open_ones, done = [f"(?:{names})"], set()
    while open_ones:
        text = open_ones.pop()
        if group := re.search(r"\(\?:([^()]*)\)(\??)", text):
            choices = group[1].split("|") + [""] * bool(group[2])
            open_ones += [text[: group.start()] + choice + text[group.end() :] for choice in choices]
        else:
            done.add(text)
    return sorted(done)


def test_each_name_is_found_alone(documents):
    texts = [(label, f"Licensed under the {name}") for label, _, names in licences.LICENCES + licences.NAMESAKES for name in spellings(names)]
    assert ("gpl-3", "Licensed under the gplv3") in texts and ("mit", "Licensed under the expat") in texts
    rows = licences.scan_licences(documents([(i, text) for i, (_, text) in enumerate(texts)])).collect()
    missed = [texts[r.doc_id] for r in rows if texts[r.doc_id][0] not in {d.label for d in r.detections}]
    assert len(rows) == len(texts) and missed == []


BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met: 1. Redistributions of source code must retain the above copyright notice. 2. Redistributions
in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the
distribution. """
GRANT = "Permission is hereby granted, free of charge, to any person "
USE = "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"
HEADER = "you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, "
SENTENCES = [
    (GRANT + 'obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software', {"mit"}),
    ("The above copyright notice and this permission notice shall be included in all\n * copies or substantial portions of the Software.", {"mit"}),
    (GRANT + 'obtaining a copy of this software and associated documentation files (the "Software"), to deal with the Software', {"ncsa"}),
    (GRANT + "or organization obtaining a copy of the software and accompanying documentation covered by this license", {"bsl-1"}),
    (GRANT + "obtaining a copy of the Font Software, to use, study, copy", {"ofl-1.1"}),
    (USE + ", provided that the above copyright notice and this permission notice appear in all copies.", {"isc"}),
    (USE + '. THE SOFTWARE IS PROVIDED "AS IS"', {"0bsd"}),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and "
     "without a written agreement is hereby granted", {"postgresql"}),
    ("Permission to use, copy, modify, and distribute this software and its documentation for any purpose and without fee is "
     "hereby granted", {"hpnd"}),
    ("Redistribution and use in source and binary forms", {"bsd"}),
    (BSD + "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS", {"bsd", "bsd-2-clause"}),
    (BSD + "3. Neither the name of the copyright holder nor the names of its contributors may be used", {"bsd", "bsd-3-clause"}),
    (BSD + "3. The name of the author may not be used to endorse or promote products", {"bsd", "bsd-3-clause"}),
    (BSD + "3. All advertising materials mentioning features or use of this software must display the following acknowledgement: "
     "4. Neither the name of the University nor the names of its contributors", {"bsd", "bsd-4-clause"}),
    ("The end-user documentation included with the redistribution, if any, must include the following acknowledgment:", {"apache-1.1"}),
    ("You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", {"apache-2"}),
    ("Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, "
     "non-exclusive, no-charge, royalty-free, irrevocable copyright license", {"apache-2"}),
    ("GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991", {"gpl-2"}),
    ("GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", {"gpl-3"}),
    ("GNU LIBRARY GENERAL PUBLIC LICENSE\n Version 2, June 1991", {"lgpl-2"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 2.1, February 1999", {"lgpl-2.1"}),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007", {"lgpl-3"}),
    ("GNU AFFERO GENERAL PUBLIC LICENSE\n Version 3, 19 November 2007", {"agpl-3"}),
    (HEADER.format("General Public License") + "either version 3 of the License", {"gpl-3"}),
    (HEADER.format("Lesser General Public License") + "either version 2.1 of the License", {"lgpl-2.1", "lgpl"}),
    (HEADER.format("Lesser General Public License") + "either version 3 of the License", {"lgpl-3", "lgpl"}),
    ("You should have received a copy of the GNU General Public License along with this program.", {"gpl"}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"mpl-2"}),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1", {"mpl-1.1"}),
    ("Eclipse Public License - v 1.0", {"epl-1"}),
    ("Eclipse Public License - v 2.0", {"epl-2"}),
    ("The contents of this file are subject to the terms of the Common Development and Distribution License", {"cddl"}),
    ("This is free and unencumbered software released into the public domain.", {"unlicense"}),
    ("The origin of this software must not be misrepresented; you must not claim that you wrote the original software.", {"zlib"}),
    ("This license establishes the terms under which a given free software Package may be copied", {"artistic-2"}),
    ("such that the Copyright Holder maintains some semblance of artistic control", {"artistic-1"}),
    ('PSF is making Python available to Licensee on an "AS IS" basis.', {"python-2"}),
    ("The Software shall be used for Good, not Evil.", {"json"}),
    ("The person who associated a work with this deed has dedicated the work to the public domain", {"cc0"}),
    ("https://creativecommons.org/publicdomain/zero/1.0/", {"cc0"}),
    *((f"https://creativecommons.org/licenses/{kind}/4.0/", {f"cc-{kind}"}) for kind in ("by", "by-sa", "by-nd", "by-nc", "by-nc-sa", "by-nc-nd")),
]


def test_licence_texts_are_known_by_their_sentences(documents):
    rows = licences.scan_licences(documents([(i, text) for i, (text, _) in enumerate(SENTENCES)])).collect()
    found = {r.doc_id: {d.label for d in r.detections} for r in rows}
    assert [(t, found[i]) for i, (t, labels) in enumerate(SENTENCES) if found[i] != labels] == []


def test_contained_detections_are_dropped():
    _, detections = licences.detect("Released under the MIT license")
    assert [d.label for d in detections] == ["mit"]


def test_empty_table(documents):
    assert licences.scan_licences(documents([])).count() == 0


def test_a_long_text_full_of_references_takes_time_in_proportion():
    base, detections = licences.detect("This part is under the MIT License. " * 20_000)
    assert [first for _, first in base] == list(range(3, 7 * 20_000, 7))
    assert {(d.label, d.last - d.first) for d in detections} == {("mit", 3)} and len(detections) == 20_000
