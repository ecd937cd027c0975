"""License scans by recognising the sentences that licences are made of.

A text is cut into sentences, each is normalised (lower case, letters and digits only)
and looked up among known licence sentences.  The sequence of identifiers found this way
is then matched against ordered licence rules: a licence is present where all its
sentences follow each other, with no more than a few unknown ones (list numbers, names)
between two of them.  A longer rule wins over a shorter one at the same place.

Notices in source comments are found too: marks at the start of a line drop out, and a
line of marks only ends a sentence like a blank one.  One-line notices may follow a line
that has no full stop, so the lines of an unknown sentence are looked up one by one.

Built from Spark's own functions.  Defined results: null texts and texts without a known
sentence have no licence; a sentence repeated in a text counts each time; very long texts
cost in proportion to their length.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.tables import read_table

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
    "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.")
_NO_ENDORSEMENT = "nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

_GNU = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License{} as published by the Free Software Foundation{}"
_LATER = " either version {} of the License, or (at your option) any later version."

#: Licences that a line "SPDX-License-Identifier: ..." may name.
SPDX_IDENTIFIERS = (
    "AGPL-3.0-only", "AGPL-3.0-or-later", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "BSD-4-Clause", "BSL-1.0", "CC-BY-4.0",
    "CC-BY-NC-4.0", "CC-BY-SA-4.0", "CC0-1.0", "EPL-2.0", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only", "GPL-3.0-or-later", "ISC",
    "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "MIT", "MPL-2.0", "Unlicense", "Zlib",
)

#: Rules in order: licence identifier, and the sentences that state it.
RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("MIT", (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.")),
    ("Apache-2.0", (
        "Licensed under the Apache License, Version 2.0 (the \"License\");",
        "you may not use this file except in compliance with the License.")),
    ("Apache-2.0", ("Apache License", "Version 2.0, January 2004")),
    ("GPL-3.0-or-later", (_GNU.format("", "", "," + _LATER.format(3)),)),
    ("GPL-2.0-or-later", (_GNU.format("", "", ";" + _LATER.format(2)),)),
    ("GPL-2.0-only", (_GNU.format("", "", "; version 2 of the License."),)),
    ("GPL-2.0-only", (_GNU.format("", " version 2", "."),)),
    ("LGPL-3.0-or-later", (_GNU.format("Lesser ", "", "," + _LATER.format(3)),)),
    ("LGPL-2.1-or-later", (_GNU.format("Lesser ", "", ";" + _LATER.format("2.1")),)),
    ("AGPL-3.0-or-later", (_GNU.format("Affero ", "", "," + _LATER.format(3)),)),
    ("ISC", ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",)),
    ("ISC", ("Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",)),
    ("Unlicense", ("This is free and unencumbered software released into the public domain.",)),
    ("BSD-4-Clause", (*_BSD, "All advertising materials mentioning features or use of this software must display the following acknowledgement:", _NO_ENDORSEMENT)),
    ("BSD-3-Clause", (*_BSD, _NO_ENDORSEMENT)),
    ("BSD-2-Clause", _BSD),
    ("MPL-2.0", (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",)),
    ("MIT", ("Released under the MIT License.",)),
    ("MIT", ("Licensed under the MIT License.",)),
    ("Apache-2.0", ("Licensed under the Apache License, Version 2.0.",)),
    ("GPL-3.0-only", ("This work is licensed under the GNU General Public License, version 3.",)),
    ("CC-BY-NC-4.0", ("Licensed under CC BY-NC 4.0.",)),
    ("CC-BY-SA-4.0", ("Licensed under CC BY-SA 4.0.",)),
    ("CC-BY-4.0", ("Licensed under CC BY 4.0.",)),
    ("CC0-1.0", ("To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",)),
    ("LicenseRef-all-rights-reserved", ("All rights reserved.",)),
    *((name, (f"SPDX-License-Identifier: {name}",)) for name in SPDX_IDENTIFIERS),
)
#: Unknown sentences that may stand between two sentences of a licence.
MOST_BETWEEN = 3
#: A sentence ends at . ! ? : or ; before white space, and at a line without letters or digits.
SENTENCE_BREAK = r"(?<=[.!?:;])\s+|\n[^A-Za-z0-9\n]*\n"
#: A line that names the holder of the copyright is a sentence of its own.
COPYRIGHT_LINE = r"(?im)^([^a-z0-9\n]*(?:copyright|\(c\)|©)[ ,]+(?:\(c\)|©|[0-9])[^\n]*)\n"
#: What differs between copies of a normalised sentence: list marks, and the holder's name.
VARYING = r"^(?:[0-9a-z] (?=redistributions )|.* (?=nor the names of its contributors ))"


def normalised(sentence: str) -> str:
    return re.sub(r"[^a-z0-9]+", " ", sentence.lower()).strip()


def _sentences_of(rules) -> dict[str, int]:
    """Identifiers of the normalised sentences, where a break inside a phrase splits it too."""
    known: dict[str, int] = {}
    for _, phrases in rules:
        for phrase in phrases:
            for part in re.split(SENTENCE_BREAK, phrase):
                known.setdefault(normalised(part), len(known) + 1)
    return known


def _sequence(phrases, known: dict[str, int]) -> str:
    return "".join(f"<{known[normalised(part)]}>" for phrase in phrases for part in re.split(SENTENCE_BREAK, phrase))


def with_licenses(documents: DataFrame, rules=RULES) -> DataFrame:
    """Add ``licenses``: the identifiers found, in the order of the text, each one once."""
    known = _sentences_of(rules)
    ids = F.create_map(*[F.lit(x) for text, k in known.items() for x in (text, f"<{k}>")])

    def look_up(part: Column) -> Column:
        clean = F.trim(F.regexp_replace(F.lower(part), r"[^a-z0-9]+", " "))
        return F.try_element_at(ids, F.regexp_replace(clean, VARYING, ""))

    def line_by_line(part: Column) -> Column:
        return F.array_join(F.transform(F.split(part, r"\n"), look_up), "")

    sentences = F.split(F.regexp_replace("text", COPYRIGHT_LINE, "$1\n\n"), SENTENCE_BREAK)
    # an unknown sentence leaves a dash
    sequence = F.array_join(F.transform(sentences, lambda s: F.coalesce(look_up(s), F.regexp_replace(line_by_line(s), "^$", "-"))), "")

    patterns: dict[str, str] = {}
    for name, phrases in rules:
        patterns.setdefault(_sequence(phrases, known), name)
    longest_first = sorted(patterns, key=lambda p: -p.count("<"))
    either = F.lit("(" + "|".join(p.replace("><", f">-{{0,{MOST_BETWEEN}}}<") for p in longest_first) + ")")
    hits = F.regexp_extract_all(sequence, either, F.lit(1))
    names = F.create_map(*[F.lit(x) for pair in patterns.items() for x in pair])
    licenses = F.array_distinct(F.transform(hits, lambda h: names[F.translate(h, "-", "")]))
    return documents.drop("licenses").withColumn("licenses", F.coalesce(licenses, F.array().cast("array<string>")))


def license_scan_job(spark, data_dir):
    """Every document that states a licence, with the licences in order."""
    found = with_licenses(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.where(F.size("licenses") > 0).select("doc_id", "licenses")
