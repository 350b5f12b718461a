"""Licence statements in documents, recognised sentence by sentence.

Sentences are normalised and looked up in a table of known licence sentences; the identifiers found, in their order
in the text, are then matched against the sequences that make up each licence.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Known sentences of licences and of notices that name one, by identifier.
SENTENCES: dict[str, list[str]] = {
    "mit-name": ["MIT License", "The MIT License", "The MIT License (MIT)", "Released under the MIT License", "Licensed under the MIT License", "This project is licensed under the MIT License", "This software is licensed under the MIT License"],
    "mit-grant": [
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions'
    ],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"],
    "apache2-name": ["Apache License Version 2.0, January 2004", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/", "Licensed under the Apache License, Version 2.0", 'Licensed under the Apache License, Version 2.0 (the "License")', "Released under the Apache License 2.0"],
    "apache2-comply": ["you may not use this file except in compliance with the License"],
    "gpl3-name": ["GNU General Public License Version 3, 29 June 2007", "This work is licensed under the GNU General Public License, version 3", "Released under the GNU General Public License v3"],
    "gpl2-name": ["GNU General Public License Version 2, June 1991", "This work is licensed under the GNU General Public License, version 2", "Released under the GNU General Public License v2"],
    "gpl-redistribute": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "gpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"],
    "lgpl-terms": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"],
    "later-than-2": ["either version 2 of the License, or (at your option) any later version"],
    "later-than-2.1": ["either version 2.1 of the License, or (at your option) any later version"],
    "lgpl3-redistribute": ["you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "agpl3-redistribute": ["you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version"],
    "mpl2-notice": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "isc-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "bsd-grant": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "bsd-source": ["Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"],
    "bsd-binary": ["Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"],
    "bsd-endorse": ["Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission"],
    "rights-reserved": ["All rights reserved"],
}
# Licences, each as the sequence of identifiers that states it.
RULES: list[tuple[str, str]] = [
    ("MIT", "mit-name|mit-grant mit-notice"),
    ("Apache-2.0", "apache2-name( apache2-comply)?"),
    ("GPL-3.0", "gpl3-name"),
    ("GPL-3.0-or-later", "gpl-redistribute"),
    ("GPL-2.0", "gpl2-name"),
    ("GPL-2.0-or-later", "gpl-terms later-than-2"),
    ("LGPL-2.1-or-later", r"lgpl-terms later-than-2\.1"),
    ("LGPL-3.0-or-later", "lgpl3-redistribute"),
    ("AGPL-3.0-or-later", "agpl3-redistribute"),
    ("MPL-2.0", "mpl2-notice"),
    ("ISC", "isc-grant"),
    ("CC-BY-4.0", "cc-by"),
    ("CC-BY-SA-4.0", "cc-by-sa"),
    ("CC-BY-NC-4.0", "cc-by-nc"),
    ("BSD-3-Clause", "bsd-grant bsd-source bsd-binary bsd-endorse"),
    ("BSD-2-Clause", "bsd-grant bsd-source bsd-binary(?! bsd-endorse)"),
]
# Every known sentence has one of these, so texts without any need no closer look.
TELLTALE = "(?i)licen[cs]|permi|copyright|redistribut|rights reserved"
# How a line "SPDX-License-Identifier: ..." reads once it stands apart.
SPDX = "SPDX licence"
# White space and comment marks are first reduced, so that long runs of them take no longer to match.
REDUCED = [
    (r"[^\S\n]+", " "), (r"(?m)^ ?[/*#;%-]+", ""), (r" ?\n ?", "\n"),
    (r"(?i)spdx-license-identifier: ?([^\n]*)", f"\n\n{SPDX} $1\n\n"), (r"\n\n+", "\n\n"),
]
# Sentences end at their mark or an empty line, and may be wrapped at any word.
SENTENCE_END = r"[.!?;:]\n+|,?\n\n|[.!?;:] |[.!?;:,]$|,[ \n](?=you may not)"
# Where that gives no known sentence, lines are looked up too; one that goes on in lower case is part of the one before.
LINE_END = r",?\n(?![a-z(])"

# A sentence that names the licensor counts from behind the name, which may also end a sentence ("Example Inc. nor ...").
NAMED = "^neither the name of .* (?=nor the names of )"


def normalise(sentence: str) -> str:
    return re.sub(NAMED, "", re.sub("[^a-z0-9]+", " ", sentence.lower()).strip())


def known_sentences(sentences: dict[str, list[str]]) -> dict[str, str]:
    """Identifiers by normalised sentence; of one that texts are split within, the longest part stands for all."""
    return {
        normalise(max(re.split(SENTENCE_END, text), key=len)): name for name, texts in sentences.items() for text in texts
    }


def scan_licenses(
    docs: DataFrame, sentences: dict[str, list[str]] = SENTENCES, rules: list[tuple[str, str]] = RULES
) -> DataFrame:
    """``docs`` with ``sentences``, the identifiers found in ``text`` in order, and ``licenses``, sorted by rule.

    Sentences match whatever their letter case, punctuation and line breaks. Texts without a licence, null and empty
    ones included, have two empty lists; a repeated statement is listed each time in ``sentences`` and once in
    ``licenses``. A line "SPDX-License-Identifier" states the licence that it names, if it names one of ``rules`` only.
    Every row and column stays, except columns that already have these two names.
    """
    docs = docs.drop("sentences", "licenses")
    sentences = sentences | {f"spdx-{name}": [f"{SPDX} {name}", f"{SPDX} {name}-only"] for name, _ in rules}
    known = F.create_map(*[F.lit(x) for pair in known_sentences(sentences).items() for x in pair])
    none = F.array().cast("array<string>")

    def identifier(sentence: F.Column) -> F.Column:
        words = F.trim(F.regexp_replace(F.lower(sentence), "[^a-z0-9]+", " "))
        return F.try_element_at(known, F.regexp_replace(words, NAMED, ""))

    def identifiers(part: F.Column) -> F.Column:
        whole = identifier(part)
        return F.when(whole.isNotNull(), F.array(whole)).otherwise(F.transform(F.split(part, LINE_END), identifier))

    text = F.col("text")
    for pattern, new in REDUCED:
        text = F.regexp_replace(text, pattern, new)
    parts = F.filter(F.split(text, SENTENCE_END), lambda x: x.rlike(TELLTALE) | x.rlike(r"(?i)you\s+may\s+not"))
    found = docs.withColumn(
        "sentences", F.when(F.col("text").rlike(TELLTALE), F.array_compact(F.flatten(F.transform(parts, identifiers)))).otherwise(none)
    )
    order = F.array_join("sentences", " ")
    stated = [F.when(order.rlike(rf"(?<![\w.-])(?:spdx-{re.escape(name)}|{rule})(?![\w.-])"), F.lit(name)) for name, rule in rules]
    return found.withColumn("licenses", F.when(F.size("sentences") > 0, F.array_compact(F.array(*stated))).otherwise(none))
