"""Licences that documents state, recognised by sequences of known sentences.

A text is cut into sentences, and each is reduced to lower-case words and numbers.
A known sentence may come in several pieces, as lines wrap before capitals and marks
stand inside it.  Sentences found in ``SENTENCES`` become identifiers; ``RULES`` name the licence that a
sequence of identifiers states, with nothing unknown in between.  The longest rule that
begins at a sentence wins, and sentences inside its match begin no other.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sentences that licences and licence notices consist of, by identifier.
SENTENCES = {
    "apache-licensed": ["Licensed under the Apache License, Version 2.0.", "Licensed under the Apache License, Version 2.0 (the \"License\")."],
    "apache-header": ["Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."],
    "apache-comply": ["You may not use this file except in compliance with the License."],
    "apache-copy": ["You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0", "You may obtain a copy of the License at https://www.apache.org/licenses/LICENSE-2.0"],
    "as-is-basis": ["Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."],
    "mit-released": ["Released under the MIT License.", "Licensed under the MIT License.", "This project is licensed under the MIT License.", "The MIT License (MIT)", "MIT License"],
    "mit-grant": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"],
    "mit-notice": ["The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."],
    "gpl3-licensed": ["This work is licensed under the GNU General Public License, version 3.", "Licensed under the GNU General Public License, version 3."],
    "gpl2-licensed": ["This work is licensed under the GNU General Public License, version 2.", "Licensed under the GNU General Public License, version 2."],
    "gpl2-redistribute": ["This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."],
    "lgpl21-redistribute": ["This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version."],
    "lgpl3-redistribute": [f"This {what} is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version." for what in ("program", "library")],
    "agpl3-redistribute": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "gpl-redistribute": ["This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."],
    "cc-by": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "cc0": ["Licensed under CC0 1.0.", "To the extent possible under law, the author has waived all copyright and related rights to this work."],
    "bsd-redistribution": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"],
    "bsd-source": [f"{number}Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer." for number in ("1. ", "")],
    "bsd-binary": [f"{number}Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution." for number in ("2. ", "")],
    "bsd-names": [f"{number}Neither the name of the {holder} nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."
                  for holder in ("copyright holder", "copyright owner", "author", "University") for number in ("3. ", "")],
    "bsd-disclaimer": ["THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."],
    "isc-grant": [f"Permission to use, copy, modify, {word} distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies." for word in ("and/or", "and")],
    "0bsd-grant": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
    "epl2": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/",
             "This program and the accompanying materials are made available under the terms of the Eclipse Public License v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html"],
    "epl1": ["This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html"],
    "mpl2": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "all-rights": ["All rights reserved."],
}
#: Licence (SPDX identifier where there is one) and the sentences that state it, in order.
RULES = [
    ("Apache-2.0", ["apache-header", "apache-copy", "as-is-basis"]),
    ("Apache-2.0", ["apache-header"]),
    ("Apache-2.0", ["apache-licensed", "apache-comply", "apache-copy", "as-is-basis"]),
    ("Apache-2.0", ["apache-licensed", "apache-comply"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("MIT", ["mit-released", "mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant", "mit-notice"]),
    ("MIT", ["mit-grant"]),
    ("MIT", ["mit-released"]),
    ("GPL-3.0-or-later", ["gpl-redistribute"]),
    ("GPL-2.0-or-later", ["gpl2-redistribute"]),
    ("LGPL-2.1-or-later", ["lgpl21-redistribute"]),
    ("LGPL-3.0-or-later", ["lgpl3-redistribute"]),
    ("AGPL-3.0-or-later", ["agpl3-redistribute"]),
    ("GPL-3.0-only", ["gpl3-licensed"]),
    ("GPL-2.0-only", ["gpl2-licensed"]),
    ("CC-BY-4.0", ["cc-by"]),
    ("CC-BY-SA-4.0", ["cc-by-sa"]),
    ("CC-BY-NC-4.0", ["cc-by-nc"]),
    ("CC0-1.0", ["cc0"]),
    ("BSD-3-Clause", ["all-rights", "bsd-redistribution", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-3-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["all-rights", "bsd-redistribution", "bsd-source", "bsd-binary", "bsd-disclaimer"]),
    ("BSD-2-Clause", ["bsd-redistribution", "bsd-source", "bsd-binary", "bsd-disclaimer"]),
    ("BSD", ["all-rights", "bsd-redistribution"]),
    ("BSD", ["bsd-redistribution"]),
    ("MPL-2.0", ["mpl2"]),
    ("ISC", ["isc-grant"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense"]),
    ("EPL-2.0", ["epl2"]),
    ("EPL-1.0", ["all-rights", "epl1"]),
    ("EPL-1.0", ["epl1"]),
    ("LicenseRef-all-rights-reserved", ["all-rights"]),
]
# every licence may also be named by a line with its SPDX identifier
for _licence in sorted({licence for licence, _ in RULES}):
    SENTENCES[f"spdx-{_licence}"] = [f"SPDX-License-Identifier: {_licence}"]
    RULES.append((_licence, [f"spdx-{_licence}"]))
#: A sentence ends at a line break with a blank line or a capital after it, at a mark followed by a blank, or with the line of an SPDX identifier.
_BREAKS = r"(?<=[.:!?])[ \t\r\n]+|[\r\n]+(?<=SPDX-License-Identifier: [^\r\n]{1,80}[\r\n]{1,4})|[\r\n]+[ \t]*(?=\p{Lu})|[ \t]*\r?\n[ \t]*\r?\n\s*"
#: Every known sentence holds one of these words.
_HINTS = r"(?i)licen[sc]|permission|redistribut|copyright|reserved|as is|public domain"


def _plain(sentence: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))


def _statements(plain: list[str], known: dict[str, str], begun: set[str]) -> Iterator[tuple[str, int, int]]:
    """(licence, first piece, pieces) of each statement in a text's pieces."""
    def sentence(at: int) -> tuple[str | None, int]:
        """The longest known sentence that begins at a piece, and the piece after it."""
        said, best = "", (None, at)
        while at < len(plain):
            said, at = f"{said} {plain[at]}".strip(), at + 1
            if said in known and plain[at - 1]:
                best = known[said], at
            if said not in begun:
                break
        return best

    at = 0
    while at < len(plain):
        best = (0, "", at + 1)
        if sentence(at)[0]:
            for licence, wanted in RULES:
                end = at
                for name in wanted:
                    found, end = sentence(end)
                    if found != name:
                        break
                else:
                    if len(wanted) > best[0]:
                        best = len(wanted), licence, end
        if best[0]:
            yield best[1], at, best[2] - at
        at = best[2]


def stated_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence statement: id_col, ``licence``, ``first_sentence`` and ``sentences``.

    Sentences are counted from 0 over the whole text, a wrapped one by its pieces.  A text
    may state several licences, or one several times.  Null and empty texts state none;
    other columns are ignored.
    """
    said = [(s, name) for name, own in SENTENCES.items() for s in own]
    known = {" ".join("".join(c if c.isalnum() else " " for c in s.lower()).split()): name for s, name in said}
    begun = {s[:i] for s in known for i, c in enumerate(s) if c == " "}

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(id_, *found) for id_, plain in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) for found in _statements(plain, known, begun)]
            if rows:
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), (batch.schema.field(0).type, pa.string(), pa.int32(), pa.int32()))],
                                      ["id", "licence", "first_sentence", "sentences"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where(F.col("text").rlike(_HINTS))
    return (texts.select("id", F.transform(F.split("text", _BREAKS), _plain).alias("plain"))
            .mapInArrow(find, f"id {texts.schema['id'].dataType.simpleString()}, licence string, first_sentence int, sentences int").withColumnRenamed("id", id_col))
