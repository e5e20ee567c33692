"""Recognition of licence notices by the order of their known sentences."""

from __future__ import annotations

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands in a sentence for any one to thirty words, such as a company's name.
FREE = "<...>"

#: Licences that can be named by their SPDX identifier.
SPDX = ["MIT", "Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0-only", "GPL-2.0-or-later", "GPL-3.0-only",
        "GPL-3.0-or-later", "LGPL-2.1-only", "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPL-3.0-or-later", "AGPL-3.0-only",
        "AGPL-3.0-or-later", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", "Unlicense"]

#: Known licence sentences by identifier, as licences and notices print them.
SENTENCES = {
    "mit-name": "Released under the MIT License.",
    "mit-name-2": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                 "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                 "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                 "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                 "furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or "
                     "substantial portions of the Software.",
    "apache-2-name": "Licensed under the Apache License, Version 2.0.",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "apache-2-grant": "Licensed under the Apache License, Version 2.0 (the \"License\");",
    "apache-2-use": "you may not use this file except in compliance with the License.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions "
                  "and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                  "and the following disclaimer in the documentation and/or other materials provided with the "
                  "distribution.",
    "bsd-names": "Neither the name of <...> nor the names of its contributors may be used to endorse or promote "
                 "products derived from this software without specific prior written permission.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                 "is hereby granted, provided that the above copyright notice and this permission notice appear in "
                 "all copies.",
    "gpl-3-name": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-2-title": "GNU General Public License Version 2, June 1991",
    "gpl-2-grant": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
                   "General Public License as published by the Free Software Foundation; either version 2 of the "
                   "License, or (at your option) any later version.",
    "gpl-3-title": "GNU General Public License Version 3, 29 June 2007",
    "gpl-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                 "General Public License as published by the Free Software Foundation, either version 3 of the "
                 "License, or (at your option) any later version.",
    "lgpl-2.1-title": "GNU Lesser General Public License Version 2.1, February 1999",
    "lgpl-2.1-grant": "This library is free software; you can redistribute it and/or modify it under the terms of the "
                      "GNU Lesser General Public License as published by the Free Software Foundation; either version "
                      "2.1 of the License, or (at your option) any later version.",
    "lgpl-3-title": "GNU Lesser General Public License Version 3, 29 June 2007",
    "lgpl-3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU Lesser General Public License as published by the Free Software Foundation, either version 3 "
                    "of the License, or (at your option) any later version.",
    "agpl-3-title": "GNU Affero General Public License Version 3, 19 November 2007",
    "agpl-3-grant": "This program is free software: you can redistribute it and/or modify it under the terms of the "
                    "GNU Affero General Public License as published by the Free Software Foundation, either version 3 "
                    "of the License, or (at your option) any later version.",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "mpl-2-grant": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc0-title": "CC0 1.0 Universal",
    "cc0-waiver": "To the extent possible under law, <...> has waived all copyright and related or neighboring rights to "
                  "this work.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
    "cc-by-name": "Licensed under CC BY 4.0.",
    "cc-by-sa-name": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-name": "Licensed under CC BY-NC 4.0.",
    "cc-by-grant": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    **{f"spdx-{name}": f"SPDX-License-Identifier: {name}" for name in SPDX},
}

#: The sentences that make up a notice, in order; each rule names its licence.  The full texts of the GNU licences end
#: with a model notice, which says nothing of later versions of the program that the text comes with.
RULES = [
    ("MIT", ["mit-name"]), ("MIT", ["mit-name-2"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2-name"]), ("Apache-2.0", ["apache-2-title"]), ("Apache-2.0", ["apache-2-grant", "apache-2-use"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]), ("ISC", ["isc-grant"]),
    ("GPL-2.0-only", ["gpl-2-title"]), ("GPL-2.0-only", ["gpl-2-title", "gpl-2-grant"]), ("GPL-2.0-or-later", ["gpl-2-grant"]),
    ("GPL-3.0-only", ["gpl-3-name"]), ("GPL-3.0-only", ["gpl-3-title"]), ("GPL-3.0-only", ["gpl-3-title", "gpl-grant"]),
    ("GPL-3.0-or-later", ["gpl-grant"]),
    ("LGPL-2.1-only", ["lgpl-2.1-title"]), ("LGPL-2.1-only", ["lgpl-2.1-title", "lgpl-2.1-grant"]),
    ("LGPL-2.1-or-later", ["lgpl-2.1-grant"]), ("LGPL-3.0-only", ["lgpl-3-title"]), ("LGPL-3.0-or-later", ["lgpl-3-grant"]),
    ("AGPL-3.0-only", ["agpl-3-title"]), ("AGPL-3.0-only", ["agpl-3-title", "agpl-3-grant"]),
    ("AGPL-3.0-or-later", ["agpl-3-grant"]), ("MPL-2.0", ["mpl-2-title"]), ("MPL-2.0", ["mpl-2-grant"]),
    ("CC0-1.0", ["cc0-title"]), ("CC0-1.0", ["cc0-waiver"]), ("Unlicense", ["unlicense"]),
    ("CC-BY-4.0", ["cc-by-name"]), ("CC-BY-4.0", ["cc-by-grant"]), ("CC-BY-SA-4.0", ["cc-by-sa-name"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-name"]), *[(name, [f"spdx-{name}"]) for name in SPDX],
]

#: Where a sentence may begin or end: a line end, or white space after a stop, with the line end that follows it.
_CUT = r"[.:;](?:[\x20\x09\x0B-\x0D]+\n?|\n)|\n"


def license_notices(docs: DataFrame, sentences: dict[str, str] | None = None,
                    rules: list[tuple[str, list[str]]] | None = None,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licences whose notices a document prints.

    Sentences are compared in lower case by their letters and digits.  A known one may be wrapped over the lines of
    a paragraph, and hold a free part (:data:`FREE`).  It begins and ends at a line end, or at white space after ``.``, ``:`` or ``;``; where several
    begin, the longest counts.  The known sentences form a sequence of identifiers.  A rule applies where its
    identifiers follow each other in that sequence; where two rules start at the same one, the longer applies.

    Returns one row per input row: ``doc_id``, ``licenses`` (sorted, each once) and ``sentence_ids`` (in text
    order).  Both are empty for a text without a notice and for NULL.
    """
    sentences, rules = sentences or SENTENCES, rules or RULES
    known = F.create_map(*[F.lit(part) for name, text in sentences.items() if FREE not in text for part in (_plain(text), name)])
    free = {name: "^" + " (?:[^ ]+ )+".join(map(_plain, text.split(FREE))) + "$" for name, text in sentences.items() if FREE in text}
    # Each cut becomes a line end between two spaces, so that a blank line is two of them.
    cut = F.regexp_replace(F.concat(F.lit("\n"), F.lower(F.coalesce(docs[text_col], F.lit(""))), F.lit("\n")), _CUT, " \n ")
    words = F.regexp_replace(cut, r"[^\p{L}\p{N}\n]+", " ")
    wrapped = "|".join(_wrapped(text) for text in sorted(sentences.values(), key=lambda text: -len(_plain(text))))
    printed = F.regexp_extract_all(words, F.lit(rf"(?<=\n )(?:{wrapped})(?= \n)"), F.lit(0))

    def identifier(sentence: Column) -> Column:
        return F.coalesce(known[sentence], *[F.when(sentence.rlike(pattern), F.lit(name)) for name, pattern in free.items()])

    found = docs.select(docs[id_col].alias("doc_id"), F.transform(
        printed, lambda sentence: identifier(F.replace(sentence, F.lit("\n "), F.lit("")))).alias("sentence_ids"))
    notices = {" ".join(ids): name for name, ids in sorted(rules, key=lambda rule: -len(rule[1]))}
    licenses = F.create_map(*[F.lit(part) for pair in notices.items() for part in pair])
    listed = F.concat(F.lit(" "), F.array_join("sentence_ids", " "), F.lit(" "))
    applied = F.regexp_extract_all(listed, F.lit(rf"(?<= )(?:{'|'.join(map(regex.escape, notices))})(?= )"), F.lit(0))
    return found.select("doc_id", F.array_sort(F.array_distinct(F.transform(applied, lambda ids: licenses[ids]))).alias("licenses"),
                        "sentence_ids")


def _wrapped(sentence: str) -> str:
    """A pattern of the sentence's words, each of which may end a line, with up to thirty words for a free part."""
    space = r"(?: \n)? "
    return rf"{space}(?:[^ \n]+{space}){{1,30}}?".join(_plain(part).replace(" ", space) for part in sentence.split(FREE))


def _plain(sentence: str) -> str:
    return regex.sub(r"[^\p{L}\p{N}]+", " ", sentence.lower()).strip()
