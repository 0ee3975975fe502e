"""Licences of documents, recognised from their sentences.

Known licence sentences have identifiers; a rule is the ordered sequence of
identifiers that states a licence. A document's known sentences, in their
order, are matched against the rules; other sentences may stand between them.

Sentences are compared by their letters and digits only, in lower case, however
their lines are wrapped. Null and empty texts, and texts without a known sentence, have no row. Repeated rows and
repeated statements are reported once. A licence whose sentences are all part of
a longer one that the document states is not reported beside it.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sentences of public licence texts and notices, by identifier.
SENTENCES = {
    "mit-released": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
    "as-is": "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement.",
    "apache-licensed": "Licensed under the Apache License, Version 2.0.",
    "apache-notice": "Licensed under the Apache License, Version 2.0 (the \"License\")",
    "apache-comply": "you may not use this file except in compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at",
    "gpl2-licensed": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-licensed": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free": "This program is free software",
    "gpl-redistribute-2": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.",
    "gpl-redistribute-3": "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    "lgpl-redistribute-2.1": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "lgpl-redistribute-3": "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-4": "Licensed under CC BY 4.0.",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0.",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0.",
    "cc-by-long": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc0": "This work has been dedicated to the public domain under CC0 1.0.",
    "all-rights": "All rights reserved.",
}

#: Licence and the sentences that state it, in order.
RULES = [
    ("MIT", ["mit-released"]),
    ("MIT", ["mit-licensed"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-licensed"]),
    ("Apache-2.0", ["apache-notice", "apache-comply"]),
    ("GPL-2.0-only", ["gpl2-licensed"]),
    ("GPL-3.0-only", ["gpl3-licensed"]),
    ("GPL-2.0-or-later", ["gpl-free", "gpl-redistribute-2"]),
    ("GPL-3.0-or-later", ["gpl-free", "gpl-redistribute-3"]),
    ("LGPL-2.1-or-later", ["lgpl-redistribute-2.1"]),
    ("LGPL-3.0-or-later", ["lgpl-redistribute-3"]),
    ("ISC", ["isc-grant"]),
    ("MPL-2.0", ["mpl-2"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("CC-BY-4.0", ["cc-by-4"]),
    ("CC-BY-4.0", ["cc-by-long"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4"]),
    ("CC0-1.0", ["cc0"]),
    ("Proprietary", ["all-rights"]),
]

#: What counts only where a text states no other licence: free licences reserve rights too.
WEAKEST = "Proprietary"


#: Stands between the pieces of a text.
CUT = "¶"


def pieces(text: Column) -> Column:
    """The text's words in lower case, with a mark wherever a sentence may begin or end.

    That is after a comma, colon, semicolon or stop before white space, at an
    empty line, and at a line that begins with a capital.
    """
    marked = F.regexp_replace(text, r"(?<=[.;:,])\s+|\n\s*\n|\n(?=\p{Lu})", CUT)
    words = F.regexp_replace(F.lower(marked), rf"[^\p{{L}}\p{{N}}{CUT}]+", " ")
    return F.regexp_replace(F.concat(F.lit(CUT), words, F.lit(CUT)), f" ?{CUT} ?", CUT)


def _pattern(sentence: str) -> str:
    """A sentence from one mark to another; marks between its words do not matter, as lines are wrapped anywhere."""
    words = re.findall(r"[^\W_]+", sentence.lower())
    return f"(?<={CUT})" + f"[ {CUT}]+".join(words) + f"(?={CUT})"


def _n_marks(text: Column) -> Column:
    return F.length(text) - F.length(F.translate(text, CUT, ""))


def find_licenses(documents: DataFrame, known: dict[str, str] | None = None, rules: list[tuple[str, list[str]]] | None = None) -> DataFrame:
    """One row per document and licence it states: ``doc_id``, ``license``, ``sentence_ids``, ``place``.

    ``place`` is the number of the piece of text with which the statement begins.
    """
    known, rules = known or SENTENCES, rules or RULES
    patterns = {name: _pattern(sentence) for name, sentence in known.items()}
    # most texts lack even the longest word of every sentence, and need no closer look
    longest = {max(re.findall(r"[^\W_]+", sentence.lower()), key=len) for sentence in known.values()}
    documents = documents.where(F.col("text").rlike(f"(?iu){'|'.join(sorted(longest))}"))
    texts = documents.select("doc_id", pieces(F.col("text")).alias("text")).where(F.col("text").rlike("|".join(patterns.values())))

    def stated(rule: int, license_id: str, ids: list[str]) -> Column:
        # each sentence is looked for after the first place where those before it are complete, and never elsewhere
        in_order = r"(?s)\A" + "".join(f"(?>.*?{patterns[s]})" for s in ids)
        before = F.get(F.split("text", patterns[ids[0]], 2), F.lit(0))
        return F.when(F.col("text").rlike(in_order), F.struct(
            F.lit(license_id).alias("license"), F.array(*map(F.lit, ids)).alias("sentence_ids"), (_n_marks(before) - 1).alias("place"), F.lit(rule).alias("rule")))

    found = texts.select("doc_id", F.array_compact(F.array(*[stated(k, *rule) for k, rule in enumerate(rules)])).alias("found"))
    def part_of(x: Column, y: Column) -> Column:
        return (F.size(y["sentence_ids"]) > F.size(x["sentence_ids"])) & (F.size(F.array_except(x["sentence_ids"], y["sentence_ids"])) == 0)

    others = F.filter("found", lambda x: (x["license"] != WEAKEST) & ~F.exists("found", lambda y: part_of(x, y)))
    matched = found.select("doc_id", F.inline(F.when(F.size(others) > 0, others).otherwise(F.col("found"))))
    return matched.groupBy("doc_id", "license").agg(
        F.max_by("sentence_ids", F.struct(F.size("sentence_ids"), -F.col("rule"))).alias("sentence_ids"), F.min("place").alias("place"))
