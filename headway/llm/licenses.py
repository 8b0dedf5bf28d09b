"""Licence scan by sentences, with DataFrame functions only.

Texts are reduced to words and borders, so that line breaks, comment signs and punctuation inside a licence
sentence don't matter. The known sentences found give a document's sequence of numbers, which is then matched
against rules: the sentences that make up a licence, in their order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Short notices, normalised: lower case, words and numbers parted by one blank. They count from border to border.
NOTICES = {
    1: "released under the mit license",
    2: "licensed under the mit license",
    5: "licensed under the apache license version 2 0",
    9: "this work is licensed under the gnu general public license version 3",
    12: "licensed under cc by nc 4 0",
    13: "licensed under cc by 4 0",
    14: "licensed under cc by sa 4 0",
    15: "this work is licensed under a creative commons attribution 4 0 international license",
    27: "this work is licensed under a creative commons attribution sharealike 4 0 international license",
    28: "this work is licensed under a creative commons attribution noncommercial 4 0 international license",
}

#: Longer licence sentences, or the part of them that never changes. They count wherever they stand.
PASSAGES = {
    3: "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    4: "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    6: "licensed under the apache license version 2 0 the license",
    7: "you may not use this file except in compliance with the license",
    8: "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied",
    10: "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    11: "free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version",
    16: "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    17: "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    18: "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    19: "this source code form is subject to the terms of the mozilla public license v 2 0",
    20: "may be used to endorse or promote products derived from this software without specific prior written permission",
    21: "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    22: "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    23: "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or at your option any later version",
    24: "free software you can redistribute it and or modify it under the terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    25: "free software you can redistribute it and or modify it under the terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or at your option any later version",
    26: "under the terms of the gnu general public license version 2 as published by the free software foundation",
}

SENTENCES = NOTICES | PASSAGES

#: Sentence numbers that identify a licence when they follow one another in this order.
RULES = [
    ("MIT", [1]), ("MIT", [2]), ("MIT", [3, 4]), ("ISC", [22]),
    ("Apache-2.0", [5]), ("Apache-2.0", [6, 7, 8]),
    ("GPL-3.0", [9]), ("GPL-3.0-or-later", [10]), ("GPL-2.0-or-later", [11]), ("GPL-2.0", [26]),
    ("LGPL-2.1-or-later", [23]), ("LGPL-3.0-or-later", [24]), ("AGPL-3.0-or-later", [25]),
    ("CC-BY-NC-4.0", [12]), ("CC-BY-NC-4.0", [28]), ("CC-BY-4.0", [13]), ("CC-BY-4.0", [15]),
    ("CC-BY-SA-4.0", [14]), ("CC-BY-SA-4.0", [27]),
    ("BSD-2-Clause", [16, 17, 18]), ("BSD-3-Clause", [16, 17, 18, 20]), ("BSD-4-Clause", [16, 17, 18, 21, 20]),
    ("MPL-2.0", [19]),
]

MAY_BE_LICENCE = "(?i)licen[cs]|permission|redistribut|copyright"
BORDER = r"""[.:;!?]["')\]”’]*(?=\s|$)|[\r\n]"""
#: Words that may introduce a short notice, and those that may follow it, within one sentence.
BEFORE_NOTICE = r"(?<=\||\|(?:this|the) (?:software|project|program|package|library|module|code|file|work) is )"
AFTER_NOTICE = r"(?=\|| see )"


def words_and_borders(text: Column) -> Column:
    """Lower-case words parted by a blank, or by `|` where a sentence or a line ends."""
    marked = F.regexp_replace(F.lower(text), BORDER, "|")
    words = F.regexp_replace(marked, r"[^\p{L}\p{N}|]+", " ")
    return F.regexp_replace(F.concat(F.lit("|"), words, F.lit("|")), r" ?\|[ |]*", "|")


def known_sentences() -> str:
    """Pattern of all known sentences in a text of words and borders; a border may part any two words."""
    notices, passages = ("|".join(text.replace(" ", "[ |]") for text in kind.values()) for kind in (NOTICES, PASSAGES))
    return f"(?<=[ |])(?:{BEFORE_NOTICE}(?:{notices}){AFTER_NOTICE}|(?:{passages})(?=[ |]))"


def rule_pattern(numbers: list[int]) -> str:
    """Pattern of a rule in a sequence like `,3,4,`: sentences that would make it a longer rule may not follow or part them."""
    more = {n for _, other in RULES if set(numbers) < set(other) for n in other} - set(numbers)
    barred = f"(?!(?:{'|'.join(map(str, sorted(more)))}),)" if more else ""
    return "," + rf",(?:{barred}\d+,)*".join(map(str, numbers)) + "," + barred


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row per document: `doc_id`, `sentences` (numbers of the licence sentences, in text order) and `licenses`.

    Borders are line breaks and `.`, `:`, `;`, `!` or `?` before a blank. Other licence sentences may stand between
    those of a rule. Null and empty texts have neither sentences nor licences.
    """
    numbers = F.create_map(*[F.lit(x) for number, text in SENTENCES.items() for x in (text, number)])
    found = F.regexp_extract_all(words_and_borders(F.col("text")), F.lit(known_sentences()), F.lit(0))
    found = F.transform(found, lambda sentence: F.element_at(numbers, F.translate(sentence, "|", " ")))
    found = docs.select("doc_id", F.when(F.col("text").rlike(MAY_BE_LICENCE), found).alias("found"))
    found = found.select("doc_id", F.coalesce("found", F.array().cast("array<int>")).alias("sentences"))
    sequence = F.concat(F.lit(","), F.array_join(F.col("sentences").cast("array<string>"), ","), F.lit(","))
    rules = [F.when(sequence.rlike(rule_pattern(numbers)), F.lit(name)) for name, numbers in RULES]
    return found.withColumn("licenses", F.array_sort(F.array_distinct(F.array_compact(F.array(*rules)))))
