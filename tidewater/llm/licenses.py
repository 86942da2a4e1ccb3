"""License scans by sentence rules.

A text is cut into sentences, however its lines are wrapped or commented out.
Each normalised sentence is looked up among known license sentences, and the
sequence of their identifiers is matched against an ordered list of rules, most
specific first.  What a rule explains
is taken out of the sequence before the next rule looks at it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Normalised license sentences and their identifiers; ``*`` is any holder's name.
SENTENCES = {
    "released under the mit license": "MitName",
    "licensed under the mit license": "MitName",
    "this project is licensed under the mit license": "MitName",
    "the mit license": "MitName",
    "mit license": "MitName",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions": "MitPermission",
    "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "MitNotice",
    "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement": "MitAsIs",
    "licensed under the apache license version 2.0": "Apache2Name",
    "licensed under the apache license version 2.0 the license": "Apache2Name",
    "apache license version 2.0": "Apache2Name",
    "you may not use this file except in compliance with the license": "ApacheUse",
    "you may obtain a copy of the license at": "ApacheCopy",
    "you may obtain a copy of the license at http www apache org licenses license 2.0": "ApacheCopy",
    "you may obtain a copy of the license at https www apache org licenses license 2.0": "ApacheCopy",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis without warranties or conditions of any kind either express or implied": "ApacheAsIs",
    "this work is licensed under the gnu general public license version 3": "Gpl3Name",
    "licensed under the gnu general public license version 3": "Gpl3Name",
    "this work is licensed under the gnu general public license version 2": "Gpl2Name",
    "licensed under the gnu general public license version 2": "Gpl2Name",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 3 of the license or at your option any later version": "Gpl3Later",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation either version 2 of the license or at your option any later version": "Gpl2Later",
    "this program is distributed in the hope that it will be useful but without any warranty without even the implied warranty of merchantability or fitness for a particular purpose": "GplNoWarranty",
    "see the gnu general public license for more details": "GplDetails",
    "licensed under cc by nc 4.0": "CcByNc4Name",
    "licensed under cc by 4.0": "CcBy4Name",
    "licensed under cc by sa 4.0": "CcBySa4Name",
    "this work is licensed under a creative commons attribution 4.0 international license": "CcBy4Name",
    "this work is licensed under a creative commons attribution noncommercial 4.0 international license": "CcByNc4Name",
    "this work is licensed under a creative commons attribution sharealike 4.0 international license": "CcBySa4Name",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met": "BsdUse",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "BsdSource",
    "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution": "BsdBinary",
    "neither the name of * nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission": "BsdEndorse",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies": "IscPermission",
    "this source code form is subject to the terms of the mozilla public license v 2.0": "Mpl2Name",
    "all rights reserved": "AllRights",
}

#: Licenses and the identifier sequences that show them, in matching order.
RULES = [
    ("MIT", "MitPermission MitNotice MitAsIs"),
    ("MIT", "MitPermission MitNotice"),
    ("Apache-2.0", "Apache2Name ApacheUse ApacheCopy ApacheAsIs"),
    ("Apache-2.0", "Apache2Name ApacheUse ApacheCopy"),
    ("GPL-3.0-or-later", "Gpl3Later GplNoWarranty GplDetails"),
    ("GPL-3.0-or-later", "Gpl3Later"),
    ("GPL-2.0-or-later", "Gpl2Later GplNoWarranty GplDetails"),
    ("GPL-2.0-or-later", "Gpl2Later"),
    ("BSD-3-Clause", "BsdUse BsdSource BsdBinary BsdEndorse"),
    ("BSD-2-Clause", "BsdUse BsdSource BsdBinary"),
    ("ISC", "IscPermission"),
    ("MPL-2.0", "Mpl2Name"),
    ("Apache-2.0", "Apache2Name"),
    ("GPL-3.0-only", "Gpl3Name"),
    ("GPL-2.0-only", "Gpl2Name"),
    ("MIT", "MitName"),
    ("CC-BY-NC-4.0", "CcByNc4Name"),
    ("CC-BY-SA-4.0", "CcBySa4Name"),
    ("CC-BY-4.0", "CcBy4Name"),
    ("All-rights-reserved", "AllRights"),
]

#: Words of which every license sentence has one.
CUES = "(?i)licen[cs]e|copyright|warrant|redistribut|permission|rights reserved"

UNKNOWN = "Unknown"


def known_sentence() -> str:
    """A pattern of all known sentences, longest first.

    Lines may break in them, and so may ``free software:`` or ``v. 2.0``, which
    look like sentence ends.
    """
    longest = sorted(SENTENCES, key=len, reverse=True)
    any_of = "|".join(s.replace(".", r"\.").replace("*", r"[^*]{1,100}?").replace(" ", r"[ \n~]") for s in longest)
    return rf"(?:{any_of})(?![^\n~])"


def sentence_text(text: Column) -> Column:
    """Lower-case words of a text with ``~`` between sentences.

    A sentence ends after ``. ! ? ; :`` and white space or at a line without
    words.  Other line breaks stay, as a title may have no sign at its end.
    Comment and list marks at the start of lines are left out.
    """
    steps = [
        (r"(?m)^[^\w\n]*(?:rem|dnl|[0-9a-z]{1,2}\))[ \t]", ""),
        (r"[^a-z0-9.!?;:\n]+", " "),
        (r"[.!?;:]+(?![^ \n])|\n *(?=\n)", "~"),
        (r"[!?;:]|\.(?![0-9])", " "),
        (r"[ \n]*~[ \n~]*", "~"),
        (r" *\n *", "\n"),
        (r"^ +| +$| +(?= )", ""),
    ]
    return reduce(lambda words, step: F.regexp_replace(words, *step), steps, F.lower(text))


def license_sentences(text: Column) -> Column:
    """Identifiers of the license-like sentences of a text, in order.

    A known sentence starts and ends at a sentence end or a line break and may
    have others within.  License-like sentences that are not known become
    ``Unknown``.
    """
    known = F.create_map(*[F.lit(x) for pair in SENTENCES.items() for x in pair])
    sentence = known_sentence()
    # Lines up to the next known sentence or sentence end are one sentence.
    either = rf"(?<![^\n~])(?:{sentence}|[^\n~]++(?:\n(?!{sentence})[^\n~]++)*+)"
    found = F.regexp_extract_all(sentence_text(text), F.lit(either), F.lit(0))
    cued = F.filter(F.transform(found, lambda s: F.translate(s, "\n~", "  ")), lambda s: s.rlike(CUES))

    def identifier(words: Column) -> Column:
        words = F.regexp_replace(words, "^neither the name of .+? nor ", "neither the name of * nor ")
        return F.coalesce(F.try_element_at(known, words), F.lit(UNKNOWN))

    return F.when(text.rlike(CUES), F.transform(cued, identifier)).otherwise(F.array())


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that each document's sentences state.

    ``docs`` has ``doc_id`` and ``text``.  Returns one row per input row:
    ``doc_id, licenses`` (array, in rule order), ``sentences`` (all
    identifiers in text order) and ``n_unexplained`` (license-like sentences
    that no rule explains).  Null, empty and license-free texts have empty
    arrays.
    """
    found = docs.select("doc_id", license_sentences(F.coalesce("text", F.lit(""))).alias("sentences"))
    # Each identifier has its own pair of bars, so sequences match whole ones.
    rest = F.concat(F.lit("|"), F.array_join("sentences", "||"), F.lit("|"))
    found = found.withColumn("rest", rest).withColumn("licenses", F.array().cast("array<string>"))

    def apply(rows: DataFrame, rule: tuple[str, str]) -> DataFrame:
        license_id, sequence = rule
        wanted = F.lit("|" + sequence.replace(" ", "||") + "|")
        return rows.select(
            "doc_id",
            "sentences",
            F.replace("rest", wanted, F.lit("")).alias("rest"),
            F.when(F.contains("rest", wanted), F.array_union("licenses", F.array(F.lit(license_id))))
            .otherwise(F.col("licenses"))
            .alias("licenses"),
        )

    return reduce(apply, RULES, found).select(
        "doc_id",
        "licenses",
        "sentences",
        F.size(F.filter(F.split("rest", r"\|+"), lambda s: s != "")).cast("long").alias("n_unexplained"),
    )
