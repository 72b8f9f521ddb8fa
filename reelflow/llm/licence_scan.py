"""Licences of documents, recognised from the sequence of known licence sentences they contain.

Texts are cut into sentences, which are lower-cased and reduced to letters
and digits. Each known sentence has an identifier. A rule names the
identifiers, in order, that state a licence; other sentences may stand
between them. Of the rules that match, one whose sentences are all part of a
longer match is left out.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelflow.llm.tables import documents, share_code

#: Known sentences as they stand in licence texts and notices.
SENTENCES = {
    "apache-notice": "Licensed under the Apache License, Version 2.0",
    "apache-use": "you may not use this file except in compliance with the License",
    "apache-basis": "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS",
    "mit-notice": "Released under the MIT License",
    "mit-licensed": "Licensed under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software",
    "as-is": "THE SOFTWARE IS PROVIDED \"AS IS\", WITHOUT WARRANTY OF ANY KIND",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "bsd-source": "Redistributions of source code must retain the above copyright notice",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice",
    "bsd-names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "gpl3-notice": "This work is licensed under the GNU General Public License, version 3",
    "gpl-free": "This program is free software",
    "gpl2-terms": "under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    "gpl3-terms": "under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    "cc-by-nc-4": "Licensed under CC BY-NC 4.0",
    "cc-by-4": "Licensed under CC BY 4.0",
    "cc-by-sa-4": "Licensed under CC BY-SA 4.0",
    "cc-by-4-long": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "mpl2-notice": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
#: Licence, and the sentences that state it, in order.
RULES = (
    ("Apache-2.0", ("apache-notice",)), ("Apache-2.0", ("apache-notice", "apache-use", "apache-basis")),
    ("MIT", ("mit-notice",)), ("MIT", ("mit-licensed",)), ("MIT", ("mit-grant", "mit-condition")),
    ("MIT", ("mit-grant", "mit-condition", "as-is")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("GPL-3.0-only", ("gpl3-notice",)), ("GPL-2.0-or-later", ("gpl-free", "gpl2-terms")), ("GPL-3.0-or-later", ("gpl-free", "gpl3-terms")),
    ("CC-BY-NC-4.0", ("cc-by-nc-4",)), ("CC-BY-4.0", ("cc-by-4",)), ("CC-BY-SA-4.0", ("cc-by-sa-4",)), ("CC-BY-4.0", ("cc-by-4-long",)),
    ("ISC", ("isc-grant",)), ("Unlicense", ("unlicense",)), ("MPL-2.0", ("mpl2-notice",)),
)

#: Every known sentence has one of these words; texts without them are not cut into sentences.
HINTS = re.compile(r"licen[sc]e|permi(?:ssion|tted)|copyright|warranty|redistribution|free software|software is provided|without specific prior|unencumbered", re.IGNORECASE)
_SENTENCE_END = re.compile(r"[.!?:](?=\s|$)|\n\s*\n")
_PLAIN = re.compile(r"[^\W_]+")


def _words(sentence: str) -> tuple[str, ...]:
    return tuple(_PLAIN.findall(sentence.lower()))


_KNOWN = {_words(text): name for name, text in SENTENCES.items()}
_FIRST_TWO = {words[:2]: set() for words in _KNOWN}
for _key in _KNOWN:
    _FIRST_TWO[_key[:2]].add(len(_key))


def sentence_ids(text: str | None) -> list[str]:
    """Identifiers of the known sentences in a whole text, in order.

    A known sentence also counts when others run into it without a full stop,
    as after a heading, or when it goes on with a clause of its own.
    """
    found = []
    for sentence in _SENTENCE_END.split(text) if text and HINTS.search(text) else ():
        words, at = _words(sentence), 0
        while at < len(words) - 1:
            sizes = sorted(_FIRST_TWO.get(words[at:at + 2], ()), reverse=True)
            known = next((key for n in sizes if (key := words[at:at + n]) in _KNOWN), None)
            if known:
                found.append(_KNOWN[known])
                at += len(known)
            else:
                at += 1
    return found


def licences(ids: list[str]) -> list[str]:
    """Licences whose rules match the identifiers in order, without those that a longer match contains."""
    matched = []
    for licence, rule in RULES:
        left = iter(ids)
        if all(any(x == wanted for x in left) for wanted in rule):
            matched.append((licence, set(rule)))
    return sorted({name for name, rule in matched if not any(rule < other for _, other in matched)})


def licence_columns(docs: DataFrame) -> DataFrame:
    """Add ``licence``, a struct of the licences and the sentence identifiers of every whole text.

    Both are empty for null texts and texts without a known sentence.
    """
    share_code(docs.sparkSession)

    @F.pandas_udf("licences array<string>, sentences array<string>")
    def licence(texts: pd.Series) -> pd.DataFrame:
        ids = [sentence_ids(t) for t in texts]
        return pd.DataFrame({"licences": pd.Series([licences(i) for i in ids], dtype=object), "sentences": pd.Series(ids, dtype=object)})

    return docs.withColumn("licence", licence("text"))


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences of every document: doc_id, licences and the licence sentences found."""
    return licence_columns(documents(spark, data_dir).select("doc_id", "text")).select("doc_id", "licence.*")
