"""Licence scans: exact phrases, and notices found by a set-similarity join with text blocks.

A block matches a notice if it has at least ``CONTAINMENT`` of the notice's
distinct words, and the words that tell its licence from others stand in a row
as they do in the notice.  Words are ordered by how many documents have them, rarest
first.  A matching block must share one of a notice's first few words in that
order (prefix filter), so blocks and notices are joined on these; blocks that
are too short, or share the word too late in the order to reach the overlap,
are dropped before their overlap is counted.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skewlens.llm.documents import ASCII_LOWER, ASCII_UPPER

#: Phrases whose words must stand in a row, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, opening words of a standard header or short form, and a pattern of the words in it that tell the licence from others.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "apache (?:software )?licen[cs]e"),
    ("mit", "Released under the MIT License", "under (?:the |an? )?mit|mit licen[cs]e"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
     "any person obtaining a copy of (?:this|the) software and associated documentation"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
     "gnu general public licen[cs]e"),
    ("gpl-3", "licensed under the GNU General Public License, version 3",
     "gnu general public licen[cs]e (?:gpl )?(?:as published by the free software foundation )?(?:either )?version 3|version 3 of the gnu general public licen[cs]e"),
    ("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License", "gnu (?:lesser|library) general public licen[cs]e"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution and use"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
     "modify and (?:or )?distribute this software for any purpose"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public licen[cs]e"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution(?! (?:non|no ?deriv|share))"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc(?! (?:sa|nd) )"),
]
CONTAINMENT = 0.8
#: Blocks overlap by half, so a notice of up to half a block lies in one of them.
BLOCK_WORDS = 64

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> list[str]:
    return [w for w in re.split(_SEPARATORS, text.lower()) if w]


def _spaces(text: Column) -> Column:
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "), F.lit("")))


def scan(docs: DataFrame) -> DataFrame:
    """Licence labels of every document.

    Returns doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last such place, in words from 0, else null),
    base_labels, labels (those of notices too), both sorted and comma-joined,
    and score: the largest share of a notice that a matching block has, 1 where a
    phrase stands, and 0 without a match.  A null text has no words.
    """
    lower = F.translate(F.coalesce("text", F.lit("")), ASCII_UPPER, ASCII_LOWER)
    plain = docs.select("doc_id", F.trim(F.regexp_replace(lower, _SEPARATORS, " ")).alias("words"))
    matches = _matching_notices(plain)
    base = _phrases(plain)
    found = base.join(matches, base["doc_id"].eqNullSafe(matches["id"]) & (base["digest"] == matches["of"]), "left")
    base_labels = F.array_compact(F.array(*(F.when(F.col(f"places{i}") > 0, label) for i, label in enumerate(PHRASES.values()))))
    return found.select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_base").cast("long"), F.col("first_word").cast("long"), F.col("last_word").cast("long"),
        F.array_join(F.array_sort(F.array_distinct(base_labels)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base_labels, F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))


def _phrases(plain: DataFrame) -> DataFrame:
    """Places of each phrase: what stands before and after it, counted in blanks."""
    padded = plain.select("doc_id", F.xxhash64("words").alias("digest"), F.when(F.col("words") == "", 0).otherwise(_spaces(F.col("words")) + 1).alias("n_words"),
                          F.concat(F.lit(" "), "words", F.lit(" ")).alias("padded"))
    parts = padded.select("doc_id", "digest", "n_words", *(
        F.when(F.contains("padded", F.lit(f" {phrase} ")), F.split("padded", f" {phrase}(?= )")).alias(f"parts{i}") for i, phrase in enumerate(PHRASES)))
    firsts, lasts, places = [], [], []
    for i, phrase in enumerate(PHRASES):
        part = F.col(f"parts{i}")
        firsts.append(_spaces(F.element_at(part, 1)))
        lasts.append(F.col("n_words") - (_spaces(F.element_at(part, -1)) - 1) - (phrase.count(" ") + 1))
        places.append(F.coalesce(F.size(part) - 1, F.lit(0)))
    return parts.select("doc_id", "digest", "n_words", F.least(*firsts).alias("first_word"), F.greatest(*lasts).alias("last_word"),
                        sum(places, F.lit(0)).alias("n_base"), *(p.alias(f"places{i}") for i, p in enumerate(places)))


def _matching_notices(plain: DataFrame) -> DataFrame:
    """(id, of) of the documents with a matching block, the labels found and the largest containment."""
    notices = [(label, sorted(set(_words(text))), f" (?:{named}) ") for label, text, named in NOTICES]
    vocabulary = sorted({w for _, words, _ in notices for w in words})
    split = plain.select("doc_id", "words", F.split("words", " ").alias("all"))
    frequency = dict(split.select(F.explode(F.array_intersect(_texts(vocabulary), "all")).alias("word")).groupBy("word").count().collect())
    order = sorted(vocabulary, key=lambda w: (frequency.get(w, 0), w))
    index = []
    for number, (label, words, named) in enumerate(notices):
        words = sorted(words, key=order.index)
        need = math.ceil(CONTAINMENT * len(words))
        index += [(word, number, label, named, words, need, len(words) - place) for place, word in enumerate(words[:len(words) - need + 1])]
    prefixes = sorted({row[0] for row in index}, key=order.index)
    index = plain.sparkSession.createDataFrame(index, "word string, notice int, label string, named string, notice_words array<string>, need int, notice_rest int")

    step = BLOCK_WORDS // 2
    blocks = split.where(F.arrays_overlap("all", _texts(prefixes))).select(
        F.col("doc_id").alias("id"), F.xxhash64("words").alias("of"),
        F.explode(F.transform(F.transform(F.sequence(F.lit(0), F.floor((F.size("all") - 1) / step).cast("int")),
                                          lambda i: F.slice("all", i * step + 1, F.lit(BLOCK_WORDS))),
                              lambda words: F.struct(F.array_intersect(_texts(order), words).alias("block"), words.alias("in_order")))).alias("both"))
    blocks = blocks.select("id", "of", "both.block", "both.in_order")
    candidates = (blocks.select("*", F.explode(F.array_intersect("block", _texts(prefixes))).alias("word"))
                  .join(F.broadcast(index), "word")  # as many rows as the notices have prefix words
                  .where((F.size("block") >= F.col("need"))
                         & (F.least(F.size("block") - F.array_position("block", F.col("word")) + 1, "notice_rest") >= F.col("need"))))
    share = F.size(F.array_intersect("block", "notice_words")) / F.size("notice_words")
    text = F.concat(F.lit(" "), F.array_join("in_order", " "), F.lit(" "))
    return (candidates.select("id", "of", "label", share.alias("share"), F.when(share >= CONTAINMENT, F.rlike(text, F.col("named"))).alias("matches")).where("matches")
            .groupBy("id", "of").agg(F.collect_set("label").alias("found"), F.max("share").alias("share")))


def _texts(words: list[str]) -> Column:
    return F.array(*map(F.lit, words))
