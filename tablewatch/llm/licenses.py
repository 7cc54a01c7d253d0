"""Find licence notices: passages that contain most words of a known notice.

This is an exact set-similarity join between documents and notices. Words are ordered
by how many documents hold them, rarest first. A text that contains at least the share
``threshold`` of a notice's words must hold one of its few rarest ones (prefix filter).
In the pairs left, those words must stand close together. Every notice found counts,
unless a better one matches the same words. All steps are DataFrame operations.

Named phrases are looked for besides, word by word, wherever they stand.

Odd input: a null text has no words; notices may run over several lines; equal rows
give equal results; an empty table gives no rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Everything but digits, letters and what lies beyond ASCII parts words.
NOT_WORD = r"[\x00-/:-@\[-`{-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Phrases that name a licence by themselves.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2",
           "cc by nc": "cc-by-nc"}

#: Usual wordings of notices, by the licence they name.
NOTICES = [
    ("apache-2", "licensed under the apache license version 2 0"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("gpl-3", "this work is licensed under the gnu general public license version 3"),
    ("gpl-2", "this program is licensed under the gnu general public license version 2"),
    ("lgpl", "licensed under the gnu lesser general public license"),
    ("agpl-3", "licensed under the gnu affero general public license version 3"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("bsd", "released under the bsd license"),
    ("mpl-2", "subject to the terms of the mozilla public license version 2 0"),
    ("cc-by", "licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-sa", "licensed under a creative commons attribution sharealike 4 0 international license"),
    ("cc-by-nc", "licensed under a creative commons attribution noncommercial 4 0 international license"),
    ("proprietary", "all rights reserved no part may be reproduced without permission"),
]
THRESHOLD = 0.8
#: Words of a long line that stand farther apart don't make a notice.
LINE_WORDS = 60
#: Over line breaks, a notice may take up this many times its own words.
STRETCH = 2


def _split(text: Column) -> Column:
    """The words of ``text`` in lower case, with an empty string at either end where
    something else than a word stands there."""
    return F.split(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, -1)


def _spaced(text: Column) -> Column:
    """``text`` in lower case (A-Z) with single spaces between and around its words."""
    return F.concat(F.lit(" "), F.trim(F.translate(F.regexp_replace(
        text, NOT_WORD, " "), UPPER, LOWER)), F.lit(" "))


def _count(words: Column) -> Column:
    """Words of what :func:`_spaced` returns, or of a part of it."""
    bare = F.trim(words)
    return F.when(bare == "", 0).otherwise(
        F.length(bare) - F.length(F.translate(bare, " ", "")) + 1).cast("long")


def phrase_places(documents: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Per document: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (where the first and the last begin) and base_labels (an array)."""
    phrases = PHRASES if phrases is None else phrases
    # Spaces stay outside the match, so that neighbours can share one.
    anywhere = "|".join(f"(?<= ){phrase}(?= )" for phrase in phrases)
    longest = "|".join(sorted({max(phrase.split(), key=len) for phrase in phrases}))
    pieces, words, found = F.col("pieces"), F.col("words"), F.col("found")
    rows = documents.select(
        "doc_id", _split(F.col("text")).alias("pieces"),
        F.when(F.regexp_like("text", F.lit(f"(?i){longest}")), _spaced(F.col("text"))).alias("words"))
    rows = rows.select(
        "doc_id", "words", (F.size(pieces) - (pieces[0] == "").cast("int")
                            - ((F.size(pieces) > 1) & (F.element_at(pieces, -1) == "")).cast("int")
                            ).cast("long").alias("n_words"),
        F.when(words.isNotNull(), F.regexp_extract_all(words, F.lit(anywhere), F.lit(0))).alias("found"))
    parts = F.when(F.size(found) > 0, F.split(words, anywhere, -1))
    labels = F.create_map(*[F.lit(x) for pair in phrases.items() for x in pair])
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size(found), F.lit(0)).cast("long").alias("n_base"),
        _count(parts[0]).alias("first_word"),
        (F.col("n_words") - _count(F.element_at(parts, -1))
         - _count(F.try_element_at(found, F.lit(-1)))).alias("last_word"),
        F.coalesce(F.transform(found, lambda phrase: labels[phrase]),
                   F.array().cast("array<string>")).alias("base_labels"))


def notice_matches(documents: DataFrame, notices: list[tuple[str, str]] | None = None,
                   threshold: float = THRESHOLD, stretch: int = 0) -> DataFrame:
    """Every passage that contains at least ``threshold`` of a notice's distinct words:
    doc_id, the line it begins in (from 0), the notice's number and label, that share, and
    the places of those words in the document.

    The words stand in one line, at most LINE_WORDS apart, or on any lines within
    ``stretch`` times the notice's length."""
    notices = NOTICES if notices is None else notices
    spark = documents.sparkSession
    known = sorted({word for _, notice in notices for word in notice.split()})
    held = F.array_intersect(_split(F.col("text")), F.lit(known))
    # How many documents hold each word of a notice: as many rows as notices have words.
    counts = {row["word"]: row["n"] for row in documents.select(F.explode(held).alias("word"))
              .groupBy("word").agg(F.count("*").alias("n")).collect()}
    order = sorted(known, key=lambda word: (counts.get(word, 0), word))
    rank = {word: i for i, word in enumerate(order)}
    rows = []
    for number, (label, notice) in enumerate(notices):
        words = sorted(set(notice.split()), key=rank.get)
        least = math.ceil(threshold * len(words))
        rows += [(number, label, words, least, stretch * len(notice.split()), word)
                 for word in words[:len(words) - least + 1]]
    prefixes = spark.createDataFrame(
        rows, "notice int, label string, words array<string>, least int, reach int, word string")
    rare = F.lit(sorted({row[5] for row in rows}))
    some = (documents.where(F.arrays_overlap(_split(F.col("text")), rare))
            .select("doc_id", "text", held.alias("held")))
    common = F.array_intersect("words", "held")
    pairs = (some.select("*", F.explode(F.array_intersect("held", rare)).alias("word"))
             .join(F.broadcast(prefixes), "word")  # a few rows for each notice
             .where((F.size(common) >= F.col("least")) & (common[0] == F.col("word"))))

    lines = F.transform(F.split("text", "\n"), lambda line, number: F.transform(
        F.filter(_split(line), lambda word: word != ""),
        lambda word: F.struct(number.alias("line"), word.alias("word"))))
    places = F.transform(F.flatten(lines), lambda x, at: F.struct(
        at.alias("at"), x["line"].alias("line"), x["word"].alias("word")))
    pairs = pairs.select("doc_id", "notice", "label", "words", "least", "reach", F.filter(
        places, lambda x: F.array_contains("words", x["word"])).alias("places"))
    passages = F.transform("places", lambda first, i: F.filter(
        F.slice("places", i + 1, F.greatest(F.lit(LINE_WORDS), "reach")),
        lambda x: (x["at"] - first["at"] < F.col("reach")) | (
            (x["line"] == first["line"]) & (x["at"] - first["at"] < LINE_WORDS))))
    found = pairs.select("doc_id", "notice", "label", "words", "least", F.explode(passages).alias("passage"))
    distinct, first = F.array_distinct("passage.word"), F.col("passage")[0]
    # If its first word comes again, the passage from the next word on holds as many.
    found = found.where((F.size(distinct) >= F.col("least")) & (
        F.size(F.filter("passage.word", lambda word: word == first["word"])) == 1))
    return found.select(
        "doc_id", first["line"].alias("line"), "notice", "label", (F.size(distinct) / F.size("words")).alias("share"),
        F.transform(distinct, lambda word: F.get(
            "passage.at", F.array_position("passage.word", word).cast("int") - 1)).alias("places"))


def best_matches(matches: DataFrame) -> DataFrame:
    """The matches (doc_id, label, share) without those most of whose words belong to a
    better one: one with a larger share or, at the same share, more words."""
    words = matches.select("doc_id", "notice", "label", "share", F.col("places")[0].alias("start"), F.struct(
        "share", F.size("places").alias("n")).alias("rank"), F.explode("places").alias("place"))
    best = F.max("rank").over(Window.partitionBy("doc_id", "place"))
    return (words.withColumn("lost", (best > F.col("rank")).cast("int"))
            .groupBy("doc_id", "notice", "label", "share", "start").agg(F.avg("lost").alias("lost"))
            .where("lost <= 0.5").select("doc_id", "label", "share"))


def license_scan(documents: DataFrame) -> DataFrame:
    """Per document: the columns of :func:`phrase_places`, labels (those and the notices'
    of :func:`best_matches`) and score (1 for a phrase, else the best notice's share of words)."""
    notices = best_matches(notice_matches(documents, stretch=STRETCH)).groupBy("doc_id").agg(
        F.collect_set("label").alias("notice_labels"), F.max("share").alias("share"))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return phrase_places(documents).join(notices, "doc_id", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base_labels")).alias("base_labels"),
        joined(F.concat("base_labels", F.coalesce(
            "notice_labels", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"))
