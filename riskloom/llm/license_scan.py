"""Licence notices in texts, found through the rare words they hold at known distances.

Each licence notice has a template. Of its words that occur at all, those in the fewest documents (the highest
inverse document frequency) are indexed with their positions; they are so many that no notice worth a label can
lack too many of them, whatever else the table holds. A text is looked up by these words:
each hit says where the template would have to begin, and two hits of different words that agree make a
match worth checking. It counts if the template's mandatory key phrase stands within it and at least
``MATCH_SHARE`` of the template's words are in their places, give or take ``SLACK`` words, so that a word more
or less does not lose what follows it.

Names of licences are also found as plain phrases, wherever their words stand one after the other.

Everything is built-in Spark expressions over one row at a time: one aggregation for the document counts
of some hundred template words, and no shuffle of texts. Odd input: null and empty texts have no words,
empty label lists, a score of 0 and null places; repeated rows are scanned alike, one by one; an empty
table gives an empty result; only ``doc_id`` and ``text`` are read, whatever other columns there are.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCH_SHARE = 0.7
SLACK = 2
PHRASE_SCORE = 0.5


@dataclass(frozen=True)
class Template:
    """A licence notice: its label, its lower-case words and the phrase it must hold."""

    label: str
    text: str
    key_phrase: str


# Openings of common licence notices.
TEMPLATES = (
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    Template("mit", "released under the mit license", "mit license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "gnu general public license"),
    Template("gpl", "this work is licensed under the gnu general public license version 3", "gnu general public license"),
    Template("lgpl", "licensed under the gnu lesser general public license", "lesser general public"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license", "mozilla public license"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    Template("unlicense", "this is free and unencumbered software released into the public domain", "unencumbered software"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license", "commons attribution"),
    Template("cc-by-nc", "licensed under cc by nc 4 0", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa 4 0", "cc by sa"),
    Template("all-rights-reserved", "all rights reserved", "all rights reserved"),
)

# Names that count wherever their words stand one after the other, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


def with_words(documents: DataFrame) -> DataFrame:
    """``doc_id``, the words of the text in lower case, and the same joined by spaces.

    Words are runs of ASCII letters, digits and characters beyond ASCII.
    """
    clean = F.regexp_replace(F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " ")
    joined = documents.select("doc_id", F.trim(clean).alias("joined"))
    none = F.array().cast("array<string>")
    words = F.when(F.col("joined") == "", none).otherwise(F.split("joined", " "))
    return joined.select("doc_id", words.alias("words"), F.concat(F.lit(" "), "joined", F.lit(" ")).alias("joined"))


def anchors(rows: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> list[tuple[str, int, int]]:
    """The index: word, number of its template and position, for the rarest words of each template.

    The counts cover every document. There is one per template word, however large the table is.
    """
    vocabulary = sorted({word for t in templates for word in t.text.split()})
    found = rows.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    frequency = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    index = []
    for number, template in enumerate(templates):
        words = template.text.split()
        # However the words are picked, a notice with enough of them in place has two or more on one side of a gap.
        enough = int((1 - MATCH_SHARE) * len(words)) + 3
        rare = sorted({w for w in words if w in frequency}, key=lambda w: (frequency[w], w))[:enough]
        index += [(word, number, position) for position, word in enumerate(words) if word in rare]
    return index


def _phrase_places(phrase: str) -> Column:
    """Word positions at which a phrase begins."""
    first, *rest = phrase.split()

    def begins(at: Column) -> Column:
        here = F.get("words", at) == first
        for i, word in enumerate(rest, 1):
            here &= F.get("words", at + i) == word
        return here

    places = F.filter(F.sequence(F.lit(0), F.size("words") - 1), begins)
    # Most texts lack the phrase, which a search of the joined words tells at once.
    return F.when(F.contains("joined", F.lit(f" {phrase} ")), places).otherwise(F.array().cast("array<int>"))


def _matches(index: list[tuple[str, int, int]], templates: tuple[Template, ...]) -> tuple[Column, Column]:
    """Where templates would begin by their anchors, and those (from column ``begins``) that hold good."""
    vocabulary = sorted({word for word, _, _ in index})
    postings = F.array(
        *(F.struct(F.lit(w).alias("word"), F.lit(t).alias("template"), F.lit(p).alias("position")) for w, t, p in index)
    ).cast("array<struct<word:string,template:int,position:int>>")
    table = F.array(
        *(
            F.struct(
                F.lit(t.label).alias("label"),
                F.array(*map(F.lit, t.text.split())).alias("words"),
                F.lit(f" {t.key_phrase} ").alias("key_phrase"),
            )
            for t in templates
        )
    )
    placed = F.transform("words", lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    hits = F.filter(placed, lambda x: x["word"].isin(vocabulary))
    begins = F.flatten(
        F.transform(
            hits,
            lambda x: F.transform(
                F.filter(postings, lambda p: p["word"] == x["word"]),
                lambda p: F.struct(p["template"].alias("template"), (x["at"] - p["position"]).alias("begin")),
            ),
        )
    )
    # Sorted, the hits that agree on a beginning are neighbours; the first of each run stands for it.
    ordered = F.array_sort(begins)

    def agreed(runs: Column) -> Column:
        return F.filter(runs, lambda x, i: (F.get(runs, i + 1) == x) & ~F.coalesce(F.get(runs, i - 1) == x, F.lit(False)))

    def checked(x: Column) -> Column:
        template = F.get(table, x["template"])

        def near(i: Column) -> Column:
            return F.array(*(F.get("words", x["begin"] + i + d) for d in range(-SLACK, SLACK + 1)))

        in_place = F.size(F.filter(template["words"], lambda w, i: F.array_contains(near(i), w)))
        length = F.size(template["words"])
        # A template that begins before the text does has lost its first words.
        first = F.greatest(x["begin"] - SLACK, F.lit(0))
        window = F.slice("words", first + 1, x["begin"] + length + SLACK - first)
        held = F.contains(F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" ")), template["key_phrase"])
        return F.struct(template["label"].alias("label"), F.when(held, in_place / length).otherwise(0.0).alias("share"))

    found = F.filter(F.transform(agreed(F.col("begins")), checked), lambda x: x["share"] >= MATCH_SHARE)
    return ordered, found


def scanned(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licence phrases and notices of every row of ``documents``.

    ``n_base`` counts all places of the phrases; ``first_word`` and ``last_word`` are the outermost of them.
    ``labels`` adds the licences whose notices were recognised. ``score`` is the largest share of a
    notice's words that are in place; a phrase alone gives ``PHRASE_SCORE``.
    """
    rows = with_words(documents)
    index = anchors(rows, templates)
    ordered, found = _matches(index, templates)
    # One search by regular expression spares most texts the look-up word by word.
    any_anchor = F.col("joined").rlike(" (" + "|".join(sorted({w for w, _, _ in index})) + ") ")
    no_hits = F.array().cast("array<struct<template:int,begin:int>>")
    places = F.struct(*(_phrase_places(phrase).alias(f"p{i}") for i, phrase in enumerate(PHRASES)))
    rows = rows.withColumn("begins", F.when(any_anchor, ordered).otherwise(no_hits)).withColumn("places", places)
    all_places = F.concat(*(F.col(f"places.p{i}") for i in range(len(PHRASES))))
    names = F.array(*(F.when(F.size(f"places.p{i}") > 0, label) for i, label in enumerate(PHRASES.values())))
    rows = rows.select(
        "doc_id",
        F.size("words").cast("long").alias("n_words"),
        all_places.alias("at"),
        F.array_sort(F.array_distinct(F.array_compact(names))).alias("base"),
        found.alias("found"),
    )
    shares = F.transform("found", lambda x: x["share"])
    return rows.select(
        "doc_id",
        "n_words",
        F.size("at").cast("long").alias("n_base"),
        F.array_min("at").cast("long").alias("first_word"),
        F.array_max("at").cast("long").alias("last_word"),
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.transform("found", lambda x: x["label"]))), ",").alias("labels"),
        F.greatest(
            F.coalesce(F.array_max(shares), F.lit(0.0)), F.when(F.size("at") > 0, PHRASE_SCORE).otherwise(0.0)
        ).alias("score"),
    )
