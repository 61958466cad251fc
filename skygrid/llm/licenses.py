"""Licence statements in documents, with DataFrame expressions only.

Two searches run over every whole text.  Phrases are found where their words
stand one after another.  Licence templates are found by an exact set
similarity join: a text block matches a template when it holds a given share of
the template's distinct words.  A block is a line or, as notices wrap, a stretch of
words across lines that is little longer than the template.  Words are ordered by how many
documents hold them, rarest first, so that a block can only match a template if
it holds one of the template's few rarest words (prefix filter), has enough
words (length filter), and has enough words left after the first common one
(positional filter).
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skygrid.llm.storage import read_table, stored

#: Everything in ASCII but digits and letters; texts are in lower case by then.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrase and the label that it gives.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Usual notices of common licences, each with its label and the words that name the licence.
#: Notices differ little but for these, so a match must hold them all.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0", "apache"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted", "redistribution binary"),
    ("bsd", "Licensed under the BSD License", "bsd"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License", "creative commons attribution"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc nc"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License", "gnu general public"),
    ("gpl", "Licensed under the GNU General Public License, version 3", "gnu general public"),
    ("mit", "Released under the MIT License", "mit"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "permission granted"),
    ("reserved", "All rights reserved", "rights reserved"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla"),
]


def _words(lowered: Column) -> Column:
    """Words of a lower-case text; the first and last entry may be empty."""
    return F.split(lowered, SEPARATORS)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)).cast("array<string>")


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[str, ...]
    naming: tuple[str, ...]
    needed: int
    span: int


def _templates(notices: list[tuple[str, str, str]], share: float) -> list[Template]:
    lists = [(label, [w for w in re.split("[^0-9a-z]+", notice.lower()) if w], naming) for label, notice, naming in notices]
    return [
        Template(label, tuple(sorted(set(words))), tuple(naming.split()), math.ceil(share * len(set(words))), math.ceil(len(words) / share))
        for label, words, naming in lists
    ]


def _places(words: Column, lowered: Column, phrase: str) -> Column:
    """Positions in ``words`` where a phrase starts."""
    parts = phrase.split()

    def starts(i: Column) -> Column:
        found = F.get(words, i) == parts[0]
        for k, part in enumerate(parts[1:], 1):
            found = found & (F.get(words, i + k) == part)
        return found

    possible = lowered.contains(max(parts, key=len))
    every = F.sequence(F.lit(0), F.size(words) - 1)
    return F.when(possible, F.filter(every, starts)).otherwise(F.array().cast("array<int>"))


def _read_texts(docs: DataFrame, phrases: dict[str, str], templates: list[Template]) -> DataFrame:
    """One pass over the texts: word counts, phrase places and, where a text has
    enough words of some template, the template words of each of its lines and
    overlapping runs of its words, one of which holds any stretch of a template's span."""
    vocabulary = _strings(sorted({w for t in templates for w in t.words}))
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.translate(text, ascii_uppercase, ascii_lowercase).alias("text"), F.xxhash64(text).alias("text_hash"),
        F.length(text).alias("text_length"),
    )
    rows = rows.withColumn("words", _words(F.col("text")))
    words = F.col("words")
    rows = rows.select(
        "doc_id", "text_hash", "text_length", "text", "words",
        F.size(words).alias("size"),
        (F.get(words, F.lit(0)) == "").cast("int").alias("lead"),
        (F.element_at(words, -1) == "").cast("int").alias("trail"),
        F.array(*[_places(words, F.col("text"), p) for p in phrases]).alias("places"),
        F.array_intersect(vocabulary, words).alias("held"),
    )
    enough = F.lit(False)
    for t in templates:
        enough = enough | (F.size(F.array_intersect("held", _strings(list(t.words)))) >= t.needed)
    lines = F.transform(F.split("text", "\n"), lambda line: F.array_intersect(vocabulary, _words(line)))
    span = max((t.span for t in templates), default=1)
    runs = F.transform(F.sequence(F.lit(1), F.size("words"), F.lit(span)), lambda at: F.slice("words", at, 2 * span))
    return rows.withColumn("lines", F.when(enough, lines)).withColumn("runs", F.when(enough, runs)).drop("text", "words")


def _index(spark: SparkSession, templates: list[Template], rank: dict[str, int]) -> DataFrame:
    """A row for each rare word of each template that a match cannot do without."""
    entries = []
    for t in templates:
        words = sorted(t.words, key=rank.get)
        for place, word in enumerate(words[: len(words) - t.needed + 1]):
            entries.append(F.struct(F.lit(word), F.lit(t.label), F.lit(place), F.lit(t.needed), F.lit(t.span), _strings(words), _strings(list(t.naming))))
    return spark.range(1).select(F.inline(F.array(*entries)).alias("word", "label", "place", "needed", "span", "template", "naming"))


def template_matches(spark: SparkSession, texts: DataFrame, templates: list[Template]) -> DataFrame:
    """Joins lines and stretches across lines with the templates that they hold.

    ``texts`` has a text's key, in ``held`` and ``lines`` the template words of the
    text and of its lines, and in ``runs`` its words in order.  Returns a row per
    distinct text with a match: its key, ``found`` (labels) and ``score`` (largest
    share of a template in a block).
    """
    frequency = texts.select(F.explode("held").alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    counted = {r["word"]: r["n"] for r in frequency.collect()}
    ordered = sorted({w for t in templates for w in t.words}, key=lambda w: (counted.get(w, 0), w))
    index = F.broadcast(_index(spark, templates, {w: i for i, w in enumerate(ordered)}))

    key = ["text_hash", "text_length"]
    whole = F.transform("lines", lambda line: F.struct(line.alias("line"), F.lit(None).cast("array<string>").alias("run")))
    wrapped = F.transform("runs", lambda run: F.struct(run.alias("line"), run.alias("run")))
    lines = texts.where("lines is not null").select(*key, F.inline(F.concat(whole, wrapped)))
    lines = lines.select(*key, F.array_intersect(_strings(ordered), "line").alias("line"), "run")
    words = lines.select(*key, "line", "run", F.posexplode("line").alias("at", "word"))
    left = F.least(F.size("template") - F.col("place"), F.size("line") - F.col("at"))
    pairs = words.join(index, "word").where((F.size("line") >= F.col("needed")) & (left >= F.col("needed")))

    def shared(block: Column | str) -> Column:
        """Template words in a block; 0 unless it names the licence."""
        named = F.size(F.array_intersect("naming", block)) == F.size("naming")
        return F.when(named, F.size(F.array_intersect("template", block))).otherwise(0)

    found = pairs.withColumn("shared", shared("line")).where("shared >= needed")
    stretches = F.transform(F.sequence(F.lit(1), F.size("run")), lambda at: shared(F.slice("run", at, F.col("span"))))
    found = found.withColumn("shared", F.when(F.col("run").isNull(), F.col("shared")).otherwise(F.array_max(stretches)))
    found = found.where("shared >= needed")
    return found.groupBy(*key).agg(
        F.collect_set("label").alias("found"), F.max(F.col("shared") / F.size("template")).alias("score")
    )


def scan_licenses(
    spark: SparkSession,
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: list[tuple[str, str, str]] = NOTICES,
    share: float = 0.8,
) -> DataFrame:
    """Licence phrases and notices of each document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    for every row ``doc_id``, ``n_words``, ``n_base`` (places of a phrase),
    ``first_word`` and ``last_word`` (smallest and largest start of a phrase in
    words from 0, else null), ``base_labels`` (of phrases), ``labels`` (of
    phrases and notices; both distinct, sorted and comma-joined) and
    ``score`` (largest share of a notice's words found in a line or a stretch
    across lines, 0 if none reaches ``share``).  A null text is treated as empty, whole texts
    are read however long they are, and repeated rows each get their result.
    """
    templates = _templates(notices, share)
    texts = stored(spark, _read_texts(docs, phrases, templates), "license-words")
    starts = F.flatten("places")
    hits = [F.when(F.size(F.get("places", F.lit(i))) > 0, label) for i, label in enumerate(phrases.values())]
    base = texts.select(
        "doc_id", "text_hash", "text_length",
        F.greatest(F.col("size") - F.col("lead") - F.col("trail"), F.lit(0)).cast("long").alias("n_words"),
        F.size(starts).cast("long").alias("n_base"),
        (F.array_min(starts) - F.col("lead")).cast("long").alias("first_word"),
        (F.array_max(starts) - F.col("lead")).cast("long").alias("last_word"),
        F.array_sort(F.array_distinct(F.array_compact(F.array(*hits)))).alias("base"),
    )
    both = base.join(template_matches(spark, texts, templates), ["text_hash", "text_length"], "left")
    every = F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))
    return both.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(every), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence scan of the whole ``documents`` table."""
    return scan_licenses(spark, read_table(spark, folder, "documents"))
