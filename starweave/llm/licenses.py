"""Finding license notices in texts by an exact set-similarity join with known templates.

A document's words are cut into overlapping blocks.  A template is found in a block
that holds a given share of the template's different words.  Words are ordered by
the number of documents that have them, rarest first, which keeps candidates few:

* prefix: a block with enough of a template's words has one of the template's
  rarest, so only blocks around such words are looked at;
* length: the block must have at least as many of all templates' words as needed;
* position: enough words must follow the shared one, in the template and the block.

What is left is compared exactly.  Templates that are phrases must also occur word
for word.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """A license text; a phrase counts only where its words stand consecutively."""

    label: str
    text: str
    phrase: bool = False


#: License names as they are written in running text.
PHRASES = (
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
)
#: Opening sentences of common licenses, and how texts state theirs.
NOTICES = (
    Template("apache-2.0", "licensed under the apache license version 2 0"),
    Template("apache-notice", "licensed under the apache license version 2 0 the license you may not use this file except in "
             "compliance with the license"),
    Template("bsd-notice", "redistribution and use in source and binary forms with or without modification are permitted "
             "provided that the following conditions are met"),
    Template("cc-by-nc", "cc by nc", True),
    Template("cc-by-notice", "this work is licensed under a creative commons attribution 4 0 international license"),
    Template("cc-by-sa", "cc by sa", True),
    Template("gpl-3.0", "this work is licensed under the gnu general public license version 3"),
    Template("gpl-notice", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
             "general public license as published by the free software foundation"),
    Template("isc-notice", "permission to use copy modify and or distribute this software for any purpose with or without fee "
             "is hereby granted"),
    Template("mit-notice", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
             "associated documentation files to deal in the software without restriction"),
    Template("mpl-notice", "this source code form is subject to the terms of the mozilla public license"),
    Template("unlicense-notice", "this is free and unencumbered software released into the public domain"),
)


def license_words(text: Column) -> Column:
    """Runs of letters, digits and characters beyond ASCII, with A to Z in lower case."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), "")


def _listed(values: list[str]) -> Column:
    return F.array(*map(F.lit, values)) if values else F.array().cast("array<string>")


def _by_rarity(docs: DataFrame, templates: list[Template], text_col: str) -> list[str]:
    """The templates' words by the number of documents that have them, rarest first."""
    known = sorted({word for template in templates for word in template.text.split()})
    shared = docs.select(F.explode(F.array_intersect(license_words(F.col(text_col)), _listed(known))).alias("word"))
    times = {row.word: row["count"] for row in shared.groupBy("word").count().collect()}
    return sorted(known, key=lambda word: (times.get(word, 0), word))


class _Sought(NamedTuple):
    label: str
    phrase: bool
    #: Words in the order of the text, and different words by rarity.
    text: list[str]
    words: list[str]
    #: How many different words a block must have.
    least: int
    #: Blocks of this template start every ``stride`` words and are twice as long, so one holds the whole notice.
    stride: int


def _sought(template: Template, order: dict[str, int], percent: int) -> _Sought:
    text = template.text.split()
    words = sorted(set(text), key=order.__getitem__)
    least = len(words) if template.phrase else -(-len(words) * percent // 100)
    return _Sought(template.label, template.phrase, text, words, least, 1 << (len(text) - 1).bit_length())


def _blocks(words: Column, stride: int, rare: list[str]) -> Column:
    """Blocks (stride, start, words) that hold a rare word."""
    places = F.array_compact(F.transform(words, lambda word, i: F.when(word.isin(rare), i)))
    starts = F.array_distinct(F.flatten(F.transform(places, lambda i: F.array(
        i - i % stride, F.greatest(i - i % stride - stride, F.lit(0))))))
    found = F.transform(starts, lambda start: F.struct(
        F.lit(stride).alias("stride"), start.alias("start"), F.slice(words, start + 1, 2 * stride).alias("words")))
    return F.when(F.arrays_overlap(words, _listed(rare)), found)


def find_licenses(docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, percent: int = 80,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """License templates in every text: (id, ``n_words``, ``found``), one row for each input row.

    ``found`` has a struct (start, label, score) for every place: for a phrase the
    number of its first word, for another template the start of the block, and the
    share of the template's different words that the block has, ``percent`` or
    more.  Null and empty texts have no words.  Templates are in lower case with
    single blanks; they are the query set and become part of the plan.
    """
    templates = [template for template in templates if template.text.split()]
    order = _by_rarity(docs, templates, text_col)
    rank = {word: i for i, word in enumerate(order)}
    sought = [_sought(template, rank, percent) for template in templates]
    words = license_words(F.col(text_col))
    rare: dict[int, set[str]] = {}
    for own in sought:
        rare.setdefault(own.stride, set()).update(own.words[:len(own.words) - own.least + 1])
    # One item without a block stands for the document, the others for its blocks.
    kind = "array<struct<stride:int,start:int,words:array<string>>>"
    items = F.concat(F.array(F.lit(None)).cast(kind), *[
        F.coalesce(_blocks(F.col("_words"), stride, sorted(own)), F.array().cast(kind)) for stride, own in sorted(rare.items())])

    rows = (docs.select(F.col(id_col).alias("_id"), F.xxhash64(id_col, text_col).alias("_row"), words.alias("_words"))
            .select("_id", "_row", F.size("_words").cast("long").alias("n_words"), F.explode(items).alias("_block")))
    held = F.array_intersect(_listed(order), F.col("_block.words"))  # the templates' words in the block, by rarity
    rows = rows.withColumn("_held", held).select("*", F.posexplode_outer("_held").alias("_from", "word"))

    index = docs.sparkSession.createDataFrame(
        [(word, i, own.label, own.phrase, own.text, own.words, own.least, own.stride) for own in sought
         for i, word in enumerate(own.words)],
        "word string, at int, label string, phrase boolean, sequence array<string>, members array<string>, least int, of int")
    after = F.least(F.size("members") - F.col("at"), F.size("_held") - F.col("_from"))
    near = rows.join(index, (rows.word == index.word) & (F.col("_block.stride") == F.col("of"))
                     & (F.size("_held") >= F.col("least")) & (after >= F.col("least")), "left")

    shared = F.size(F.array_intersect("_held", "members"))
    said = F.filter(F.sequence(F.lit(0), F.size("_block.words") - 1),
                    lambda i: F.slice("_block.words", i + 1, F.size("sequence")) == F.col("sequence"))
    places = F.transform(F.when(F.col("phrase"), said).otherwise(F.array(F.lit(0))), lambda i: F.struct(
        (F.col("_block.start") + i).cast("long").alias("start"), F.col("label").alias("label"),
        (shared / F.size("members")).alias("score")))
    return (near.groupBy("_id", "_row").agg(
        F.max("n_words").alias("n_words"), F.count(F.when(F.col("_block").isNull(), 1)).alias("_copies"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.when(shared >= F.col("least"), places))))).alias("found"))
        .select(F.col("_id").alias(id_col), "n_words", "found", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
        .drop("col"))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in ``documents``: places of the names, labels of both and the best score."""
    base = {template.label for template in PHRASES}
    found = find_licenses(spark.read.parquet(f"{root}/documents.parquet"))
    named = found.withColumn("_base", F.filter("found", lambda f: f.label.isin(base)))
    return named.select(
        "doc_id", "n_words", F.size("_base").cast("long").alias("n_base"), F.array_min("_base.start").alias("first_word"),
        F.array_max("_base.start").alias("last_word"), F.array_join(F.array_sort(F.array_distinct("_base.label")), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct("found.label")), ",").alias("labels"),
        F.coalesce(F.array_max("found.score"), F.lit(0.0)).alias("score"))
