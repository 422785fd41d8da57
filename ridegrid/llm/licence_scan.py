"""Find licence notices in texts by their word pairs.

A text is normalised (lower case, letters and digits only) with its lines
joined, so a notice may be wrapped over lines or stand inside a paragraph.
Licence templates are compared by the Dice coefficient over pairs of adjacent
words with every stretch of the template's size, and with every single line,
which may be somewhat shorter or longer; a repeated pair counts as often as both
sides have it.  Texts that share too few pairs with a template are dropped
early.  Only DataFrame functions are used.
"""
from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ridegrid.operators.lookup import checked_broadcast
from ridegrid.session import ensure_checkpoint_dir
from ridegrid.sources.tables import read_table

SIMILARITY = 0.8
# What tells a text and a notice that share word pairs; sizes are numbers of pairs.
NOTICE = ("doc_id", "said", "n_said", "licence", "notice", "n_notice")

# Licence (SPDX identifier) and the sentences by which texts declare it.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
)


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")


def _pairs(words: Column) -> Column:
    """The pairs of adjacent words, repeats included."""
    return F.zip_with(F.slice(words, F.lit(1), F.size(words) - 1), F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))


def _likely(docs: DataFrame, notices: DataFrame, similarity: float) -> DataFrame:
    """The texts that have enough of some notice's words; all others share too few pairs with each.

    Of n pairs a text may lack n - n * s / (2 - s), and with each of them one word.
    """
    lacking = F.col("n_notice") * (2 - 2 * similarity) / (2 - similarity) + 1e-6
    own = notices.groupBy("licence", "notice", "n_notice").agg(F.array_distinct(F.flatten(F.collect_list(F.split("pair", " ")))).alias("words"))
    wanted = own.select(F.struct("words", (F.size("words") - lacking).alias("least")).alias("wanted")).agg(F.collect_list("wanted").alias("wanted"))
    wanted = wanted.withColumn("known", F.array_distinct(F.flatten("wanted.words")))
    enough = lambda words: F.exists("wanted", lambda w: F.size(F.array_intersect(words, w["words"])) >= w["least"])
    # The words pass through a one-element array, so that they are found once and not for every notice.
    likely = F.exists(F.array(F.array_intersect(_words(F.col("text")), F.col("known"))), enough)
    return docs.join(F.broadcast(wanted), likely).select("doc_id", "text")


def _hits(docs: DataFrame, notices: DataFrame, similarity: float) -> DataFrame:
    """One row for each text and notice that share enough pairs, with the places of those pairs in ``hits``."""
    lines = F.transform(F.split("text", "\n"), lambda line: F.array_remove(_words(line), ""))
    placed = F.flatten(F.transform(lines, lambda words, i: F.transform(words, lambda w: F.struct(w.alias("word"), i.alias("line"), F.size(words).alias("size")))))
    after = F.slice("words", F.lit(2), F.size("words"))
    pair = lambda a, b: F.struct(
        F.concat_ws(" ", a["word"], b["word"]).alias("pair"), a["line"].alias("line"), F.when(a["line"] == b["line"], a["size"] - 1).alias("n_line")
    )
    texts = _likely(docs, notices, similarity).select("doc_id", F.xxhash64("text").alias("said"), placed.alias("words"))
    pairs = texts.select(
        "doc_id", "said", (F.size("words") - 1).alias("n_said"),
        F.posexplode(F.zip_with(F.slice("words", F.lit(1), F.greatest(F.lit(0), F.size("words") - 1)), after, pair)).alias("at", "found"),
    ).select("doc_id", "said", "n_said", "at", "found.*")
    # Places are collected as a set, so that a repeated row adds nothing.
    return (
        pairs.join(checked_broadcast(notices), "pair")
        .groupBy(*NOTICE)
        .agg(F.collect_set(F.struct("pair", "n_pair", "at", "line", "n_line")).alias("hits"))
        .where(F.size("hits") + 1e-6 >= F.col("n_notice") * similarity / (2 - similarity))
    )


def _alike_lines(hits: DataFrame) -> DataFrame:
    """Each line that shares pairs with a notice: its first place, size and shared pairs."""
    return (
        hits.where("n_line IS NOT NULL").groupBy(*NOTICE, "line", "n_line", "pair", "n_pair")
        .agg(F.count(F.lit(1)).alias("n_found"), F.min("at").alias("start"))
        .groupBy(*NOTICE, "line", F.col("n_line").alias("size"))
        .agg(F.min("start").alias("start"), F.sum(F.least("n_found", "n_pair")).alias("n_shared"))
    )


def _alike_stretches(hits: DataFrame) -> DataFrame:
    """Stretches of a notice's size, wherever they begin: first place, size and shared pairs.

    A pair at place x counts for the stretches that begin at most ``n_notice - 1``
    places before it, but after the ``n_pair``-th equal pair before it.  A running
    sum over the borders of these ranges gives the shared pairs of every stretch.
    """
    begins = lambda x, i: F.greatest(F.lit(0), x["at"] - F.col("n_notice") + 1, F.get("places", i - F.col("n_pair").cast("int"))["at"] + 1)
    border = lambda place, step, line: F.struct(place.alias("place"), F.lit(step).alias("step"), line.alias("line"))
    borders = lambda x, i: F.array(border(begins(x, i), 1, F.lit(None).cast("int")), border(x["at"] + 1, -1, x["line"]))
    steps = (
        hits.groupBy(*NOTICE, "pair", "n_pair").agg(F.array_sort(F.collect_list(F.struct("at", "line"))).alias("places"))
        .select(*NOTICE, F.inline(F.flatten(F.transform("places", borders))))
        .groupBy(*NOTICE, "place").agg(F.sum("step").alias("step"), F.max("line").alias("line"))
    )
    order = W.partitionBy(*NOTICE).orderBy("place")
    # Of stretches that share equally many pairs the last is taken; it begins with a shared pair, or the next ones share more.
    found = steps.select(
        *NOTICE, F.lead("line").over(order).alias("line"), (F.lead("place").over(order) - 1).alias("start"), F.sum("step").over(order).alias("n_shared")
    )
    return found.where("line IS NOT NULL").withColumn("size", F.least("n_notice", F.col("n_said") - F.col("start")))


def find_licences(
    docs: DataFrame, templates: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY
) -> DataFrame:
    """``doc_id, licence, similarity, n_lines, first_line`` for each licence declared in a document.

    ``templates`` has the columns ``licence, notice``.  Lines are counted from
    0; ``n_lines`` is the number of lines in which a notice begins.  Where
    findings overlap, the most similar one counts, of equal ones the longest,
    then the first licence by name.  Null and empty texts declare none.
    """
    notices = templates.where("notice IS NOT NULL").select("licence", _words(F.col("notice")).alias("words")).distinct().where("size(words) > 1")
    notices = notices.select("licence", (F.size("words") - 1).alias("n_notice"), F.xxhash64("words").alias("notice"), F.explode(_pairs(F.col("words"))).alias("pair"))
    notices = notices.groupBy("licence", "n_notice", "notice", "pair").agg(F.count(F.lit(1)).alias("n_pair"))

    texts = docs.select(F.col(f"`{doc_id}`").alias("doc_id"), F.col(f"`{text}`").alias("text"))
    ensure_checkpoint_dir(docs.sparkSession)
    hits = _hits(texts, notices, similarity).select(*NOTICE, F.inline("hits")).checkpoint()
    columns = [*NOTICE, "line", "start", "size", "n_shared"]
    alike = _alike_lines(hits).select(columns).union(_alike_stretches(hits).select(columns))
    alike = alike.withColumn("similarity", 2 * F.col("n_shared") / (F.col("size") + F.col("n_notice"))).where(F.col("similarity") >= similarity)
    best_first = F.struct((-F.col("similarity")).alias("order"), (-F.col("n_notice")).alias("longest"), "licence", "start", (F.col("start") + F.col("size")).alias("end"), "line")
    apart = lambda kept, x: F.forall(kept, lambda k: (k["start"] > x["end"]) | (x["start"] > k["end"]))
    chosen = F.aggregate("found", F.slice("found", 1, 0), lambda kept, x: F.when(apart(kept, x), F.concat(kept, F.array(x))).otherwise(kept))
    found = alike.groupBy("doc_id", "said").agg(F.array_sort(F.collect_set(best_first)).alias("found")).select("doc_id", "said", F.inline(chosen))
    return found.groupBy("doc_id", "licence").agg(
        F.max(-F.col("order")).alias("similarity"), F.count_distinct("said", "line").alias("n_lines"), F.min("line").alias("first_line")
    )


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences declared in the documents of ``<root>/documents``."""
    return find_licences(read_table(spark, root, "documents"), spark.createDataFrame(TEMPLATES, "licence string, notice string"))
