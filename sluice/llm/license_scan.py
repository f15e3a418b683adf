"""Licence notices in texts by diagonal voting, in Spark's own functions only.

The hashes of all runs of three words of a text are joined to the places of such runs in the known
notices. Each hit votes for a diagonal, the difference of both places: a notice copied word for word
puts all of its votes on one, and an added or missing word moves the rest to a diagonal nearby. So
neighbouring diagonals are merged, and what they cover is checked against the notice's length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.tables import read_table

GRAM_WORDS = 3
# Diagonals at most so many words apart belong to one copy of a notice.
SLACK = 4
# The share of a notice's word runs that a copy needs, and how much longer than the notice it may be.
MIN_SHARE, MAX_STRETCH = 0.7, 1.5

# Phrases that name a licence. They count only word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)
# Sentences of common licences, which may have changed a little.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met"),
    ("gpl", "under the GNU General Public License"),
    ("lgpl", "under the GNU Lesser General Public License"),
    ("agpl", "under the GNU Affero General Public License"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced"),
)


def _words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and all other characters above ASCII, then three empty ones."""
    # lower() would turn the Kelvin sign into an ASCII letter; any other letter above ASCII takes its place.
    plain = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212A"), F.lit("é")))
    words = F.array_remove(F.split(plain, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")
    return F.concat(words, F.array(*[F.lit("")] * GRAM_WORDS))


def _word_runs(texts: DataFrame, text_col: str, place: str) -> DataFrame:
    """Every run of three words with its place. The last one is empty, and its place is the number of words."""
    rest = [c for c in texts.columns if c != text_col]
    split = texts.select(*rest, _words(F.col(text_col)).alias("_w"))
    shifted = [F.slice("_w", k + 1, F.size("_w") - GRAM_WORDS + 1).alias(f"w{k}") for k in range(GRAM_WORDS)]
    runs = split.select(*rest, F.posexplode(F.arrays_zip(*shifted)).alias(place, "_run"))
    return runs.select(*rest, place, F.xxhash64("_run.w0", "_run.w1", "_run.w2").alias("gram"),
                       F.struct("_run.w0", "_run.w1", "_run.w2").alias(f"{place}_words"))


def _templates(spark: SparkSession) -> DataFrame:
    """Places of all word runs of the known texts, a few hundred rows. The empty run, which ends every text, is
    there once, without a label."""
    known = [F.struct(F.lit(label).alias("label"), F.lit(text).alias("text"), F.lit(exact).alias("is_phrase"), F.lit(n).alias("template"))
             for n, (label, text, exact) in enumerate([(*p, True) for p in PHRASES] + [(*p, False) for p in NOTICES] + [(None, "", False)])]
    runs = _word_runs(spark.range(1).select(F.inline(F.array(*known))), "text", "template_at")
    size = F.max("template_at").over(Window.partitionBy("template"))
    runs = runs.withColumn("n_runs", size - GRAM_WORDS + 1)
    return runs.filter((F.col("template_at") < F.col("n_runs")) | F.col("label").isNull())


def license_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per place where a known text stands, and one with a null ``label`` per input row: ``row`` (a
    number of the input row), the id, ``label``, ``is_phrase``, ``start`` (words before it; in the row
    without a label, all words), and ``share``, how much of the known text is there.

    Copies with a share under 0.7 are listed too, as partial. A null text counts as empty. Repeated rows,
    ids and null ids are kept apart by ``row``. Other columns are ignored."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    hits = _word_runs(rows, "text", "at").join(F.broadcast(_templates(docs.sparkSession)), "gram")
    diagonals = (hits.groupBy("row", "id", "template", "label", "is_phrase", "n_runs", (F.col("at") - F.col("template_at")).alias("diagonal"))
                 .agg(F.count_if(F.col("at_words") == F.col("template_at_words")).alias("votes"), F.min("at").alias("start"), F.max("at").alias("stop"))
                 .filter("votes > 0 AND (NOT is_phrase OR votes = n_runs)"))

    along = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("diagonal") - F.lag("diagonal").over(along) > F.when(F.col("is_phrase"), 0).otherwise(SLACK)
    copies = (diagonals.withColumn("_new", F.coalesce(apart, F.lit(True)).cast("int"))
              .withColumn("_copy", F.sum("_new").over(along))
              .groupBy("row", "id", "template", "label", "is_phrase", "n_runs", "_copy")
              .agg(F.sum("votes").alias("votes"), F.min("start").alias("start"), F.max("stop").alias("stop")))
    fits = F.col("stop") - F.col("start") + 1 <= MAX_STRETCH * F.col("n_runs")
    share = F.when(fits, F.least(F.lit(1.0), F.col("votes") / F.col("n_runs"))).otherwise(F.lit(0.0))
    return copies.select("row", F.col("id").alias(id_col), "label", "is_phrase", F.col("start").cast("long").alias("start"),
                         F.when(F.col("label").isNotNull(), share).alias("share"))


def license_labels(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: the number of words, places of phrases, the labels of phrases and of all
    notices found, and the highest share of a notice that the text holds."""
    def labels(which: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("label")))), ",")

    phrase, found = F.col("label").isNotNull() & F.col("is_phrase"), F.col("share") >= MIN_SHARE
    start = F.when(phrase, F.col("start"))
    return license_notices(docs, id_col, text_col).groupBy("row", id_col).agg(
        F.max(F.when(F.col("label").isNull(), F.col("start"))).alias("n_words"), F.count(start).alias("n_base"),
        F.min(start).alias("first_word"), F.max(start).alias("last_word"), labels(phrase).alias("base_labels"),
        labels(found).alias("labels"), F.coalesce(F.max("share"), F.lit(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return license_labels(read_table(spark, base_dir, "documents"))
