"""License scan by diagonal voting.

Every pair of neighbouring words is hashed and joined to the word pairs of known
license phrases. A hit votes for a diagonal: the document word where the phrase
would begin. A phrase that stands in the text word for word gathers all its votes
on one diagonal; one with a word put in or left out spreads them over neighbouring
diagonals, which are merged. A merged span counts when it holds enough of the
phrase's word pairs, and the pair that tells it from other notices. The text itself is read once and never shuffled.
"""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Exact phrases: all their words, one behind the other.
PHRASES = [
    ("cc by", "cc-by"),
    ("general public license", "gpl"),
    ("all rights reserved", "reserved"),
]

#: Longer notices, found also with words changed: the text, two neighbouring words that it must hold, and its label.
NOTICES = [
    ("licensed under the apache license version 2 0", "apache license", "apache-2.0"),
    ("you may not use this file except in compliance with the license you may obtain a copy of the license at "
     "http www apache org licenses license 2 0 unless required by applicable law or agreed to in writing software "
     "distributed under the license is distributed on an as is basis without warranties or conditions of any kind "
     "either express or implied", "apache org", "apache-2.0"),
    ("licensed under the mit license", "mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files the software to deal in the software without restriction including without limitation the "
     "rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit "
     "persons to whom the software is furnished to do so subject to the following conditions the above copyright notice "
     "and this permission notice shall be included in all copies or substantial portions of the software",
     "hereby granted", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted "
     "provided that the above copyright notice and this permission notice appear in all copies", "without fee", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "binary forms", "bsd"),
    ("licensed under the gnu general public license version 3", "license version", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public "
     "license as published by the free software foundation", "gnu general", "gpl"),
    ("licensed under cc by nc 4 0", "by nc", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "by sa", "cc-by-sa"),
    ("licensed under a creative commons attribution 4 0 international license", "commons attribution", "cc-by"),
    ("subject to the terms of the mozilla public license v 2 0", "mozilla public", "mpl-2.0"),
]

#: Share of a notice's word pairs that a span must hold, and how far apart its diagonals may lie.
MIN_SHARE = 0.5
NEIGHBOUR = 2

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Every document carries this entry, which always matches, so that texts without any hit stay in the result.
_ALWAYS = -1


def _templates(spark: SparkSession, notices: list[tuple[str, str, str]]) -> DataFrame:
    rows = [(_ALWAYS, 0, "", "", "", False, 0, 0)]
    for k, (phrase, needed, label, exact) in enumerate([(p, p, label, True) for p, label in PHRASES] + [(*n, False) for n in notices]):
        words = phrase.split()
        pairs = list(zip(words[:-1], words[1:]))
        rows += [(k, i, *pair, label, exact, len(pairs), pairs.index(tuple(needed.split()[:2]))) for i, pair in enumerate(pairs)]
    known = spark.createDataFrame(rows, "template int, at int, first string, second string, label string, exact boolean, pairs int, needed int")
    return known.withColumn("pair", F.when(F.col("template") == _ALWAYS, F.lit(0).cast("long")).otherwise(F.xxhash64("first", "second")))


def scan_licenses(docs: DataFrame, notices: list[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """License labels of every row of ``docs``: doc_id, n_words, n_base (places of exact
    phrases), first_word and last_word (their first and last start, null without any),
    base_labels, labels (those of notices too; both sorted, joined by commas) and score
    (the best share of a phrase or notice found, 0 without one).

    ``notices`` are license texts of any length, in lower case without punctuation, each with
    two neighbouring words that it must hold and its label. A null text counts as empty. Rows that repeat a doc_id are reported once, with
    their places counted together. Other columns are ignored.
    """
    spark = docs.sparkSession
    lower = F.translate(F.coalesce("text", F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    words = docs.select("doc_id", F.regexp_extract_all(lower, F.lit(WORD), F.lit(0)).alias("words"))
    # Each row of the stream is a place with its two words; the first one has the number of words. No row carries the text.
    entry = lambda pair, here, after, n: F.struct(pair.alias("pair"), here.alias("here"), after.alias("next"), n.alias("n_words"))
    start = F.array(entry(F.lit(0).cast("long"), F.lit(""), F.lit(""), F.size("words")))
    places = F.zip_with("words", F.slice("words", 2, F.size("words")), lambda a, b: entry(F.xxhash64(a, b), a, b, F.lit(None).cast("int")))
    rolling = words.select("doc_id", F.posexplode(F.concat(start, places)).alias("n", "p")).select("doc_id", "n", "p.*")
    known = F.broadcast(_templates(spark, notices))  # as long as the notices
    same_words = (F.col("n") > 0) & (F.col("here") == F.col("first")) & (F.col("next") == F.col("second"))
    votes = rolling.join(known, (rolling["pair"] == known["pair"]) & (((F.col("template") == _ALWAYS) & (F.col("n") == 0)) | same_words))

    diagonals = (votes.withColumn("diagonal", F.col("n") - 1 - F.col("at"))
                 .groupBy("doc_id", "template", "label", "exact", "pairs", "needed", "diagonal")
                 .agg(F.max("n_words").alias("n_words"), F.collect_set("at").alias("seen")))
    order = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > NEIGHBOUR)
    spans = (diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
             .withColumn("span", F.sum("new").over(order))
             .groupBy("doc_id", "template", "label", "exact", "pairs", "needed", "span")
             .agg(F.max("n_words").alias("n_words"), F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("seen"))).alias("seen"))
             .withColumn("share", F.size("seen") / F.greatest("pairs", F.lit(1))))
    found = F.when(F.col("template") == _ALWAYS, False).when(F.col("exact"), F.col("share") == 1).otherwise(
        (F.col("share") >= MIN_SHARE) & F.array_contains("seen", F.col("needed")))
    base = found & F.col("exact")
    labels = lambda where: F.array_join(F.array_sort(F.collect_set(F.when(where, F.col("label")))), ",")
    return spans.groupBy("doc_id").agg(
        F.max(F.when(F.col("template") == _ALWAYS, F.col("n_words"))).cast("long").alias("n_words"),
        F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("start"))).cast("long").alias("last_word"),
        labels(base).alias("base_labels"), labels(found).alias("labels"),
        F.max(F.when(found, F.col("share")).otherwise(0.0)).alias("score"))
