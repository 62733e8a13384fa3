"""Licence notices in documents, found by a trained classifier of paragraphs.

A logistic regression over hashed words and word pairs tells licence families
from ordinary text. It learns from the notices below and from a bounded sample
of the paragraphs of all documents, and scores every paragraph. A finding
counts as confirmed if the paragraph's words are those of a known notice. All
of it is DataFrame operations and Spark ML.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import written

#: Usual notices of each licence family.
NOTICES = [
    ("apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("mit", "Released under the MIT License."),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "This library is licensed under the GNU Lesser General Public License, version 2.1 or later."),
    ("bsd", "Released under the BSD 3-Clause License."),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("creative-commons", "Licensed under CC BY-NC 4.0."),
    ("creative-commons", "Licensed under CC BY 4.0."),
    ("creative-commons", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("public-domain", "This work has been dedicated to the public domain under the CC0 1.0 Universal dedication."),
    ("all-rights-reserved", "All rights reserved."),
    ("apache", "Apache-2.0"),
    ("gpl", "GPLv3 or later"),
    ("gpl", "Dieses Programm steht unter der GNU GPL Lizenz."),
    ("creative-commons", "CC BY-SA 4.0"),
    ("creative-commons", "Dieses Werk steht unter einer Creative Commons Lizenz."),
    ("public-domain", "CC0"),
]
#: Sentences that speak of licences without being notices.
OTHER_TALK = ["You need a license to drive a car in this state.", "The permission of the owner is needed to copy the file.",
              "Her work was released to the public last year.", "The new version of the software is free of charge."]
FAMILIES = ["none", *sorted({family for family, _ in NOTICES})]
#: Paragraphs of the corpus that the classifier learns from, at most.
BACKGROUND_ROWS = 4000
#: Least share of a paragraph's and a notice's words that they have in common.
CONFIRMED = 0.6


def _words(text: Column) -> Column:
    return F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?=\s|$)", " ")), " +")


def _paragraphs(docs: DataFrame, key: str, text: str) -> DataFrame:
    return (docs.select(F.col(key).alias("key"), F.posexplode(F.split(F.coalesce(F.col(text), F.lit("")), "\n")).alias("paragraph", "content"))
            .where(F.col("content").rlike(r"[\p{L}\p{N}]")))


def _background(paragraphs: DataFrame) -> DataFrame:
    """``words`` of different paragraphs from all documents, without those that hold a known notice or most of one.

    They are chosen by a hash of their text, whatever the order of the rows.
    """
    place = F.xxhash64("content")
    one_in = paragraphs.count() // (8 * BACKGROUND_ROWS) + 1
    some = paragraphs.where(F.pmod(place, F.lit(one_in)) == 0).select("content", place.alias("place")).distinct().orderBy("place", "content").limit(BACKGROUND_ROWS)
    known = F.array(*(_words(F.lit(t)) for _, t in NOTICES))
    holds = lambda n: F.size(F.array_intersect("words", n)) >= CONFIRMED * F.size(F.array_distinct(n))
    return some.select(_words(F.col("content")).alias("words")).where(~F.exists(known, holds))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every paragraph that reads like a licence notice.

    Columns: key, ``paragraph`` (line number from 0), ``family``,
    ``probability``, ``similarity`` to the nearest notice of that family,
    ``confirmed`` and ``content``. A notice of no family that stands out is
    called ``unknown``. Rows that repeat a key are reported each; a NULL text
    has no paragraphs.
    """
    spark = docs.sparkSession
    stated = [(text, float(FAMILIES.index(family))) for family, text in NOTICES] + [(t, 0.0) for t in OTHER_TALK]
    # Notices are also learnt from their halves, since they are often cut by line ends.
    halves = [(" ".join(part), y) for t, y in stated for w in [t.split()] if len(w) > 12 for part in (w[:len(w) // 2], w[len(w) // 2:])]
    notices = spark.createDataFrame(stated + halves, "content string, label double").select(_words(F.col("content")).alias("words"), "label")
    paragraphs = _paragraphs(docs, key, text)
    background = _background(paragraphs).withColumn("label", F.lit(0.0))
    rows = notices.withColumn("weight", F.lit(20.0)).unionByName(background.withColumn("weight", F.lit(1.0)))
    model = Pipeline(stages=[
        HashingTF(inputCol="words", outputCol="one", numFeatures=1 << 14, binary=True), NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="pairs", outputCol="two", numFeatures=1 << 14, binary=True), VectorAssembler(inputCols=["one", "two"], outputCol="features"),
        LogisticRegression(weightCol="weight", regParam=0.001, maxIter=25, family="multinomial")]).fit(written(rows, "license-examples"))

    scored = model.transform(paragraphs.withColumn("words", _words(F.col("content")))).withColumn("chances", vector_to_array("probability"))
    found = scored.where(F.col("chances")[0] < 0.5)
    best = F.array_max(F.slice("chances", 2, len(FAMILIES) - 1))
    family = F.element_at(F.array(*map(F.lit, FAMILIES)), F.array_position("chances", best).cast("int"))
    known = F.array(*(F.struct(F.lit(f).alias("family"), _words(F.lit(t)).alias("words")) for f, t in NOTICES))
    common = lambda n: F.size(F.array_intersect("words", n["words"])) / F.least(F.size(F.array_distinct("words")), F.size(F.array_distinct(n["words"])))
    return (found.withColumn("probability", best).withColumn("family", F.when(2 * best > 1 - F.col("chances")[0], family).otherwise("unknown"))
            .withColumn("similarity", F.coalesce(F.array_max(F.transform(F.filter(known, lambda n: n["family"] == F.col("family")), common)), F.lit(0.0)))
            .select(F.col("key").alias(key), "paragraph", "family", "probability", "similarity", (F.col("similarity") >= CONFIRMED).alias("confirmed"), "content"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
