"""License scan by diagonal voting.

Every rolling word gram of the documents is joined to the places where it
stands in the license templates.  Matches of one template that lie on one
diagonal (document position minus template position) come from one copy of
it; inserted or dropped words shift the diagonal a little, so neighbouring
diagonals are merged before a span is accepted by the share of the template
it covers.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candleworks.llm.text import documents, join_by_document, text_key, words


class Template(NamedTuple):
    label: str
    text: str
    is_name: bool  # a license's name: matched word for word


#: Names of licenses, then opening sentences of their notices, in lower case
#: without punctuation.
TEMPLATES = [
    Template("gpl", "gnu general public license", True),
    Template("apache", "apache license", True),
    Template("cc-by", "cc by", True),
    Template("mit", "mit license", True),
    Template(
        "mit",
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software "
        "without restriction",
        False,
    ),
    Template(
        "bsd",
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met",
        False,
    ),
    Template(
        "isc",
        "permission to use copy modify and or distribute this software for any purpose with or "
        "without fee is hereby granted",
        False,
    ),
    Template(
        "gpl",
        "this program is free software you can redistribute it and or modify it under the terms "
        "of the gnu general public license as published by the free software foundation",
        False,
    ),
    Template(
        "mpl",
        "this source code form is subject to the terms of the mozilla public license",
        False,
    ),
    Template(
        "unlicense",
        "this is free and unencumbered software released into the public domain",
        False,
    ),
    Template("cc-by-nc", "licensed under cc by nc", False),
    Template("cc-by-nc", "licensed under a creative commons attribution noncommercial", False),
    Template("cc-by-sa", "licensed under cc by sa", False),
    Template("cc-by-sa", "licensed under a creative commons attribution sharealike", False),
    Template("cc-by", "licensed under a creative commons attribution", False),
    Template("cc0", "licensed under cc0", False),
    Template("cc0", "licensed under a creative commons zero", False),
    Template("all-rights-reserved", "all rights reserved", False),
]

NAME_GRAM = 2
NOTICE_GRAM = 3
#: Words that may be inserted or missing between two matched parts of a notice.
MAX_SHIFT = 3
#: Share of a notice's grams that a span must match.
MIN_COVERAGE = 0.6
#: Notices of up to so many grams differ only in their last word, which a span must match.
SHORT_NOTICE = 5


def _gram_hash(position: Column, size: int) -> Column:
    return F.xxhash64(*[F.get("words", position + i) for i in range(size)])


def _rolling_grams(texts: DataFrame) -> DataFrame:
    """One row per position and gram size of ``words``: position, size, gram_hash."""
    position = F.col("position")
    sizes = [
        F.struct(F.lit(n).alias("size"), _gram_hash(position, n).alias("gram_hash"))
        for n in (NAME_GRAM, NOTICE_GRAM)
    ]
    return (
        texts.select("*", F.posexplode("words").alias("position", "_word"))
        .select("*", F.inline(F.array(*sizes)))
        .drop("_word")
        .where(position + F.col("size") <= F.size("words"))
    )


def template_grams(spark: SparkSession, templates: list[Template]) -> DataFrame:
    rows = [(i, t.text.split(" "), NAME_GRAM if t.is_name else NOTICE_GRAM) for i, t in enumerate(templates)]
    texts = spark.createDataFrame(rows, "template int, words array<string>, own_size int")
    return (
        _rolling_grams(texts)
        .where("size = own_size")
        .select(
            "template",
            F.col("position").alias("template_position"),
            "gram_hash",
            F.slice("words", F.col("position") + 1, F.col("size")).alias("gram"),
            (F.size("words") - F.col("size") + 1).alias("grams"),
        )
    )


def license_spans(docs: DataFrame, templates: list[Template] = TEMPLATES) -> DataFrame:
    """Spans of license text: doc_id, text_key, label, is_name, first_word, last_word, coverage.

    Positions are in words from 0, ``last_word`` inclusive.  Names match only
    whole; notices match from ``MIN_COVERAGE`` on, short ones only with their last word.  Rows with a null text have
    no spans; repeated rows give each span once per (doc_id, text).
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id", text_key(F.col("text")).alias("text_key"), words(F.lower("text")).alias("words")
    )
    # The templates are a fixed list of a few hundred grams.
    found = (
        _rolling_grams(texts)
        .join(F.broadcast(template_grams(spark, templates)), "gram_hash")
        .where(F.slice("words", F.col("position") + 1, F.col("size")) == F.col("gram"))
    )
    copy = ["doc_id", "text_key", "template"]
    diagonals = found.groupBy(
        *copy, "grams", (F.col("position") - F.col("template_position")).alias("diagonal")
    ).agg(
        F.collect_set("template_position").alias("matched"),
        F.min("position").alias("first_word"),
        F.max(F.col("position") + F.col("size") - 1).alias("last_word"),
    )
    infos = spark.createDataFrame(
        [(i, t.label, t.is_name) for i, t in enumerate(templates)],
        "template int, label string, is_name boolean",
    )
    along = Window.partitionBy(*copy).orderBy("diagonal")
    shift = F.col("diagonal") - F.lag("diagonal").over(along)
    starts = F.when(F.col("is_name") | shift.isNull() | (shift > MAX_SHIFT), 1).otherwise(0)
    merged = (
        diagonals.join(F.broadcast(infos), "template")
        .withColumn("starts", starts)
        .withColumn("run", F.sum("starts").over(along))
        .groupBy(*copy, "run", "label", "is_name", "grams")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("matched")))).alias("matched"),
            F.max(F.array_max("matched")).alias("last_matched"),
            F.min("first_word").alias("first_word"),
            F.max("last_word").alias("last_word"),
        )
        .where((F.col("grams") > SHORT_NOTICE) | (F.col("last_matched") == F.col("grams") - 1))
    )
    coverage = F.col("matched") / F.col("grams")
    return merged.where(coverage >= F.when(F.col("is_name"), 1.0).otherwise(MIN_COVERAGE)).select(
        "doc_id", "text_key", "label", "is_name", "first_word", "last_word", coverage.alias("coverage")
    )


def license_scan(docs: DataFrame) -> DataFrame:
    """License findings of each document, one row per input row.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` describe the
    license names; ``labels`` adds what the notices show, and ``score`` is the
    best coverage.  Documents without findings, null and empty texts have
    counts and a score of 0, null positions and empty labels.
    """
    name = F.col("is_name")

    def labels(col: Column) -> Column:
        return F.array_join(F.array_sort(F.collect_set(col)), ",")

    found = license_spans(docs).groupBy("doc_id", "text_key").agg(
        F.count_if(name).alias("n_base"),
        F.min(F.when(name, F.col("first_word"))).cast("long").alias("first_word"),
        F.max(F.when(name, F.col("first_word"))).cast("long").alias("last_word"),
        labels(F.when(name, F.col("label"))).alias("base_labels"),
        labels(F.col("label")).alias("labels"),
        F.max("coverage").alias("score"),
    )
    rows = docs.select(
        "doc_id",
        text_key(F.col("text")).alias("text_key"),
        F.size(words(F.col("text"))).cast("long").alias("n_words"),
    )
    return (
        join_by_document(rows, found)
        .drop("text_key")
        .fillna({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
    )


def license_scan_job(spark: SparkSession, root: str) -> DataFrame:
    """License names and notices in every document."""
    return license_scan(documents(spark, root))
