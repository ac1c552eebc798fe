"""Finding licence texts by diagonal voting.

Every run of three words in a document is hashed and joined to the places
where the same run stands in known licence texts. A match votes for a
diagonal: the document position at which that licence would begin. A phrase
that stands word for word in the document collects all of its votes on one
diagonal. In an edited licence text the votes spread over neighbouring
diagonals, which are merged again before the span is verified.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .textarrays import ALPHANUMERIC, LOWER_ASCII, find_words, pack, slices

RUN = 3

#: Phrases whose exact places are counted, with the label each stands for.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Openings of common licence notices, found even when edited.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction",
    "apache-2": "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
    "http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation",
    "agpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation",
    "mpl-2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "cc-by-nd": "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "cc-by-nc-sa": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    "cc-by-nc-nd": "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License",
}


def word_runs(texts: pa.Array) -> pa.Array:
    """The number of words of each text and the hashes of all its runs of three words."""
    counts, hashes, lengths = [], [], []
    for a, b in slices(texts):
        words = find_words(pack(texts[a:b], LOWER_ASCII), ALPHANUMERIC)
        grams, whole = words.grams(RUN)
        n = np.diff(words.first)
        counts.append(n)
        lengths.append(np.maximum(n - RUN + 1, 0))
        hashes.append(grams[whole].view(np.int64))
    if not counts:
        return pa.array([], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.int64()))]))
    offsets = np.append(0, np.cumsum(np.concatenate(lengths))).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(hashes)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(counts)), runs], ["n_words", "runs"])


def template_runs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """Rows of run hash, template number, label, exact or not, place in the template and the template's runs."""
    rows = []
    templates = [(p, label, True) for p, label in phrases.items()] + [(n, label, False) for label, n in notices.items()]
    for number, (text, label, exact) in enumerate(templates):
        runs = word_runs(pa.array([text]))[0]["runs"].as_py()
        if not runs:
            raise ValueError(f"a licence phrase needs {RUN} words or more: {text!r}")
        rows += [(h, number, label, exact, place, len(runs)) for place, h in enumerate(runs)]
    return rows


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  coverage: float = 0.7) -> DataFrame:
    """One row per document (doc_id, text) with the licences it names or quotes.

    Words are runs of ASCII letters, digits and non-ASCII characters, compared
    without ASCII case. `n_base` counts the exact places of `phrases`,
    `first_word` and `last_word` are the smallest and largest word where one
    starts, and `base_labels` their labels. `labels` adds the labels of
    `notices` of which a span holds at least `coverage` of the word runs; of
    overlapping spans the best one counts.
    `score` is the largest share of any template found, 0 without any match,
    and `spans` lists label, first word, last word and share of all finds.
    Null texts count as empty.
    """
    spark = documents.sparkSession
    templates = spark.createDataFrame(
        template_runs(phrases, notices), "run long, template int, label string, exact boolean, place int, size int"
    )

    @F.arrow_udf("struct<n_words: bigint, runs: array<bigint>>")
    def runs(texts: pa.Array) -> pa.Array:
        return word_runs(texts)

    words = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", runs("text").alias("w"))
    positions = words.select("row", "doc_id", "w.n_words", F.posexplode_outer("w.runs").alias("word", "run"))
    votes = positions.join(F.broadcast(templates), "run", "left")  # a few hundred rows, known beforehand
    # Words without a match fall into one group per document, which keeps documents without any match.
    diagonals = votes.groupBy("row", "doc_id", "n_words", "template", "label", "exact", "size",
                              (F.col("word") - F.col("place")).alias("begin")).agg(
        F.count("place").alias("votes"), F.min(F.when(F.col("place").isNotNull(), F.col("word"))).alias("from_word"),
        F.max(F.when(F.col("place").isNotNull(), F.col("word") + RUN - 1)).alias("to_word"),
    ).where(~F.col("exact") | (F.col("votes") == F.col("size")) | F.col("template").isNull())
    # Edits shift a notice's later words to diagonals a few words away: gaps up to a quarter of it are bridged.
    along = Window.partitionBy("row", "template").orderBy("begin")
    apart = F.coalesce(F.col("exact"), F.lit(True)) | (F.col("begin") - F.lag("begin").over(along) > F.col("size") / 4)
    merged = (
        diagonals.withColumn("group", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(along))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "size", "group")
        .agg(F.min("begin").alias("begin"), F.sum("votes").alias("votes"), F.min("from_word").alias("from_word"),
             F.max("to_word").alias("to_word"))
        .withColumn("share", F.when(F.col("size").isNotNull(), F.least(F.col("votes") / F.col("size"), F.lit(1.0))))
    )
    fits = F.col("to_word") - F.col("from_word") < 1.5 * (F.col("size") + RUN)
    merged = merged.withColumn("fits", ~F.col("exact") & (F.col("share") >= coverage) & fits)
    # Related licences share most of their words. Where their notices overlap, the one with the most matching runs stands there.
    in_text = Window.partitionBy("row", "fits").orderBy("from_word", "to_word", "template")
    reached = F.max("to_word").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    merged = merged.withColumn("apart", (F.col("from_word") > reached).cast("int")).withColumn("place", F.sum(F.coalesce("apart", F.lit(1))).over(in_text))
    rank = F.row_number().over(Window.partitionBy("row", "fits", "place").orderBy(F.desc("votes"), F.desc("share"), "template"))
    merged = merged.withColumn("best", F.col("fits") & (rank == 1))
    found = F.col("exact") | F.col("best")
    base = F.when(F.col("exact"), F.col("begin")).cast("long")
    names = lambda chosen: F.array_join(F.array_sort(F.collect_set(F.when(chosen, F.col("label")))), ",")
    return merged.groupBy("row", "doc_id", "n_words").agg(
        F.count(base).alias("n_base"), F.min(base).alias("first_word"), F.max(base).alias("last_word"),
        names(F.col("exact")).alias("base_labels"), names(found).alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
        F.collect_list(F.when(found, F.struct("label", F.col("from_word").alias("first"), F.col("to_word").alias("last"), "share"))).alias("spans"),
    ).drop("row")
