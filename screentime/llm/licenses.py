"""License notices in texts, by diagonal voting.

Every run of a few words of a text is joined by its hash to the places where
the same run stands in the templates. A joined pair votes for a diagonal, the
distance between the two places: a quoted template puts all its votes on one
diagonal, an edited one on a few neighbouring ones. Neighbouring diagonals are
merged into one span, and a span counts if it covers enough of the template.

The names of three licenses are templates themselves, of one run each.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from screentime.llm.words import bit_table, gram_hashes, in_table, lists, places_left, slices, word_hashes
from screentime.session import staged

#: Words in a run; a shorter template is one run.
RUN = 4
#: Share of a template's words that a span must cover.
COVERED = 0.75


class Template(NamedTuple):
    label: str
    text: str
    is_name: bool = False  # a license's name rather than a passage


#: License names, usual one-line notices, and the passages that files carry.
TEMPLATES = (
    Template("mit", "MIT License", True),
    Template("apache", "Apache License", True),
    Template("gpl", "General Public License", True),
    Template("mit", "Released under the MIT License"),
    Template("mit", "Licensed under the MIT License"),
    Template("apache", "Licensed under the Apache License, Version 2.0"),
    Template("gpl", "This work is licensed under the GNU General Public License, version 3"),
    Template("cc-by", "Licensed under CC BY 4.0"),
    Template("cc-by", "Creative Commons Attribution 4.0"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    Template("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    Template("all-rights-reserved", "All rights reserved"),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
    ),
    Template(
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    Template(
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
        "option) any later version",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
)

_RUNS = "runs array<struct<hash: bigint, at: int>>"


def _run_hashes(words: np.ndarray, counts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words inside a text, and where they begin."""
    begins = np.flatnonzero(places_left(counts) >= size)
    return gram_hashes(words, size)[begins] + np.uint64(size), begins


def template_runs(templates: tuple[Template, ...] = TEMPLATES) -> list[tuple[int, str, bool, int, int, int, int]]:
    """Template number, label, is_name, length in words, run size, place and
    hash of every run of the templates."""
    rows = []
    words, counts = word_hashes(pa.array([t.text for t in templates], pa.string()))
    ends = np.cumsum(counts)
    for k, t in enumerate(templates):
        own = words[ends[k] - counts[k] : ends[k]]
        size = min(RUN, len(own))
        hashes, begins = _run_hashes(own, np.array([len(own)]), size)
        rows += [(k, t.label, t.is_name, len(own), size, p, h) for p, h in zip(begins.tolist(), hashes.view(np.int64).tolist())]
    return rows


def license_spans(texts: DataFrame, runs: DataFrame) -> DataFrame:
    """Spans of the texts that repeat a template: row, label, is_name, start
    and end (words from 0, end exclusive) and covered, the share of the
    template's words in it. ``texts`` has row and runs as scanned."""
    votes = texts.select("row", F.inline("runs")).join(runs, "hash")
    diagonals = votes.groupBy("row", "template", "label", "is_name", "length", "size", (F.col("at") - F.col("place")).alias("diagonal")).agg(
        F.min("at").alias("start"), F.max("at").alias("last"), F.sort_array(F.collect_set("place")).alias("places")
    )
    # Diagonals of one copy differ by the words put in or left out, and follow each other in the text.
    order = Window.partitionBy("row", "template").orderBy("start", "diagonal")
    slack = F.floor(F.col("length") / 8)
    apart = (F.abs(F.col("diagonal") - F.lag("diagonal").over(order)) > slack) | (
        F.col("start") > F.lag("last").over(order) + F.col("size") + slack
    )
    copies = diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int")).withColumn("copy", F.sum("new").over(order))
    merged = copies.groupBy("row", "template", "label", "is_name", "length", "size", "copy").agg(
        F.min("start").alias("start"),
        (F.max("last") + F.first("size")).cast("int").alias("end"),
        F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
    )
    words = F.array_distinct(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("size") - 1))))
    spans = merged.select("row", "label", "is_name", "start", "end", (F.size(words) / F.col("length")).alias("covered"))
    return spans.where(F.col("covered") >= COVERED)


def license_scan(documents: DataFrame, templates: tuple[Template, ...] = TEMPLATES) -> DataFrame:
    """Licenses of each document, one row per row of ``documents``.

    Reads doc_id and text; a null text is empty. Returns doc_id, n_words, and
    spans: an array of (start, end, label, is_name, covered), sorted, empty
    without a notice."""
    spark = documents.sparkSession
    rows = template_runs(templates)
    runs = spark.createDataFrame(rows, "template int, label string, is_name boolean, length int, size int, place int, hash bigint")
    table, sizes = bit_table(runs.select("hash")), sorted({r[4] for r in rows})

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in slices(batch["text"]):
                part = batch.slice(low, high - low)
                words, counts = word_hashes(part["text"])
                first = np.concatenate(([0], np.cumsum(counts)))
                found = [(h[keep], at[keep]) for h, at in (_run_hashes(words, counts, n) for n in sizes) for keep in [in_table(table, h)]]
                hashes, at = (np.concatenate(x) for x in zip(*found))
                order = np.argsort(at, kind="stable")
                hashes, at = hashes[order], at[order]
                text = np.searchsorted(first, at, "right") - 1
                column = pa.StructArray.from_arrays([pa.array(hashes.view(np.int64)), pa.array((at - first[text]).astype(np.int32))], ["hash", "at"])
                per_text = np.bincount(text, minlength=high - low)
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(counts.astype(np.int64)), lists(column, per_text)], ["doc_id", "n_words", "runs"]
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    texts = documents.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_words bigint, {_RUNS}")
    texts = staged(texts.withColumn("row", F.monotonically_increasing_id()), "license-runs")
    spans = license_spans(texts, runs).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "label", "is_name", "covered"))).alias("spans")
    )
    empty = F.array().cast(spans.schema["spans"].dataType)
    return texts.join(spans, "row", "left").select("doc_id", "n_words", F.coalesce("spans", empty).alias("spans"))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License names and notices of every document of the folder."""
    found = license_scan(spark.read.parquet(f"{folder}/documents.parquet"))
    names = F.filter("spans", lambda s: s["is_name"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(names, lambda s: s["start"].cast("bigint"))
    return found.select(
        "doc_id",
        "n_words",
        F.size(names).cast("bigint").alias("n_base"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        labels(names).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["covered"])), F.lit(0.0)).alias("score"),
    )
