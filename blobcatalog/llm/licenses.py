"""Find license notices in documents.

Case, punctuation and comment marks don't count, so notices are also found within source code.
Texts are read in overlapping windows of four five-word shingles.  A window's smallest
shingle hash under each of 24 orders is looked up among those of the notices' own windows.
A notice of one shingle makes up at least a quarter of a window that holds it, so all 24
lookups miss with a probability of at most 0.75 ** 24, one in a thousand; two windows hold
it, and longer notices have more.  Windows found this way are then checked against
the notice: at least 0.8 of its shingles must occur around the window.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.llm.words import words
from blobcatalog.sources.tables import read_table

SHINGLE = 5
BANDS = 24
MIN_CONTAINMENT = 0.8
#: What stands between words besides white space.
MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~“”‘’"
GIVEN, READ = string.ascii_uppercase + MARKS, string.ascii_lowercase + " " * len(MARKS)

#: Notices by which texts state their license.  Names and versions stand where another one would break over a fifth of the shingles.
NOTICES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ],
    "GPL-2.0": [
        "GNU General Public License, version 2",
        "terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or",
    ],
    "GPL-3.0": [
        "GNU General Public License, version 3",
        "terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or",
    ],
    "LGPL-2.1": [
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or",
    ],
    "LGPL-3.0": [
        "terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or",
    ],
    "MPL-2.0": ["subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": ["Creative Commons Attribution-ShareAlike 4.0 International License"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0 International License"],
    "BSD": ["Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met:"],
    "ISC": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "Unlicense": ["This is free and unencumbered software released into the public domain."],
}


def notice_words(text: str) -> list[str]:
    """A notice's words as documents are read."""
    return text.translate(str.maketrans(GIVEN, READ)).split()


def _with_shingles(texts: DataFrame, text: str) -> DataFrame:
    """Add `_shingles`, the hashes of all runs of five words; a shorter text has none."""
    def run(_: Column, i: Column) -> Column:
        return F.xxhash64(*[F.get("_words", i + k) for k in range(SHINGLE)])

    starts = F.slice("_words", F.lit(1), F.greatest(F.size("_words") - SHINGLE + 1, F.lit(0)))
    return texts.withColumn("_words", words(F.translate(F.col(text), GIVEN, READ))) \
        .withColumn("_shingles", F.transform(starts, run)).drop("_words")


def _masks() -> list[int]:
    """One 63-bit number per band; the order of `hash ^ number` differs from band to band."""
    state, out = 0x9E3779B97F4A7C15, []
    for _ in range(BANDS):
        state = (state * 6364136223846793005 + 1442695040888963407) % 2**64
        out.append(state >> 1)
    return out


def _bands(i: Column) -> Column:
    """Per band, the smallest hash of the window that starts at shingle `i` (an even number from 0)."""
    return F.array(*[F.least(*[F.get("_shingles", i + k).bitwiseXOR(F.lit(m)) for k in range(4)]) for m in _masks()])


def notice_table(spark: SparkSession, notices: dict[str, list[str]]) -> DataFrame:
    """`license, notice, _shingles` of each notice; ones under five words cannot be found and raise ValueError."""
    rows = [(name, text) for name, texts in notices.items() for text in texts]
    if any(len(notice_words(text)) < SHINGLE for _, text in rows):
        raise ValueError(f"a notice needs at least {SHINGLE} words")
    return _with_shingles(spark.createDataFrame(rows, "license string, notice string"), "notice")


def find_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`key, license, containment`: each license whose notice a document holds, with its best containment.

    NULL and short texts hold none; a document with several licenses has several rows.
    """
    notices = notices or NOTICES
    table = notice_table(docs.sparkSession, notices)
    starts = F.sequence(F.lit(0), F.greatest(F.size("_shingles") - 1, F.lit(0)), F.lit(2))
    keys = table.select("notice", F.explode(starts).alias("i"), "_shingles")
    keys = keys.select("notice", F.posexplode(_bands(F.col("i"))).alias("band", "value")).distinct()
    # As many values as the notices have windows and bands.
    smallest = sorted({row.value ^ _masks()[row.band] for row in keys.select("band", "value").distinct().collect()})
    reach = max(len(notice_words(t)) for texts in notices.values() for t in texts)
    # A band can only match on a shingle that is the smallest of some window of a notice, so
    # bands are worked out for the windows that hold one of those: the others match in none.
    at = F.array_compact(F.transform("_shingles", lambda x, i: F.when(x.isin(smallest), i)))
    near = F.array_distinct(F.flatten(F.transform(at, lambda i: F.array(i - i % 2, F.greatest(i - i % 2 - 2, F.lit(0))))))
    around = F.transform(near, lambda i: F.struct(
        _bands(i).alias("bands"),
        F.slice("_shingles", F.greatest(i + 1 - reach, F.lit(1)), F.lit(2 * reach + 4)).alias("near")))
    windows = _with_shingles(docs.select(F.col(key).alias("_key"), F.col(text).alias("_text")), "_text") \
        .select("_key", F.explode(around).alias("w")).select("_key", "w.near", F.posexplode("w.bands").alias("band", "value"))
    pairs = windows.join(F.broadcast(keys), ["band", "value"]).join(F.broadcast(table), "notice")
    held = F.size(F.array_intersect("near", "_shingles")) / F.size(F.array_distinct("_shingles"))
    return pairs.withColumn("containment", held).where(F.col("containment") >= MIN_CONTAINMENT) \
        .groupBy(F.col("_key").alias(key), "license").agg(F.max("containment").alias("containment"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices that each document holds."""
    return find_licenses(read_table(spark, data_dir, "documents", ["doc_id", "text"]))
