"""Find the licence of every file of a source tree.

A file's own notice wins: the passage that is most like a known wording or licence text,
by the cosine of their TF-IDF word vectors.  The passage must also state that licence's name
and version, since the few words that differ between licences weigh little in the cosine.  An
SPDX line is read as it stands.  Of a licence file the whole text is compared too.
A file without a recognised notice takes the licence of the nearest directory above it
that has a licence file.
"""

from __future__ import annotations

from importlib.resources import files as resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapline.llm.tables import stored

LEAST_SIMILARITY = 0.5

# Wordings by which files name public licences, as their stewards suggest them.
WORDINGS = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
                   "compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-1.1", "Licensed under the Apache License, Version 1.1"),
    ("Zlib", "Released under the Zlib License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction'),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
                "Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("AGPL-3.0", "This program is licensed under the GNU Affero General Public License, version 3"),
    ("LGPL-2.0", "This library is licensed under the GNU Lesser General Public License, version 2"),
    ("LGPL-2.1", "This library is licensed under the GNU Lesser General Public License, version 2.1"),
    ("LGPL-3.0", "This library is licensed under the GNU Lesser General Public License, version 3"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0"),
]
# What a text under a licence must say, in lower case with single blanks for all but letters, digits and dots.
_V = r"(license )?(version |v\.? ?)?"
_GNU = r"general public license.{0,80}?(version |v\.? ?)"
STATED = {
    "Apache-1.1": rf"apache (software )?{_V}1\.1",
    "Apache-2.0": rf"apache (software )?{_V}2(?!\.?[1-9])",
    "MIT": r"\bmit licen[cs]e|permission is hereby granted free of charge",
    "Zlib": r"\bzlib\b",
    "BSD-2-Clause": r"\bbsd\b|redistribution and use in source and binary forms",
    "BSD-3-Clause": r"\bbsd\b|redistribution and use in source and binary forms",
    "GPL-2.0": rf"gnu {_GNU}2(?!\.?[1-9])",
    "GPL-3.0": rf"gnu {_GNU}3",
    "AGPL-3.0": rf"gnu affero {_GNU}3",
    "LGPL-2.0": rf"gnu (lesser|library) {_GNU}2(?!\.?[1-9])",
    "LGPL-2.1": rf"gnu lesser {_GNU}2\.1",
    "LGPL-3.0": rf"gnu lesser {_GNU}3",
    "MPL-2.0": rf"mozilla public {_V}2\.0",
    "CC-BY-4.0": r"\b(cc by|attribution) 4\.0",
    "CC-BY-SA-4.0": r"\b(cc by sa|attribution sharealike) 4\.0",
    "CC-BY-ND-4.0": r"\b(cc by nd|attribution noderiv\w*) 4\.0",
    "CC-BY-NC-4.0": r"\b(cc by nc|attribution noncommercial) 4\.0",
    "CC0-1.0": r"\bcc0\b",
}
SPDX_LINE = r"(?i)spdx-license-identifier:[ \t]*([a-z0-9.+-]*[a-z0-9+](?: (?:or|and|with) [a-z0-9.+-]*[a-z0-9+])*)"
NOTICE = ("license", "licence", "copyright", "spdx", "public domain")
LICENCE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([.-][^/]*)?$"


def known_wordings(spark: SparkSession) -> DataFrame:
    """(license, wording) of the licences listed here and of the full texts in licence_texts."""
    full = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in resources("snapline.llm").joinpath("licence_texts").iterdir()]
    rows = F.array(*[F.struct(F.lit(name).alias("license"), F.lit(text).alias("wording")) for name, text in WORDINGS + sorted(full)])
    return spark.range(1).select(F.inline(rows))


def _speaks_of_licensing(text: Column) -> Column:
    low, found = F.lower(text), F.lit(False)
    for word in NOTICE:
        found = found | low.contains(word)
    return found


def _passages(text: Column) -> Column:
    """What may be a notice: runs of lines that speak of licensing, the paragraphs with such
    lines, and all from the first of these paragraphs to the last."""
    gap = r"\n[^\p{L}\p{N}\n]*(?=\n)"
    lines = F.transform(F.split(text, "\n"), lambda x: F.when(_speaks_of_licensing(x), x).otherwise(""))
    runs = F.filter(F.split(F.array_join(lines, "\n"), gap), _speaks_of_licensing)
    paragraphs = F.split(text, gap)
    speaks = F.transform(paragraphs, _speaks_of_licensing)
    first, after = F.array_position(speaks, True), F.array_position(F.reverse(speaks), True)
    span = F.array_join(F.slice(paragraphs, first.cast("int"), (F.size(speaks) - after - first + 2).cast("int")), "\n")
    return F.concat(runs, F.filter(paragraphs, _speaks_of_licensing), F.array(span))


def _stated(text: str) -> Column:
    """The licences whose name and version the text states."""
    plain = F.array(F.regexp_replace(F.lower(text), r"[^a-z0-9.]+", " "))
    return F.flatten(F.transform(plain, lambda t: F.array_compact(F.array(*[F.when(t.rlike(p), F.lit(name)) for name, p in STATED.items()]))))


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text))


def _words(text: str) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(r"[a-z0-9]+(?:\.[0-9]+)*"), F.lit(0))


def match_notices(notices: DataFrame, wordings: DataFrame, least: float = LEAST_SIMILARITY) -> DataFrame:
    """(notice, license, similarity) of the notices that are like enough to a known wording.

    ``wordings`` holds license and wording.  A licence in ``STATED`` must also be stated by name.  Words weigh more the fewer texts have them.
    Of equally similar licences the first by name is taken.
    """
    asked = notices.select(_digest("notice").alias("id"), F.col("notice").alias("text")).distinct()
    known = wordings.select(_digest("wording").alias("id"), F.col("wording").alias("text"), "license").distinct()
    texts = asked.count() + known.count()

    def counts(df: DataFrame, *keys: str) -> DataFrame:
        return df.select(*keys, F.explode(_words("text")).alias("word")).groupBy(*keys, "word").agg(F.count("*").alias("n"))

    asked_words, known_words = counts(asked, "id"), counts(known, "id", "license")
    rarity = stored(asked_words.select("word").union(known_words.select("word")).groupBy("word")
                    .agg((F.log((1.0 + texts) / (1 + F.count("*"))) + 1).alias("rarity")), "word-rarity")

    def vectors(df: DataFrame, *keys: str) -> DataFrame:
        weighed = df.join(rarity, "word").select(*keys, "word", (F.col("n") * F.col("rarity")).alias("weight"))
        lengths = weighed.groupBy(*keys).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("length"))
        return weighed.join(lengths, list(keys)).select(*keys, "word", (F.col("weight") / F.col("length")).alias("part"))

    wordings_parts = (vectors(known_words, "id", "license")
                      .select("word", "license", F.col("id").alias("wording"), F.col("part").alias("known_part")))
    stated = asked.select("id", _stated("text").alias("stated"))
    return (vectors(asked_words, "id").join(wordings_parts, "word").groupBy("id", "license", "wording")
            .agg(F.sum(F.col("part") * F.col("known_part")).alias("similarity")).filter(F.col("similarity") >= least)
            .join(stated, "id").filter(~F.col("license").isin(list(STATED)) | F.array_contains("stated", F.col("license")))
            .groupBy("id").agg(F.min(F.struct(-F.col("similarity"), "license")).alias("best")).join(asked, "id")
            .select(F.col("text").alias("notice"), "best.license", (-F.col("best.col1")).alias("similarity")))


def scan_licenses(files: DataFrame, wordings: DataFrame | None = None, least: float = LEAST_SIMILARITY) -> DataFrame:
    """Each row as ``file`` (the input row without its text) with license, similarity and found_in.

    ``files`` holds path, with / between its parts, and text.  found_in is the path whose
    notice decided: the file's own, or that of the licence file it inherits from, of
    which the first by name counts if a directory has several.  All three are null for a
    file without any licence.  Null texts have no notice; a null path inherits nothing;
    repeated rows are each returned.  Other columns stay in ``file``.
    """
    wordings = known_wordings(files.sparkSession) if wordings is None else wordings
    name, whole = F.element_at(F.split("path", "/"), -1), F.col("text")
    is_licence = F.coalesce(name.rlike(LICENCE_FILE), F.lit(False))
    passages = F.when(_speaks_of_licensing(whole), _passages(whole))
    notices = F.when(is_licence & whole.isNotNull(), F.concat(F.array(whole), F.coalesce(passages, F.array()))).otherwise(passages)
    slim = stored(files.select(
        F.struct(*[F.col(f"`{c}`") for c in files.columns if c != "text"]).alias("file"), F.col("path").alias("own_path"),
        F.regexp_replace("path", "/?[^/]*$", "").alias("folder"), is_licence.alias("is_licence"),
        F.when(_speaks_of_licensing(whole), F.nullif(F.regexp_extract(whole, SPDX_LINE, 1), F.lit(""))).alias("spdx"),
        F.array_distinct(notices).alias("notices")).withColumn("key", F.unhex(F.md5(F.array_join("notices", "\0")))), "file-notices")
    # Many files share their notices, so distinct ones are matched, then joined back.
    asked = stored(slim.filter("key is not null").select("key", F.explode("notices").alias("notice")).distinct(), "notices")
    matched = stored(asked.join(match_notices(asked, wordings, least), "notice").groupBy("key")
                     .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best"))
                     .select("key", "best.license", (-F.col("best.far")).alias("similarity")), "notice-licences")
    own = (slim.drop("notices").join(matched, "key", "left")
           .withColumn("similarity", F.when(F.col("spdx").isNotNull(), 1.0).otherwise(F.col("similarity")))
           .withColumn("license", F.coalesce("spdx", "license")).drop("key", "spdx"))
    roots = stored(own.filter("is_licence and license is not null").groupBy(F.col("folder").alias("above"))
                   .agg(F.min(F.struct("own_path", "license", "similarity")).alias("from_file")), "licence-folders")
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = stored(slim.select("folder").filter("folder is not null").distinct()
                     .select("folder", F.explode(F.array_distinct(above)).alias("above")).join(roots, "above")
                     .groupBy("folder").agg(F.max_by("from_file", F.length("above")).alias("from_file")), "inherited")
    return (own.join(nearest, "folder", "left")
            .select("file", F.coalesce("license", "from_file.license").alias("license"),
                    F.coalesce("similarity", "from_file.similarity").alias("similarity"),
                    F.when(F.col("license").isNotNull(), F.col("own_path")).otherwise(F.col("from_file.own_path")).alias("found_in")))
