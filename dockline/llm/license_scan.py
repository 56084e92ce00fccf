"""Finding licence notices in documents with MinHash bands over text windows.

Notices are short templates; longer ones are cut into overlapping parts. Documents are read in windows of 32 words, eight
words apart, so every run of up to 25 words lies whole in some window. A window
and a template are sets of two-word shingles; each band is one MinHash value.
There are as many bands as it takes for the shortest template to share one with
the window around it with a probability of 99.9%. Retrieved templates are then
verified by exact containment of their shingles. Where the notice of another
licence or version holds nearly the same shingles, those that tell the two apart
must be there with all between them, so that two notices side by side do not mix.

A match may lack only so many of a template's shingles. Of any more than that, it
holds at least one, and with it that shingle's longest word. Texts without any of
these telling words are set aside before any hashing; this drops no match.

Everything is built from DataFrame functions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockline.sources.tables import read_table

_GNU = {"GPL": ("general", ["1", "2", "3"]), "LGPL": ("lesser general", ["2.1", "3"]), "AGPL": ("affero general", ["3"])}
_CC = {"BY": "attribution", "BY-SA": "attribution sharealike", "BY-ND": "attribution noderivatives", "BY-NC": "attribution noncommercial",
       "BY-NC-SA": "attribution noncommercial sharealike", "BY-NC-ND": "attribution noncommercial noderivatives"}


def _all_templates() -> dict[str, list[str]]:
    """The words by which common licences announce themselves, by SPDX name; without a version where a notice has none."""
    out = {
        "Apache-2.0": ["licensed under the apache license version 2.0", "licensed under the apache license 2.0",
                       "unless required by applicable law or agreed to in writing software distributed under the license is distributed "
                       "on an as is basis without warranties or conditions of any kind either express or implied"],
        "BSD": ["redistribution and use in source and binary forms with or without modification are permitted"],
        "BSD-2-Clause": [], "BSD-3-Clause": [],
        "CC0-1.0": ["has waived all copyright and related or neighboring rights", "creativecommons.org/publicdomain/zero/1.0"],
        "ISC": ["permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
                "licensed under the isc license", "released under the isc license"],
        "MIT": ["released under the mit license", "licensed under the mit license",
                "permission is hereby granted free of charge to any person obtaining a copy of this software"],
        "MPL-2.0": ["this source code form is subject to the terms of the mozilla public license v 2.0",
                    "licensed under the mozilla public license version 2.0"],
        "Unlicense": ["this is free and unencumbered software released into the public domain"],
    }
    for short, (name, versions) in _GNU.items():
        published = f"under the terms of the gnu {name} public license as published by the free software foundation"
        out[short] = [published]
        for v in versions:
            out[f"{short}-{v if '.' in v else v + '.0'}"] = [
                f"{published} either version {v} of the license", f"{published} version {v} of the license",
                f"gnu {name} public license version {v}", f"gnu {name} public license v{v}"]
    for short, name in _CC.items():
        for v in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            out[f"CC-{short}-{v}"] = [f"licensed under cc {short} {v}", f"creative commons {name} {v}",
                                      f"creativecommons.org/licenses/{short}/{v}"]
    for licence, texts in out.items():
        if licence not in ("BSD", *_GNU):
            texts.append(f"spdx license identifier {licence}")
    return out


TEMPLATES = _all_templates()
WINDOW_WORDS = 32
STEP_WORDS = 8
# One foreign word breaks a short template, as "by-nc" does "by"; a long one may lose a shingle or two.
MIN_CONTAINMENT = 0.85
MISS_PROBABILITY = 0.001


def _words(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def _shingles(words: list[str]) -> list[str]:
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words[:-1], words[1:], strict=True)))


def _templates() -> list[tuple[str, str, list[str]]]:
    """Licence, template and the template's distinct shingles in order, for each part that fits into the overlap of two windows."""
    out, longest = [], WINDOW_WORDS - STEP_WORDS + 1
    for licence, texts in TEMPLATES.items():
        for text in texts:
            words = _words(text)
            starts = [0] if len(words) <= longest else range(0, len(words) - longest // 2, longest // 2)
            out += [(licence, text, _shingles(words[i:i + longest])) for i in starts]
    return out


def needed_passages(templates: list[tuple[str, str, list[str]]]) -> list[str]:
    """For each template, the joined shingles without which it could be the notice of another licence."""
    sets = [(licence, set(shingles)) for licence, _, shingles in templates]
    out = []
    for licence, _, shingles in templates:
        own = set(shingles)
        telling = {s for other, theirs in sets if other != licence and len(own & theirs) >= MIN_CONTAINMENT * len(own)
                   for s in own - theirs}
        if math.ceil(MIN_CONTAINMENT * len(own)) == len(own):  # a short template may lack nothing
            telling = own
        at = [i for i, s in enumerate(shingles) if s in telling]
        out.append(f"|{'|'.join(shingles[at[0]:at[-1] + 1])}|" if at else "")
    return out


def telling_words(templates: list[tuple[str, str, list[str]]]) -> list[str]:
    """Words of which every match of a template holds at least one."""
    out = set()
    for _, _, shingles in templates:
        missing = len(shingles) - math.ceil(MIN_CONTAINMENT * len(shingles))
        longest = sorted((max(s.split(), key=len) for s in shingles), key=len, reverse=True)
        out.update(longest[:missing + 1])
    return sorted(out)


def bands_needed(smallest: int) -> int:
    """Bands of one value so that a contained set of ``smallest`` shingles is missed with MISS_PROBABILITY at most."""
    found = MIN_CONTAINMENT * smallest
    similarity = found / (WINDOW_WORDS - 1 + smallest - found)
    return math.ceil(math.log(MISS_PROBABILITY) / math.log(1 - similarity))


def _bands(shingles: Column, bands: int) -> Column:
    """One value per band: the least hash of the shingles under that band's seed."""
    return F.transform(F.sequence(F.lit(1), F.lit(bands)), lambda i: F.xxhash64(
        i, F.array_min(F.transform(shingles, lambda s: F.xxhash64(s, i)))))


def find_notices(docs: DataFrame) -> DataFrame:
    """Licence notices per document: ``doc_id, license, containment, first_word``.

    One row for each document and licence with a template of which at least
    MIN_CONTAINMENT of the shingles lie in one window; ``first_word`` is where
    the first such window begins. A licence without a version is left out where the
    document names a version of it. Words are runs of a-z and 0-9 after lower
    casing. Null and empty texts have none. Rows that share an id, or have no
    id, are reported together. Other columns are ignored.
    """
    templates = _templates()
    bands = bands_needed(min(len(shingles) for _, _, shingles in templates))
    # A constant table of a few rows.
    known = docs.sparkSession.range(1).select(F.explode(F.array(*(
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("template"), F.array(*map(F.lit, s)).alias("parts"),
                 F.lit(needed).alias("needed"))
        for (name, text, s), needed in zip(templates, needed_passages(templates), strict=True)))).alias("t")).select("t.*")
    keys = known.select("*", F.explode(_bands(F.col("parts"), bands)).alias("band"))
    read = docs.select("doc_id", F.lower("text").alias("text")).where(F.col("text").rlike("|".join(telling_words(templates))))
    words = read.select("doc_id", F.array_remove(F.split("text", "[^a-z0-9]+"), "").alias("words")).where(F.size("words") >= 2)
    pairs = words.select("doc_id", F.zip_with(
        "words", F.slice("words", 2, F.size("words")), lambda a, b: F.concat_ws(" ", a, b)).alias("pairs"))
    windows = pairs.select("doc_id", "pairs", F.explode(F.sequence(
        F.lit(0), F.greatest(F.lit(0), F.size("pairs") - 2), F.lit(STEP_WORDS))).alias("first_word")) \
        .select("doc_id", "first_word", F.slice("pairs", F.col("first_word") + 1, WINDOW_WORDS - 1).alias("ordered")) \
        .select("*", F.array_distinct("ordered").alias("window")) \
        .where(F.exists("window", lambda s: s.isin(sorted({x for _, _, shingles in templates for x in shingles}))))
    hits = windows.select("*", F.explode(_bands(F.col("window"), bands)).alias("band")).join(F.broadcast(keys), "band")
    share = F.size(F.array_intersect("parts", "window")) / F.size("parts")
    found = hits.where(F.concat(F.lit("|"), F.array_join("ordered", "|"), F.lit("|")).contains(F.col("needed"))) \
        .select("doc_id", "license", "first_word", share.alias("containment")) \
        .where(F.col("containment") >= MIN_CONTAINMENT) \
        .groupBy("doc_id", "license").agg(F.max("containment").alias("containment"), F.min("first_word").alias("first_word"))
    by_document = found.groupBy("doc_id").agg(F.collect_list(F.struct("license", "containment", "first_word")).alias("all"))
    return by_document.select("doc_id", F.explode(F.filter("all", lambda x: ~F.exists(
        "all", lambda y: F.startswith(y.license, F.concat(x.license, F.lit("-")))))).alias("one")).select("doc_id", "one.*")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in the ``documents`` table."""
    return find_notices(read_table(spark, folder, "documents"))
