"""License scan of a source tree.

The whole text of licence files and the whole header comment of all files are compared with
full licence texts and notices by the cosine of their sparse TF-IDF vectors. Where these match
nothing, single lines that speak of a licence are compared. Each distinct passage is scored
once, however many files carry it. A file without a notice of its own inherits the licence of
the nearest directory above it that holds a licence file, even an unknown one.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.stored import stored

_GNU_NOTICE = (
    "This {0} is free software: you can redistribute it and/or modify it under the terms of the GNU {1} as published by "
    "the Free Software Foundation, either version {2} of the License, or (at your option) any later version. "
    "This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied "
    "warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1} for more details. "
    "You should have received a copy of the GNU {1} along with this {0}. If not, see <https://www.gnu.org/licenses/>."
)
#: Common licence notices and their opening words. A licence may have several.
NOTICES = (
    ("AGPL-3.0", _GNU_NOTICE.format("program", "Affero General Public License", "3")),
    ("GPL-2.0", _GNU_NOTICE.format("program", "General Public License", "2")),
    ("GPL-3.0", _GNU_NOTICE.format("program", "General Public License", "3")),
    ("LGPL-2.1", _GNU_NOTICE.format("library", "Lesser General Public License", "2.1")),
    ("LGPL-3.0", _GNU_NOTICE.format("library", "Lesser General Public License", "3")),
    (
        "Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with "
        "the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by "
        "applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS, "
        "WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
        "governing permissions and limitations under the License.",
    ),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3"),
    ("LGPL-3.0", "licensed under the GNU Lesser General Public License, version 3"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
)
_NETWORK_CLAUSE = """13. Remote Network Interaction; Use with the GNU General Public License.
Notwithstanding any other provision of this License, if you modify the Program, your modified version must prominently
offer all users interacting with it remotely through a computer network an opportunity to receive the Corresponding
Source of your version by providing access to the Corresponding Source from a network server at no charge.
"""


def full_texts() -> list[tuple[str, str]]:
    """Names and full texts of the known licences.

    The AGPL is the GPL under another name with another section 13, and is derived from it.
    """
    texts = {p.stem: p.read_text() for p in sorted(Path(__file__).with_name("license_texts").glob("*.txt"))}
    affero = re.sub(r"(?s)13\. Use with the GNU Affero.*?(?=14\. Revised)", lambda _: _NETWORK_CLAUSE, texts["GPL-3.0"])
    texts["AGPL-3.0"] = re.sub(r"(?i)GNU General Public", "GNU Affero General Public", affero)
    return list(texts.items())


MIN_COSINE = 0.5
#: Whole texts share many common words, so they have to be closer than single lines.
MIN_TEXT_COSINE = 0.75
UNKNOWN = "unknown"
_MARKER = r"(?i)licen[cs]e|permission is hereby granted|redistribution and use"
_HEADER = r"""\A(?:\s*+(?:/\*(?s:.*?)\*/|<!--(?s:.*?)-->|\"{3}(?s:.*?)\"{3}|(?:#|//|--|;|%)[^\n]*+))++"""
_TERMS_FILE = r"(?i)^(licen[cs]e|copying)(\.[a-z]+)?$"
_LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"


def _terms(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), "[^a-z0-9.]+|\\.(?![0-9])"), lambda t: t != "")


def score_passages(passages: DataFrame) -> DataFrame:
    """The best template and its cosine for each row of ``passage, files`` (distinct passages)."""
    spark = passages.sparkSession
    known_texts = [*NOTICES, *full_texts()]
    templates = spark.createDataFrame(
        [(number, *template) for number, template in enumerate(known_texts)], "template int, license string, passage string"
    )

    def vectors(df: DataFrame, key: str) -> DataFrame:
        return df.select(key, F.explode(_terms(F.col("passage"))).alias("term")).groupBy(key, "term").agg(F.count("*").alias("tf"))

    words = passages.select("passage", "files", F.xxhash64("passage").alias("p"))
    terms = vectors(words, "p")
    known = vectors(templates, "template")
    everywhere = terms.join(words.select("p", "files"), "p").select("term", "files").unionAll(
        known.select("term", F.lit(1).cast("bigint").alias("files"))
    )
    total = passages.agg(F.coalesce(F.sum("files"), F.lit(0)) + len(known_texts)).first()[0]
    weight = everywhere.groupBy("term").agg((F.log(F.lit(float(total + 1)) / F.sum("files")) + 1).alias("idf"))

    def weighted(df: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
        own = df.join(weight, "term").select(key, "term", ((1 + F.log("tf")) * F.col("idf")).alias(name))
        return own, own.groupBy(key).agg(F.sqrt(F.sum(F.col(name) * F.col(name))).alias(f"{name}_norm"))

    left, left_norm = weighted(terms, "p", "a")
    right, right_norm = weighted(known, "template", "b")
    dots = left.join(right, "term").groupBy("p", "template").agg(F.sum(F.col("a") * F.col("b")).alias("dot"))
    cosine = F.col("dot") / (F.col("a_norm") * F.col("b_norm"))
    best = F.max_by(F.struct("license", cosine.alias("cosine")), F.struct(cosine, "license"))
    found = dots.join(left_norm, "p").join(right_norm, "template").join(templates, "template").groupBy("p").agg(best.alias("best"))
    return found.select("p", "best.license", "best.cosine")


def parent_directories(directory: Column) -> Column:
    """The directory and all directories above it, nearest first; ``''`` is the top."""
    parts = F.split(directory, "/")
    return F.when(directory == "", F.array(F.lit(""))).otherwise(
        F.concat(
            F.transform(F.sequence(F.size(parts), F.lit(1), F.lit(-1)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/")),
            F.array(F.lit("")),
        )
    )


def scan_licenses(
    files: DataFrame, id_col: str = "doc_id", path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE
) -> DataFrame:
    """``id, path, license, cosine, origin, license_dir`` for every row of ``files``.

    ``origin`` is ``own`` for a notice in the file, ``inherited`` for the licence file of the
    nearest directory above, and null where neither exists. A whole header or licence file
    counts before single lines, then the closest match; equal matches go to the later name in
    the alphabet. A licence file that matches nothing is ``unknown``, and so is what inherits it. A null text has no
    notice, and a null path is in no directory. Repeated rows stay; other columns are left out.
    """
    text, name = F.col(text_col), F.element_at(F.split(path_col, "/"), -1)
    header = F.regexp_extract(text, _HEADER, 0)
    lines = F.when(text.rlike(_MARKER), F.array_distinct(F.filter(F.split(text, "\n"), lambda line: line.rlike(_MARKER))))
    whole = F.filter(F.array(header, F.when(name.rlike(_LICENSE_FILE), text)), lambda t: t.rlike("[A-Za-z]"))

    def ranked(passages: Column, is_whole: bool) -> Column:
        found = F.transform(passages, lambda p: F.struct(F.lit(is_whole).alias("whole"), p.alias("passage")))
        return F.coalesce(found, F.array().cast("array<struct<whole:boolean,passage:string>>"))

    own = stored(
        files.select(
            F.col(id_col).alias("id"),
            F.col(path_col).alias("path"),
            F.regexp_replace(F.coalesce(path_col, F.lit("")), "/?[^/]*$", "").alias("dir"),
            F.coalesce(name.rlike(_TERMS_FILE) & text.rlike("\\S"), F.lit(False)).alias("has_terms"),
            F.concat(ranked(whole, True), ranked(lines, False)).alias("passages"),
        )
    )
    passages = own.select("id", "path", "dir", F.explode("passages").alias("p")).select("id", "path", "dir", "p.*")
    scored = stored(score_passages(stored(passages.groupBy("passage").agg(F.count("*").alias("files")))))

    close = F.col("cosine") >= F.when(F.col("whole"), F.lit(max(min_cosine, MIN_TEXT_COSINE))).otherwise(F.lit(min_cosine))
    matched = passages.withColumn("p", F.xxhash64("passage")).join(scored, "p").where(close)
    unmatched = own.where("has_terms").select(
        "id", "path", "dir", F.lit(None).cast("boolean").alias("whole"), F.lit(None).cast("double").alias("cosine"), F.lit(UNKNOWN).alias("license")
    )
    notices = stored(
        matched.select(*unmatched.columns)
        .unionAll(unmatched)
        .groupBy("id", "path", "dir")
        .agg(F.max(F.struct("whole", "cosine", "license")).alias("notice"))
    )
    is_license_file = F.element_at(F.split("path", "/"), -1).rlike(_LICENSE_FILE)
    holders = notices.where(is_license_file).groupBy("dir").agg(F.max("notice").alias("given"))

    above = own.where("path IS NOT NULL").select("dir").distinct().select("dir", F.posexplode(parent_directories(F.col("dir"))).alias("steps", "above"))
    given = above.join(holders.withColumnRenamed("dir", "above"), "above").groupBy("dir").agg(
        F.min_by(F.struct("above", "given"), "steps").alias("nearest")
    )
    given = stored(given.select(F.col("dir").alias("_dir"), "nearest"))
    mine = notices.select(F.col("id").alias("_id"), F.col("path").alias("_path"), "notice")
    joined = own.drop("passages", "has_terms").join(
        mine, own["id"].eqNullSafe(mine["_id"]) & own["path"].eqNullSafe(mine["_path"]), "left"
    ).join(given, (F.col("dir") == F.col("_dir")) & F.col("path").isNotNull(), "left")
    has_own, has_given = F.col("notice").isNotNull(), F.col("nearest").isNotNull()
    return joined.select(
        F.col("id").alias(id_col),
        F.col("path").alias(path_col),
        F.coalesce("notice.license", "nearest.given.license").alias("license"),
        F.coalesce("notice.cosine", "nearest.given.cosine").alias("cosine"),
        F.when(has_own, "own").when(has_given, "inherited").alias("origin"),
        F.when(~has_own, F.col("nearest.above")).alias("license_dir"),
    )
