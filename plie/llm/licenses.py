"""Find the licence of every file: from its own notice, or from the nearest folder above that has one.

Notices are the lines and the whole comments that speak of licences or rights, and the whole text of a licence file. They are compared with templates by the cosine of sparse TF-IDF vectors.
"""

from __future__ import annotations

import math
from collections import Counter
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plie.llm.corpus import WORD
from plie.session import materialize

# One-line notices as files carry them, by the identifiers of the SPDX list.
LINES = {
    "AGPL-3.0": "GNU Affero General Public License",
    "BSD-2-Clause": "BSD 2-Clause License",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "BSD-3-Clause": "Redistribution and use in source and binary forms, with or without modification, are permitted. BSD 3-Clause License",
    "CC-BY-4.0": "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0, Creative Commons Attribution-ShareAlike 4.0 International",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "LGPL-3.0": "This library is licensed under the GNU Lesser General Public License, version 3",
    "MIT": "Released under the MIT License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
}
GNU_HEADER = """This {work} is free software; you can redistribute it and/or modify it under the terms of the GNU {kind} as published by
the Free Software Foundation; either version {version} of the License, or (at your option) any later version.
This {work} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {kind} for more details.
You should have received a copy of the GNU {kind} along with this {work}{end}"""
GNU_ENDS = (". If not, see <https://www.gnu.org/licenses/>.",
            "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.")
GNU_KINDS = {"AGPL-3.0": ("Affero General Public License", "3"), "GPL-2.0": ("General Public License", "2"), "GPL-3.0": ("General Public License", "3"),
             "LGPL-2.1": ("Lesser General Public License", "2.1"), "LGPL-3.0": ("Lesser General Public License", "3")}
HEADERS = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS,
WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.
See the License for the specific language governing permissions and limitations under the License.""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
}


def known_notices() -> dict[str, list[str]]:
    """Each licence's one-line notices, tags, standard headers and, where there is one, full text."""
    notices = {name: [line, f"SPDX-License-Identifier: {name}"] for name, line in (LINES | {"LGPL-2.1": "GNU Lesser General Public License, version 2.1"}).items()}
    for name, header in HEADERS.items():
        notices[name].append(header)
    for name, (kind, version) in GNU_KINDS.items():
        notices[name] += [f"SPDX-License-Identifier: {name}-{scope}" for scope in ("only", "or-later")]
        notices[name] += [GNU_HEADER.format(work=work, kind=kind, version=version, end=end) for work in ("program", "library") for end in GNU_ENDS]
    for path in Path(__file__).with_name("licence_texts").glob("*.txt"):
        notices[path.stem].append(path.read_text(encoding="utf-8"))
    return notices


TEMPLATES = known_notices()
# Block comments, and runs of line comments.
COMMENT = r'(?sm)/\*.*?\*/|<!--.*?-->|""".*?"""|(?:^[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|\z))++'
# What words lose at their ends: punctuation and comment marks.
MARKS = ".,;:()*/#<>!%`\"'-"
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)([._-].*)?$"
NOTICE_LINE = r"(?i)licen[cs]e|copyright|\(c\)|©|spdx|creative commons"


def _terms(text: str) -> list[str]:
    return [t for t in (w.strip(MARKS).lower() for w in text.split()) if t]


def template_weights(templates: dict[str, list[str]]) -> tuple[list[tuple[str, int, str, float]], dict[str, float], float]:
    """(licence, template, term, weight) of unit TF-IDF vectors, each term's inverse document frequency, and that of other terms.

    Repeats of a term count by their logarithm, or the commonest words would make all long texts alike.
    """
    terms = [(name, Counter(_terms(text))) for name, texts in templates.items() for text in texts]
    spread = Counter(t for _, counts in terms for t in counts)
    rarity = {t: math.log((1 + len(terms)) / (1 + n)) + 1 for t, n in spread.items()}
    rows = []
    for number, (name, counts) in enumerate(terms):
        weights = {t: (1 + math.log(c)) * rarity[t] for t, c in counts.items()}
        length = math.sqrt(sum(w * w for w in weights.values()))
        rows += [(name, number, t, w / length) for t, w in weights.items()]
    return rows, rarity, math.log(1 + len(terms)) + 1


def folder_of(path: Column) -> Column:
    """The folder of a path, '' at the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def notice_matches(files: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """(path, licence, similarity) of each file with a notice that is at least ``least`` like a template; the best one, ties by name."""
    weights, rarity, unseen = template_weights(templates)
    spark = files.sparkSession
    known = spark.createDataFrame(weights, "licence string, template int, term string, weight double")
    rare = spark.createDataFrame(list(rarity.items()), "term string, rarity double")
    whole = F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE)
    parts = F.concat(F.split("text", "\n"), F.regexp_extract_all("text", F.lit(COMMENT), F.lit(0)))
    lines = F.when(F.col("text").rlike(NOTICE_LINE), F.filter(parts, lambda part: part.rlike(NOTICE_LINE)))
    notices = files.select("path", F.posexplode(F.when(whole, F.concat(F.array("text"), F.coalesce(lines, F.array().cast("array<string>")))).otherwise(lines)).alias("line", "notice"))
    words = F.transform(F.regexp_extract_all("notice", F.lit(WORD), F.lit(0)), lambda w: F.lower(F.btrim(w, F.lit(MARKS))))
    counted = (notices.select("path", "line", F.explode(words).alias("term")).where("term != ''")
               .groupBy("path", "line", "term").agg(F.count(F.lit(1)).alias("times"))
               .join(F.broadcast(rare), "term", "left").withColumn("own", (1 + F.log("times")) * F.coalesce("rarity", F.lit(unseen))))
    lengths = counted.groupBy("path", "line").agg(F.sqrt(F.sum(F.col("own") * F.col("own"))).alias("length"))
    products = counted.join(F.broadcast(known), "term").groupBy("path", "line", "licence", "template").agg(F.sum(F.col("own") * F.col("weight")).alias("product"))
    return (products.join(lengths, ["path", "line"]).withColumn("similarity", F.round(F.col("product") / F.col("length"), 9))
            .where(F.col("similarity") >= least)
            .groupBy("path").agg(F.min_by(F.struct("licence", "similarity"), F.struct(-F.col("similarity"), "licence")).alias("best"))
            .select("path", "best.*"))


def scan_licences(files: DataFrame, templates: dict[str, list[str]] = TEMPLATES, least: float = 0.6) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``found_in`` of every file.

    ``files`` needs path (parts separated by '/') and text. found_in is the path of the file whose notice counts: the file itself, or else the licence
    file (LICENSE, COPYING or NOTICE, with any ending) in its folder or the nearest one above. In a folder with several, the closest match
    counts, then the first path. Files without either have nulls. A null or empty text has no notice. Rows with one path are one file: each comes back with
    the same answer. A row with a null path comes back with nulls.
    """
    files = files.select("path", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    own = materialize(notice_matches(files.where("path IS NOT NULL"), templates, least))
    folders = (own.where(F.regexp_extract("path", r"[^/]*$", 0).rlike(LICENCE_FILE))
               .groupBy(folder_of(F.col("path")).alias("folder"))
               .agg(F.min_by(F.struct("licence", "similarity", F.col("path").alias("found_in")), F.struct(-F.col("similarity"), "path")).alias("given")))
    # Folders, not files, climb: one row for each folder and each folder above it.
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    inherited = (files.where("path IS NOT NULL").select(folder_of(F.col("path")).alias("folder")).distinct()
                 .select("folder", F.explode(F.array_distinct(above)).alias("ancestor"))
                 .join(folders.withColumnRenamed("folder", "ancestor"), "ancestor")
                 .groupBy("folder").agg(F.max_by("given", F.length("ancestor")).alias("inherited")))
    answer = F.coalesce(F.when(F.col("licence").isNotNull(), F.struct("licence", "similarity", F.col("path").alias("found_in"))), F.col("inherited"))
    return (files.select("path", folder_of(F.col("path")).alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .withColumn("answer", answer).select("path", "answer.licence", "answer.similarity", "answer.found_in"))
