"""Finding the licence of every file from notices and licence files.

Lines, sentences and blocks that speak of a licence, and licence files as a whole, are
compared with the notices, file headers and full texts of known licences by the cosine
of their TF-IDF vectors. A file without a notice of its own takes the licence of the
nearest folder above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retainlens.llm.tables import saved

#: How files usually announce common licences, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD 3-Clause License.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "CC0-1.0": "Dedicated to the public domain under the Creative Commons CC0 License, version 1.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "Subject to the terms of the Mozilla Public License, version 2.0.",
}
_GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify it under the terms of the {1}
as published by the Free Software Foundation; either version {2} of the License, or (at your option) any later version.
"""
_GNU_REST = """This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the {1} for more details.
You should have received a copy of the {1} along with this {0}; if not, see <https://www.gnu.org/licenses/>.
"""
_GNU = {
    "AGPL-3.0": ("program", "GNU Affero General Public License", "3"),
    "GPL-2.0": ("program", "GNU General Public License", "2"),
    "GPL-3.0": ("program", "GNU General Public License", "3"),
    "LGPL-2.1": ("library", "GNU Lesser General Public License", "2.1"),
    "LGPL-3.0": ("library", "GNU Lesser General Public License", "3"),
}
_APACHE_HEADER = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
"""
_APACHE_REST = """Unless required by applicable law or agreed to in writing, software distributed under the License is
distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the
License for the specific language governing permissions and limitations under the License.
"""
#: What stands at the head of source files, in one block or with its first paragraph apart.
HEADERS = [
    *((name, _GNU_HEADER.format(*words)) for name, words in _GNU.items()),
    *((name, (_GNU_HEADER + _GNU_REST).format(*words)) for name, words in _GNU.items()),
    ("Apache-2.0", _APACHE_HEADER),
    ("Apache-2.0", _APACHE_HEADER + _APACHE_REST),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
]
#: Full texts, in files named by SPDX identifier.
TEXTS = Path(__file__).parent / "licence_texts"
#: A line without any of these isn't a licence notice.
NOTICE_WORDS = r"(?i)licen[cs]|copyright|public domain"
#: Names of files whose licence holds for their folder and those below it.
LICENCE_FILES = r"(?i)^(licen[cs]e|copying|unlicen[cs]e)([._-].*)?$"
#: How a file names its licence by identifier.
SPDX = r"SPDX-License-Identifier:[\s(]*([A-Za-z0-9.+-]+)"
#: Cosine from which a text counts as the notice of a licence.
ALIKE_FROM = 0.75


def known_texts() -> list[tuple[str, str]]:
    """Pairs of a licence and a text that announces or grants it."""
    full = {path.stem: path.read_text(encoding="utf-8") for path in sorted(TEXTS.glob("*.txt"))}
    # The Affero licence is the general one under another name, with one section of its own.
    full["AGPL-3.0"] = re.sub(r"(?i)GNU General", "GNU Affero General", full["GPL-3.0"])
    grant = [("MIT", next(x for x in full["MIT"].split("\n\n") if x.startswith("Permission")))]
    return [*NOTICES.items(), *HEADERS, *grant, *full.items()]


def _words(line: Column) -> Column:
    return F.regexp_extract_all(F.lower(line), F.lit(r"([\p{L}\p{N}]+(?:\.\p{N}+)*)"), F.lit(1))


def _vectors(texts: DataFrame, rarity: DataFrame) -> DataFrame:
    """`key`, `word`, `weight`: unit vectors of the texts' words by count and rarity."""
    counted = texts.select("key", F.explode(_words(F.col("line"))).alias("word")).groupBy("key", "word").count()
    weighted = counted.join(rarity, "word").select("key", "word", (F.col("count") * F.col("rarity")).alias("weight"))
    sizes = weighted.groupBy("key").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    return weighted.join(sizes, "key").select("key", "word", (F.col("weight") / F.col("size")).alias("weight"))


def text_key(line: Column) -> Column:
    """A short stand-in for a text."""
    return F.unhex(F.md5(line.cast("binary")))


def match_notices(lines: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    """`key`, `license` and `similarity` of the distinct `line`s that are like a known text.

    `lines` may repeat; a word's rarity is taken over all of them and the known texts. An
    SPDX identifier is taken as it stands, without what it says of later versions; of
    several the first counts.
    """
    known = lines.sparkSession.createDataFrame(list(notices), "license string, line string").withColumn("key", text_key(F.col("line")))
    seen = lines.groupBy("line").agg(F.count(F.lit(1)).alias("n")).withColumn("key", text_key(F.col("line")))
    every = seen.select("line", "n").unionByName(known.select("line", F.lit(1).cast("long").alias("n")))
    total = every.agg(F.sum("n")).first()[0]
    found_in = every.select("n", F.explode(F.array_distinct(_words(F.col("line")))).alias("word")).groupBy("word").agg(F.sum("n").alias("n"))
    rarity = found_in.select("word", (F.log((1 + total) / (1 + F.col("n"))) + 1).alias("rarity"))
    ours = _vectors(known, rarity).join(known.select("key", "license"), "key").select("license", F.col("key").alias("known"), "word", F.col("weight").alias("known_weight"))
    cosines = _vectors(seen, rarity).join(ours, "word").groupBy("key", "license", "known").agg(F.sum(F.col("weight") * F.col("known_weight")).alias("similarity"))
    stated = F.regexp_replace(F.regexp_extract("line", SPDX, 1), r"(-only|-or-later|\+)$", "")
    named = seen.select("key", stated.alias("license"), F.lit(1.0).alias("similarity")).where("license <> ''")
    likely = cosines.where(F.col("similarity") >= ALIKE_FROM).select("key", "license", "similarity").unionByName(named)
    best = F.min_by(F.struct("license", "similarity"), F.struct(-F.round("similarity", 9), "license"))
    return likely.groupBy("key").agg(best.alias("best")).select("key", "best.*")


def scan_licenses(files: DataFrame) -> DataFrame:
    """The licence of each file, from the file itself or from the folders above it.

    `files` has `doc_id`, `path` and `text`. Returns `doc_id`, `path`, `license`,
    `similarity` (of the notice) and `inherited_from` (the folder; null for a notice in
    the file itself), the last three null where nothing is found. Of several notices the
    most similar counts, then the first by name; the same holds for several licence files
    in a folder. Null and empty texts have no notice, and a file with a null path inherits
    nothing. Each row counts as a file and other columns are ignored.
    """
    text = F.when(F.col("text").rlike(NOTICE_WORDS), F.col("text"))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    whole = F.when(name.rlike(LICENCE_FILES), F.array(text))
    blocks = F.filter(F.split(text, r"\n[ \t\r]*\n"), lambda block: block.rlike(NOTICE_WORDS))
    sentences = F.flatten(F.transform(blocks, lambda block: F.split(block, r"(?<=[.!?;])\s+")))
    parts = F.concat(F.split(text, "\n"), sentences, blocks, F.coalesce(whole, F.array().cast("array<string>")))
    noticed = F.filter(parts, lambda part: part.rlike(NOTICE_WORDS))
    scanned = files.select("doc_id", "path", F.array_distinct(F.transform(noticed, F.trim)).alias("lines"))
    scanned = saved(scanned.withColumn("folder", F.regexp_extract("path", r"^(?s:(.*))/", 1)), "licence-lines")
    said = scanned.select("doc_id", "path", F.explode("lines").alias("line"))
    matched = match_notices(said, known_texts())
    best = F.min_by(F.struct("license", "similarity"), F.struct(-F.col("similarity"), "license"))
    own = said.select("doc_id", "path", text_key(F.col("line")).alias("key")).join(matched, "key").groupBy("doc_id", "path").agg(best.alias("own"))
    own = own.withColumnsRenamed({"doc_id": "own_id", "path": "own_path"})
    same = F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col("path").eqNullSafe(F.col("own_path"))
    judged = scanned.join(own, same, "left").select("doc_id", "path", "folder", "own.license", "own.similarity")

    holders = judged.where(F.col("license").isNotNull() & name.rlike(LICENCE_FILES)).groupBy("folder").agg(best.alias("given"))
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(steps, 1, n), "/").alias("above")))
    folders = judged.where("license is null").select("folder").distinct().select("folder", F.inline(above))
    nearest = folders.join(holders.withColumnRenamed("folder", "above"), "above").groupBy("folder").agg(F.max_by(F.struct("above", "given"), "depth").alias("nearest"))
    inherits = F.col("license").isNull()
    return judged.join(nearest, "folder", "left").select(
        "doc_id", "path", F.coalesce("license", "nearest.given.license").alias("license"),
        F.coalesce("similarity", "nearest.given.similarity").alias("similarity"),
        F.when(inherits, F.col("nearest.above")).alias("inherited_from"),
    )
