"""Licences of files, from their notices and texts and from licence files above them.

A text is compared as one run of words, so line breaks, comment signs and long
lines make no difference. Most licences name themselves with their version, in
their title as in every notice and header; NOTICES describes these names. The
short licences in TEXTS do not: the words from their opening on are compared with
them as sparse TF-IDF vectors. What stands first in a file is its licence, since
licence texts mention other licences further down. A file that states none takes
the licence of the licence file in the nearest directory above it.
"""

from __future__ import annotations

import re
from functools import reduce
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriframe.llm.scratch import Scratch

_NAMED = r"(?:license|licensed|identifier|under|under the)"
_PUBLISHED = r"(?: as published by the free software foundation)?(?: inc)?(?: either)?(?: version| v)?"


def _short(name: str) -> str:
    """A short name, which needs a word beside it that speaks of a licence."""
    return rf"{_NAMED} {name}|{name} (?:license|licensed)"


def _gnu(name: str, short: str, version: str) -> str:
    full = rf"gnu {name}general public license"
    return rf"{full}(?: {short})?{_PUBLISHED} {version}|version {version} of the {full}|(?:gnu )?{short}(?: license)?(?: version| v)? {version}"


def _creative_commons(long: str, short: str) -> str:
    return rf"(?:creative commons )?attribution{long} 4(?: international)?(?: public)? license|attribution{long} 4 international|cc {short} 4"


# SPDX identifier and the ways to name each licence, in the words that _plain gives.
NOTICES: list[tuple[str, str]] = [
    ("Apache-2.0", r"apache(?: software)? license(?: version| v)? 2|" + _short("apache(?: version| v)? 2")),
    ("MIT", _short("mit")),
    ("BSD-2-Clause", r"bsd 2 clause|2 clause bsd|simplified bsd|" + _short("freebsd")),
    ("BSD-3-Clause", r"bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd"),
    ("ISC", _short("isc")),
    ("GPL-2.0", _gnu("", "gpl", "2")),
    ("GPL-3.0", _gnu("", "gpl", "3")),
    ("LGPL-2.0", _gnu("library ", "lgpl", "2")),
    ("LGPL-2.1", _gnu("lesser ", "lgpl", "2.1")),
    ("LGPL-3.0", _gnu("lesser ", "lgpl", "3")),
    ("AGPL-3.0", _gnu("affero ", "agpl", "3")),
    ("MPL-2.0", r"mozilla public license(?: mpl)?(?: version| v)? 2|mpl(?: version| v)? 2"),
    ("EPL-2.0", r"eclipse public license(?: epl)?(?: version| v)? 2|epl(?: version| v)? 2"),
    ("CC-BY-4.0", _creative_commons("", "by")),
    ("CC-BY-SA-4.0", _creative_commons(" share ?alike", "by sa")),
    ("CC-BY-NC-4.0", _creative_commons(" non ?commercial", "by nc")),
    ("CC-BY-ND-4.0", _creative_commons(" no ?deriv(?:ative)?s", "by nd")),
    ("CC0-1.0", r"cc0 1|cc0 universal|" + _short("cc0")),
    ("Unlicense", r"under the unlicense|(?:license|identifier) unlicense"),
]

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that
the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this
list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.
{}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED.
IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR
PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR
TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE
POSSIBILITY OF SUCH DAMAGE."""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted{}. THE SOFTWARE IS PROVIDED "AS
IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND
FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES
WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION,
ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""

# SPDX identifier and full text of the licences that do not name themselves.
TEXTS: list[tuple[str, str]] = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom
the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice
shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF
ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE
AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY,
WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR
OTHER DEALINGS IN THE SOFTWARE."""),
    ("BSD-2-Clause", _BSD.format("")),
    ("BSD-3-Clause", _BSD.format("""3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission. """)),
    ("BSD-4-Clause", _BSD.format("""3. All advertising materials mentioning features or use of this software must display the
following acknowledgement: This product includes software developed by the organization. 4. Neither the name of the copyright
holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific
prior written permission. """)),
    ("ISC", _ISC.format(", provided that the above copyright notice and this permission notice appear in all copies")),
    ("0BSD", _ISC.format("")),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
commercial or non-commercial, and by any means. In jurisdictions that recognize copyright laws, the author or authors of this
software dedicate any and all copyright interest in the software to the public domain. We make this dedication for the benefit
of the public at large and to the detriment of our heirs and successors. We intend this dedication to be an overt act of
relinquishment in perpetuity of all present and future rights to this software under copyright law. THE SOFTWARE IS PROVIDED
"AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE
USE OR OTHER DEALINGS IN THE SOFTWARE."""),
]

# How the texts open, in the words that _plain gives.
_OPENING = (
    r"(?:permission is hereby granted free of charge|permission to use copy modify and"
    r"|redistribution and use in source and binary forms|this is free and unencumbered software)(?!\S)"
)

# Least cosine with a full text. Licences that open alike but grant something else stay below it.
MIN_COSINE = 0.9

_SPEAKS_OF_LICENCE = r"(?i)licen[cs]e|copyright|spdx|public domain|\b[al]?gplv?\d|\bcc0|\b(cc[ -]by|mpl|epl|bsd)\b|creative commons|attribution"
_LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice|unlicense)([-_.].*)?$"


def _plain(text: Column) -> Column:
    """Lower-case words with single spaces; versions without a leading v or a final .0."""
    changes = [
        (r"[^\p{L}\p{N}.]+|\.(?![\p{L}\p{N}])|(?<![\p{L}\p{N}])\.", " "),
        (r"licence", "license"),
        (r"\b([al]?gpl|mpl|epl)v?(?=\d)", "$1 "),
        (r"(?<!\S)v?(\d+)(?:\.0)?(?!\S)", "$1"),
        (r" {2,}", " "),
    ]
    return F.trim(reduce(lambda words, change: F.regexp_replace(words, *change), changes, F.lower(text)))


def _vectors(texts: DataFrame, key: list[str], rarity: DataFrame, unseen: Column) -> DataFrame:
    """``key, term, weight``: TF-IDF weights scaled to length 1."""
    terms = texts.select(*key, F.explode("words").alias("term")).groupBy(*key, "term").agg(F.count("*").alias("n"))
    weighted = terms.join(F.broadcast(rarity), "term", "left").withColumn("weight", F.col("n") * F.coalesce("rarity", unseen))
    norms = weighted.groupBy(*key).agg(F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"))
    return weighted.join(norms, key).select(*key, "term", (F.col("weight") / F.col("norm")).alias("weight"))


def text_licences(openings: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence whose full text each distinct ``opening`` is: ``opening, licence, score``.

    An opening is an array of words; each text is compared with as many of them
    as it has itself.
    """
    texts = openings.sparkSession.createDataFrame(TEXTS, "licence string, text string")
    texts = texts.select("licence", F.split(_plain(F.col("text")), " ").alias("words"))
    rarity = (
        texts.select(F.explode(F.array_distinct("words")).alias("term")).groupBy("term").count()
        .select("term", (F.log((1 + F.lit(len(TEXTS))) / (1 + F.col("count"))) + 1).alias("rarity"))
    )
    wanted = _vectors(texts, ["licence"], rarity, F.lit(1.0)).withColumnRenamed("weight", "wanted")
    sizes = F.broadcast(texts.select("licence", F.size("words").alias("size")))
    cut = openings.distinct().join(sizes).select("opening", "licence", F.slice("opening", F.lit(1), F.col("size")).alias("words"))
    given = _vectors(cut, ["opening", "licence"], rarity, F.lit(1 + log(1 + len(TEXTS))))
    return (
        given.join(F.broadcast(wanted), ["licence", "term"])
        .groupBy("opening", "licence").agg(F.round(F.sum(F.col("weight") * F.col("wanted")), 6).alias("score"))
        .where(F.col("score") >= min_cosine)
        .groupBy("opening").agg(F.max(F.struct("score", "licence")).alias("best"))
        .select("opening", "best.licence", "best.score")
    )


def stated_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The first licence that each file states: ``path, own`` (struct of score and licence)."""
    parts = (
        files.where("path IS NOT NULL").where(F.col("text").rlike(_SPEAKS_OF_LICENCE))
        # A part begins wherever a licence text may.
        .select("path", F.posexplode(F.split(_plain(F.col("text")), r"(?<!\S)(?=" + _OPENING + ")")).alias("part", "plain"))
    )
    places = [(F.regexp_instr("plain", F.lit(rf"(?<!\S)(?:{names})(?!\S)")), licence) for licence, names in NOTICES]
    named = F.array_min(F.array_compact(F.array(*[
        F.when(place > 0, F.struct(place.alias("place"), F.lit(licence).alias("licence"))) for place, licence in places
    ])))
    longest = max(len(re.findall(r"\w+", text)) for _, text in TEXTS)
    opening = F.when(F.col("plain").rlike("^" + _OPENING), F.slice(F.split("plain", " "), 1, longest))
    with Scratch(files.sparkSession, "licences") as scratch:
        # The texts are read once; what is left of them is small.
        found = scratch.save(parts.select("path", "part", named.alias("named"), opening.alias("opening")), "found")
        notices = found.where("named IS NOT NULL").select("path", "part", "named.place", F.lit(1.0).alias("score"), "named.licence")
        openings = found.where("opening IS NOT NULL")
        texts = openings.join(text_licences(openings.select("opening"), min_cosine), "opening")
        return scratch.keep(
            notices.unionByName(texts.select("path", "part", F.lit(0).alias("place"), "score", "licence"))
            .groupBy("path").agg(F.min_by(F.struct("score", "licence"), F.struct("part", "place", "licence")).alias("own"))
        )


def _directories(path: Column) -> Column:
    """All directories above a path, from the root ('') down."""
    parts = F.split(path, "/")
    return F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def file_licences(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Find the licence of every file.

    Takes ``path`` (parts separated by '/') and ``text``. Returns one row per
    input row: ``path``, ``licence``, ``score`` (cosine with the full text, 1 for
    a licence named in a notice or title) and ``licence_dir``, the directory it
    was inherited from, null for a licence of the file's own. Files without any of
    these have a null licence. Of several licences in a file the first counts. A
    null path can only have its own licence if it is the only one, so rows without
    a path get none. Repeated paths are one file.
    """
    paths = files.select("path")
    own = stated_licences(files, min_cosine)
    name, directory = F.element_at(F.split("path", "/"), -1), F.element_at(_directories(F.col("path")), -1)
    licensed = (
        own.where(name.rlike(_LICENCE_FILE))
        .groupBy(directory.alias("licence_dir")).agg(F.max("own").alias("found"))
    )
    # Files are many, directories few: the nearest licence is looked up once per directory.
    directories = paths.where("path IS NOT NULL").select(directory.alias("dir")).distinct()
    nearest = (
        directories.select("dir", F.explode(_directories(F.concat("dir", F.lit("/")))).alias("licence_dir"))
        .join(licensed, "licence_dir")
        .groupBy("dir").agg(F.max_by(F.struct("licence_dir", "found"), F.length("licence_dir")).alias("above"))
    )
    return (
        paths.withColumn("dir", directory)
        .join(own, "path", "left")
        .join(nearest, "dir", "left")
        .select(
            "path",
            F.coalesce("own.licence", "above.found.licence").alias("licence"),
            F.coalesce("own.score", "above.found.score").alias("score"),
            F.when(F.col("own").isNull(), F.col("above.licence_dir")).alias("licence_dir"),
        )
    )
