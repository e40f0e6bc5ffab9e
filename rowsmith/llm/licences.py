"""Find licence texts and notices in documents by comparing them with templates.

Texts are compared as sets of word bigrams, without case and punctuation, by the
Dice coefficient: twice the shared bigrams over the bigrams of both. A template is
compared with windows of its own size, which can begin at any word of a document,
so neither line breaks nor comment marks nor other text on the same line matter.

Not all windows need a look. Bigrams of long words are rare, so those of each
template are ordered by length, and as many as a similar window can lack, and one
more, are its anchors. A window is looked at if it has one of them where the
template has it. Templates that are too long for a document are passed over.

Everything runs as built-in Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from rowsmith.llm.storage import small, stored
from rowsmith.llm.words import once, plain_words

#: Usual short notices by SPDX identifier; the last one grants nothing and so has an identifier of its own.
NOTICES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT license. See the LICENSE file in the project root for license information."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance '
        "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
        "later version.",
    ),
    ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0-only", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0-only", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("LicenseRef-All-Rights-Reserved", "All rights reserved."),
]

#: Full texts of common short licences, and how long ones begin, without names and years.
TEXTS = [
    (
        "MIT",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    ),
    (
        "ISC",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
    ),
    (
        "BSD-2-Clause",
        """All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS"
        AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND
        FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR
        ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO,
        PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED
        AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE)
        ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    (
        "BSD-3-Clause",
        """All rights reserved. Redistribution and use in source and binary forms, with or without modification, are permitted
        provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the
        above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other
        materials provided with the distribution. 3. Neither the name of the copyright holder nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior written
        permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
        WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
        PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
        INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE
        GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF
        LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT
        OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.""",
    ),
    (
        "Apache-2.0",
        """Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION,
        AND DISTRIBUTION 1. Definitions. "License" shall mean the terms and conditions for use, reproduction, and distribution
        as defined by Sections 1 through 9 of this document. "Licensor" shall mean the copyright owner or entity authorized by
        the copyright owner that is granting the License. "Legal Entity" shall mean the union of the acting entity and all
        other entities that control, are controlled by, or are under common control with that entity.""",
    ),
    (
        "GPL-3.0-only",
        """GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007 Copyright (C) 2007 Free Software Foundation, Inc. Everyone is
        permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed. Preamble The
        GNU General Public License is a free, copyleft license for software and other kinds of works.""",
    ),
    (
        "GPL-2.0-only",
        """GNU GENERAL PUBLIC LICENSE Version 2, June 1991 Copyright (C) 1989, 1991 Free Software Foundation, Inc. Everyone is
        permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed. Preamble The
        licenses for most software are designed to take away your freedom to share and change it.""",
    ),
    (
        "Unlicense",
        """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use,
        compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose,
        commercial or non-commercial, and by any means.""",
    ),
    (
        "Zlib",
        """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions: 1. The origin of this software must not be misrepresented; you must not claim that you wrote the original
        software. If you use this software in a product, an acknowledgment in the product documentation would be appreciated but
        is not required. 2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the
        original software. 3. This notice may not be removed or altered from any source distribution.""",
    ),
]


def notices(spark: SparkSession) -> DataFrame:
    """The built-in templates: licence, text."""
    return spark.createDataFrame(NOTICES + TEXTS, "licence string, text string")


def _pairs(words: Column) -> Column:
    """Hashes of all pairs of neighbouring words, in order; a single word counts as one pair."""

    def hashed(w: Column) -> Column:
        both = F.transform(w, lambda h, i: F.xxhash64(h, F.get(w, i + 1)))
        return F.slice(both, 1, F.greatest(F.size(w) - 1, F.least(F.size(w), F.lit(1))))

    return once(F.transform(words, lambda w: F.xxhash64(w)), hashed)


def _bigrams(words: Column) -> Column:
    return F.array_distinct(_pairs(words))


def _templates(templates: DataFrame, likeness: float) -> DataFrame:
    """(template, licence, length, bigrams, anchors): anchors are the hashes and places of the bigrams of the longest words."""
    words = templates.select("licence", plain_words(F.col("text")).alias("words")).where("size(words) > 0").distinct()
    known = words.withColumn("bigrams", _bigrams(F.col("words")))
    # a window needs this share of the template's bigrams to be similar enough
    shared = likeness / (2 - likeness)
    count = F.floor(F.size("bigrams") * (1 - shared) + 1e-9).cast("int") + 1

    def longest(bigrams: Column) -> Column:
        length = F.transform(bigrams, lambda h, i: F.struct((-F.length(F.concat_ws(" ", F.slice("words", i + 1, 2)))).alias("n"), h.alias("hash"), i.alias("at")))
        # of equal bigrams, only the first place can be an anchor
        first = F.filter(length, lambda b: F.array_position(bigrams, b["hash"]) == b["at"] + 1)
        return F.slice(F.array_sort(first), 1, count)

    return known.select(F.xxhash64("licence", "words").alias("template"), "licence", F.size("words").alias("length"), "bigrams", once(_pairs(F.col("words")), longest).alias("anchors"))


def licence_notices(docs: DataFrame, templates: DataFrame, likeness: float = 0.8) -> DataFrame:
    """Licences whose text or notice stands anywhere in a document.

    ``docs`` needs doc_id and text, ``templates`` licence and text, of which there
    are a few thousand at most; other columns are ignored. Null and blank texts
    match nothing.

    Returns one row per document and licence: doc_id, licence, dice (the best
    coefficient, ``likeness`` at least) and passage (the words that reached it; of
    several, the first in alphabetical order). Where passages overlap, only the one
    that shares most with its template counts; of equals, the one of the higher
    coefficient, then the first licence in alphabetical order. So a sentence within a
    licence isn't taken for a notice of its own.
    """
    if not 0 < likeness <= 1:
        raise ValueError("likeness must be above 0 and at most 1")
    known = stored(_templates(templates, likeness), "licence-templates")
    longest = known.agg(F.max("length")).first()[0] or 0
    anchors = known.select("template", "length", F.inline("anchors")).select("template", "length", "hash", "at")

    docs = docs.where("doc_id is not null").select("doc_id", F.col("text").cast("string"))
    worded = docs.select("doc_id", plain_words(F.col("text")).alias("words"))
    pairs = worded.select("doc_id", F.size("words").alias("size"), F.posexplode(_pairs(F.col("words"))).alias("pos", "hash"))
    found = pairs.join(F.broadcast(anchors), "hash").where(F.col("size") >= F.col("length") * likeness / (2 - likeness))
    found = found.groupBy("doc_id").agg(F.collect_set(F.struct(F.greatest(F.col("pos") - F.col("at"), F.lit(0)).alias("start"), "template", "length")).alias("windows"))
    found = stored(found, "licence-windows")

    # only the documents with such a window are split into words again
    texts = docs.join(small(found.select("doc_id")), "doc_id", "left_semi")
    near = texts.join(found, "doc_id").select("doc_id", "windows", plain_words(F.col("text")).alias("words")).select(
        "doc_id",
        F.inline(F.transform("windows", lambda w: F.struct(w["start"].alias("start"), w["template"].alias("template"), F.slice("words", w["start"] + 1, w["length"]).alias("window")))),
    )
    near = near.withColumn("of_window", _bigrams(F.col("window"))).join(F.broadcast(known.select("template", "licence", "bigrams")), "template")
    near = near.withColumn("shared", F.size(F.array_intersect("of_window", "bigrams")))
    dice = 2 * F.col("shared") / (F.size("of_window") + F.size("bigrams"))
    # what comes first wins where passages overlap
    rank = F.struct((-F.col("shared")).alias("shared"), (-dice).alias("dice"), "licence", "start")
    hits = near.where(dice >= likeness).select("doc_id", "start", (F.col("start") + F.size("window")).alias("end"), rank.alias("rank"), "window")
    around = Window.partitionBy("doc_id").orderBy("start").rangeBetween(-longest, longest)
    others = F.collect_set(F.struct("start", "end", "rank")).over(around)
    beaten = F.exists("others", lambda o: (o["start"] < F.col("end")) & (F.col("start") < o["end"]) & (o["rank"] < F.col("rank")))
    hits = hits.withColumn("others", others).where(~beaten)
    best = F.min(F.struct("rank.dice", F.array_join("window", " ").alias("passage"))).alias("best")
    return hits.groupBy("doc_id", "rank.licence").agg(best).select("doc_id", "licence", (-F.col("best.dice")).alias("dice"), "best.passage")
