"""The licence of every file of a source tree.

What a file says of a licence is compared to real notices, titles and licence texts by
the cosine of sparse TF-IDF vectors: each line and sentence, each paragraph without
its comment marks, and each short licence text as a whole. SPDX tags are taken at their word.
A file that names no licence itself inherits that of the licence file in the nearest
directory above it.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelens.session import checkpoint_dir

#: Licence identifiers and the ways in which file headers and licence files name them; 63 at most.
TEMPLATES = [
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, version 2.0."),
    ("BSD-3-Clause", "Redistribution is governed by a BSD 3-Clause License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("MIT", "The MIT License (MIT)"),
    ("BSD-2-Clause", "BSD 2-Clause License"),
    ("BSD-3-Clause", "BSD 3-Clause License"),
    ("ISC", "ISC License"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    (
        "Apache-2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
    ),
    *(
        (f"{short}-{version}", text)
        for short, kind, version, date in [
            ("GPL", "General", "1.0", "February 1989"),
            ("GPL", "General", "2.0", "June 1991"),
            ("GPL", "General", "3.0", "29 June 2007"),
            ("LGPL", "Library General", "2.0", "June 1991"),
            ("LGPL", "Lesser General", "2.1", "February 1999"),
            ("LGPL", "Lesser General", "3.0", "29 June 2007"),
            ("AGPL", "Affero General", "3.0", "19 November 2007"),
        ]
        for text in [
            f"GNU {kind} Public License Version {version.removesuffix('.0')}, {date}",
            f"This program is free software: you can redistribute it and/or modify it under the terms of the GNU {kind} Public License "
            f"as published by the Free Software Foundation, either version {version.removesuffix('.0')} of the License, or (at your option) any later version.",
        ]
    ),
    ("NCSA", "University of Illinois/NCSA Open Source License"),
    ("Unicode-3.0", "Unicode License v3"),
    ("MPL-1.1", "Mozilla Public License Version 1.1"),
    (
        "MPL-1.1",
        'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    *(
        (f"CC-{short}-4.0", text)
        for short, name in [("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial")]
        for text in [f"{name} 4.0 International", f"This work is licensed under a Creative Commons {name} 4.0 International License."]
    ),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        'substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING '
        "BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE "
        "AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, "
        "ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        'the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS '
        "ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE "
        "AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA "
        "OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR "
        "PERFORMANCE OF THIS SOFTWARE.",
    ),
    *(
        (
            name,
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions "
            "are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
            "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following "
            f"disclaimer in the documentation and/or other materials provided with the distribution. {clause}"
            'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
            "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
            "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
            "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
            "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
            "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.",
        )
        for name, clause in [
            ("BSD-2-Clause", ""),
            (
                "BSD-3-Clause",
                "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived "
                "from this software without specific prior written permission. ",
            ),
        ]
    ),
]
LICENCE_LINE = "(?i)licen[sc]|permission (is|to use)|copyright|spdx|redistribution and use|attribution"
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.\w+)?$"
#: Short licence texts, from their first words to their last.
SHORT_TEXTS = (
    r"(?is)(redistribution and use in source and binary forms.*?(?:of such damage|\z))",
    r"(?is)(permission is hereby granted, free.*?(?:dealings in the software|\z))",
    r"(?is)(permission to use, copy, modify.*?(?:performance of this software|\z))",
)
SPDX_TAG = r"(?i)SPDX-License-Identifier:[ \t(]*([\w.+-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+-]+)*+)"
COMMENT_MARK = r"[ \t]*(?:#|//|/?\*|;|--|%|<!--)"
LEAST_COSINE = 0.7
# repeated groups are possessive, as Java's expressions otherwise recurse for each repetition
TERM = "[a-z0-9]++(?:[.][0-9]++)*+"


def best_licence(passage: Column) -> Column:
    """(cosine, licence) of the template that is closest to a passage; each term counts once.

    Terms that no template has are as rare as can be.
    """
    templates = [(name, set(re.findall(TERM, text.lower()))) for name, text in TEMPLATES]
    holders = {t: [k for k, (_, own) in enumerate(templates) if t in own] for t in sorted(set().union(*(own for _, own in templates)))}
    square = {t: (1 + math.log(len(templates) / len(ks))) ** 2 for t, ks in holders.items()}
    # a term's squared weight, and a bit for each template that has it
    entry = lambda weight, ks: F.struct(F.lit(weight).alias("square"), F.lit(sum(1 << k for k in ks)).cast("long").alias("holders"))
    table = F.create_map(*(x for t, ks in holders.items() for x in (F.lit(t), entry(square[t], ks))))
    unseen = entry((1 + math.log(len(templates))) ** 2, [])
    terms = F.array_distinct(F.regexp_extract_all(F.lower(passage), F.lit(f"({TERM})")))

    def closest(found: Column) -> Column:
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, b: a + b)
        shared = lambda place: lambda x: x["square"] * F.getbit(x["holders"], place)
        length = F.greatest(F.sqrt(total(found["square"])), F.lit(1e-9))
        scores = []
        for k, (name, own) in enumerate(templates):
            common = total(F.transform(found, shared(F.lit(k))))
            scores.append(F.struct((common / length / math.sqrt(sum(square[t] for t in own))).alias("cosine"), F.lit(name).alias("licence")))
        return F.array_max(F.array(*scores))

    # the weights are bound to a variable, so that they are looked up once for all templates
    return F.transform(F.array(F.transform(terms, lambda t: F.coalesce(F.try_element_at(table, t), unseen))), closest)[0]


def passages(text: Column) -> Column:
    """The lines, sentences, paragraphs and short licence texts that speak of a licence."""
    ended = F.regexp_replace(text, r"\*/|-->", "\n\n")
    # a comment ends a paragraph
    ended = F.regexp_replace(ended, f"(?m)^({COMMENT_MARK}.*)\n(?!{COMMENT_MARK})", "$1\n\n")
    plain = F.regexp_replace(ended, f"(?m)^{COMMENT_MARK}++", "")
    parts = F.concat(F.split(text, "\n|(?<=[.;]) "), F.split(plain, r"\n[ \t\r]*\n"), F.array(*(F.regexp_extract(plain, x, 1) for x in SHORT_TEXTS)))
    return F.array_distinct(F.filter(parts, lambda x: x.rlike(LICENCE_LINE)))


def named_licence(text: Column) -> Column:
    """(cosine, licence) of what a text says of its licence; null if that is nothing."""
    tag = F.regexp_replace(F.regexp_extract(text, SPDX_TAG, 1), r"(?i)(-only|-or-later|\+)(?= |$)", "")
    tagged = F.when(tag != "", F.struct(F.lit(1.0).alias("cosine"), tag.alias("licence")))
    best = F.array_max(F.transform(passages(text), best_licence))
    return F.when(text.rlike(LICENCE_LINE), F.coalesce(tagged, best))


def scan_licences(files: DataFrame, keep: list[str]) -> DataFrame:
    """The columns `keep`, and licence, cosine and `found` of every row of `files` (path, text).

    `found` is `header` for a licence that the file names itself and `inherited` for that
    of the nearest licence file in its own or a higher directory. Else all three are
    null. Rows without a path inherit nothing; those without text name nothing.
    If one directory has several licence files, the surest one counts.
    """
    checkpoint_dir(files.sparkSession)
    scanned = files.select(
        *(F.col(c).alias(f"kept_{c}") for c in keep),
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("directory"),
        F.regexp_extract("path", "[^/]*$", 0).alias("name"),
        named_licence(F.col("text")).alias("own"),
    ).withColumn("own", F.when(F.col("own.cosine") >= LEAST_COSINE, F.col("own")))
    # read by three branches below
    scanned = scanned.checkpoint()

    declared = scanned.where(F.col("name").rlike(LICENCE_FILE) & F.col("own").isNotNull())
    declared = declared.groupBy(F.col("directory").alias("above")).agg(F.max("own").alias("given"))
    folders = scanned.where("directory is not null").select("directory").distinct()
    parts = F.split("directory", "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))
    climbed = folders.select("directory", F.explode(ancestors).alias("a")).select("directory", "a.depth", "a.above")
    nearest = climbed.join(declared, "above").groupBy("directory").agg(F.max_by("given", "depth").alias("given"))
    # cut here, so that both sides of the join are plain shuffles, whose hot directories Spark can split
    joined = scanned.join(nearest.checkpoint(), "directory", "left")
    licence = F.coalesce("own", "given")
    found = F.when(F.col("own").isNotNull(), "header").when(F.col("given").isNotNull(), "inherited")
    return joined.select(
        *(F.col(f"kept_{c}").alias(c) for c in keep), licence["licence"].alias("licence"), licence["cosine"].alias("cosine"), found.alias("found")
    )
