"""Find licence notices in texts by exact set-similarity search.

A text carries a notice if a stretch of its words, up to 1 / `threshold` times as
long as the template, holds at least `threshold` of the template's distinct words,
among them all that name the licence, and none that name a sibling of it.
Line breaks don't end a stretch, so wrapped notices are found.  The search is
exact and looks at few texts closely:

- words are ranked by how many documents hold them, rarest first, over the
  whole corpus;
- prefix filter: a text that holds enough of a template must hold one of the
  few rarest words of the template (and each of the words that name it), so only
  those are looked up;
- length filter: the text needs at least as many distinct words as must match;
- positional filter: words are compared in rank order, and a comparison ends
  when those left can't make up the number that must match;
- only in texts that pass are the places of the template's words compared.

Exact phrases are located besides, at any place in the text.

Defined results: null and empty texts have no words and no notices.  Every row
gives one row, repeated and null ids included.  Other columns are ignored.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence, Set
from dataclasses import dataclass
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logatlas.sources.tables import read_table

# Labels of phrases that are looked for word by word.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


@dataclass(frozen=True)
class Template:
    """Wording of a licence.  A notice holds all `names` (words that tell the licence
    from its siblings), whatever else is missing, and none of the words in `siblings`."""

    label: str
    wording: str
    names: str = ""
    siblings: str = ""


_BSD_TERMS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution."""
_BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED
WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR
PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT,
INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS
OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name} as
published by the Free Software Foundation, either version {version} of the License, or (at your option) any later version."""
_CC_NAMED = "This work is licensed under a Creative Commons Attribution{terms} 4.0 International License"

# Short notices, standard headers and full texts of common licences.
TEMPLATES = (
    Template("apache-2.0", "Licensed under the Apache License, Version 2.0", "apache 2"),
    Template("ecl-2.0", "Licensed under the Educational Community License, Version 2.0", "educational community 2"),
    Template("mit", "Released under the MIT License", "mit"),
    Template("bsd", "Released under the BSD License", "bsd"),
    Template("isc", "Released under the ISC License", "isc"),
    Template("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla 2"),
    Template("epl-2.0", "This program is made available under the terms of the Eclipse Public License 2.0", "eclipse 2"),
    Template("gpl-2.0", "This work is licensed under the GNU General Public License, version 2", "general public 2", "lesser library affero"),
    Template("gpl-3.0", "This work is licensed under the GNU General Public License, version 3", "general public 3", "lesser library affero"),
    Template("lgpl-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1", "lesser 2 1"),
    Template("lgpl-3.0", "This work is licensed under the GNU Lesser General Public License, version 3", "lesser 3"),
    Template("agpl-3.0", "This work is licensed under the GNU Affero General Public License, version 3", "affero 3"),
    Template("gpl-2.0", _GNU_HEADER.format(name="General Public License", version=2), "general public 2", "lesser library affero"),
    Template("gpl-3.0", _GNU_HEADER.format(name="General Public License", version=3), "general public 3", "lesser library affero"),
    Template("lgpl-2.1", _GNU_HEADER.format(name="Lesser General Public License", version=2.1), "lesser 2 1"),
    Template("lgpl-3.0", _GNU_HEADER.format(name="Lesser General Public License", version=3), "lesser 3"),
    Template("agpl-3.0", _GNU_HEADER.format(name="Affero General Public License", version=3), "affero 3"),
    Template("cc-by", "Licensed under CC BY 4.0", "cc by", "nc sa nd"),
    Template("cc-by-sa", "Licensed under CC BY-SA 4.0", "cc by sa", "nc nd"),
    Template("cc-by-nd", "Licensed under CC BY-ND 4.0", "cc by nd", "nc sa"),
    Template("cc-by-nc", "Licensed under CC BY-NC 4.0", "cc by nc", "sa nd"),
    Template("cc-by-nc-sa", "Licensed under CC BY-NC-SA 4.0", "cc by nc sa", "nd"),
    Template("cc-by-nc-nd", "Licensed under CC BY-NC-ND 4.0", "cc by nc nd", "sa"),
    Template("cc-by", _CC_NAMED.format(terms=""), "commons attribution", "noncommercial sharealike noderivatives noderivs"),
    Template("cc-by-sa", _CC_NAMED.format(terms="-ShareAlike"), "commons attribution sharealike", "noncommercial"),
    Template("cc-by-nd", _CC_NAMED.format(terms="-NoDerivatives"), "commons attribution noderivatives", "noncommercial"),
    Template("cc-by-nc", _CC_NAMED.format(terms="-NonCommercial"), "commons attribution noncommercial", "sharealike noderivatives noderivs"),
    Template("cc-by-nc-sa", _CC_NAMED.format(terms="-NonCommercial-ShareAlike"), "commons attribution noncommercial sharealike"),
    Template("cc-by-nc-nd", _CC_NAMED.format(terms="-NonCommercial-NoDerivatives"), "commons attribution noncommercial noderivatives"),
    Template("bsd-2-clause", f"{_BSD_TERMS} {_BSD_DISCLAIMER}", "redistributions binary", "endorse"),
    Template(
        "bsd-3-clause",
        f"""{_BSD_TERMS} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse
        or promote products derived from this software without specific prior written permission. {_BSD_DISCLAIMER}""",
        "redistributions binary endorse",
    ),
    Template(
        "mit",
        """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
        persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
        and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS
        PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF
        MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT
        HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
        ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
        "sublicense furnished",
    ),
    Template(
        "isc",
        """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies. THE SOFTWARE IS
        PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES
        OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
        CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
        CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
        SOFTWARE.""",
        "fee granted",
    ),
)
THRESHOLD = 0.8

# Bytes of UTF-8 text as words see them: ASCII letters in lower case and digits
# stay, as does everything beyond ASCII; all else separates.
_WORD_BYTES = bytes(
    c + 32 if 0x41 <= c <= 0x5A else c if c >= 0x80 or 0x30 <= c <= 0x39 or 0x61 <= c <= 0x7A else 0x0A if c == 0x0A else 0x20
    for c in range(256)
)

NOTICES = (
    "doc_id bigint, n_words bigint, n_phrases bigint, first_word bigint, last_word bigint, "
    "phrase_labels array<string>, notices array<struct<label:string,line:bigint,share:double>>"
)


def lines_of_words(text: str | None) -> list[list[bytes]]:
    """The words of each line."""
    return [line.split() for line in (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b"\n")]


def phrase_places(words: list[bytes], phrases: Mapping[str, str]) -> list[tuple[int, str]]:
    """(start, label) of all places where a phrase's words stand one after another."""
    joined = b" " + b" ".join(words) + b" "
    places = []
    for phrase, label in phrases.items():
        wanted = b" " + phrase.encode() + b" "
        at, word, counted = joined.find(wanted), 0, 0
        while at >= 0:
            word += joined.count(b" ", counted, at)
            places.append((word, label))
            counted = at
            at = joined.find(wanted, at + 1)
    return places


def fullest_stretches(
    words: list[bytes], wanted: Set[bytes], needed: int, reach: int, apart: int, names: Set[bytes], siblings: Set[bytes]
) -> Iterator[tuple[int, int]]:
    """(start, number of `wanted` words) of the stretches of `reach` words that hold
    at least `needed` of them, all `names` and no `siblings`.  Of stretches that start
    less than `apart` words after one another, the first of the fullest stands for all."""
    places = [(at, word) for at, word in enumerate(words) if word in wanted]
    others = [at for at, word in enumerate(words) if word in siblings] if siblings else []
    held: Counter[bytes] = Counter()
    entered, best = 0, None
    for start, word in places:
        while entered < len(places) and places[entered][0] < start + reach:
            held[places[entered][1]] += 1
            entered += 1
        if len(held) >= needed and names <= held.keys() and bisect_left(others, start) == bisect_left(others, start + reach):
            if best and start >= best[0] + apart:
                yield best
                best = None
            if not best or len(held) > best[1]:
                best = start, len(held)
        held[word] -= 1
        if not held[word]:
            del held[word]
    if best:
        yield best


def words_of(text: str | None) -> list[bytes]:
    return [word for line in lines_of_words(text) for word in line]


class TemplateIndex:
    """Templates prepared for the search: their words rarest first, and the words
    of each prefix with the templates that they lead to."""

    def __init__(self, templates: Sequence[Template], frequency: Mapping[bytes, int], threshold: float):
        self.entries = []
        self.leads: dict[bytes, list[int]] = {}
        for template in templates:
            words = words_of(template.wording)
            names, siblings = frozenset(words_of(template.names)), frozenset(words_of(template.siblings))
            ranked = sorted(set(words), key=lambda w: (frequency.get(w, 0), w))
            needed = math.ceil(threshold * len(ranked) - 1e-9)
            reach = math.ceil(len(words) / threshold - 1e-9)
            self.entries.append((template.label, ranked, needed, reach, len(words), names, siblings))
            # A notice holds each of the names, so the rarest one will do.
            for word in [w for w in ranked if w in names][:1] or ranked[: len(ranked) - needed + 1]:
                self.leads.setdefault(word, []).append(len(self.entries) - 1)
        self.prefix = frozenset(self.leads)

    def matches(self, text: list[bytes]) -> Iterator[tuple[str, int, float]]:
        """(label, first word, share of the template's words) for each notice in a text."""
        led = self.prefix.intersection(text)
        if not led:
            return
        words = set(text)
        for number in sorted({n for word in led for n in self.leads[word]}):
            label, ranked, needed, reach, length, names, siblings = self.entries[number]
            if len(words) < needed or not names <= words:
                continue
            spare = len(ranked) - needed  # words that may still be missing
            for word in ranked:
                spare -= word not in words
                if spare < 0:
                    break
            else:
                for start, held in fullest_stretches(text, frozenset(ranked), needed, reach, length, names, siblings):
                    yield label, start, held / len(ranked)


def word_frequencies(documents: DataFrame, templates: Sequence[Template]) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs.  One number per
    template word reaches the caller, whatever the size of the corpus."""
    wanted = frozenset(w for template in templates for w in words_of(template.wording))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch["text"]:
                held.update({w for line in lines_of_words(text) for w in wanted.intersection(line)})
        yield pd.DataFrame(held.items(), columns=["word", "documents"])

    counted = documents.select("text").mapInPandas(count, "word binary, documents bigint")
    return {bytes(r["word"]): r["n"] for r in counted.groupBy("word").agg(F.sum("documents").alias("n")).collect()}


def find_notices(
    documents: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    threshold: float = THRESHOLD,
) -> DataFrame:
    """One row of `NOTICES` for each row of `documents`: its words, the places of
    the phrases, and each notice with the line on which it starts."""
    index = TemplateIndex(templates, word_frequencies(documents, templates), threshold)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                lines = lines_of_words(text)
                words = [w for line in lines for w in line]
                places = phrase_places(words, phrases)
                starts = [start for start, _ in places]
                ends = list(accumulate(map(len, lines)))
                notices = [(label, bisect_right(ends, start), share) for label, start, share in index.matches(words)]
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None),
                             sorted({label for _, label in places}), notices))
            found = pd.DataFrame(rows, columns=["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "notices"])
            found.insert(0, "doc_id", batch["doc_id"].array)
            yield found.astype({"first_word": "Int64", "last_word": "Int64"})

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInPandas(search, NOTICES)


def notice_labels(found: DataFrame) -> DataFrame:
    """The notices as labels joined by commas, with the best share as the score
    (1 where a phrase stands, 0 where nothing was found)."""
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    best = F.coalesce(F.array_max(F.transform("notices", lambda n: n["share"])), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.col("n_phrases").alias("n_base"), "first_word", "last_word",
        joined(F.col("phrase_labels")).alias("base_labels"),
        joined(F.concat("phrase_labels", F.transform("notices", lambda n: n["label"]))).alias("labels"),
        F.when(F.col("n_phrases") > 0, 1.0).otherwise(best).alias("score"),
    )


def run_license_notices(spark: SparkSession, base: str) -> DataFrame:
    """Licence notices in all documents under `base`."""
    return notice_labels(find_notices(read_table(spark, base, "documents")))
