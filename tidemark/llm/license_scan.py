"""Licence texts and notices in documents, found by digests of canonical text.

Everything here is built of DataFrame functions; no Python runs on the executors.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce
from operator import or_
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spellings that licence texts use for the same word, and the one that stands for them.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sublicence": "sublicense",
    "acknowledgement": "acknowledgment", "authorised": "authorized", "analyse": "analyze", "favour": "favor",
    "fulfil": "fulfill", "judgement": "judgment", "merchantibility": "merchantability", "noninfringement": "non infringement",
    "organisation": "organization", "recognise": "recognize", "whilst": "while", "wilful": "willful",
    "noncommercial": "non commercial", "sharealike": "share alike", "noderivatives": "no derivatives", "noderivs": "no derivatives",
}

# What copies of a licence fill in or write in their own way: patterns in lower-case words, and what stands for them.
FILLED_IN = {
    r"\bhttps\b": "http",
    r"\b(?:version |v ?)(?=\d)": "",
    r"\b(?:\d|[a-c]|i{1,3}) (?=redistributions (?:of|in)|neither the names?)": "",
    r"\bneither the names? of .{1,200}? may be used": "neither name may be used",
    r"\bsoftware is provided by .{1,200}? as is\b": "software is provided as is",
    r"\bin no event shall .{1,200}? be liable": "in no event shall holder be liable",
    r" (?:51 franklin|59 temple|675 mass|31 milk) .{1,60}? usa\b| (?:http )?fsf org\b": "",
    r"^(?:(?:this|the) [a-z]+ (?:is|are) )?(?:(?:licensed|released|distributed|published|available) under(?: the terms of)?(?: the| an?)?"
    r"|spdx license identifier|license) (?=.)": "licensed under ",
}
# Words without which a text neither is a licence nor states one.
LEGAL = ("license", "licence", "in no event", "released under", "distributed under", "published under", "available under", "rights reserved")

_WARRANTY = """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT,
TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""
_AUTHOR = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL,
DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER
IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR
PERFORMANCE OF THIS SOFTWARE."""

# Licence names and texts: whole licences, and the notices by which a text states its licence.
KNOWN = [
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. """
     + _WARRANTY),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies. """ + _AUTHOR),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted. """ + _AUTHOR),
    ("all-rights-reserved", "All rights reserved."),
]

# Names by which notices call a licence; each also counts with the word "License" after it.
NAMES = {
    "MIT": ["MIT"], "ISC": ["ISC"], "0BSD": ["0BSD", "Zero-Clause BSD"], "Unlicense": ["Unlicense"], "Zlib": ["zlib"],
    "BSD-2-Clause": ["BSD-2-Clause", "2-Clause BSD", "Simplified BSD"],
    "BSD-3-Clause": ["BSD-3-Clause", "3-Clause BSD", "New BSD", "Modified BSD"],
    "Apache-2.0": ["Apache 2.0", "Apache License 2.0", "Apache 2", "Apache License 2"],
    "BSL-1.0": ["BSL-1.0", "Boost Software License 1.0", "Boost Software"],
    "CC0-1.0": ["CC0", "CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero 1.0", "Creative Commons Zero 1.0 Universal"],
}
for _short, _long, _versions in (("GPL", "GNU General Public License", "2.0 3.0"), ("LGPL", "GNU Lesser General Public License", "2.1 3.0"),
                                 ("LGPL", "GNU Library General Public License", "2.0"), ("AGPL", "GNU Affero General Public License", "3.0"),
                                 ("MPL", "Mozilla Public License", "1.1 2.0")):
    for _version in _versions.split():
        _calls = [f"{name}{v}" for v in {_version, _version.removesuffix(".0")} for name in (f"{_short} ", f"{_short}v", f"GNU {_short} ", f"GNU {_short}v", f"{_long} ")]
        NAMES[f"{_short}-{_version}"] = [*_calls, *(f"{c} only" for c in _calls)]
        NAMES[f"{_short}-{_version}-or-later"] = [f"{c} or {later}" for c in _calls for later in ("later", "any later version", "(at your option) any later version")]
for _short, _long in (("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"), ("BY-ND", "Attribution-NoDerivatives"),
                      ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"), ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives")):
    for _version, _reach in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic")):
        NAMES[f"CC-{_short}-{_version}"] = [f"{name} {_version}{end}" for name in (f"CC {_short}", f"Creative Commons {_long}") for end in ("", f" {_reach}")]
KNOWN += [(name, f"Licensed under {call}{end}") for name, calls in NAMES.items() for call in calls for end in ("", " License")]

# Longer licences, with and without the advice on using them that follows their terms.
_END = "END OF TERMS AND CONDITIONS"
for _path in sorted(Path(__file__).with_name("licenses").glob("*.txt")):
    _text = _path.read_text(encoding="utf-8")
    KNOWN += [(_path.stem, part) for part in {_text, _text.partition(_END)[0], "".join(_text.partition(_END)[:2])}]


def _legal(lower: Column) -> Column:
    return reduce(or_, [lower.contains(words) for words in LEGAL])


def canonical(text: Column) -> Column:
    """Text reduced to what two copies of a licence share.

    Copyright lines go (those that begin with the word or its sign and name a year or a holder), letter
    case is folded, everything but letters and digits becomes one space, a licence's title line goes, and
    spellings, the names that a licence has filled in, and the ways to say "licensed under" are made alike.
    """
    lines = F.regexp_replace(
        text, r"(?m)^[ \t#*/;-]*(?i:copyright|\(c\)|©)[ \t]*(?:(?i:\(c\))|©|\d|<|\[|\{|\p{Lu}\p{Ll}).*$(?:\s+(?i:all rights reserved)\.?[ \t]*$)?", " ")
    lines = F.regexp_replace(lines, r"(?i)\A[\s#(]*(?:the )?(?:mit|isc|zlib|zero-clause bsd|bsd zero clause|(?:new |simplified |modified |[23]-clause )?bsd(?: [23]-clause)?(?: \"\w+\"(?: or \"\w+\")?)?)"
                             r" licen[cs]e\)?(?: \([^)]*\))?\s*?\n", "")
    words = F.trim(F.regexp_replace(F.lower(lines), r"[^\p{L}\p{N}]+", " "))
    alike = words
    for other, usual in SPELLINGS.items():
        alike = F.regexp_replace(alike, rf"\b{other}\b", usual)
    for own, usual in FILLED_IN.items():
        alike = F.regexp_replace(alike, own, usual)
    return F.when(_legal(words) | words.rlike(rf"\b(?:{'|'.join(SPELLINGS)})\b"), F.trim(alike)).otherwise(words)


def digests(known: DataFrame) -> DataFrame:
    """``(digest, license)`` of known texts; a text under two names keeps the first by code point."""
    return known.select(F.sha2(canonical(F.col("text")), 256).alias("digest"), "license") \
        .groupBy("digest").agg(F.min("license").alias("license"))


def scan(docs: DataFrame, known: Iterable[tuple[str, str]] = KNOWN) -> DataFrame:
    """Look up every document, whole and line by line, among known licence texts.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``license`` (the known licence that the entire text is, else NULL), ``notices`` (licences stated by
    single lines, distinct and in order of their names) and ``digest`` of the canonical text. NULL and
    empty texts, and texts without letters or digits, match nothing. Repeated rows each come back.

    Entire texts are joined by digest with the known ones, a list that the caller holds and that is
    therefore small enough to go to every task. Only lines that speak of a licence or of rights and are no
    longer than twice the longest known text are hashed on their own.
    """
    listed = [(name, text) for name, text in known]
    found = digests(docs.sparkSession.createDataFrame(listed, "license string, text string")).collect()
    table = docs.sparkSession.createDataFrame(found, "digest string, license string")
    by_digest = F.from_json(F.lit(json.dumps(dict(map(tuple, found)))), "map<string,string>")
    longest = 2 * max((len(text) for _, text in listed), default=0)
    lines = F.filter(F.split("text", "\n"), lambda x: (F.length(x) <= longest) & x.rlike(f"(?i){'|'.join(LEGAL)}"))
    stated = F.transform(F.when(_legal(F.lower("text")), lines), lambda x: F.element_at(by_digest, F.sha2(canonical(x), 256)))
    texts = docs.select("doc_id", F.sha2(canonical(F.coalesce("text", F.lit(""))), 256).alias("digest"),
                        F.coalesce(F.array_sort(F.array_distinct(F.array_compact(stated))), F.array().cast("array<string>")).alias("notices"))
    return texts.join(F.broadcast(table), "digest", "left").select("doc_id", "license", "notices", "digest")
