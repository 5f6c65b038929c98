"""License scans: ordered signature rules over the words of a text.

A rule is a regular expression over the text's words, lower-cased and joined by single
spaces. Rules come from a table of licenses and a few phrasings, from the identifiers in
license expressions and from the licenses' own wording, several hundred in all.
Three steps decide what a text is labelled with:

1. Only texts with an anchor word are scanned, and only rules run of which a
   keyword occurs in the text. Every match contains an anchor and one of its keywords.
2. Rules are ordered; a lower priority number wins over a higher one.
3. A detection that lies inside an accepted one is suppressed.

The base phrases of ``BASE_PHRASES`` are found in every text and never suppressed.

Odd input: null, empty and wordless texts give no detections, null positions, empty
label strings and score 0. Repeated rows and ids are scanned row by row.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tessera.llm import words as W

BASE_PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licenses by SPDX-like identifier: the names that texts use for them, as patterns over
# lower-case words. Keywords stand first, with a bar between; every match contains one.
LICENSES = {
    "agpl": ("affero|agpl", r"(?:gnu )?(?:affero (?:general public licen[sc]e|gpl)|agpl)"),
    "lgpl": ("lesser|library|lgpl", r"(?:gnu )?(?:(?:lesser|library) (?:general public licen[sc]e|gpl)|lgpl)"),
    "gpl": ("general public|gpl", r"(?:gnu )?(?:general public licen[sc]e|gpl)"),
    "gfdl": ("documentation|gfdl", r"(?:gnu )?(?:free documentation licen[sc]e|gfdl)"),
    "apache": ("apache", r"apache (?:software )?licen[sc]e|apache(?= (?:version |v ?)?2 0(?!\S))"),
    "mit": ("mit", r"mit (?:x11 )?licen[sc]e"),
    "mpl": ("mozilla|mpl", r"mozilla public licen[sc]e|mpl"),
    "epl": ("eclipse", r"eclipse public licen[sc]e"),
    "edl": ("eclipse", r"eclipse distribution licen[sc]e"),
    "cddl": ("common development|cddl", r"common development and distribution licen[sc]e|cddl"),
    "cpl": ("common public", r"common public licen[sc]e"),
    "eupl": ("european|eupl", r"european union public licen[sc]e|eupl"),
    "bsl": ("boost", r"boost software licen[sc]e"),
    "busl": ("business source", r"business source licen[sc]e"),
    "sspl": ("server side", r"server side public licen[sc]e"),
    "elastic": ("elastic", r"elastic licen[sc]e"),
    "isc": ("isc", r"isc licen[sc]e"),
    "zlib": ("zlib", r"zlib(?: libpng)? licen[sc]e"),
    "psf": ("python", r"python software foundation licen[sc]e"),
    "python": ("python", r"python licen[sc]e"),
    "php": ("php", r"php licen[sc]e"),
    "ruby": ("ruby", r"ruby licen[sc]e"),
    "artistic": ("artistic", r"(?:perl )?artistic licen[sc]e"),
    "openssl": ("openssl", r"openssl licen[sc]e"),
    "postgresql": ("postgresql", r"postgresql licen[sc]e"),
    "ofl": ("open font", r"(?:sil )?open font licen[sc]e"),
    "odbl": ("open database", r"open (?:data commons open )?database licen[sc]e"),
    "odc-by": ("open data", r"open data commons attribution licen[sc]e"),
    "pddl": ("public domain", r"public domain dedication and licen[sc]e"),
    "ms-pl": ("microsoft", r"microsoft public licen[sc]e"),
    "ms-rl": ("microsoft", r"microsoft reciprocal licen[sc]e"),
    "osl": ("open software", r"open software licen[sc]e"),
    "afl": ("academic", r"academic free licen[sc]e"),
    "qpl": ("q public", r"q public licen[sc]e"),
    "wtfpl": ("want|wtfpl", r"do what the \w+ you want to public licen[sc]e|wtfpl"),
    "unlicense": ("unlicense", r"unlicense"),
    "vim": ("vim", r"vim licen[sc]e"),
    "upl": ("universal permissive", r"universal permissive licen[sc]e"),
    "ncsa": ("ncsa", r"(?:university of illinois )?ncsa open source licen[sc]e"),
    "cecill": ("cecill", r"cecill(?: [abc])?(?: free software)?(?: licen[sc]e)?"),
    "mulan": ("mulan", r"mulan (?:permissive software|public) licen[sc]e"),
    "bsd-4-clause": ("bsd", r"(?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?"),
    "bsd-3-clause": ("bsd", r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)(?: licen[sc]e)?"),
    "bsd-2-clause": ("bsd", r"(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)(?: licen[sc]e)?"),
    "0bsd": ("bsd", r"(?:0bsd|zero clause bsd|bsd zero clause)(?: licen[sc]e)?"),
    "bsd": ("bsd", r"bsd(?: style)? licen[sc]e"),
    "cc0": ("cc0", r"cc0"),
    "cc-by-nc-nd": ("cc by|commons by", r"(?:cc|creative commons) by nc nd"),
    "cc-by-nc-sa": ("cc by|commons by", r"(?:cc|creative commons) by nc sa"),
    "cc-by-nc": ("cc by|commons by", r"(?:cc|creative commons) by nc"),
    "cc-by-nd": ("cc by|commons by", r"(?:cc|creative commons) by nd"),
    "cc-by-sa": ("cc by|commons by", r"(?:cc|creative commons) by sa"),
    "cc-by": ("cc by|commons by", r"(?:cc|creative commons) by"),
    "cc-attribution-nc-sa": ("attribution", r"creative commons attribution non ?commercial share ?alike"),
    "cc-attribution-nc-nd": ("attribution", r"creative commons attribution non ?commercial no ?deriv\w+"),
    "cc-attribution-nc": ("attribution", r"creative commons attribution non ?commercial"),
    "cc-attribution-sa": ("attribution", r"creative commons attribution share ?alike"),
    "cc-attribution": ("attribution", r"creative commons attribution"),
    "public-domain": ("public domain", r"(?:in|into|to) the public domain"),
    "proprietary": ("all rights", r"all rights reserved"),
}

_VERSION = r"(?: licen[sc]e)?(?: version| ?v)?(?: v)? ?(?P<version>[0-9](?: [0-9])?)(?! ?[0-9])"
_GRANT = (r"(?:licen[sc]ed|released|distributed|available|published|provided|made available)"
          r"(?: to you)? under (?:the )?(?:terms of )?(?:the )?")

# Phrasings from the most to the least telling: (confidence, pattern around a name).
PHRASINGS = (
    (1.00, _GRANT + "{name}" + _VERSION),
    (0.90, r"{name}" + _VERSION + r"(?: or (?:any )?later)?"),
    (0.85, _GRANT + "{name}"),
    (0.80, r"(?:see|read|accept|under) (?:the )?{name}(?: for (?:more )?details)?"),
    (0.70, r"{name}"),
)

# License expressions: identifiers joined by and, or, with. An identifier reads like its
# label, and means a license only there: many are everyday words.
_IDENTIFIERS = {label: {"mulan": "mulanpsl", "mit": "mit(?: 0)?"}.get(label, label.replace("-", " ")) for label in LICENSES
                if label not in ("bsd", "edl", "public-domain", "proprietary") and not label.startswith("cc-attribution")}
_IDENTIFIER_VERSION = r"(?: v? ?(?P<version>[0-9](?: [0-9])?)(?! ?[0-9]))?(?: only| or later)?"
_ANY_IDENTIFIER = (rf"(?:(?:{'|'.join(_IDENTIFIERS.values())})(?: v? ?[0-9](?: [0-9])?)?(?: only| or later)?"
                   r"|(?:\w+ ){1,3}exception(?: [0-9] [0-9])?)")
EXPRESSION = re.compile(r"(?<!\S)(?:spdx licen[sc]e identifier|licen[sc]ed under(?: the)?(?: terms of)?(?: the)?) "
                        rf"{_ANY_IDENTIFIER}(?: (?:and|or|with) {_ANY_IDENTIFIER})*(?!\S)")

# What licenses say without giving their name: (label, keyword, pattern).
WORDINGS = (
    ("mit", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and "
     r"associated documentation files(?: the software)? to deal in the software without restriction"),
    ("ncsa", "hereby granted", r"permission is hereby granted free of charge to any person obtaining a copy of this software and "
     r"associated documentation files(?: the software)? to deal with the software without restriction"),
    ("bsl", "hereby granted", r"permission is hereby granted free of charge to any person or organization obtaining a copy of the "
     r"software and accompanying documentation covered by this license"),
    ("isc", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without "
     r"fee is hereby granted provided that"),
    ("0bsd", "hereby granted", r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without "
     r"fee is hereby granted(?! provided)"),
    ("postgresql", "hereby granted", r"permission to use copy modify and distribute this software and its documentation for any "
     r"purpose without fee and without a written agreement is hereby granted"),
    ("bsd-4-clause", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are "
     r"permitted(?: \S+){1,120}? all advertising materials mentioning features or use of this software must display"),
    ("bsd-3-clause", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are "
     r"permitted(?: \S+){1,120}? may be used to endorse or promote products"),
    ("bsd", "redistribution and use", r"redistribution and use in source and binary forms with or without modification are permitted"),
    ("zlib", "misrepresented", r"the origin of this software must not be misrepresented you must not claim that you wrote the "
     r"original software"),
    ("unlicense", "unencumbered", r"this is free and unencumbered software released into the public domain"),
    ("apache", "contributor hereby", r"subject to the terms and conditions of this license each contributor hereby grants to you a "
     r"perpetual worldwide non exclusive no charge royalty free irrevocable copyright license"),
    ("gpl", "take away your freedom", r"the licen[sc]es for most software(?: and other practical works)? are designed to take away "
     r"your freedom to share and change"),
)

_ANCHOR_WORDS = ("license", "licence", "licensed", "licenced", "licenses", "licences", "unlicense", "cc", "cc0", "bsd",
                 "0bsd", "freebsd", "cecill", "commons", "domain", "rights", "spdx", "gnu", "apache", "mit", "gpl", "lgpl",
                 "agpl", "gfdl", "mpl", "cddl", "eupl", "wtfpl", "hereby", "redistribution", "misrepresented")
# A version can follow without a space.
_ANCHORS = tuple({word + version for word in _ANCHOR_WORDS
                  for version in ("", "v", *(v + str(digit) for v in ("", "v") for digit in range(10)))})


class Rule(NamedTuple):
    priority: int
    label: str
    keywords: tuple[str, ...]
    confidence: float
    pattern: re.Pattern
    scope: re.Pattern | None = None  # the pattern is looked for inside its matches only


class Detection(NamedTuple):
    """A labelled span of words, ``end`` exclusive."""

    start: int
    end: int
    label: str
    confidence: float


def _whole_words(pattern: str) -> str:
    """``pattern`` between the spaces that join words; other white space is part of a word."""
    return rf"(?<![^ ])(?:{pattern})(?![^ ])"


def build_rules() -> list[Rule]:
    """Every phrasing of every license; telling phrasings and specific names first."""

    def whole(pattern: str) -> re.Pattern:
        return re.compile(_whole_words(pattern))

    named = [(label, tuple(keywords.split("|")), confidence, whole(phrasing.replace("{name}", f"(?:{name})")), None)
             for confidence, phrasing in PHRASINGS for label, (keywords, name) in LICENSES.items()]
    worded = [(label, (keyword,), 0.95, whole(pattern), None) for label, keyword, pattern in WORDINGS]
    identified = [(label, ("spdx", "under"), 0.95, whole(name + _IDENTIFIER_VERSION), EXPRESSION)
                  for label, name in _IDENTIFIERS.items()]
    first = len(LICENSES)
    return [Rule(priority, *rule) for priority, rule in enumerate(named[:first] + worded + identified + named[first:])]


def scan_words(text: str, rules: list[Rule]) -> list[Detection]:
    """Detections in a text of lower-case words joined by spaces, in order of place."""
    starts = None
    found = []
    present: dict[tuple[str, ...], bool] = {}
    scopes = {None: [(0, len(text))]}
    for rule in rules:
        if rule.keywords not in present:
            present[rule.keywords] = any(keyword in text for keyword in rule.keywords)
        if not present[rule.keywords]:
            continue
        if rule.scope not in scopes:
            scopes[rule.scope] = [match.span() for match in rule.scope.finditer(text)]
        for match in (m for span in scopes[rule.scope] for m in rule.pattern.finditer(text, *span)):
            if starts is None:
                starts = np.concatenate(([0], np.flatnonzero(np.array(list(text)) == " ") + 1))
            first, last = (int(np.searchsorted(starts, p, "right")) for p in (match.start(), match.end() - 1))
            version = match.groupdict().get("version")
            label = rule.label + (f"-{version.replace(' ', '.')}" if version else "")
            found.append((rule.priority, Detection(first - 1, last, label, rule.confidence)))
    # No accepted span holds another, so both their starts and their ends ascend.
    accepted: list[Detection] = []
    for _, new in sorted(found, key=lambda f: (f[0], f[1])):
        after = bisect_right(accepted, new.start, key=lambda d: d.start)
        if after and accepted[after - 1].end >= new.end:
            continue
        first = bisect_left(accepted, new.start, key=lambda d: d.start)
        last = max(first, bisect_right(accepted, new.end, key=lambda d: d.end))
        accepted[first:last] = [new]
    return accepted


RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, detections array<struct<start: long, end: long, label: string, confidence: double>>")


def scan_licenses(docs: DataFrame) -> DataFrame:
    """``doc_id``, word and base phrase counts, labels and all detections per row of ``docs``."""
    schema = StructType.fromDDL(f"doc_id long, {RESULT}")
    names = schema.names

    def scan(batches):
        rules = build_rules()
        anchors = np.frombuffer(b"".join(a.encode() for a in _ANCHORS), np.uint8)
        limits = np.cumsum([0, *map(len, _ANCHORS)])
        anchors = np.sort(W.Block(0, anchors, limits).hashes(limits[:-1], limits[1:]))
        phrases = [(re.compile(rf"(?=({_whole_words(re.escape(p))}))"), label) for p, label in BASE_PHRASES.items()]
        arrow = to_arrow_schema(schema)
        for batch in batches:
            for block in W.blocks(batch.column(1)):
                low = block.lowered()
                starts, ends, rows = low.runs(W.ALPHANUMERIC)
                hashes = low.hashes(starts, ends)
                n_words = W.per_row(rows, block.rows)
                at = np.minimum(np.searchsorted(anchors, hashes), len(anchors) - 1)
                result = [[n, 0, None, None, "", "", 0.0, []] for n in n_words.tolist()]
                for row in np.unique(rows[anchors[at] == hashes]).tolist():
                    span = slice(*np.searchsorted(rows, (row, row + 1)))
                    data, base = low.text(row), int(low.bounds[row])
                    joined = b" ".join(data[s - base:e - base] for s, e in zip(
                        starts[span].tolist(), ends[span].tolist(), strict=True)).decode()
                    spaces = np.flatnonzero(np.array(list(joined)) == " ")
                    base_found = [(int(np.searchsorted(spaces, m.start())), label)
                                  for phrase, label in phrases for m in phrase.finditer(joined)]
                    detected = scan_words(joined, rules)
                    places = [place for place, _ in base_found]
                    own = {label for _, label in base_found}
                    result[row] = [int(n_words[row]), len(places), min(places, default=None), max(places, default=None),
                                   ",".join(sorted(own)), ",".join(sorted(own | {d.label for d in detected})),
                                   max([1.0 * bool(places), *(d.confidence for d in detected)]),
                                   [d._asdict() for d in detected]]
                columns = [batch.column(0).slice(block.first, block.rows),
                           *(pa.array([r[k] for r in result], arrow.field(k + 1).type) for k in range(len(names) - 1))]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)
