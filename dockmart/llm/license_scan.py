"""License detection by ordered signature rules over the words of a text."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from dockmart.llm.license_texts import ADDRESSES, COPYLEFT, PERMISSIVE, RESTRICTED, SPDX, WORKS
from dockmart.llm.shared import in_python, slices, words_of

#: Phrases that always count, wherever their words stand one after another.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}

#: Version of a Creative Commons license and where it holds, such as "4.0 International" or "3.0 Germany".
CC_VERSION = r"(?: \d \d(?: (?:international|unported|generic|igo)|(?: [^ ]+){1,2}(?= licen[cs]e))?)?"

#: Label, keyword that every match of the pattern contains, and pattern of the license's name in lower-case words.
NAMES = [
    ("agpl-3", b"affero", r"(?:gnu )?affero general public license(?: (?:version|v) ?3(?: 0)?)?"),
    ("agpl-3", b"agpl", r"(?:gnu )?agpl ?v?3(?: 0)?"),
    ("lgpl-2.1", b"lesser", r"(?:gnu )?lesser general public license (?:version |v )?2 1"),
    ("lgpl-3", b"lesser", r"(?:gnu )?lesser general public license (?:version |v )?3(?: 0)?"),
    ("lgpl", b"lesser", r"(?:gnu )?lesser general public license"),
    ("lgpl-2.1", b"lgpl", r"(?:gnu )?lgpl ?v?2 1"),
    ("lgpl-3", b"lgpl", r"(?:gnu )?lgpl ?v?3(?: 0)?"),
    ("gpl-2", b"general public", r"(?:gnu )?general public license (?:version |v )?2(?: 0)?"),
    ("gpl-3", b"general public", r"(?:gnu )?general public license (?:version |v )?3(?: 0)?"),
    ("gpl", b"general public", r"(?:gnu )?general public license"),
    ("gpl-2", b"gpl", r"(?:gnu )?gpl ?v?2(?: 0)?"),
    ("gpl-3", b"gpl", r"(?:gnu )?gpl ?v?3(?: 0)?"),
    ("apache-2", b"apache", r"apache (?:software )?license (?:version |v )?2(?: 0)?"),
    ("apache-2", b"apache", r"apache 2(?: 0)?"),
    ("apache-1.1", b"apache", r"apache (?:software )?license (?:version |v )?1 1"),
    ("mit", b"mit", r"mit(?: x11)?"),
    ("mit", b"expat", r"expat"),
    ("bsd-2", b"bsd", r"(?:simplified bsd|bsd 2 clause|2 clause bsd|freebsd)"),
    ("bsd-3", b"bsd", r"(?:new bsd|modified bsd|revised bsd|bsd 3 clause|3 clause bsd)"),
    ("bsd-4", b"bsd", r"(?:original bsd|bsd 4 clause|4 clause bsd)"),
    ("bsd", b"bsd", r"bsd"),
    ("0bsd", b"bsd", r"(?:0bsd|zero clause bsd)"),
    ("isc", b"isc", r"isc"),
    ("zlib", b"zlib", r"zlib(?: libpng)?"),
    ("boost-1", b"boost", r"boost software license(?: (?:version )?1 0)?"),
    ("mpl-1.1", b"mozilla", r"mozilla public license (?:version |v )?1 1"),
    ("mpl-2", b"mozilla", r"mozilla public license(?: (?:version |v )?2(?: 0)?)?"),
    ("mpl-2", b"mpl", r"mpl ?v?2(?: 0)?"),
    ("epl-1", b"eclipse", r"eclipse public license (?:version |v )?1(?: 0)?"),
    ("epl-2", b"eclipse", r"eclipse public license(?: (?:version |v )?2(?: 0)?)?"),
    ("cddl-1", b"common development", r"common development and distribution license(?: (?:version )?1 0)?"),
    ("eupl-1.2", b"european union", r"european union public licen[cs]e(?: (?:version |v )?1 2)?"),
    ("artistic-2", b"artistic", r"artistic license(?: (?:version )?2(?: 0)?)?"),
    ("python-2", b"python", r"python software foundation license(?: (?:version )?2)?"),
    ("python-2", b"psf", r"psf license(?: (?:version )?2)?"),
    ("unlicense", b"unlicense", r"(?:the )?unlicense"),
    ("wtfpl", b"wtfpl", r"wtfpl"),
    ("ofl-1.1", b"open font", r"(?:sil )?open font license(?: (?:version )?1 1)?"),
    ("odbl-1", b"open database", r"open database license(?: (?:version |v )?1 0)?"),
    ("odc-by-1", b"attribution license", r"open data commons attribution license"),
    ("cc0-1", b"cc0", r"cc0(?: 1 0)?"),
    ("cc-by-nc-nd", b"creative commons", r"creative commons attribution non ?commercial no ?deriv(?:ative)?s" + CC_VERSION),
    ("cc-by-nc-sa", b"commercial share", r"creative commons attribution non ?commercial share ?alike" + CC_VERSION),
    ("cc-by-nc", b"creative commons", r"creative commons attribution non ?commercial" + CC_VERSION),
    ("cc-by-nd", b"creative commons", r"creative commons attribution no ?deriv(?:ative)?s" + CC_VERSION),
    ("cc-by-sa", b"creative commons", r"creative commons attribution share ?alike" + CC_VERSION),
    ("cc-by", b"creative commons", r"creative commons attribution" + CC_VERSION),
    ("cc-by-nc-nd", b"cc by", r"cc by nc nd"),
    ("cc-by-nc-sa", b"cc by", r"cc by nc sa"),
    ("cc-by-nc", b"cc by", r"cc by nc"),
    ("cc-by-nd", b"cc by", r"cc by nd"),
    ("cc-by-sa", b"cc by", r"cc by sa"),
    ("cc-by", b"cc by", r"cc by"),
]

#: How a text refers to a license by name: weight, which also is the rule's priority, keywords, and pattern.
#: A bare name such as "isc" or "mit" is no sign by itself, so each form has words around it.
FORMS = [
    (0.95, (), r"(?:(?:licensed|released|distributed|available|published|provided|redistributed) under|subject to) "
               r"(?:the )?(?:terms of )?(?:the |an? )?{name}(?: licen[cs]e)?"),
    (0.8, (b"licen",), r"(?:licen[cs]e (?:is )?(?:the )?{name}|{name} licen[cs]e)"),
]

#: GNU licenses by the name in their notice: labels by version, and without one.
GNU_NOTICES = [
    ("general public license", {"2": "gpl-2", "3": "gpl-3"}, "gpl"),
    ("(?:lesser|library) general public license", {"2": "lgpl-2", "2 1": "lgpl-2.1", "3": "lgpl-3"}, "lgpl"),
    ("affero general public license", {"3": "agpl-3"}, "agpl-3"),
]


def _gnu_notices() -> list[tuple[str, float, bytes, str]]:
    """Rules for "redistribute it and/or modify it under the terms of ...", with the version before or after the publisher."""
    made = []
    for name, versions, unversioned in GNU_NOTICES:
        start = rf"modify (?:it|them) under the terms of the (?:gnu )?{name}"
        publisher = r"as published by the free software foundation(?: inc)?"
        made.append((unversioned, 1.0, b"general public", start))
        for version, label in versions.items():
            number = rf"(?:version |v ?)?{version}(?: 0)?"
            made += [(label, 1.0, b"general public", rf"{start} {number}(?: {publisher})?"),
                     (label, 1.0, b"general public", rf"{start} {publisher}(?: either)? {number}(?: of the license)?")]
    return made


#: Short signs, less sure than the wording of a license: weight, label and pattern.
SHORT_SIGNS = [
    (0.8, "cc-by-nc", r"cc by nc(?: \d 0)?"),
    (0.8, "public-domain", r"dedicated to the public domain"),
    (0.8, "public-domain", r"placed in the public domain"),
    (0.8, "public-domain", r"released into the public domain"),
    (0.6, "proprietary", r"all rights reserved"),
]

#: Parts of words of which most license texts have some: tried first, so that other texts are soon done with.
FREQUENT = (b"licen", b"software", b"copyright", b"permission", b"public domain")


class Rule(NamedTuple):
    """A signature: it is tried only on texts with all of its keywords."""

    label: str
    weight: float
    keywords: tuple[bytes, ...]
    pattern: re.Pattern[bytes]


class Detection(NamedTuple):
    """A place where a rule holds: words first to last, inclusive."""

    first: int
    last: int
    label: str
    weight: float


def _keywords(pattern: str) -> tuple[bytes, ...]:
    """The plain words that a pattern starts with, after a frequent part of them if there is one."""
    start = re.match(r"[a-z0-9 ]+(?![?*{])", pattern)[0].encode()
    return (*[part for part in FREQUENT if part in start][:1], start)


@lru_cache(maxsize=1)
def rules() -> list[Rule]:
    """All rules, those of higher weight first: the wording of licenses, the GNU notices, and names in their usual forms."""
    wording = [(1.0, label, text) for label, text in [*PERMISSIVE, *COPYLEFT, *WORKS, *RESTRICTED, *ADDRESSES]]
    wording += [(1.0, label, f"spdx license identifier {name}(?: only| or later)?") for name, label in SPDX.items()]
    made = [(label, weight, _keywords(text), text) for weight, label, text in [*wording, *SHORT_SIGNS]]
    made += [(label, weight, (keyword,), text) for label, weight, keyword, text in _gnu_notices()]
    made += [(label, weight, (*words, word), form.format(name=name)) for weight, words, form in FORMS for label, word, name in NAMES]
    made.sort(key=lambda rule: -rule[1])
    return [Rule(label, weight, keywords, re.compile(rb"(?<![^ ])(?:" + pattern.encode() + rb")(?![^ ])"))
            for label, weight, keywords, pattern in made]


class WordNumbers:
    """Word numbers of ascending places in single-spaced words, each counted on from the one before."""

    def __init__(self, line: bytes) -> None:
        self._line, self._place, self._number = line, 0, 0

    def at(self, place: int) -> int:
        self._number += self._line.count(b" ", self._place, place)
        self._place = place
        return self._number


def detections(line: bytes) -> list[Detection]:
    """What the rules find in single-spaced words, without detections that lie inside another.

    Of two detections where one contains the other, the longer stays; of equal intervals, that of
    higher weight, then that of the earlier rule. Those that only overlap both stay.
    """
    present: dict[bytes, bool] = {}
    found = []
    for order, rule in enumerate(rules()):
        for keyword in rule.keywords:
            if keyword not in present:
                present[keyword] = keyword in line
            if not present[keyword]:
                break
        else:
            numbers = WordNumbers(line)
            for match in rule.pattern.finditer(line):
                found.append((numbers.at(match.start()), -numbers.at(match.end()), order, rule))
    kept, reach = [], -1
    for first, last, _, rule in sorted(found, key=lambda x: x[:3]):
        if -last > reach:
            kept.append(Detection(first, -last, rule.label, rule.weight))
            reach = -last
    return kept


def phrase_places(line: bytes) -> list[tuple[int, str]]:
    """First word and label of every place where a phrase of PHRASES stands."""
    found = []
    for phrase, label in PHRASES.items():
        words, numbers = phrase.encode(), WordNumbers(line)
        at = line.find(words)
        while at >= 0:
            end = at + len(words)
            if (at == 0 or line[at - 1] == 32) and (end == len(line) or line[end] == 32):
                found.append((numbers.at(at), label))
            at = line.find(words, at + 1)
    return found


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    for batch in slices(batches):
        rows = []
        for text in batch.column("text"):
            words = words_of(text.as_py())
            line = b" ".join(words)
            places, more = phrase_places(line), detections(line)
            starts, base = [first for first, _ in places], {label for _, label in places}
            score = 1.0 if base else max((each.weight for each in more), default=0.0)
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                         ",".join(sorted(base | {each.label for each in more})), score))
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def scan_licenses(docs: DataFrame) -> DataFrame:
    """The licenses that every document names or quotes.

    Words are runs of ASCII letters, lower-cased, digits and non-ASCII characters. Returns ``doc_id``;
    ``n_words``; how many places hold one of PHRASES (``n_base``) with the smallest and largest word number among their
    starts; the labels of these phrases and of all detections, sorted and joined by commas, empty if
    there are none; ``score``, the weight of the surest detection. Null and empty texts have no words.
    Other columns are ignored, and repeated rows are each scanned.
    """
    return in_python(docs.select("doc_id", "text"), _scan, "doc_id long, n_words long, n_base long, first_word long, "
                     "last_word long, base_labels string, labels string, score double")
