"""License detection by ordered signature rules.

A text is read as its words joined by single spaces, so line breaks, comment marks and quotes
don't matter.  Signatures are sentences of the license texts themselves, license names in a few
sentence forms ("licensed under ...", a bare title) and SPDX tags.  A signature's expression runs
only on texts that hold its keyword.  Where detections overlap, the one of higher priority wins,
and a detection inside an accepted one is dropped.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import byte_texts
from tessera.sources.tables import read_table

#: Separators between words: all ASCII bytes but digits and letters.
NOT_WORD = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256))

#: Phrases always reported, with their labels: the phrase's words standing one after another.
PHRASES = {b"mit license": "mit", b"apache license": "apache", b"general public license": "gpl"}

#: Label, keyword that must occur, and a sentence of the license text or its notice; "..." stands for up to 12 words, "a/b" for either word.
SENTENCES = """
mit | hereby granted | permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files
mit | above copyright notice | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
bsl-1.0 | hereby granted | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
isc | is hereby granted | permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted
postgresql | is hereby granted | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd | redistribution and use | redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met
bsd-3-clause | endorse or promote | neither the name/names of ... nor the names of ... may be used to endorse or promote products derived from this software without specific prior written permission
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledgement/acknowledgment
apache-2.0 | apache license | licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license
apache-2.0 | apache | apache license version 2 0 january 2004
apache-2.0 | each contributor hereby | each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license to reproduce prepare derivative works of
apache-1.1 | apache software foundation | this product includes software developed by the apache software foundation
gpl-2.0 | general public license | terms of the gnu general public license as published by the free software foundation either version 2 of the license or
gpl-3.0 | general public license | terms of the gnu general public license as published by the free software foundation either version 3 of the license or
gpl-1.0 | general public license | terms of the gnu general public license as published by the free software foundation either version 1 or
gpl-2.0 | general public license | gnu general public license version 2 june 1991
gpl-3.0 | general public license | gnu general public license version 3 29 june 2007
gpl-2.0 | take away your freedom | the licenses for most software are designed to take away your freedom to share and change it by contrast the gnu general public license is intended to guarantee your freedom
gpl-3.0 | copyleft license | the gnu general public license is a free copyleft license for software and other kinds of works
lgpl-2.1 | lesser general public | terms of the gnu lesser general public license as published by the free software foundation either version 2 1 of the license or
lgpl-3.0 | lesser general public | terms of the gnu lesser general public license as published by the free software foundation either version 3 of the license or
lgpl-2.1 | lesser general public | gnu lesser general public license version 2 1 february 1999
lgpl-3.0 | lesser general public | gnu lesser general public license version 3 29 june 2007
lgpl-2.0 | library general public | gnu library general public license version 2 june 1991
agpl-3.0 | affero general public | terms of the gnu affero general public license as published by the free software foundation either version 3 of the license or
agpl-3.0 | affero general public | gnu affero general public license version 3 19 november 2007
gfdl | free documentation license | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
mpl-2.0 | mozilla public license | this source code form is subject to the terms of the mozilla public license v 2 0
mpl-1.1 | mozilla public license | the contents of this file are subject to the mozilla public license version 1 1
epl-1.0 | eclipse public license | the accompanying program is provided under the terms of this eclipse public license
cddl-1.0 | common development | the contents of this file are subject to the terms of the common development and distribution license
zlib | held liable | in no event will the authors be held liable for any damages arising from the use of this software permission is granted to anyone to use this software for any purpose
unlicense | unencumbered | this is free and unencumbered software released into the public domain
wtfpl | license document | everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed
ofl-1.1 | font software | this font software is licensed under the sil open font license version 1 1
artistic-2.0 | artistic | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed ... artistic
openssl | openssl project | this product includes software developed by the openssl project for use in the openssl toolkit
python-2.0 | python software foundation | this license agreement is between the python software foundation psf and the individual or organization licensee
php-3.01 | php | this product includes php software freely available from
cc0-1.0 | this deed | the person who associated a work with this deed has dedicated the work to the public domain
"""

#: Label, keyword that must occur, and the name as words; "~" before a word makes it optional.
NAMES = """
apache-1.0 | apache | apache ~software license version 1 0
apache-1.1 | apache | apache ~software license version 1 1
apache-2.0 | apache | apache ~license ~version 2 0
mit | mit | mit license
mit-0 | mit | mit no attribution ~license
x11 | x11 | x11 license
isc | isc | isc license
bsd-4-clause | bsd | ~original bsd 4 clause ~license
bsd-3-clause | bsd | ~new bsd 3 clause ~license
bsd-2-clause | bsd | ~simplified bsd 2 clause ~license
0bsd | bsd | zero clause bsd ~license
bsd | bsd | bsd license
gpl-1.0 | general public | gnu general public license ~version 1
gpl-2.0 | general public | gnu general public license ~version 2
gpl-3.0 | general public | gnu general public license ~version 3
gpl-2.0 | gpl | gpl ~version v2
gpl-3.0 | gpl | gpl ~version v3
lgpl-2.0 | library general | gnu library general public license ~version 2
lgpl-2.1 | lesser general | gnu lesser general public license ~version 2 1
lgpl-3.0 | lesser general | gnu lesser general public license ~version 3
agpl-3.0 | affero | gnu affero general public license ~version 3
gfdl-1.3 | free documentation | gnu free documentation license ~version 1 3
gfdl | free documentation | gnu free documentation license
mpl-1.1 | mozilla | mozilla public license ~version 1 1
mpl-2.0 | mozilla | mozilla public license ~version 2 0
epl-1.0 | eclipse | eclipse public license ~version 1 0
epl-2.0 | eclipse | eclipse public license ~version 2 0
cddl-1.0 | common development | common development and distribution license ~version 1 0
cpl-1.0 | common public | common public license ~version 1 0
eupl-1.2 | european union | european union public licence ~version 1 2
afl-3.0 | academic free | academic free license ~version 3 0
artistic-1.0 | artistic | artistic license ~version 1 0
artistic-2.0 | artistic | artistic license ~version 2 0
bsl-1.0 | boost | boost software license ~version 1 0
busl-1.1 | business source | business source license ~version 1 1
sspl-1.0 | server side | server side public license ~version 1
elastic-2.0 | elastic | elastic license ~version 2 0
unlicense | unlicense | the unlicense
wtfpl | what the fuck | do what the fuck you want to public license
zlib | zlib | zlib license
libpng | libpng | libpng license
openssl | openssl | openssl license
python-2.0 | python software | python software foundation license ~version 2
php-3.01 | php | php license ~version 3 01
ruby | ruby | ruby license
postgresql | postgresql | postgresql license
ncsa | ncsa | university of illinois ncsa open source license
ofl-1.1 | open font | sil open font license ~version 1 1
odbl-1.0 | open database | open database license ~version 1 0
odc-by-1.0 | attribution license | open data commons attribution license ~version 1 0
pddl-1.0 | public domain dedication | public domain dedication and license ~version 1 0
ms-pl | microsoft public | microsoft public license
ms-rl | microsoft reciprocal | microsoft reciprocal license
qpl-1.0 | q public | q public license ~version 1 0
upl-1.0 | universal permissive | universal permissive license ~version 1 0
cc0-1.0 | cc0 | cc0 ~1 ~0
cc-by-4.0 | cc by | cc by ~4 ~0
cc-by-sa-4.0 | cc by | cc by sa ~4 ~0
cc-by-nc-4.0 | cc by | cc by nc ~4 ~0
cc-by-nd-4.0 | cc by | cc by nd ~4 ~0
cc-by-nc-sa-4.0 | cc by | cc by nc sa ~4 ~0
cc-by-nc-nd-4.0 | cc by | cc by nc nd ~4 ~0
cc-by-4.0 | creative commons | creative commons attribution ~4 ~0
cc-by-sa-4.0 | creative commons | creative commons attribution sharealike ~4 ~0
cc-by-nc-4.0 | creative commons | creative commons attribution noncommercial ~4 ~0
"""

#: Sentence forms around a name: the words before it, priority, confidence.
FORMS = (
    (rb" (?:licensed|released|distributed|available|published) (?:under|by)(?: the)?(?: terms of(?: the)?)?", 3, 0.95),
    (rb" licen[sc]e(?: the)?", 2, 0.8),
    (rb" (?:subject to|see|according to)(?: the)?", 1, 0.8),
    (rb"", 0, 0.6),
)


@dataclass(frozen=True)
class Signature:
    label: str
    keyword: bytes
    pattern: re.Pattern
    priority: int
    confidence: float


def _table(lines: str) -> list[tuple[str, ...]]:
    return [tuple(part.strip() for part in line.split("|")) for line in lines.strip().splitlines()]


def _words(name: str, all_needed: bool = False) -> bytes:
    """An expression for a name's words, each after a space."""
    word = lambda w: rb"(?: " + re.escape(w[1:].encode()) + (rb")" if all_needed else rb")?") if w.startswith("~") else b" " + re.escape(w.encode())
    return b"".join(map(word, name.split()))


def _sentence(text: str) -> bytes:
    """An expression for a sentence."""
    word = lambda w: rb"(?: [^ ]+){0,12}?" if w == "..." else b" (?:" + w.replace("/", "|").encode() + b")"
    return b"".join(map(word, text.split()))


def build_signatures() -> list[Signature]:
    """All sentences, name and form combinations, SPDX tags and notices, in order of priority."""
    out = []

    def add(label: str, keyword: str, pattern: bytes, priority: int, confidence: float) -> None:
        out.append(Signature(label, keyword.encode(), re.compile(pattern + rb"(?= )"), priority, confidence))

    for label, keyword, sentence in _table(SENTENCES):
        add(label, keyword, _sentence(sentence), 6000 + len(sentence), 1.0)
    names = _table(NAMES)
    for label, keyword, name in names:
        for before, priority, confidence in FORMS:
            # "cc by" alone is also plain English, so without a sentence form it needs its version
            add(label, keyword, before + _words(name, not before and name.startswith("cc by")), priority * 1000 + len(name), confidence)
    for label in sorted({row[0] for row in names}):
        add(label, "spdx license identifier", b" spdx license identifier" + _words(re.sub("[-.]", " ", label)), 5000 + len(label), 1.0)
    add("all-rights-reserved", "rights reserved", b" all rights reserved", 100, 0.5)
    add("public-domain", "public domain", b" (?:in|into|to) the public domain", 100, 0.5)
    return sorted(out, key=lambda s: (-s.priority, s.label))


def detect_licenses(joined: bytes, signatures: list[Signature], keywords: list[bytes]) -> list[tuple[int, int, str, float]]:
    """Accepted detections ``(start, end, label, confidence)`` in order of position.

    ``joined`` holds a space, the lower-case words joined by single spaces, and a space.
    """
    present = {k for k in keywords if k in joined}
    accepted: list[tuple[int, int, str, float]] = []
    starts: list[int] = []
    reach: list[int] = []
    for s in signatures if present else ():
        if s.keyword not in present:
            continue
        new = []
        for m in s.pattern.finditer(joined):
            before = bisect_right(starts, m.start())
            if not before or reach[before - 1] < m.end():
                new.append((m.start(), m.end(), s.label, s.confidence))
        if new:
            accepted = sorted(accepted + new)
            starts, reach = [a for a, *_ in accepted], list(accumulate((b for _, b, *_ in accepted), max))
    return accepted


def byte_spans(spaced: bytes, joined: bytes, found: list[tuple[int, int, str, float]]) -> list[dict]:
    """Where the detections in ``joined`` stand in the text itself."""
    if not found:
        return []
    inside = np.frombuffer(b" " + spaced + b" ", np.uint8) != 32
    first, last = np.flatnonzero(inside[1:] & ~inside[:-1]), np.flatnonzero(inside[:-1] & ~inside[1:])
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    return [{"start": int(first[np.searchsorted(gaps, a)]), "end": int(last[np.searchsorted(gaps, b) - 1]), "label": label} for a, b, label, _ in found]


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Start and label of every place where a fixed phrase's words stand one after another."""
    found = []
    for phrase, label in PHRASES.items():
        parts = phrase.split()
        at = -1
        for _ in range(words.count(parts[0])):
            at = words.index(parts[0], at + 1)
            if words[at:at + len(parts)] == parts:
                found.append((at, label))
    return found


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with word counts, fixed-phrase places, labels, spans and a confidence score.

    Null and empty texts have no words, empty label lists and score 0.  ``spans`` holds the
    accepted detections as byte ranges of the text.  Of equally ranked detections in the same
    place the one with the lesser label stays.  Repeated rows keep their rows, and texts may have
    any length.
    """
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    id_type = source.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "spans"]
    schema = (f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
              "labels string, score double, spans array<struct<start:int,end:int,label:string>>")
    span_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("label", pa.string())]))

    def run(batches):
        signatures = build_signatures()
        keywords = sorted({s.keyword for s in signatures})
        for batch in batches:
            rows = []
            for text in byte_texts(batch.column("text")):
                low = text.lower()
                spaced = low.translate(NOT_WORD)
                words = spaced.split()
                places = phrase_places(words) if b"license" in low else []
                joined = b" %s " % b" ".join(words)
                found = detect_licenses(joined, signatures, keywords)
                base = {label for _, label in places}
                starts = [at for at, _ in places]
                doubt = np.prod([1 - c for *_, c in found]) if found else 1.0
                rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                             ",".join(sorted(base | {label for _, _, label, _ in found})), float(max(1 - doubt, 0.6 * bool(places))),
                             byte_spans(spaced, joined, found)))
            columns = list(zip(*rows)) or [[]] * 8
            types = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), span_type]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))], names=names)

    return source.mapInArrow(run, schema)


def scan_document_licenses(spark: SparkSession, base_dir: str) -> DataFrame:
    """License labels of every document."""
    return scan_licenses(read_table(spark, base_dir, "documents"))
