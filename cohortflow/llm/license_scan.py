"""Finding licence notices in texts.

Notices and texts are cut into overlapping windows of a few words. A window's
MinHash signature is split into many short bands, and a text's window that agrees
with a notice's window in any band retrieves that notice. With 16 bands of 2, a window of
which half the shingles match is retrieved with a probability of 99 %, and a notice
has several windows. A retrieved notice counts only if enough of its own shingles
really stand in the text around that place, among them all those that tell its
licence from related ones. SPDX tags are read as they stand, whatever licence they name.

Missing texts and texts shorter than two words match nothing; repeated rows are
scanned alike; every input row gives one output row; other columns are not read.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cohortflow.llm.textbuffers import ALPHANUMERIC, TextSlice, find_words, hash_spans, lower_ascii, mix, text_slices

#: Names by which texts refer to a licence, after "under the" or "licensed under".
TITLES = {
    "Apache-2.0": ("Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache Software License 2.0"),
    "MIT": ("MIT License", "MIT Licence", "Expat License"),
    "MIT-0": ("MIT No Attribution License", "MIT-0 License"),
    "BSD": ("BSD License",),
    "BSD-2-Clause": ("BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"),
    "ISC": ("ISC License",),
    "Zlib": ("zlib License",),
    "BSL-1.0": ("Boost Software License, Version 1.0", "Boost Software License 1.0"),
    "MPL-1.1": ("Mozilla Public License, Version 1.1", "Mozilla Public License 1.1"),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "Mozilla Public License, v. 2.0", "Mozilla Public License 2.0"),
    "EPL-1.0": ("Eclipse Public License, Version 1.0", "Eclipse Public License v1.0", "Eclipse Public License 1.0"),
    "EPL-2.0": ("Eclipse Public License, Version 2.0", "Eclipse Public License v. 2.0", "Eclipse Public License v2.0", "Eclipse Public License 2.0"),
    "Unlicense": ("Unlicense License",),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0 Universal"),
}

#: The GNU licences: title, short name, version and date.
GNU = {
    "GPL-2.0": ("General Public License", "GPL", "2", "June 1991"),
    "GPL-3.0": ("General Public License", "GPL", "3", "29 June 2007"),
    "LGPL-2.1": ("Lesser General Public License", "LGPL", "2.1", "February 1999"),
    "LGPL-3.0": ("Lesser General Public License", "LGPL", "3", "29 June 2007"),
    "AGPL-3.0": ("Affero General Public License", "AGPL", "3", "19 November 2007"),
}

#: The Creative Commons licences with conditions: short name and title.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-NC": "Attribution-NonCommercial",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

#: Sentences of notices and of the licences themselves, from their beginnings and bodies.
SENTENCES = {
    "Apache-2.0": (
        "Licensed under the [Apache License, Version 2.0] (the \"License\"); you may not use this file except in compliance with the License.",
        "[Apache License Version 2.0], January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION",
        "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive,"
        " no-charge, royalty-free, irrevocable copyright license to reproduce, prepare [Derivative Works of]",
    ),
    "MIT": (
        "Released under the [MIT License].",
        "Licensed under the [MIT License].",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "[The above copyright notice and this permission notice shall be included] in all copies or substantial portions of the Software.",
    ),
    "MIT-0": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        " (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify,"
        " merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is"
        " furnished [to do so. THE SOFTWARE IS PROVIDED]",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer"
        " in the documentation and/or other materials provided with the distribution.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,"
        " [provided that the above copyright notice] and this permission notice appear in all copies.",
    ),
    "0BSD": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee [is hereby granted. THE SOFTWARE IS PROVIDED]",
    ),
    "Zlib": (
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely",
    ),
    "BSL-1.0": (
        "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation"
        " [covered by this license]",
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the [Mozilla Public License, v. 2.0].",
        "means each individual or legal entity that creates, contributes to the creation of, or owns [Covered Software].",
    ),
    "EPL-1.0": (
        "made available under the terms of the [Eclipse Public License v1.0] which accompanies this distribution",
        "[Eclipse Public License - v 1.0] THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ),
    "EPL-2.0": (
        "made available under the terms of the [Eclipse Public License 2.0] which is available at",
        "[Eclipse Public License - v 2.0] THE ACCOMPANYING PROGRAM IS PROVIDED UNDER THE TERMS OF THIS ECLIPSE PUBLIC LICENSE",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
        "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
    ),
    "CC0-1.0": (
        "has waived all copyright and related or neighboring rights to this work",
        "Affirmer hereby overtly, fully, permanently, irrevocably and unconditionally waives, abandons, and surrenders all of Affirmer's Copyright and Related Rights",
    ),
    "GPL-2.0": (
        "The licenses for most software are designed to take away your freedom to share and change it."
        " By contrast, [the GNU General Public License is intended] to guarantee your freedom to share and change free software",
    ),
    "GPL-3.0": ("[The GNU General Public License is a free, copyleft license] for software and other kinds of works.",),
    "LGPL-2.1": ("This license, [the Lesser General Public License, applies] to some specially designated software packages, typically libraries",),
    "LGPL-3.0": (
        "[This version of the GNU Lesser General Public License incorporates] the terms and conditions of version 3 of the GNU General Public License",
    ),
    "AGPL-3.0": ("[The GNU Affero General Public License is a free, copyleft license] for software and other kinds of works",),
}


def standard_notices() -> dict[str, tuple[str, ...]]:
    """Notices by licence identifier. Words in brackets tell a licence from its relatives:
    every two neighbours among them must stand together in a text."""
    found = {name: list(sentences) for name, sentences in SENTENCES.items()}

    def titled(name: str, *titles: str) -> None:
        found.setdefault(name, []).extend(f"{words} [{title}]" for title in titles for words in ("under the", "licensed under"))

    for name, titles in TITLES.items():
        titled(name, *titles)
    for name, (title, short, version, date) in GNU.items():
        titled(name, f"GNU {title}, version {version}", f"GNU {title} v{version}", f"GNU {short} version {version}", f"{short} version {version}")
        titled(name, f"{short}v{version}", f"{short}-{version}")
        found[name] += [
            f"under the terms of [the GNU {title}] as published by the Free Software Foundation, either [version {version} of the License]",
            f"[GNU {title} Version {version}, {date}] Copyright (C) Free Software Foundation, Inc.",
        ]
    for short, title in CREATIVE_COMMONS.items():
        name = f"CC-{short}-4.0"
        titled(name, f"CC {short} 4.0", f"Creative Commons {title} 4.0")
        found[name] += [
            f"This work is licensed under a Creative Commons [{title} 4.0] International License.",
            f"agree to be bound by the terms and conditions of this [Creative Commons {title} 4.0] International Public License",
        ]
    return {name: tuple(dict.fromkeys(notices)) for name, notices in found.items()}


NOTICES = standard_notices()

#: A tag that names licences by their identifiers, joined by operators.
IDENTIFIER = rb"[a-z0-9][a-z0-9.+:-]*"
SPDX_MARK = re.compile(rb"spdx-license-identifier:", re.I)
SPDX_TAG = re.compile(
    SPDX_MARK.pattern + rb"[ \t(]*(" + IDENTIFIER + rb"(?:[ \t)]+(?:and|or|with)[ \t(]+" + IDENTIFIER + rb")*)", re.I
)
#: Identifiers that name no licence.
NO_LICENCE = frozenset(("none", "noassertion"))


def tagged(expression: str) -> list[str]:
    """The licences of a tag, without their exceptions and without ``-only``, ``-or-later`` or ``+``."""
    plain = re.sub(r"\s+with[\s(]+\S+", "", expression.replace(")", " "), flags=re.I)
    known = {name.lower(): name for name in NOTICES}
    names = (re.sub(r"(?:-only|-or-later|\+)$", "", n.rstrip(".:-"), flags=re.I) for n in re.split(r"[\s(]+(?:and|or)[\s(]+", plain.strip(), flags=re.I))
    return [known.get(n.lower(), n) for n in names if n.lower() not in NO_LICENCE]


#: Words in a window, and in a shingle.
WINDOW = 5
SHINGLE = 2
BANDS, BAND_ROWS = 16, 2
#: Share of a notice's shingles that must stand in the text.
LEAST_CONTAINED = 0.8


def _shingles(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash for each word and its successor (0 for a row's last word), where each row's words begin,
    and the byte at which each word begins."""
    data = lower_ascii(part.data)
    words = find_words(TextSlice(part.first, data, part.offsets), ALPHANUMERIC)
    hashes = hash_spans(data, words.starts, words.ends)
    pairs = np.zeros_like(hashes)
    pairs[:-1] = mix(hashes[:-1] * np.uint64(3) + hashes[1:]) | np.uint64(1)
    ends = words.rows[1:][np.diff(words.rows) > 0] - 1
    pairs[ends] = 0
    return pairs, words.rows, words.starts


def _band_keys(pairs: np.ndarray) -> Iterator[np.ndarray]:
    """For each band, the key of the window that begins at each word (windows reach over row ends harmlessly)."""
    shingles = WINDOW - SHINGLE + 1
    padded = np.concatenate((pairs, np.zeros(shingles, np.uint64)))
    for band in range(BANDS):
        key = np.zeros(len(pairs), np.uint32)
        for row in range(BAND_ROWS):
            factor = mix(np.array([band * BAND_ROWS + row + 1], np.uint64)) | np.uint64(1)
            ordered = ((padded * factor) >> np.uint64(32)).astype(np.uint32)
            ordered[padded == 0] = np.iinfo(np.uint32).max
            least = ordered[: len(pairs)].copy()
            for k in range(1, shingles):
                np.minimum(least, ordered[k : k + len(pairs)], out=least)
            key = key * np.uint32(0x9E3779B1) + least
        yield key


def _all_shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    (part,) = text_slices(pa.array(texts), 1 << 30)
    return _shingles(part)[:2]


class Notices:
    """The notices' shingles, and which notices have a window with a given band key."""

    def __init__(self, notices: Mapping[str, tuple[str, ...]]):
        listed = [(name, text) for name, texts in notices.items() for text in texts]
        self.names = [name for name, _ in listed]
        pairs, rows = _all_shingles([t for _, t in listed])
        self.pairs, self.begins = np.concatenate((pairs, np.zeros(WINDOW, np.uint64))), rows
        self.shingles = [np.unique(pairs[a : b - 1]) for a, b in zip(rows[:-1], rows[1:])]
        self.lengths = np.diff(rows)
        # What stands in brackets, each phrase on its own.
        phrases = [(i, phrase) for i, (_, text) in enumerate(listed) for phrase in re.findall(r"\[(.*?)\]", text)]
        self.telling = [np.empty(0, np.uint64) for _ in listed]
        if phrases:
            parts, ends = _all_shingles([p for _, p in phrases])
            for (i, _), a, b in zip(phrases, ends[:-1], ends[1:]):
                self.telling[i] = np.concatenate((self.telling[i], parts[a : max(b - 1, a)]))
        # A notice's windows begin where a whole one fits, or at its first word.
        owner = np.repeat(np.arange(len(listed)), self.lengths)
        place = np.arange(len(pairs)) - rows[owner]
        whole = (place == 0) | (place + WINDOW <= self.lengths[owner])
        self.bands = []
        for key in _band_keys(pairs):
            order = np.argsort(key[whole], kind="stable")
            seen = np.zeros(1 << 16, bool)
            seen[key[whole] >> np.uint32(16)] = True
            self.bands.append((seen, key[whole][order], owner[whole][order], place[whole][order]))

    def retrieve(self, pairs: np.ndarray) -> np.ndarray:
        """Distinct ``(word, notice)``: where a notice would begin if the windows that agree are the same."""
        found = [np.empty((0, 2), np.int64)]
        padded = np.concatenate((pairs, np.zeros(WINDOW, np.uint64)))
        for key, (seen, keys, owner, place) in zip(_band_keys(pairs), self.bands):
            at = np.flatnonzero(seen[key >> np.uint32(16)])
            low, high = np.searchsorted(keys, key[at], "left"), np.searchsorted(keys, key[at], "right")
            n = high - low
            which = np.repeat(low, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            at, notice, place = np.repeat(at, n), owner[which], place[which]
            # Windows that share a single frequent shingle are no match.
            own = self.begins[notice] + place
            shared = sum((padded[at + k] == self.pairs[own + k]) & (self.pairs[own + k] > 0) for k in range(WINDOW - SHINGLE + 1))
            good = shared >= np.minimum(2, self.lengths[notice] - 1)
            found.append(np.stack((at - place, notice), 1)[good])
        return np.unique(np.concatenate(found), axis=0)

    def verify(self, pairs: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, str, int, float]]:
        """``(row, licence, first word, share contained)`` of each retrieved notice that really stands there.

        Of notices that overlap, the one with the largest share counts, then the longest.
        """
        hits = []
        for at, notice in self.retrieve(pairs).tolist():
            wanted, length = self.shingles[notice], int(self.lengths[notice])
            row = int(np.searchsorted(rows, min(max(at, 0), len(pairs) - 1), "right")) - 1
            # Some words may have been added or left out.
            slack = length // 4
            around = pairs[max(at - slack, rows[row]) : min(at + length + slack, rows[row + 1])]
            share = float(np.isin(wanted, around).mean())
            if share >= LEAST_CONTAINED and np.isin(self.telling[notice], around).all():
                hits.append((row, -share, -length, max(at, int(rows[row])), notice))
        taken: dict[int, list[tuple[int, int]]] = {}
        for row, share, length, at, notice in sorted(hits):
            spans = taken.setdefault(row, [])
            if all(at >= last or at - length <= first for first, last in spans):
                spans.append((at, at - length))
                yield row, self.names[notice], at - int(rows[row]), -share


def scan(documents: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: its key and the ``licences`` found, each with the first ``word`` of its first notice
    and the largest share of a notice ``contained``, in alphabetical order."""
    source = documents.select(key, text)
    found_type = T.ArrayType(T.StructType().add("licence", "string").add("word", "integer").add("contained", "double"))
    arrow_type = pa.list_(pa.struct([("licence", pa.string()), ("word", pa.int32()), ("contained", pa.float64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Notices(notices)
        for batch in batches:
            for part in text_slices(batch.column(1)):
                pairs, rows, starts = _shingles(part)
                found: list[dict[str, tuple[int, float]]] = [{} for _ in range(part.rows)]
                for row, name, word, share in known.verify(pairs, rows) if len(pairs) else ():
                    first, best = found[row].get(name, (word, 0.0))
                    found[row][name] = (min(first, word), max(best, share))
                for mark in SPDX_MARK.finditer(part.data):
                    row = int(np.searchsorted(part.offsets, mark.start(), "right")) - 1
                    tag = SPDX_TAG.match(part.data, mark.start(), int(part.offsets[row + 1]))
                    word = int(np.searchsorted(starts, mark.start())) - int(rows[row])
                    for name in tagged(tag[1].decode()) if tag else ():
                        found[row][name] = (min(found[row].get(name, (word, 0.0))[0], word), 1.0)
                lists = [[{"licence": n, "word": w, "contained": s} for n, (w, s) in sorted(f.items())] for f in found]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(part.first, part.rows), pa.array(lists, arrow_type)], [key, "licences"]
                )

    return source.mapInArrow(run, T.StructType([source.schema[0]]).add("licences", found_type))
