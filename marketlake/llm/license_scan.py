"""Finding licence notices in texts.

Punctuation at the edges of words does not count. Each text is covered with overlapping
windows. A notice of up to n word pairs, n a power of two, lies wholly in some window of 2n,
of which it is over a quarter; each of BANDS minimum hashes then agrees with the notice's
with that chance or more, so that a whole notice is missed with a chance of at most
0.75 ** 48, one in a million, and one of which a fifth has changed with four in 100,000.
Windows that agree in one hash are compared with the notice exactly. Of a long notice the
share of its word pairs that the window holds decides. A short one must be there word by
word: one other word in it can name another licence.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.words import Texts, mix, shingles, texts_of

BANDS = 48
MIN_CONTAINED = 0.8
# Notices of up to so many words are short.
SHORT_WORDS = 8

# Notices that name a licence, by its identifier; several notices of one licence are separate lines.
NOTICES = {
    "Apache-2.0": """Apache License, Version 2.0
Apache License 2.0
Apache License v2.0
Apache License v2
Apache License (Version 2.0)
Apache 2.0 License
Apache-2.0 License
Apache Software License 2.0
Apache Software License, Version 2.0
under Apache 2.0
under Apache-2.0
SPDX-License-Identifier: Apache-2.0""",
    "MIT": """MIT License
MIT Licence
is MIT licensed
MIT-licensed software
MIT/X11 License
licensed under MIT
released under MIT
distributed under MIT
License: MIT
SPDX-License-Identifier: MIT
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files""",
    "GPL-3.0": """GNU General Public License, version 3
GNU General Public License, version 3.0
GNU General Public License v3
GNU General Public License v3.0
GNU General Public License 3.0
version 3 of the GNU General Public License
GNU GPL version 3
GNU GPL v3
GNU GPL 3.0
GNU GPLv3
GPLv3 License
GPL-3.0 License
under GPLv3
under the GPLv3
under GPL-3.0
SPDX-License-Identifier: GPL-3.0
SPDX-License-Identifier: GPL-3.0-only
SPDX-License-Identifier: GPL-3.0-or-later
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License""",
    "BSD-3-Clause": """BSD 3-Clause
3-Clause BSD
BSD-3-Clause License
New BSD License
Modified BSD License
under BSD-3-Clause
SPDX-License-Identifier: BSD-3-Clause
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met""",
    "MPL-2.0": """Mozilla Public License, v. 2.0
Mozilla Public License, version 2.0
Mozilla Public License v2.0
Mozilla Public License 2.0
MPL 2.0
MPL-2.0 License
under MPL-2.0
SPDX-License-Identifier: MPL-2.0""",
    "CC-BY-NC-4.0": """CC BY-NC 4.0
CC-BY-NC 4.0
under CC-BY-NC-4.0
Creative Commons Attribution-NonCommercial 4.0
Creative Commons Attribution Non-Commercial 4.0
Creative Commons Attribution NonCommercial 4.0
SPDX-License-Identifier: CC-BY-NC-4.0""",
    "CC-BY-SA-4.0": """CC BY-SA 4.0
CC-BY-SA 4.0
under CC-BY-SA-4.0
Creative Commons Attribution-ShareAlike 4.0
Creative Commons Attribution Share-Alike 4.0
Creative Commons Attribution ShareAlike 4.0
SPDX-License-Identifier: CC-BY-SA-4.0""",
    "all-rights-reserved": """All rights reserved
All rights are reserved""",
}

_IN_WORDS = np.array([i >= 128 or chr(i).isalnum() for i in range(256)])
_SEEDS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)) | np.uint64(1)


def licenses(docs: DataFrame, notices: Mapping[str, str] = NOTICES, min_contained: float = MIN_CONTAINED) -> DataFrame:
    """One row per document and licence found in it: doc_id, license, contained and first_word.

    Takes doc_id and text; other columns are ignored. ``contained`` is the greatest share of
    a notice's word pairs found within one window, at least ``min_contained``, and 1 for a notice of up to
    SHORT_WORDS words, which must be whole; ``first_word`` is where that window or short notice begins.
    A-Z count as a-z; white space and punctuation around words do not count. Null, empty and one-word texts have no
    notices. Each repeated row is scanned. ``notices`` is sent to every task: it is a list of
    phrases kept by hand, each of two words or more.
    """
    return docs.select("doc_id", "text").mapInArrow(_scan(notices, min_contained), "doc_id long, license string, contained double, first_word long")


class _Notice(NamedTuple):
    name: str
    pairs: np.ndarray  # hashes of its word pairs, in order
    short: bool


def _scan(notices: Mapping[str, str], min_contained: float) -> Callable:
    by_size: dict[int, list[_Notice]] = {}
    for name, phrases in notices.items():
        for t in texts_of(pa.array(phrases.split("\n"))):
            words, first, _ = _bare_words(t)
            pairs, offsets = shingles(words, first, 2, short=False)
            for lo, hi in zip(offsets, offsets[1:]):
                if lo == hi:
                    raise ValueError(f"a notice of {name} has fewer than two words")
                by_size.setdefault(1 << int(hi - lo - 1).bit_length(), []).append(_Notice(name, pairs[lo:hi], hi - lo < SHORT_WORDS))
    least = {n: np.array([[(notice.pairs * seed).min() for seed in _SEEDS] for notice in group]) for n, group in by_size.items()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, str], tuple[float, int]] = {}  # the greatest share, and minus the first word's place
            for t in texts_of(batch.column("text")):
                words, first, place = _bare_words(t)
                pairs, offsets = shingles(words, first, 2, short=False)
                for n, which, begins in _candidates(pairs, least):
                    notice = by_size[n][which]
                    match = _whole if notice.short else _shares
                    for text, at, share in match(notice.pairs, pairs, offsets, begins, 2 * n):
                        key, seen = (t.lo + text, notice.name), (share, -int(place[first[text] + at - offsets[text]]))
                        if share >= min_contained and seen > found.get(key, (0.0, 0)):
                            found[key] = seen
            rows = sorted(found)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array([i for i, _ in rows], pa.int64())), pa.array([name for _, name in rows], pa.string()),
                 pa.array([found[r][0] for r in rows], pa.float64()), pa.array([-found[r][1] for r in rows], pa.int64())],
                ["doc_id", "license", "contained", "first_word"])
    return scan


def _candidates(pairs: np.ndarray, least: Mapping[int, np.ndarray]) -> Iterator[tuple[int, int, np.ndarray]]:
    """(n, notice, begins): the windows of 2n word pairs, one every n, that agree with a notice in a minimum hash.

    The minima of twice as long blocks come from those of the shorter ones.
    """
    if not len(pairs):
        return
    found: dict[int, list[np.ndarray]] = {n: [] for n in least}
    for band, seed in enumerate(_SEEDS):
        blocks, n = pairs * seed, 1
        while n <= max(least):
            if n in least:
                wanted = least[n][:, band]
                marked = np.zeros(4096, dtype=bool)
                marked[wanted & np.uint64(4095)] = True
                windows = np.minimum(blocks, np.append(blocks[1:], blocks[-1]))
                near = np.flatnonzero(marked[windows & np.uint64(4095)])
                notice, at = np.nonzero(wanted[:, None] == windows[near])
                found[n].append(notice * len(pairs) + near[at] * n)
            blocks = np.minimum(blocks[::2], np.append(blocks[1::2], blocks[-1])[:(len(blocks) + 1) // 2])
            n *= 2
    for n, codes in found.items():
        notices, begins = np.divmod(np.unique(np.concatenate(codes)), len(pairs))
        for notice in np.unique(notices):
            yield n, int(notice), begins[notices == notice]


def _whole(wanted: np.ndarray, pairs: np.ndarray, offsets: np.ndarray, begins: np.ndarray, width: int) -> Iterator[tuple[int, int, float]]:
    """(text, place, 1.0) wherever the notice stands word by word in one of the windows."""
    at = np.unique(begins[:, None] + np.arange(width))
    at = at[at <= len(pairs) - len(wanted)]
    for i, pair in enumerate(wanted):
        at = at[pairs[at + i] == pair]
    texts = np.searchsorted(offsets, at, "right") - 1
    for text, place in zip(texts, at):
        if place + len(wanted) <= offsets[text + 1]:
            yield int(text), int(place), 1.0


def _shares(wanted: np.ndarray, pairs: np.ndarray, offsets: np.ndarray, begins: np.ndarray, width: int) -> Iterator[tuple[int, int, float]]:
    """(text, place, share) for each window: how much of the notice's word pairs it holds."""
    wanted = np.unique(wanted)
    for begin in begins:
        end = min(begin + width, len(pairs))
        text, last = np.searchsorted(offsets, [begin, end - 1], "right") - 1
        for i in range(text, last + 1):  # a window may reach into the next texts
            lo, hi = max(begin, offsets[i]), min(end, offsets[i + 1])
            if lo < hi:
                yield i, int(lo), float(np.isin(wanted, pairs[lo:hi]).mean())


def _bare_words(t: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation at their edges, where each text's begin, and each word's place in its text.

    Words of punctuation alone, such as the marks of a comment, are left out.
    """
    inside = _IN_WORDS[t.data]
    marks = np.flatnonzero(t.data[:-1] == 0xC2)  # U+0080 to U+00BF, as (c) in one sign
    inside[marks], inside[marks + 1] = False, False
    marks = np.flatnonzero((t.data[:-2] == 0xE2) & (t.data[1:-1] & 0xFE == 0x80))  # U+2000 to U+207F: quotes and dashes
    inside[marks], inside[marks + 1], inside[marks + 2] = False, False, False
    at = np.flatnonzero(inside)
    lo, hi = np.searchsorted(at, t.starts), np.searchsorted(at, t.ends)
    kept = np.flatnonzero(hi > lo)
    first = np.searchsorted(kept, t.first)
    bare = t._replace(starts=at[lo[kept]], ends=at[hi[kept] - 1] + 1, first=first)
    return bare.word_hashes(fold=True), first, kept - np.repeat(t.first[:-1], np.diff(first))
