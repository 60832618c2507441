"""Simple-8b coding of unsigned integers into 64-bit words.

The top four bits of a word are its selector. Selectors 0 to 13 say how many equally wide
values fill the other 60 bits, from 60 one-bit values to a single 60-bit one. Selector 15 is
an escape: the next word holds one value of up to 64 bits as it is.
"""

from __future__ import annotations

import numpy as np

COUNTS = np.array([60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1], dtype=np.int64)
WIDTHS = 60 // COUNTS
ESCAPE = 15


def encode(values: np.ndarray) -> np.ndarray:
    """The words that hold ``values``, each filled with as many values as fit."""
    values = np.ascontiguousarray(values, dtype=np.uint64)
    n = len(values)
    # Widest value among the next ``count`` ones decides whether a selector fits at a position.
    choice = np.full(n, ESCAPE, dtype=np.int64)
    for selector in range(len(COUNTS) - 1, -1, -1):
        count, width = int(COUNTS[selector]), int(WIDTHS[selector])
        if n < count:
            break
        too_wide = np.zeros(n + 1, dtype=np.int32)
        np.cumsum(values >= np.uint64(1 << width), out=too_wide[1:])
        fits = np.flatnonzero(too_wide[count:] == too_wide[:n - count + 1])
        if not len(fits):
            break  # a longer run of narrower values fits nowhere either
        choice[fits] = selector
    steps = np.append(COUNTS, [1, 1])[choice].tolist()
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at += steps[at]
    starts = np.array(starts, dtype=np.int64)
    chosen = choice[starts]
    places = np.arange(len(starts)) + np.concatenate(([0], np.cumsum(chosen == ESCAPE)[:-1])) if n else starts
    words = np.zeros(len(starts) + int((chosen == ESCAPE).sum()), dtype=np.uint64)
    for selector in np.unique(chosen).tolist():
        own, at = starts[chosen == selector], places[chosen == selector]
        words[at] = np.uint64(selector << 60)
        if selector == ESCAPE:
            words[at + 1] = values[own]
            continue
        for k in range(int(COUNTS[selector])):
            words[at] |= values[own + k] << np.uint64(k * int(WIDTHS[selector]))
    return words


def decode(words: np.ndarray) -> np.ndarray:
    """The values in ``words``; all words of a selector are unpacked together."""
    words = np.ascontiguousarray(words, dtype=np.uint64)
    selectors = (words >> np.uint64(60)).astype(np.int64)
    raw = np.zeros(len(words), dtype=bool)
    for at in np.flatnonzero(selectors == ESCAPE).tolist():  # a raw word may look like an escape
        if not raw[at]:
            raw[at + 1] = True
    selectors[raw] = 14
    counts = np.append(COUNTS, [1, 0])[selectors]
    starts = np.cumsum(counts) - counts
    values = np.empty(int(counts.sum()), dtype=np.uint64)
    values[starts[raw]] = words[raw]
    for selector in np.unique(selectors[selectors < 14]).tolist():
        at, width = selectors == selector, int(WIDTHS[selector])
        for k in range(int(COUNTS[selector])):
            values[starts[at] + k] = (words[at] >> np.uint64(k * width)) & np.uint64((1 << width) - 1)
    return values
