"""Cutting token sequences into content-chosen stretches, to find repeats without pairing texts.

Every window of ``width`` consecutive tokens contains one anchor: its run of ``gram``
tokens with the smallest hash (the leftmost of equals). Consecutive windows with the
same anchor form a stretch. Which anchor a window has depends on the window alone, so
two equal windows, wherever they stand, have equal anchors. Equal windows therefore
always meet when stretches are grouped by anchor, and a stretch whose anchor occurs
nowhere else holds no repeated window.
"""

from __future__ import annotations

import numpy as np
import xxhash

# Windows handled at once, which bounds memory on very long texts. A stretch cut at
# such a border is only a smaller stretch.
BLOCK = 1 << 20
_HIGH = np.uint64(0xFFFFFFFF00000000)
_LOW = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all their bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def byte_grams(data: bytes) -> np.ndarray:
    """Hash of the 16 bytes from every position of ``data``."""
    n = len(data) - 15
    if n <= 0:
        return np.zeros(0, np.uint64)
    eight = np.ndarray((n + 8,), "<u8", data, strides=(1,))
    return mix(eight[:n] * np.uint64(0x9E3779B97F4A7C15) + eight[8:])


def word_grams(hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Hash of the ``size`` words from every position, from the words' own hashes."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = hashes[:n].copy()
    for k in range(1, size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:n + k]
    return mix(total)


def _sliding_min(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum of every ``span`` consecutive values."""
    done = 1
    while done * 2 <= span:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = span - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def cut(grams: np.ndarray, key, width: int, gram: int):
    """Stretches of one text.

    ``grams`` are hashes of ``gram`` tokens from every position; ``key(a, b)`` gives
    bytes that identify tokens a to b. Returns arrays: first window, number of windows, anchor
    hash and content hash of every stretch; empty for texts under ``width`` tokens.
    """
    span = width - gram + 1
    windows = len(grams) - span + 1
    starts, counts, anchors = [], [], []
    for at in range(0, max(windows, 0), BLOCK):
        part = grams[at:at + BLOCK + span - 1]
        keyed = (part & _HIGH) | np.arange(len(part), dtype=np.uint64)
        chosen = (_sliding_min(keyed, span) & _LOW).astype(np.int64)
        first = np.concatenate(([0], np.flatnonzero(chosen[1:] != chosen[:-1]) + 1))
        starts.append(first + at)
        counts.append(np.diff(np.append(first, len(chosen))))
        anchors.append(part[chosen[first]])
    if not starts:
        none = np.zeros(0, np.int64)
        return none, none, none, none
    start, count = np.concatenate(starts), np.concatenate(counts)
    ends = (start + count + width - 1).tolist()
    body = np.fromiter((xxhash.xxh3_64_intdigest(key(a, b)) for a, b in zip(start.tolist(), ends)),
                       np.uint64, len(start))
    return start, count, np.concatenate(anchors).view(np.int64), body.view(np.int64)
