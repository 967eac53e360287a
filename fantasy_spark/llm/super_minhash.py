"""Word shingles and SuperMinHash signatures of whole texts.

Every shingle ranks the slots of a signature in a random order of its own, and a
slot keeps the lowest rank that any shingle gives it, with a random fraction to
break ties.  The chance that two sets agree in a slot is their Jaccard similarity,
and because one shingle never ranks two slots alike, the slots vary less together
than those of independent hashes.  Ranks are dealt in rounds; a text is finished as
soon as each of its slots has a value, since later rounds can only be higher.
"""

from __future__ import annotations

import numpy as np

from fantasy_spark.llm.text_arrays import NOT_SPACE, mix, words

SLOTS = 256
BANDS = 42
ROWS = 6

_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0xC2B2AE3D27D4EB4F)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text in ascending order, and the first one of each text.

    A text with fewer than ``size`` words but at least one has its whole word
    sequence as its only shingle.
    """
    terms, first = words(data, offsets, NOT_SPACE)
    total = np.zeros(len(terms), np.uint64)
    for place in range(min(size, len(terms))):
        total[: len(terms) - place] *= _BASE
        total[: len(terms) - place] += terms[place:]
    total = mix(total)
    sets = []
    for a, b in zip(first[:-1].tolist(), first[1:].tolist(), strict=True):
        if b - a >= size:
            own = np.sort(total[a : b - size + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        elif b > a:
            whole = np.array([b - a], np.uint64)
            for place in range(a, b):
                whole = whole * _BASE + terms[place : place + 1]
            sets.append(mix(whole))
        else:
            sets.append(terms[:0])
    ends = np.cumsum([0, *map(len, sets)])
    return (np.concatenate(sets) if sets else terms[:0]), ends


def set_keys(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit key per text, equal for equal shingle sets."""
    sums = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles ^ _STEP), out=sums[1:])
    return mix(sums[first[1:]] - sums[first[:-1]] + np.diff(first).astype(np.uint64) * _BASE)


def _slot(shingle: np.ndarray, turn: int) -> np.ndarray:
    """The slot that each shingle ranks at place ``turn``: a keyed bijection of 0 to 255."""
    key = mix(shingle ^ _BASE)
    last = np.uint64(SLOTS - 1)
    slot = (np.uint64(turn) * (key | np.uint64(1)) + (key >> np.uint64(8))) & last
    slot ^= slot >> np.uint64(4)
    slot = (slot * ((key >> np.uint64(16)) | np.uint64(1)) + (key >> np.uint64(24))) & last
    slot ^= slot >> np.uint64(3)
    return ((slot * ((key >> np.uint64(32)) | np.uint64(1)) + (key >> np.uint64(40))) & last).astype(np.int64)


def signatures(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of ``SLOTS`` values per text; rows of empty sets mean nothing."""
    texts = len(first) - 1
    out = np.full(texts * SLOTS, _EMPTY)
    text = np.repeat(np.arange(texts), np.diff(first))
    for turn in range(SLOTS):
        if not len(shingles):
            break
        at = text * SLOTS + _slot(shingles, turn)
        free = out[at] == _EMPTY
        seed = np.uint64((turn + 1) * int(_STEP) & 0xFFFFFFFFFFFFFFFF)
        value = (mix(shingles[free] + seed) >> np.uint64(8)) | (np.uint64(turn) << np.uint64(56))
        np.minimum.at(out, at[free], value)
        unfinished = (out.reshape(texts, SLOTS) == _EMPTY).any(1)
        if not unfinished.all():
            still = unfinished[text]
            shingles, text = shingles[still], text[still]
    return out.reshape(texts, SLOTS)


def band_keys(signature: np.ndarray, bands: int = BANDS, rows: int = ROWS) -> np.ndarray:
    """A 64-bit key of each band of ``rows`` slots; keys of different bands never meet."""
    parts = signature[:, : bands * rows].reshape(-1, bands, rows)
    key = np.tile(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, (len(parts), 1))
    for row in range(rows):
        key = mix(key * _BASE + parts[:, :, row])
    return key


def overlap(a: np.ndarray, b: np.ndarray) -> int:
    """How many values two ascending arrays of distinct values share."""
    small, large = (a, b) if len(a) < len(b) else (b, a)
    if not len(large):
        return 0
    return int((large[np.minimum(np.searchsorted(large, small), len(large) - 1)] == small).sum())
