"""Array helpers for finding long repeats: bucket ids of fixed-length grams and the choice of anchors."""

from __future__ import annotations

import numpy as np

FIRST, SECOND = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)
TOP = np.uint64(0xFFFFFFFFFFFFFFFF)


def refined(ids: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Bucket ids of longer grams from those at an offset and at a later offset.

    Equal pairs get equal ids; the mix makes other pairs differ but for chance (2**-64).
    """
    out = ids >> np.uint64(31)
    out ^= ids
    out *= FIRST
    out += later
    step = out >> np.uint64(32)
    out ^= step
    out *= SECOND
    np.right_shift(out, np.uint64(29), out=step)
    out ^= step
    return out


def gram_ids(ids: np.ndarray, depth: int, wanted: int) -> np.ndarray:
    """Bucket ids of all grams of ``wanted`` units, from those of grams of ``depth`` units.

    Each round hashes the pair of ids that the last round gave to a gram's two parts,
    so the depth doubles from round to round. Equal grams get equal ids; nothing is sorted.
    """
    while depth < wanted:
        ahead = min(depth, wanted - depth)
        ids = refined(ids[:-ahead], ids[ahead:])
        depth += ahead
    return ids


def ids_at(ids: np.ndarray, depth: int, places: np.ndarray, wanted: int) -> np.ndarray:
    """Bucket ids of grams of ``wanted`` units at some places only."""
    out = ids[places]
    for ahead in [*range(depth, wanted - depth, depth), wanted - depth]:
        if ahead > 0:
            out = refined(out, ids[places + ahead])
    return out


def sliding(best, values: np.ndarray, width: int) -> np.ndarray:
    """``best`` (np.minimum or np.maximum) of each ``width`` consecutive values."""
    reach = 1
    while reach < width:
        ahead = min(reach, width - reach)
        values = best(values[:-ahead], values[ahead:])
        reach += ahead
    return values


def minimal_places(ids: np.ndarray, width: int, whole: np.ndarray) -> np.ndarray:
    """Places that hold the smallest id among ``width`` consecutive ones, for any such window that counts.

    ``whole`` says for each window start whether it counts. The choice depends on a
    window's content alone, so equal windows have the same places in them.
    """
    least = np.where(whole, sliding(np.minimum, ids, width), np.uint64(0))
    pad = np.zeros(width - 1, np.uint64)
    return np.flatnonzero((sliding(np.maximum, np.concatenate([pad, least, pad]), width) == ids) & (ids > 0))
