"""SuperMinHash signatures of hashed sets.

Every element visits all slots of the signature in a random order of its own; at
its j-th visit (from 0) it offers the value j + r, with r uniform in [0, 1). A
slot keeps the smallest offer. The offers of one element are correlated, which
gives estimates of the Jaccard similarity with a lower variance than independent
MinHash values. After visit j no later offer can be below j + 1, so a set's visits
stop as soon as all its slots hold less than that: large sets need about two.
"""

from __future__ import annotations

import numpy as np

from shelterlens.llm.shingles import mix

_STEP = 0x9E3779B97F4A7C15
_EMPTY = np.iinfo(np.uint64).max


def signatures(owner: np.ndarray, elements: np.ndarray, n_sets: int, slots: int) -> np.ndarray:
    """Signatures of ``n_sets`` sets, one row each; ``owner`` says whose element each hash is.

    Elements may repeat. A value holds the visit in its upper 16 bits and the
    offer's random part below, so equal values mean, but for hash collisions, the
    same element. An empty set keeps the largest value in every slot.
    """
    best = np.full((n_sets, slots), _EMPTY, np.uint64)
    swaps: list[np.ndarray] = []
    for visit in range(slots):
        if not len(elements):
            break
        draw = mix(elements + np.uint64((visit + 1) * _STEP % (1 << 64)))
        # Fisher-Yates: each visit takes a slot at random from those not yet visited.
        target = visit + ((draw >> np.uint64(40)) % np.uint64(slots - visit)).astype(np.int32)
        slot = target.copy()
        for earlier in range(visit - 1, -1, -1):
            slot[slot == swaps[earlier]] = earlier
        offer = np.uint64(visit << 48) | (mix(draw) >> np.uint64(16))
        np.minimum.at(best.reshape(-1), owner * slots + slot, offer)
        unsettled = best.max(axis=1) >= np.uint64((visit + 1) << 48)
        going_on = unsettled[owner]
        owner, elements = owner[going_on], elements[going_on]
        swaps = [x[going_on] for x in [*swaps, target]]
    return best
