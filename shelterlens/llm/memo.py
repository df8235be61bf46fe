"""A bounded memory for results that are cheaper to compute for many keys at once."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence


class Memo:
    """Looks keys up and computes the new ones in one call; when full, it starts anew."""

    def __init__(self, compute: Callable[[list], Sequence], limit: int, always: Mapping = {}) -> None:
        self.compute, self.limit, self.always = compute, limit, always
        self.known = dict(always)

    def __call__(self, keys: Sequence) -> Iterator:
        """The results of ``keys``, in order."""
        new = set(keys).difference(self.known)
        if new and len(self.known) + len(new) > self.limit + len(self.always):
            self.known = dict(self.always)
            new = set(keys).difference(self.known)
        if new:
            new = list(new)
            self.known.update(zip(new, self.compute(new), strict=True))
        return map(self.known.__getitem__, keys)
