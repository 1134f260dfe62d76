"""A bounded memory of computed values."""

from __future__ import annotations

from collections.abc import Callable


class Recent(dict):
    """Values computed once per key; looking up a new key computes it.

    Call :meth:`trim` between pieces of work.  Keys used since the last trim stay; older
    ones are kept as a second half until they are used again or the next half is full,
    so what is frequent is never computed anew.
    """

    def __init__(self, make: Callable, size: int):
        super().__init__()
        self.make, self.size, self.old = make, size, {}

    def __missing__(self, key):
        value = self.old.get(key)
        if value is None:
            value = self.make(key)
        self[key] = value
        return value

    def trim(self) -> None:
        """Start a new half when this one holds ``size`` keys."""
        if len(self) >= self.size:
            self.old = {}  # freed before the copy is made
            self.old = dict(self)
            self.clear()
