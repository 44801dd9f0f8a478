"""A bounded memory for values that are slow to work out."""

from __future__ import annotations


class Recent(dict):
    """Remembers about twice `most` values; `forget` drops those not asked for lately."""

    def __init__(self, most: int):
        self.most, self.older = most, {}

    def __missing__(self, key):
        value = self.older[key] if key in self.older else self.work_out(key)
        self[key] = value
        return value

    def work_out(self, key):
        raise KeyError(key)

    def forget(self) -> None:
        """Make room if need be; called between two pieces of work."""
        if len(self) >= self.most:
            self.older = dict(self)
            self.clear()
