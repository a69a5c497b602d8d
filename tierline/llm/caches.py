"""A bounded memory of encoded words, kept by each Python worker between batches."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice


class Memory(dict):
    """Values by word, made on first use.

    When it is full, `shrink` forgets all but the oldest: frequent words come
    early and stay. Forgotten words are made again, so results never change.
    """

    def __init__(self, make: Callable[[str], bytes], most: int = 500_000):
        super().__init__()
        self.make = make
        self.most = most

    def __missing__(self, word: str) -> bytes:
        self[word] = value = self.make(word)
        return value

    def shrink(self, most: int | None = None) -> None:
        """If there are more than `most` words (by default, as many as fit), keep the oldest, half as many as that."""
        most = self.most if most is None else most
        if len(self) > most:
            older = dict(islice(self.items(), most // 2))
            self.clear()
            self.update(older)
