"""Results worked out once for words that come again."""

from __future__ import annotations

from collections.abc import Callable


class Remembered(dict):
    """A mapping that works out missing values and keeps those used last, at most twice ``limit``.

    When full, it starts anew and takes over what is asked for again, so
    frequent words stay. Keys of ``longest`` characters or more are not kept.
    """

    def __init__(self, work_out: Callable, limit: int = 300_000, longest: int = 64):
        super().__init__()
        self.work_out, self.limit, self.longest, self.before = work_out, limit, longest, {}

    def __missing__(self, word: str):
        found = self.before[word] if word in self.before else self.work_out(word)
        if len(word) < self.longest:
            if len(self) >= self.limit:
                self.before = dict(self)
                self.clear()
            self[word] = found
        return found
