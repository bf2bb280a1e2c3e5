"""Tokenization on ASCII whitespace, and a cache for per-word results."""

import re
from collections.abc import Callable, Iterator

_SPACE = re.compile(rb"\s")
_BATCH_BYTES = 1 << 20
_MAX_REMEMBERED = 690_000
_MAX_CACHED_WORD_LENGTH = 32


def iter_word_batches(text: bytes) -> Iterator[list[bytes]]:
    """Yield the words of ``text`` in batches of about 1 MB to limit memory use on long texts."""
    start = 0
    while start < len(text):
        space_match = _SPACE.search(text, start + _BATCH_BYTES)
        stop = space_match.end() if space_match else len(text)
        yield text[start:stop].split()
        start = stop


class WordCache(dict):
    """A bounded cache where ``cache[word]`` returns ``compute(word)``. Only short words are cached."""

    def __init__(self, compute: Callable) -> None:
        super().__init__()
        self._compute = compute

    def __missing__(self, word):
        result = self._compute(word)
        if len(word) <= _MAX_CACHED_WORD_LENGTH:
            if len(self) >= _MAX_REMEMBERED:
                # Frequent words tend to appear early, so evict the newest entries.
                for _ in range(_MAX_REMEMBERED // 4):
                    self.popitem()
            self[word] = result
        return result
