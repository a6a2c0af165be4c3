"""A bounded memory of encoded words, for encoders that treat each word alike wherever it stands."""

from __future__ import annotations

from collections.abc import Callable, Iterable

# Words that a worker process keeps (some 250 bytes each with their ids), and the longest word that is kept.
WORDS = 400_000
LONGEST = 40


class WordMemory:
    """Ids of the words that came first, which nearly always include the common ones.

    Once the memory is full, further words are encoded for the texts at hand
    and forgotten, so a process needs no more memory the more texts it meets.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable[bytes]], words: int = WORDS) -> None:
        self.encode, self.words = encode, words
        self.known: dict[str, bytes] = {}

    def join(self, texts: list[list[str]]) -> list[bytes]:
        """The ids of each text, given as its words, one after the other."""
        new = [w for w in set().union(*texts) if w not in self.known]
        self.known.update(zip(new, self.encode(new)))
        found = [b"".join(map(self.known.__getitem__, words)) for words in texts]
        full = len(self.known) > self.words
        for w in new:
            if full or len(w) > LONGEST:
                del self.known[w]
        return found
