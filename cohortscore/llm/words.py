"""Per-process tables of the token ids of words.

Text repeats its words, and neither tokenizer used here merges across a space.
So each distinct word is tokenised once per worker process and a text's ids are
its words' ids joined. Words are kept from their second time on, since most of those
that occur once never come again. The tables stop growing at a fixed number of words;
others are then tokenised each time they occur.
"""

from __future__ import annotations

from collections.abc import Callable

WORDS_KEPT = 400_000
#: Places that remember which words were there before; words may share one.
_SEEN = 1 << 20


class WordTable(dict):
    """Word to ids, as bytes; ``encode`` gives those of words that are not in the table."""

    def __init__(self, encode: Callable[[list[str]], list[bytes]], limit: int = WORDS_KEPT):
        super().__init__()
        self.encode, self.limit, self.seen = encode, limit, bytearray(_SEEN)

    def join(self, words: list[str]) -> bytes:
        """The ids of all words, one after the other."""
        found = list(map(self.get, words))
        if None in found:
            missing = list({w for w, ids in zip(words, found) if ids is None})
            new = dict(zip(missing, self.encode(missing)))
            for word, ids in new.items():
                place = hash(word) % _SEEN
                if self.seen[place] and len(self) < self.limit:
                    self[word] = ids
                self.seen[place] = 1
            found = [new[w] if ids is None else ids for w, ids in zip(words, found)]
        return b"".join(found)
