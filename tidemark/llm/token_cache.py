"""Whole-text encoding with a word cache over the tokenizers library.

Subword merges never cross from one blank-separated word to the next, nor from a
letter to a full stop or comma after it, so a text's ids are those of such pieces
put together. Each distinct piece is encoded by the library once per worker,
however often it occurs.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse, islice

import numpy as np
from tokenizers import Tokenizer

#: What the tokenizers' patterns take for white space.
_BLANK = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_STOPS = ".,:;!?"
#: Letters that need no neighbour to tell what they are.
_LETTERS = "A-Za-z\\xc0-\\xd6\\xd8-\\xf6\\xf8-\\xff\\u0410-\\u044f"
#: Letters up to a stop or the end of the word, a word or its rest, each with the space before it, or a run of
#: white space: the last blank of a run stays with what follows.
_PIECES = re.compile(
    f" ?[{_LETTERS}]++(?=[{_STOPS}{_BLANK}]|$)| ?[^{_BLANK}]+|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]+?(?=[{_BLANK}][^{_BLANK}])|[{_BLANK}]+"
)
MAX_WORDS = 1_000_000
#: Words that the library encodes as one text, with a marker between them.
JOINED = 200
LONG_WORD = 64
WORDS_AT_ONCE = 200_000


class WordEncoder:
    """Encodes texts as little-endian unsigned 32-bit ids.

    At most ``MAX_WORDS`` words are remembered; then the memory starts anew.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        tokens = self.tokenizer.get_added_tokens_decoder()
        self.markers = [t.content for t in tokens.values()]
        # A marker can stand between words if it takes in nothing around it and can't be taken for part of another.
        apart = lambda m: not any(m[0] in other[1:] or (other != m and other.startswith(m)) for other in self.markers)
        plain = {i: t.content for i, t in tokens.items() if not (t.lstrip or t.rstrip or t.single_word or t.normalized)}
        self.between = next(((i, m) for i, m in plain.items() if apart(m)), None)
        self.known: dict[str, bytes] = {}

    def _marked(self, text: str | None) -> bool:
        """Whether the text holds a marker such as an end sign, which has an id of its own and parts what stands around it."""
        return bool(text) and any(m in text for m in self.markers)

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]

    def _encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """The ids of each word. None holds a marker, so many are encoded as one text, which costs less than a text for each."""
        words = list(words)
        if not self.between:
            return dict(zip(words, self._encode(words), strict=True))
        found, (marker_id, marker) = {}, self.between
        for at in range(0, len(words), JOINED):
            some = words[at : at + JOINED]
            ids = self._encode([marker.join(some)])[0]
            ends = (np.flatnonzero(np.frombuffer(ids, "<u4") == marker_id) * 4).tolist()
            found.update(zip(some, [ids[a:b] for a, b in zip([0, *(e + 4 for e in ends)], [*ends, len(ids)])], strict=True))
        return found

    def _learn(self, words: Iterable[str]) -> dict[str, bytes]:
        """Remember new words; returns those that are too long for that."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        fresh = set(filterfalse(self.known.__contains__, words))
        long = {w for w in fresh if len(w) > LONG_WORD}
        self.known.update(self._encode_words(fresh - long))
        return self._encode_words(long) if long else {}

    def _join(self, words: list[str], long: dict[str, bytes]) -> bytes:
        if long:
            return b"".join(long[w] if w in long else self.known[w] for w in words)
        return b"".join(map(self.known.__getitem__, words))

    def encode(self, text: str | None) -> bytes:
        """The ids of one text; null counts as empty. Long texts are taken in parts, but whole if they hold a marker."""
        if self._marked(text):
            return self._encode([text])[0]
        pieces: Iterator[str] = (m[0] for m in _PIECES.finditer(text or ""))
        ids = []
        while part := list(islice(pieces, WORDS_AT_ONCE)):
            ids.append(self._join(part, self._learn(part)))
        return b"".join(ids)

    def encode_all(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; new words of short texts are encoded in one call."""
        short = [_PIECES.findall(t or "") if len(t or "") < WORDS_AT_ONCE and not self._marked(t) else None for t in texts]
        long = self._learn(chain.from_iterable(p for p in short if p))
        return [self.encode(t) if p is None else self._join(p, long) for t, p in zip(texts, short, strict=True)]


_ENCODERS: dict[str, WordEncoder] = {}


def encoder(path: str) -> WordEncoder:
    """This worker's encoder for a vocabulary file.

    Every core has a task of its own, so threads of the library would only wait
    for each other. Setting ``TOKENIZERS_PARALLELISM`` beforehand overrides that.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
