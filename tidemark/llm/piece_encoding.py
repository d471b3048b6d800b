"""SentencePiece encoding and decoding for merge-type vocabularies.

A text starts as single characters. An agenda holds the adjacent pairs that
form a piece of the vocabulary, best score first and leftmost among equals;
pairs are merged in that order until none is left. Characters without a piece
become bytes. No piece runs past the end of a word, so words are encoded one
by one and remembered. The new words of each batch are checked against the
sentencepiece library.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from tidemark.llm.common import documents, map_arrow, tokenizer_file

MAX_WORDS = 1_000_000
LONG_WORD = 64
DOCS_AT_ONCE = 64
_WORDS = re.compile("▁*[^▁]+|▁+")


class PieceEncoder:
    """Encodes and decodes with one model file; remembers up to ``MAX_WORDS`` words."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        known = range(self.model.get_piece_size())
        pieces = {i: self.model.id_to_piece(i) for i in known}
        special = {i for i in known if self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i)}
        self.ids = {p: i for i, p in pieces.items() if i not in special}
        self.scores = {p: self.model.get_score(i) for p, i in self.ids.items()}
        self.bytes = [self.model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if crossing := [p for p in self.ids if re.search("[^▁]▁", p)]:
            raise ValueError(f"pieces that run past a word's end: {crossing[:5]}")
        self.known: dict[str, bytes] = {}
        self.differing: set[str] = set()

    def encode_word(self, word: str) -> list[int]:
        """The word's ids; ``word`` has its leading ``▁``."""
        ids: list[int] = []
        for part in self._merge_short(word) if len(word) <= LONG_WORD else self._merge_long(word):
            ids += [self.ids[part]] if part in self.ids else [self.bytes[b] for b in part.encode()]
        return ids

    def _merge_short(self, word: str) -> list[str]:
        """Merge the word's characters by an agenda that is a plain list with one score for each adjacent pair."""
        parts, score, never = list(word), self.scores.get, float("-inf")
        agenda = [score(word[i : i + 2], never) for i in range(len(word) - 1)]
        while agenda and (best := max(agenda)) > never:
            at = agenda.index(best)
            parts[at] += parts.pop(at + 1)
            del agenda[at]
            if at:
                agenda[at - 1] = score(parts[at - 1] + parts[at], never)
            if at < len(agenda):
                agenda[at] = score(parts[at] + parts[at + 1], never)
        return parts

    def _merge_long(self, word: str) -> list[str]:
        """As ``_merge_short``, with a heap for the agenda, so that the time hardly grows faster than the word."""
        parts: list[str | None] = list(word)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        scores = self.scores
        agenda = [(-scores[p], i, p) for i in range(len(parts) - 1) if (p := word[i : i + 2]) in scores]
        heapify(agenda)
        while agenda:
            _, left, pair = heappop(agenda)
            head, right = parts[left], after[left]
            if head is None or right < 0 or len(head) + len(parts[right]) != len(pair) or head + parts[right] != pair:
                continue  # one of the two has been merged otherwise
            parts[left], parts[right] = pair, None
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                if (p := pair + parts[following]) in scores:
                    heappush(agenda, (-scores[p], left, p))
            if (earlier := before[left]) >= 0 and (p := parts[earlier] + pair) in scores:
                heappush(agenda, (-scores[p], earlier, p))
        return [part for part in parts if part is not None]

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        """Encode and remember new words; returns those that are too long for that."""
        if len(self.known) > MAX_WORDS:
            self.known.clear()
        fresh = [w for w in words if w not in self.known]
        library = self.model.encode([w[1:].replace("▁", " ") for w in fresh], num_threads=1)  # it puts the first mark itself
        found = {}
        for word, right in zip(fresh, library, strict=True):
            ids = self.encode_word(word)
            if ids != right and word != "▁":  # alone, that is the empty text, which the library doesn't mark
                self.differing.add(word)
                ids = right
            found[word] = np.array(ids, "<u4").tobytes()
        self.known.update((w, ids) for w, ids in found.items() if len(w) <= LONG_WORD)
        return {w: ids for w, ids in found.items() if len(w) > LONG_WORD}

    def encode_all(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[bool]]:
        """For each text the begin id, its ids and the end id, and whether the library gave the same for all its words.

        Null texts count as empty.
        """
        words = [_WORDS.findall("▁" + t.replace(" ", "▁")) if t else [] for t in texts]
        long = self._learn(set().union(*words))
        begin, end = (np.array([i], "<u4").tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        one = (lambda w: long[w] if w in long else self.known[w]) if long else self.known.__getitem__
        ids = [np.frombuffer(b"".join([begin, *map(one, w), end]), "<u4") for w in words]
        return ids, [self.differing.isdisjoint(w) if self.differing else True for w in words]


_ENCODERS: dict[str, PieceEncoder] = {}


def piece_encoder(path: str) -> PieceEncoder:
    """This worker's encoder for a model file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PieceEncoder(path)
    return _ENCODERS[path]


def encode_pieces(docs: DataFrame, model: str, full: bool = True) -> DataFrame:
    """Encode ``text`` of every row and decode it again.

    Returns doc_id, n_tokens, ids_sha256 (of the ids as little-endian unsigned
    32-bit integers), decoded_sha256 (of the UTF-8 text), agreed and, if
    ``full``, the ids and the decoded text themselves. Begin and end ids are
    included. ``agreed`` says whether the agenda gave what the sentencepiece
    library gives for each word; a word where they differ takes the library's
    ids. Null and empty texts hold the begin and end ids only.
    """
    kinds = {"doc_id": pa.int64(), "n_tokens": pa.int64(), "ids_sha256": pa.string(), "decoded_sha256": pa.string(), "agreed": pa.bool_()}
    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, agreed boolean"
    if full:
        kinds |= {"ids": pa.list_(pa.int32()), "decoded": pa.string()}
        schema += ", ids array<int>, decoded string"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = piece_encoder(model)
        for whole in batches:
            for at in range(0, whole.num_rows, DOCS_AT_ONCE):
                batch = whole.slice(at, DOCS_AT_ONCE)
                encoded, agreed = words.encode_all(batch.column("text").to_pylist())
                ids = [x.tolist() for x in encoded]
                decoded = words.model.decode(ids, num_threads=1)
                columns = {
                    "doc_id": batch.column("doc_id"),
                    "n_tokens": [len(x) for x in ids],
                    "ids_sha256": [hashlib.sha256(x).hexdigest() for x in encoded],
                    "decoded_sha256": [hashlib.sha256(t.encode()).hexdigest() for t in decoded],
                    "agreed": agreed,
                    "ids": ids,
                    "decoded": decoded,
                }
                yield pa.RecordBatch.from_arrays([pa.array(columns[c], k) for c, k in kinds.items()], list(kinds))

    return map_arrow(docs.select("doc_id", "text"), encode, schema)


def piece_encoding_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode all stored documents; report counts and digests of both."""
    return encode_pieces(documents(spark, data_dir), tokenizer_file("piece_bpe_32k.model"), full=False)
