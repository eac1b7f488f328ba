"""SentencePiece encoding that keeps, for every piece, the bytes of the source that it stands for.

The text is normalised here rather than in the tokenizer: at each position the
longest entry of the model's compiled character map that matches is replaced,
and the source position of every byte written is recorded. Pieces are then cut
from the normalised text and projected through that record back to the source.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

SPACE = "▁"


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a serialised protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        kind = tag & 7
        if kind == 0:
            yield tag >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield tag >> 3, message[at:at + size]
            at += size


class CharacterMap:
    """Longest-prefix replacement by a compiled character map.

    The map is a 32-bit length, a double-array trie of that many bytes over
    UTF-8 keys, and the replacements, each ended by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.trie = np.frombuffer(compiled[4:4 + size], "<u4").tolist()
        self.texts = compiled[4 + size:]

    @staticmethod
    def _offset(unit: int) -> int:
        return (unit >> 10) << ((unit & 512) >> 6)

    def longest(self, source: bytes, start: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key that ``source`` has at ``start``."""
        if not self.trie:
            return None
        node, found = self._offset(self.trie[0]), None
        for i in range(start, len(source)):
            node ^= source[i]
            if node >= len(self.trie) or (unit := self.trie[node]) & 0x800000FF != source[i]:
                break
            node ^= self._offset(unit)
            if unit >> 8 & 1:
                found = i + 1 - start, self.trie[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1]:self.texts.index(b"\0", found[1])]


class PieceCodec:
    """Encodes and decodes texts with one SentencePiece model file."""

    def __init__(self, model: bytes):
        fields = list(_fields(model))
        spec = dict(_fields(b"".join(v for k, v in fields if k == 3)))
        self.map = CharacterMap(spec.get(2) or b"\0\0\0\0")
        self.prefix, self.squeeze = bool(spec.get(3, 1)), bool(spec.get(4, 1))
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        # A later normaliser entry overrides the first: no map, no added prefix, white space as it is.
        self.cutter = sentencepiece.SentencePieceProcessor(
            model_proto=model + b"\x1a\x08\x12\x00\x18\x00\x20\x00\x28\x00")
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.plain = self.prefix and not self.squeeze and not self.map.trie and self.library.is_byte(
            self.library.piece_to_id("<0x00>"))
        #: Bytes of normalised text per piece; 0 where only the text tells.
        self.sizes = np.array([1 if self.library.is_byte(i) else 0 if self.library.is_unknown(i) else len(p.encode())
                               for i, p in enumerate(pieces)])
        self.bos, self.eos = self.library.bos_id(), self.library.eos_id()
        #: Source bytes per piece where the only change is that a space is written as SPACE.
        self.source_sizes = self.sizes - np.array([2 * p.count(SPACE) for p in pieces])

    def normalise(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and per byte of it (and its end) the source byte it comes from."""
        source = text.encode()
        out, at = [], 0
        while at < len(source):
            size, new = self.map.longest(source, at) or (0, b"")
            if not size:
                size = 1 + sum(source[at] >= lead for lead in (0xC0, 0xE0, 0xF0))
                new = source[at:at + size]
            out.append((new, at, at + size))
            at += size
        if self.squeeze:
            out = _squeezed(out)
        if self.prefix and out:
            out.insert(0, (b" ", out[0][1], out[0][1]))
        written, origin = [], []
        for new, start, end in out:
            letters = new.replace(b" ", SPACE.encode())
            # Bytes that are copied keep their own places; a replacement stands where its source begins.
            origin.extend(range(start, end) if letters == source[start:end] else [start] * len(letters))
            written.append(letters)
        origin.append(out[-1][2] if out else 0)
        return b"".join(written).decode(errors="replace"), np.array(origin, np.int64)

    def cut(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text and the source byte at which each piece ends."""
        normal, origin = self.normalise(text)
        if not normal:
            return np.empty(0, np.uint32), np.empty(0, np.uint32)
        ids = np.array(self.cutter.encode(normal), np.int64)
        sizes = self.sizes[ids]
        if (sizes == 0).any():  # unknown letters are as long as what they stand for
            sizes = np.array([len(p.encode()) for p in self.cutter.encode(normal, out_type=str)])
        return ids.astype(np.uint32), origin[np.cumsum(sizes)].astype(np.uint32)

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per text its ids with begin and end ids, and per id the source byte at which it ends."""
        plain = [self.plain and SPACE not in t for t in texts]
        # Without a character map only spaces change, so a piece's source length follows from its id.
        normal = [SPACE + t.replace(" ", SPACE) if t else "" for t, p in zip(texts, plain) if p]
        cut = iter(self.cutter.encode(normal, num_threads=1))
        return [self._framed(*(self._measured(next(cut)) if p else self.cut(t))) for t, p in zip(texts, plain)]

    def _measured(self, ids: list[int]) -> tuple[np.ndarray, np.ndarray]:
        ids = np.array(ids, np.int64)
        return ids, np.cumsum(self.source_sizes[ids]) - 1  # the added prefix is no byte of the source

    def _framed(self, ids: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (np.concatenate(([self.bos], ids, [self.eos])).astype("<u4"),
                np.concatenate(([0], ends, ends[-1:] if len(ends) else [0])).astype("<u4"))


def _squeezed(parts: list[tuple[bytes, int, int]]) -> list[tuple[bytes, int, int]]:
    """Without leading, trailing and repeated spaces."""
    kept: list[tuple[bytes, int, int]] = []
    for new, start, end in parts:
        while new.startswith(b" ") and (not kept or kept[-1][0].endswith(b" ")):
            new = new[1:]
        if new:
            kept.append((new, start, end))
    while kept and not (stripped := kept[-1][0].rstrip(b" ")):
        kept.pop()
    if kept:
        kept[-1] = (stripped, *kept[-1][1:])
    return kept


@lru_cache(maxsize=2)
def _codec(path: str) -> PieceCodec:
    with open(path, "rb") as file:
        return PieceCodec(file.read())


def encode_pieces(documents: DataFrame, model_path: str) -> DataFrame:
    """Encode every whole text and decode it again.

    Returns doc_id, ids and ends (little-endian unsigned 32-bit numbers; ends
    are source byte offsets) and the text decoded from the ids. A null text is
    empty and has only the begin and end ids. ``model_path`` must be readable on
    every executor.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(model_path)
        for batch in batches:
            for start in range(0, len(batch), 256):
                part = batch.slice(start, 256)
                coded = codec.encode([t or "" for t in part["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([i.tobytes() for i, _ in coded], pa.binary()),
                     pa.array([e.tobytes() for _, e in coded], pa.binary()),
                     pa.array([codec.library.decode(i.tolist()) for i, _ in coded], pa.string())],
                    ["doc_id", "ids", "ends", "decoded"])

    return documents.select("doc_id", "text").mapInArrow(
        encode, "doc_id long, ids binary, ends binary, decoded string")
