"""SentencePiece ids of whole texts for merge-type (BPE) vocabularies, and back.

An agenda holds the adjacent symbol pairs of a stretch of text, best piece first; the best pair is merged and its new
neighbours join the agenda, until no pair makes a piece. Texts are cut only where no piece of the vocabulary can reach
across, so each distinct stretch is merged once per worker and remembered.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, BooleanType, StringType, StructField, StructType

SPACE = "▁"
LATIN = "A-Za-zÀ-ɏ"
#: Ways to cut a text, finest first. The first that leaves all pieces whole is used.
STRETCHES = [rf"{SPACE}*(?:[{LATIN}]+|[^{LATIN}{SPACE}]+)|{SPACE}+", rf"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", r"(?s:.+)"]
#: Stretches remembered per worker (about 200 bytes each); the memory is emptied when it is full.
REMEMBERED = 1_000_000
LONGEST_REMEMBERED = 64
ROWS = 256


class PieceEncoder(dict):
    """Ids of stretches of normalised text, packed as little-endian 32-bit integers."""

    def __init__(self, model: bytes):
        super().__init__()
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        library, size = self.library, self.library.get_piece_size()
        if any(map(library.is_unused, range(size))) or not any(map(library.is_byte, range(size))):
            raise ValueError("the vocabulary must spell unknown characters in bytes and have no unused pieces")
        normal = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        self.ids = {library.id_to_piece(i): i for i in normal}
        place = {score: n for n, score in enumerate(sorted({library.get_score(i) for i in normal}, reverse=True))}
        self.ranks = {piece: place[library.get_score(i)] for piece, i in self.ids.items()}
        self.bytes = [library.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        self.begin, self.end = struct.pack("<I", library.bos_id()), struct.pack("<I", library.eos_id())
        self.stretches = next(p.findall for p in map(re.compile, STRETCHES) if all(map(p.fullmatch, self.ids)))
        known = set("".join(self.ids))
        self.separator = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in known)
        self.unchecked: list[str] = []

    def __missing__(self, stretch: str) -> bytes:
        ids = self.merge(stretch)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        self.unchecked.append(stretch)
        if len(stretch) <= LONGEST_REMEMBERED:
            self[stretch] = packed
        return packed

    def merge(self, text: str) -> list[int]:
        """Ids of one stretch. A symbol is known by its first character; `ends` holds where it ends, 0 once merged away."""
        size, rank = len(text), self.ranks.get
        ends, before = list(range(1, size + 1)), list(range(-1, size))
        agenda = [(r, i, i + 2) for i in range(size - 1) if (r := rank(text[i:i + 2])) is not None]
        heapify(agenda)
        while agenda:
            _, left, end = heappop(agenda)
            right = ends[left]
            if not right or right >= end or ends[right] != end:
                continue    # one of the two has been merged with another symbol since
            ends[left], ends[right] = end, 0
            if end < size:
                before[end] = left
                if (r := rank(text[left:ends[end]])) is not None:
                    heappush(agenda, (r, left, ends[end]))
            if left and (r := rank(text[before[left]:end])) is not None:
                heappush(agenda, (r, before[left], end))
        ids, at = [], 0
        while at < size:
            piece = text[at:ends[at]]
            known = self.ids.get(piece)
            ids += [self.bytes[byte] for byte in piece.encode()] if known is None else [known]
            at = ends[at]
        return ids

    def encode(self, text: str) -> bytes:
        return self.begin + b"".join(map(self.__getitem__, self.stretches(self.library.normalize(text)))) + self.end

    def encode_checked(self, texts: list[str]) -> tuple[list[bytes], list[bool]]:
        """Ids of the texts, and whether the library gives the same.

        The library encodes what is new in the batch as one text. Only if that differs does it encode every text.
        """
        if len(self) > REMEMBERED:
            self.clear()
        ids = [self.encode(text) for text in texts]
        new, self.unchecked = self.unchecked, []
        line = self.separator + self.separator.join(new)
        same = not new or self.by_library(line) == self.encode(line)
        self.unchecked = []
        return ids, [same or self.by_library(text) == mine for text, mine in zip(texts, ids)]

    def by_library(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_bos=True, add_eos=True), "<u4").tobytes()


@lru_cache(maxsize=1)
def encoder(model: bytes) -> PieceEncoder:
    """One per worker, so that its tasks share what is remembered."""
    return PieceEncoder(model)


def with_columns(frame: DataFrame, *fields: StructField) -> StructType:
    names = {f.name.lower() for f in fields}
    return StructType([f for f in frame.schema if f.name.lower() not in names] + list(fields))


def encode_texts(docs: DataFrame, model: bytes) -> DataFrame:
    """The rows of `docs` with the ids of `text` and whether the library agrees on them.

    `ids` (binary) packs all ids, begin and end included, as little-endian 32-bit integers; a null text has those two
    alone. `same_as_library` should always hold. Columns of these names are replaced, all others stay as they
    are, repeated rows too. An unbroken run of one script takes about 300 bytes of memory per character.
    """
    schema = with_columns(docs, StructField("ids", BinaryType()), StructField("same_as_library", BooleanType()))
    kept = schema.names[:-2]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = encoder(model)
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                ids, same = pieces.encode_checked([t or "" for t in batch["text"].to_pylist()])
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(ids, pa.binary()), pa.array(same)], schema.names)

    return docs.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """The rows of `encoded` with `decoded`, the text that the library makes of `ids`; null ids give an empty text."""
    schema = with_columns(encoded, StructField("decoded", StringType()))
    kept = schema.names[:-1]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(model).library
        for whole in batches:
            for start in range(0, len(whole), ROWS):
                batch = whole.slice(start, ROWS)
                texts = [library.decode(np.frombuffer(ids or b"", "<u4").tolist()) or "" for ids in batch["ids"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], schema.names)

    return encoded.mapInArrow(decode, schema)
