"""Token counts that follow edits without encoding whole texts again.

A text falls into pre-tokens that are encoded one by one. Each document keeps a tree over runs of pre-tokens with
the characters and tokens below every node. An edit encodes the runs it touches, plus the few characters on which
their borders depend, and updates the sums above them.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

#: Pre-tokens of the rank files' tokenizers. `\p{White_Space}` is what their own engine takes for `\s`.
PRE_TOKEN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pre-tokens per leaf of a new tree.
LEAF = 32
#: Counts remembered per task; the memory is emptied when it is full.
REMEMBERED = 400_000
ROWS = 256


class PreTokenCounts(dict):
    """Number of tokens of a pre-token, remembered."""

    def __init__(self, ranks: bytes):
        super().__init__()
        table = {base64.b64decode(a): int(b) for a, b in (line.split() for line in ranks.splitlines() if line)}
        self.encoding = tiktoken.Encoding("ranks", pat_str=PRE_TOKEN, mergeable_ranks=table, special_tokens={})
        self.pattern = regex.compile(PRE_TOKEN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

    def __missing__(self, piece: str) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        count = len(self.encoding.encode_ordinary(piece))
        if len(piece) < 100:
            self[piece] = count
        return count


class TokenTree:
    """Sums of characters and tokens over the leaves, as two heaps: node i has the children 2i and 2i + 1."""

    def __init__(self, leaf_chars: list[int], leaf_tokens: list[int]):
        self.leaves = len(leaf_chars)
        self.base = 1 << max(0, self.leaves - 1).bit_length()
        self.sums = []
        for values in (leaf_chars, leaf_tokens):
            heap = [0] * self.base + values + [0] * (self.base - len(values))
            for node in range(self.base - 1, 0, -1):
                heap[node] = heap[2 * node] + heap[2 * node + 1]
            self.sums.append(heap)

    @property
    def tokens(self) -> int:
        return self.sums[1][1]

    def leaf_values(self) -> list[list[int]]:
        return [heap[self.base:self.base + self.leaves] for heap in self.sums]

    def leaf_at(self, char: int) -> tuple[int, int]:
        """The leaf that holds a character, and the leaf's first character."""
        chars, node, start = self.sums[0], 1, 0
        while node < self.base:
            node *= 2
            if char >= start + chars[node]:
                start += chars[node]
                node += 1
        return node - self.base, start

    def put(self, leaf: int, chars: int, tokens: int) -> None:
        for heap, value in zip(self.sums, (chars, tokens)):
            node = leaf + self.base
            change = value - heap[node]
            while node and change:
                heap[node] += change
                node //= 2

    def edit(self, text: str, start: int, end: int, new: str, counts: PreTokenCounts) -> str:
        """Replace text[start:end] and return the new text."""
        edited = text[:start] + new + text[end:]
        if not text or not edited:
            pieces = counts.pattern.findall(edited)
            self.__init__([len(edited)], [sum(map(counts.__getitem__, pieces))])
            return edited
        # A pre-token's end depends on at most two characters behind it, so earlier leaves stay as they are.
        first, begin = self.leaf_at(min(max(0, start - 2), len(text) - 1))
        shift, last, border, tokens, at = len(edited) - len(text), first, begin + self.sums[0][first + self.base], 0, begin
        for piece in counts.pattern.finditer(edited, begin):
            tokens, at = tokens + counts[piece[0]], piece.end()
            while last + 1 < self.leaves and (border < end or border + shift < at):
                last += 1
                border += self.sums[0][last + self.base]
            # Back on a border of the old text behind the edit: all that follows is unchanged.
            if border >= end and border + shift == at:
                break
        for leaf in range(first + 1, last + 1):
            self.put(leaf, 0, 0)
        self.put(first, at - begin, tokens)
        return edited


def rank_file(path: str | None = None) -> bytes:
    """A tokenizer's ranks; by default the 50k byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _with(schema: StructType, *fields: StructField) -> StructType:
    names = {f.name for f in fields}
    return StructType([f for f in schema if f.name not in names] + list(fields))


def _replaced(batch: pa.RecordBatch, columns: dict[str, pa.Array]) -> pa.RecordBatch:
    kept = [n for n in batch.schema.names if n not in columns]
    return pa.RecordBatch.from_arrays([*(batch[n] for n in kept), *columns.values()], names=[*kept, *columns])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            yield batch.slice(at, ROWS)


TREE = [StructField("n_tokens", LongType()), StructField("leaf_chars", ArrayType(IntegerType())), StructField("leaf_tokens", ArrayType(IntegerType()))]


def _tree_columns(totals: list[int], chars: list[list[int]], tokens: list[list[int]]) -> dict[str, pa.Array]:
    lists = pa.list_(pa.int32())
    return {"n_tokens": pa.array(totals, pa.int64()), "leaf_chars": pa.array(chars, lists), "leaf_tokens": pa.array(tokens, lists)}


def count_tokens(docs: DataFrame, ranks: bytes) -> DataFrame:
    """Adds `n_tokens` and the tree's leaves (`leaf_chars`, `leaf_tokens`) to every row; columns of these names are replaced.

    Null and empty texts have no tokens.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PreTokenCounts(shared.value)
        for part in _parts(batches):
            totals, chars, tokens = [], [], []
            for text in part["text"].to_pylist():
                pieces = counts.pattern.findall(text or "")
                sizes, lengths = [counts[p] for p in pieces], list(map(len, pieces))
                chars.append([sum(lengths[i:i + LEAF]) for i in range(0, len(pieces), LEAF)] or [0])
                tokens.append([sum(sizes[i:i + LEAF]) for i in range(0, len(pieces), LEAF)] or [0])
                totals.append(sum(sizes))
            yield _replaced(part, _tree_columns(totals, chars, tokens))

    return docs.mapInArrow(run, _with(docs.schema, *TREE))


def apply_edits(counted: DataFrame, ranks: bytes) -> DataFrame:
    """The rows of `count_tokens` after their `edits`: new `text`, `n_tokens` and leaves, and no `edits` any more.

    `edits` is an array of (`start`, `end`, `new`) in characters of the old text, by start; null means none. An
    edit that overlaps an earlier one is left out.
    """
    shared = counted.sparkSession.sparkContext.broadcast(ranks)
    schema = StructType([f for f in counted.schema if f.name not in ("edits", "text")] + [counted.schema["text"]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = PreTokenCounts(shared.value)
        for part in _parts(batches):
            columns = {n: part[n].to_pylist() for n in ("text", "edits", "n_tokens", "leaf_chars", "leaf_tokens")}
            for row, edits in enumerate(columns["edits"]):
                if not edits:
                    continue
                text, tree = columns["text"][row] or "", TokenTree(columns["leaf_chars"][row], columns["leaf_tokens"][row])
                valid, done = [], 0
                for e in edits:
                    if e["start"] >= done:
                        valid.append(e)
                        done = e["end"]
                for e in reversed(valid):  # from the end on, so that the places of the others stay right
                    text = tree.edit(text, e["start"], e["end"], e["new"], counts)
                columns["text"][row], columns["n_tokens"][row] = text, tree.tokens
                columns["leaf_chars"][row], columns["leaf_tokens"][row] = tree.leaf_values()
            new = _tree_columns(columns["n_tokens"], columns["leaf_chars"], columns["leaf_tokens"])
            new["text"] = pa.array(columns["text"], part["text"].type)
            changed = _replaced(part, new)
            yield changed.select([f.name for f in schema])

    return counted.mapInArrow(run, schema)
