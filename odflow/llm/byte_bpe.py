"""Byte-level BPE: short pieces side by side, long ones as a balanced reduction.

The pieces of many texts are merged together, one pair of each piece at a
time, so the cost of a step is shared by thousands of them.

That would take as many steps as the longest piece has bytes.  Encodings of two
neighbouring byte strings combine into the encoding of their concatenation:
only tokens near the boundary can change.  ``BytePairs.encode`` therefore
halves a long piece, encodes both halves and joins them.  The join re-encodes a
window around the boundary and widens it until the tokens on either side
provably stay: a token sequence is the encoding of its bytes exactly when each
adjacent pair of tokens is the encoding of that pair's bytes.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructField, StructType

from odflow.llm.tables import in_slices, joined_words, texts

# The public split pattern of the rank files this module reads.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# A space at either end of a text or beside other white space of any script.
WIDE_GAP = r"^ | $| [\s\x0b\x1c-\x1f\x{85}\p{Z}]|[\s\x0b\x1c-\x1f\x{85}\p{Z}] "

# Entries in each of a worker's two memories for long pieces: parts and token
# pairs.  A full one is emptied and fills again, which changes no result.
REMEMBERED = 100_000
# Pieces with more bytes are halved.
SHORT = 64
NO_TOKEN = 1 << 60
DECODED_ROWS = 500


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes to id, from lines of base64 token and decimal rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines() or [])}


class BytePairs:
    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self._pairs: dict[tuple[int, int], tuple[int, ...]] = {}
        self._known: dict[bytes, tuple[int, ...]] = {}
        self._single = np.array([ranks[bytes([b])] for b in range(256)])
        self._size = max(ranks.values()) + 1
        merged = {a * self._size + b: rank for token, rank in ranks.items() for i in range(1, len(token))
                  if (a := ranks.get(token[:i])) is not None and (b := ranks.get(token[i:])) is not None}
        self._sides = np.array(sorted(merged))
        self._merged = np.array([merged[sides] for sides in self._sides.tolist()])

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The token that each two tokens side by side merge into, else ``NO_TOKEN``."""
        sides = left * self._size + right
        at = np.minimum(np.searchsorted(self._sides, sides), len(self._sides) - 1)
        return np.where(self._sides[at] == sides, self._merged[at], NO_TOKEN)

    def encode_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of pieces of at most ``SHORT`` bytes, as little-endian 32-bit numbers.

        All pieces with the same number of tokens left merge their
        lowest-ranked pair at once and join those with one token fewer.
        """
        sizes = np.array([len(p) for p in pieces])
        starts, data = np.cumsum(sizes) - sizes, np.frombuffer(b"".join(pieces), np.uint8)
        found = [b""] * len(pieces)

        def finish(which: np.ndarray, tokens: np.ndarray) -> None:
            ids, size = tokens.astype("<i4").tobytes(), 4 * tokens.shape[1]
            for i, at in zip(which.tolist(), range(0, len(ids), size)):
                found[i] = ids[at:at + size]

        which, tokens, pairs = np.zeros(0, int), np.zeros((0, SHORT), int), np.zeros((0, SHORT - 1), int)
        for n in range(SHORT, 0, -1):
            new = np.flatnonzero(sizes == n)
            if len(new):
                fresh = self._single[data[starts[new][:, None] + np.arange(n)]]
                which, tokens = np.concatenate([which, new]), np.concatenate([tokens, fresh])
                pairs = np.concatenate([pairs, self.merged(fresh[:, :-1], fresh[:, 1:])])
            if n == 1:
                finish(which, tokens)
                break
            at = pairs.argmin(axis=1)
            low = pairs[np.arange(len(pairs)), at]
            done = low == NO_TOKEN
            finish(which[done], tokens[done])
            which, tokens, pairs, at, low = which[~done], tokens[~done], pairs[~done], at[~done], low[~done]
            rows, place = np.arange(len(at)), np.arange(n)
            tokens[rows, at] = low
            tokens = tokens[place != at[:, None] + 1].reshape(len(at), n - 1)
            pairs = pairs[place[:-1] != at[:, None]].reshape(len(at), n - 2)
            for side in (at - 1, at):
                row = np.flatnonzero((side >= 0) & (side < n - 2))
                pairs[row, side[row]] = self.merged(tokens[row, side[row]], tokens[row, side[row] + 1])
        return found

    def merge(self, data: bytes) -> tuple[int, ...]:
        """Encode a short string: merge the lowest-ranked pair until none is left."""
        ranks, parts = self.ranks, [data[i:i + 1] for i in range(len(data))]
        pairs = [ranks.get(a + b, 1 << 60) for a, b in zip(parts, parts[1:])]
        while pairs and (low := min(pairs)) < 1 << 60:
            i = pairs.index(low)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del pairs[i]
            if i < len(pairs):
                pairs[i] = ranks.get(parts[i] + parts[i + 1], 1 << 60)
            if i:
                pairs[i - 1] = ranks.get(parts[i - 1] + parts[i], 1 << 60)
        return tuple(ranks[p] for p in parts)

    def pair(self, a: int, b: int) -> tuple[int, ...]:
        """The encoding of the bytes of tokens ``a`` and ``b`` side by side."""
        known = self._pairs.get((a, b))
        if known is None:
            if len(self._pairs) >= REMEMBERED:
                self._pairs.clear()
            known = self._pairs[a, b] = self.merge(self.tokens[a] + self.tokens[b])
        return known

    def stable(self, a: int, b: int) -> bool:
        return self.pair(a, b) == (a, b)

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of the concatenation of two encoded strings."""
        if not left or not right:
            return left + right
        i = j = 1
        middle = self.pair(left[-1], right[0])
        while True:
            grow_left = i < len(left) and not self.stable(left[-i - 1], middle[0])
            grow_right = j < len(right) and not self.stable(middle[-1], right[j])
            if not grow_left and not grow_right:
                return left[:len(left) - i] + middle + right[j:]
            i, j = i + grow_left, j + grow_right
            middle = self.merge(b"".join(self.tokens[t] for t in left[-i:] + right[:j]))

    def encode(self, piece: bytes) -> tuple[int, ...]:
        if not piece:
            return ()
        if (token := self.ranks.get(piece)) is not None:
            return (token,)  # merging alone also ends at a token of the vocabulary
        known = self._known.get(piece)
        if known is None:
            half = len(piece) // 2
            known = self.join(self.encode(piece[:half]), self.encode(piece[half:]))
            if len(piece) <= 32:
                if len(self._known) >= REMEMBERED:
                    self._known.clear()
                self._known[piece] = known
        return known

    def encode_all(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of every piece as little-endian 32-bit numbers."""
        whole = [self.ranks.get(piece) for piece in pieces]
        short = [i for i, piece in enumerate(pieces) if whole[i] is None and 0 < len(piece) <= SHORT]
        found = [b"" if token is None else token.to_bytes(4, "little") for token in whole]
        for i, ids in zip(short, self.encode_short([pieces[i] for i in short])):
            found[i] = ids
        for i, piece in enumerate(pieces):
            if len(piece) > SHORT and whole[i] is None:
                found[i] = np.array(self.encode(piece), "<i4").tobytes()
        return found


class TextEncoder:
    """Encodes whole texts, every distinct word between single spaces once.

    A space with no other white space beside it always starts a new piece of
    the split pattern, so the text may be cut there.  Texts with wider gaps
    are split by the pattern as a whole.
    """

    def __init__(self, pairs: BytePairs, pattern: str = SPLIT):
        self.pairs, self.find = pairs, regex.compile(pattern).findall

    def words(self, words: list[str], before: str = "") -> list[bytes]:
        """The ids of each of ``words`` when ``before`` stands in front of it."""
        return joined_words(pa.array([self.find(before + word) for word in words], pa.list_(pa.string())), self.pieces)

    def pieces(self, pieces: list[str]) -> list[bytes]:
        return self.pairs.encode_all([piece.encode() for piece in pieces])

    def encode(self, texts: pa.Array) -> list[bytes]:
        wide = pc.match_substring_regex(texts, WIDE_GAP)
        split = pc.split_pattern(pc.if_else(wide, "", texts), " ")
        later = joined_words(split, lambda words: self.words(words, " "), skip=1)
        first = self.words([text if gaps else text.partition(" ")[0] for text, gaps in zip(texts.to_pylist(), wide.to_pylist())])
        return [a + b for a, b in zip(first, later)]


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> TextEncoder:
    return TextEncoder(BytePairs(parse_ranks(ranks)), pattern)


def _rank_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_path: str, pattern: str = SPLIT,
           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (doc_id, token_ids) with the ids of every whole text.

    Each match of ``pattern`` is encoded on its own, without special tokens.
    A null or empty text has no ids; repeated rows and ids are kept as they
    are; other columns are left out.  The rank file is read where the job
    starts and sent to the workers (its size is that of the vocabulary).
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_rank_file(rank_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks.value, pattern)
        for batch in in_slices(batches):
            ids = encoder.encode(batch.column(1))
            ends = np.cumsum([0, *map(len, ids)]) // 4
            values = pa.array(np.frombuffer(b"".join(ids), "<i4"))
            lists = pa.ListArray.from_arrays(pa.array(ends.astype("i4")), values)
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], ["doc_id", "token_ids"])

    rows = texts(docs, id_col, text_col)
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, token_ids array<int>")


def decode(encoded: DataFrame, rank_path: str, ids_col: str = "token_ids", out: str = "decoded") -> DataFrame:
    """Add the bytes of ``ids_col`` as column ``out``; null ids give null bytes.

    A column already named ``out`` is replaced.
    """
    ranks = encoded.sparkSession.sparkContext.broadcast(_rank_file(rank_path))
    rows = encoded.drop(out)
    place = rows.columns.index(ids_col)
    schema = StructType([*rows.schema.fields, StructField(out, BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _encoder(ranks.value, SPLIT).pairs.tokens
        for batch in (whole.slice(at, DECODED_ROWS) for whole in batches for at in range(0, len(whole), DECODED_ROWS)):
            column = batch.column(place)
            if column.flatten().null_count:
                raise ValueError("a null stands among the ids of a text")
            decoded = joined_words(column, lambda ids: map(tokens.__getitem__, ids))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary(), mask=column.is_null().to_numpy(False))],
                                             [*batch.schema.names, out])

    return rows.mapInArrow(run, schema)
