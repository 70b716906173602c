"""Byte-level BPE: texts to token IDs and back, with a vocabulary given as ranks.

Before merging, a text is split into pieces: letters, digits or signs, each with one space before them, English
contractions, and white space. No pattern matching finds them. Every character gets a class, each class is a
transition function of a small automaton, and functions compose associatively. So a prefix scan over whole arrays
gives the state at every character, and with it the places where pieces begin. Each distinct piece is merged once,
pair by pair in order of rank, and remembered.

Every token keeps the byte offset at which it begins in its text. Decoding copies each token's bytes to that place.

Defined results: a NULL or empty text has no tokens and decodes to no bytes; repeated rows are encoded alike; very
long texts are read in blocks that end between pieces; an empty table stays empty; all columns are kept, and one named
like an added column is replaced; an ID outside the vocabulary fails.
"""

from __future__ import annotations

import base64
import heapq
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_CHARACTERS = 1 << 17
KNOWN_PIECES = 50_000
# Texts whose tokens are held at once; Spark hands over thousands.
TEXTS_AT_ONCE = 64
SHORT_PIECE = 100
SCAN_WIDTH = 64

# Letters and digits of Unicode 16, which Python's own tables may lack: first and last of each range.
NEW_LETTERS = (
    (0x1C89, 0x1C8A), (0xA7CB, 0xA7CD), (0xA7DA, 0xA7DC), (0x105C0, 0x105F3), (0x10D4A, 0x10D65), (0x10D6F, 0x10D85),
    (0x10EC2, 0x10EC4), (0x11380, 0x11389), (0x1138B, 0x1138B), (0x1138E, 0x1138E), (0x11390, 0x113B5), (0x113B7, 0x113B7),
    (0x113D1, 0x113D1), (0x113D3, 0x113D3), (0x11BC0, 0x11BE0), (0x13460, 0x143FA), (0x16100, 0x1611D), (0x16D40, 0x16D6C),
    (0x18CFF, 0x18CFF), (0x1E5D0, 0x1E5ED), (0x1E5F0, 0x1E5F0),
)
NEW_DIGITS = (
    (0x10D40, 0x10D49), (0x116D0, 0x116E3), (0x11BF0, 0x11BF9), (0x16130, 0x16139), (0x16D70, 0x16D79), (0x1CCF0, 0x1CCF9),
    (0x1E5F1, 0x1E5FA),
)
WHITE_SPACE = (*range(0x9, 0xE), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)

# What a character is to the automaton. The last five look one or two characters ahead.
LETTER, DIGIT, SIGN, END, SPACE, BLANK, INNER, SHORT, LONG = range(9)
# Where the automaton stands after a character: nothing open, in letters, digits, signs or white space, after a
# space that joins what follows, or one or two letters before the end of a contraction.
FREE, LETTERS, DIGITS, SIGNS, GAP, JOINS, ONE_LEFT, TWO_LEFT = range(8)


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FREE if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (LETTER, DIGIT, SIGN):
        state_of_run = (LETTERS, DIGITS, SIGNS)[symbol]
        return state_of_run, state not in (state_of_run, JOINS)
    if symbol in (SHORT, LONG):
        # An apostrophe that continues other signs, or follows a space, is a sign like them.
        return (SIGNS, False) if state in (SIGNS, JOINS) else ((ONE_LEFT if symbol == SHORT else TWO_LEFT), True)
    if symbol == INNER:
        return GAP, state != GAP
    return (JOINS if symbol == SPACE else FREE), True


@cache
def _automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``compose[f, g]``, ``result[f, state]`` and ``begins[state, symbol]``; function ``f`` < 9 is that of symbol ``f``."""
    functions = [tuple(_step(state, symbol)[0] for state in range(8)) for symbol in range(9)]
    # Symbols may share a function, but each keeps its own number.
    number = {f: i for i, f in reversed(list(enumerate(functions)))}
    for f in functions:
        for g in functions[:9]:
            both = tuple(g[state] for state in f)
            if both not in number:
                number[both] = len(functions)
                functions.append(both)
    compose = np.array([[number[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    begins = np.array([[_step(state, symbol)[1] for symbol in range(9)] for state in range(8)])
    return compose, np.array(functions, np.uint8), begins


@cache
def _character_classes() -> np.ndarray:
    kinds = {"L": LETTER, "N": DIGIT}
    classes = np.fromiter((kinds.get(unicodedata.category(chr(c))[0], SIGN) for c in range(0x110000)), np.uint8, 0x110000)
    for kind, ranges in ((LETTER, NEW_LETTERS), (DIGIT, NEW_DIGITS)):
        for first, last in ranges:
            classes[first : last + 1] = kind
    classes[list(WHITE_SPACE)] = BLANK
    classes[ord(" ")] = SPACE
    return classes


def scan_states(functions: np.ndarray) -> np.ndarray:
    """The state after each character, by a prefix scan over the composition of transition functions."""
    compose, result, _ = _automaton()
    rows = -(-len(functions) // SCAN_WIDTH)
    table = np.zeros(rows * SCAN_WIDTH, np.uint8)
    table[: len(functions)] = functions
    # One column holds the same place of all rows, so each step composes a whole column.
    table = table.reshape(rows, SCAN_WIDTH).T.copy()
    for k in range(1, SCAN_WIDTH):
        table[k] = compose[table[k - 1], table[k]]
    before = np.full(rows, FREE, np.uint8)
    if rows > 1:
        before[1:] = scan_states(table[-1, :-1])
    return result[table, before].T.ravel()[: len(functions)]


def piece_starts(points: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Where pieces begin in code points of several texts; ``ends`` are the places of the marks that close each text."""
    symbols = _character_classes()[points]
    symbols[ends] = END
    space = (symbols == SPACE) | (symbols == BLANK)
    # All but the last of several white-space characters belong together, and all of them at the end of a text.
    symbols[np.flatnonzero(space[:-1] & (space[1:] | (symbols[1:] == END)))] = INNER
    marks = np.flatnonzero(points == ord("'"))
    after = np.append(points, [0, 0])
    one, two = after[marks + 1], after[marks + 2]
    symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = SHORT
    for a, b in ("re", "ve", "ll"):
        symbols[marks[(one == ord(a)) & (two == ord(b))]] = LONG
    symbols[ends] = END
    states = np.append(np.uint8(FREE), scan_states(symbols)[:-1])
    return np.flatnonzero(_automaton()[2][states, symbols])


def _blocks(text: str) -> Iterator[str]:
    """The text in blocks that end before a single space, where a piece always begins."""
    at = 0
    while len(text) - at > BLOCK_CHARACTERS:
        cut = text.find(" ", at + BLOCK_CHARACTERS)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[at:cut]
        at = cut
    yield text[at:]


class ByteEncoder:
    """A vocabulary of ranks, and the pieces merged so far."""

    def __init__(self, path: str) -> None:
        with open(path, "rb") as lines:
            self.ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        tokens = [b""] * (max(self.ranks.values()) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.vocabulary = np.frombuffer(b"".join(tokens), np.uint8)
        self.lengths = np.array([len(t) for t in tokens], np.int64)
        self.places = np.cumsum(self.lengths) - self.lengths
        # Two generations: when the newer is full the older goes, and pieces still in use have moved on by then.
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}

    def merge(self, piece: bytes) -> list[int]:
        """Token IDs of one piece: the neighbours of the lowest rank are joined first, the leftmost of equals."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        if len(piece) > SHORT_PIECE:
            return self._merge_long(piece)
        rank, never = self.ranks.get, len(self.lengths)
        parts = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], never) for i in range(len(piece) - 1)]
        while pairs and (lowest := min(pairs)) < never:
            i = pairs.index(lowest)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], never)
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], never)
        return [self.ranks[part] for part in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same with a heap, whose time doesn't grow with the square of the length."""
        # A part is known by its start; ``ends`` is 0 once it has been joined to the one before.
        ends, before = list(range(1, len(piece) + 1)), list(range(-1, len(piece) - 1))
        pairs = [(self.ranks[piece[i : i + 2]], i, i + 2) for i in range(len(piece) - 1) if piece[i : i + 2] in self.ranks]
        heapq.heapify(pairs)
        while pairs:
            _, start, end = heapq.heappop(pairs)
            middle = ends[start]
            if not middle or middle >= end or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            around = [(before[start], end)] if start else []
            if end < len(piece):
                before[end] = start
                around.append((start, ends[end]))
            for a, b in around:
                if (rank := self.ranks.get(piece[a:b])) is not None:
                    heapq.heappush(pairs, (rank, a, b))
        found, at = [], 0
        while at < len(piece):
            found.append(self.ranks[piece[at : ends[at]]])
            at = ends[at]
        return found

    def _encode_parts(self, parts: list[str]) -> list[bytes]:
        joined = "\0".join(parts) + "\0"
        points, raw = np.frombuffer(joined.encode("utf-32-le"), np.uint32), joined.encode()
        ends = np.cumsum([len(p) + 1 for p in parts]) - 1
        starts = piece_starts(points, ends)
        closing = np.searchsorted(starts, ends)
        if len(raw) > len(points):
            widths = 1 + (points > 0x7F).astype(np.int64) + (points > 0x7FF) + (points > 0xFFFF)
            starts = (np.cumsum(widths) - widths)[starts]
        places = starts.tolist()
        pieces = [raw[a:b] for a, b in zip(places, [*places[1:], len(raw)], strict=True)]
        if len(self.known) > KNOWN_PIECES:
            self.known, self.older = {}, self.known
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.older.get(piece) or np.array(self.merge(piece), "<i4").tobytes()
        firsts = [0, *(closing[:-1] + 1)]
        return [b"".join(map(self.known.__getitem__, pieces[a:b])) for a, b in zip(firsts, closing, strict=True)]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token IDs of each text as little-endian 32-bit bytes."""
        found: list[list[bytes]] = [[] for _ in texts]
        owners, parts, size = [], [], 0

        def flush() -> None:
            for owner, ids in zip(owners, self._encode_parts(parts) if parts else [], strict=True):
                found[owner].append(ids)

        for owner, text in enumerate(texts):
            for part in _blocks(text) if text else ():
                owners.append(owner)
                parts.append(part)
                size += len(part)
                if size >= BLOCK_CHARACTERS:
                    flush()
                    owners, parts, size = [], [], 0
        flush()
        return [b"".join(ids) for ids in found]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of tokens, each placed at its offset."""
        if not len(ids):
            return b""
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - offsets, lengths) + np.arange(int(offsets[-1]) + int(lengths[-1]))
        return self.vocabulary[source].tobytes()


def _slices(length: int) -> Iterator[slice]:
    return (slice(at, at + TEXTS_AT_ONCE) for at in range(0, length, TEXTS_AT_ONCE))


@cache
def _encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def encode_texts(documents: DataFrame, ranks_path: str, text: str = "text", ids: str = "ids", offsets: str = "offsets") -> DataFrame:
    """The documents with their token IDs, and the byte offset at which each token begins in its text.

    ``ranks_path`` is a file of base64 tokens and ranks that every executor can read.
    """

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>>")
    def encoded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path)
        for texts in (batch[part] for batch in batches for part in _slices(len(batch))):
            found = encoder.encode(texts.to_pylist())
            bounds = np.cumsum([0, *map(len, found)]) // 4
            tokens = np.frombuffer(b"".join(found), "<i4")
            ends = np.append(0, np.cumsum(encoder.lengths[tokens]))
            starts = ends[:-1] - np.repeat(ends[bounds[:-1]], np.diff(bounds))
            lists = [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(v, pa.int32())) for v in (tokens, starts)]
            yield pa.StructArray.from_arrays(lists, ["ids", "offsets"])

    given = documents.withColumn("__encoded", encoded(F.col(f"`{text}`")))
    return given.withColumns({ids: F.col("__encoded.ids"), offsets: F.col("__encoded.offsets")}).drop("__encoded")


def decode_texts(encoded: DataFrame, ranks_path: str, ids: str = "ids", offsets: str = "offsets", decoded: str = "decoded") -> DataFrame:
    """The rows with the bytes that their tokens stand for; one token alone may be part of a character."""

    @F.arrow_udf("binary")
    def restored(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = _encoder(ranks_path)
        rows = lambda lists: np.split(lists.values.to_numpy(), lists.offsets.to_numpy())[1:-1]
        for tokens, starts in ((a[part], b[part]) for a, b in batches for part in _slices(len(a))):
            yield pa.array(map(encoder.decode, rows(tokens), rows(starts)), pa.binary())

    return encoded.withColumn(decoded, restored(F.col(f"`{ids}`"), F.col(f"`{offsets}`")))
