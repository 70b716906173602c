"""Pack tokenized documents into training sequences by Karmarkar-Karp multiway differencing.

Documents are tokenized, closed with an end token and cut: whole windows of ``capacity`` tokens
first, then pieces of at most a quarter window. The pieces are dealt at random to groups of about
``WINDOWS_PER_GROUP`` windows. Within a group every piece starts as a partition of its own with one
filled window. The two partitions of the largest imbalance are merged again and again, the fullest
window of one with the emptiest of the other, until one partition with near-equal windows is left.
It is tried with the fewest windows that could hold the tokens; whenever a window comes out above
capacity, there is one more window and another try.

Defined results: a NULL text is an empty one and gives the end token alone; repeated rows are
packed as often as they occur; an empty table gives no pieces. Other columns of the documents are
not carried, so their names don't matter.
"""

from __future__ import annotations

import heapq
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortlens.session import cut_lineage

CAPACITY = 4096
WINDOWS_PER_GROUP = 96
END_TOKEN = 2
KNOWN_WORDS = 1_000_000
DOCUMENTS_AT_ONCE = 1000

# Letters of Latin-1 in UTF-8, then ASCII punctuation without the apostrophe, which may belong to the letters.
PLAIN_WORD = re.compile(rb"((?:[A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+)([!-&(-/:-@\[-`{-~]*)")


class WordEncoder:
    """Token IDs of texts as little-endian 32-bit bytes, with words remembered across batches of a worker.

    The tokenizer splits at white space before anything else, so a text's IDs are its words' IDs one after another. Most
    of its time goes into normalizing and splitting. So if it ignores case and parts letters from punctuation, ordinary
    words are parted here, and the tokenizer's merges are applied to their letters directly.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.model, splitter = self.tokenizer.model, self.tokenizer.pre_tokenizer
        latin = [c for c in map(chr, range(0xC0, 0x100)) if c.isalpha()]
        # How the tokenizer writes letters for its merges, such as one sign for each byte.
        self.written = {ord(c): "".join(part for part, _ in splitter.pre_tokenize_str(c)) for c in latin} if splitter else {}
        self.known: dict[bytes, bytes] = {}
        probes = [b"Word?!", b"w\xC3\xB6rd,", "\u00c9T\u00c9...".encode()]
        self.parts_words = self._encode_each(probes) == [self._encode_plain(*PLAIN_WORD.fullmatch(w).groups()) for w in probes]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        words = pc.ascii_split_whitespace(pa.array([text or "" for text in texts], pa.large_string()))
        coded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        ids = pa.array(self._encode_words(coded.dictionary.to_pylist()), pa.large_binary()).take(coded.indices)
        # The IDs of all words lie one after another, so a text's are one stretch of them.
        _, ends, stored = ids.buffers()
        bounds = np.frombuffer(ends, np.int64)[words.offsets.to_numpy()].tolist()
        stored = memoryview(stored or b"")
        return [bytes(stored[start:end]) for start, end in zip(bounds, bounds[1:], strict=False)]

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Token IDs of distinct words."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {}
        ids = list(map(self.known.get, words))
        others = []
        for i, found in enumerate(ids):
            if found is None:
                word = words[i]
                match = PLAIN_WORD.fullmatch(word) if self.parts_words else None
                if match:
                    ids[i] = self.known[word] = self._encode_plain(*match.groups())
                else:
                    others.append(i)
        for i, found in zip(others, self._encode_each([words[i] for i in others]), strict=True):
            ids[i] = self.known[words[i]] = found
        return ids

    def _encode_each(self, words: list[bytes]) -> list[bytes]:
        encoded = self.tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in encoded]

    def _encode_plain(self, letters: bytes, marks: bytes) -> bytes:
        if marks and marks not in self.known:
            self.known[marks] = self._encode_each([marks])[0]
        tokens = self.model.tokenize(letters.decode().lower().translate(self.written))
        ids = array("I", [token.id for token in tokens]).tobytes()
        return ids + self.known[marks] if marks else ids


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def piece_bounds(tokens: int, capacity: int) -> list[tuple[int, int]]:
    """``(start, length)`` of a document's pieces: full windows, then the rest in quarter windows."""
    full = tokens // capacity * capacity
    small = max(1, capacity // 4)
    starts = [*range(0, full, capacity), *range(full, tokens, small)]
    return [(a, b - a) for a, b in zip(starts, [*starts[1:], tokens], strict=True)]


def token_pieces(
    documents: DataFrame, tokenizer_path: str, doc_id: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """``(doc_id, start, length, doc_tokens, piece_no, ids)``: ``ids`` holds unsigned little-endian 32-bit token IDs."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = _encoder(tokenizer_path), np.array([end_token], "<u4").tobytes()
        number = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, len(batch), DOCUMENTS_AT_ONCE):
                part, rows = batch.iloc[at : at + DOCUMENTS_AT_ONCE], []
                for key, ids in zip(part["doc_id"], encoder.encode(part["text"].tolist()), strict=True):
                    ids, tokens = ids + end, len(ids) // 4 + 1
                    for start, length in piece_bounds(tokens, capacity):
                        rows.append((key, start, length, tokens, number, ids[4 * start : 4 * (start + length)]))
                        number += 1
                yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "doc_tokens", "piece_no", "ids"])

    given = documents.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = T.StructType([
        given.schema["doc_id"],
        *[T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "piece_no")],
        T.StructField("ids", T.BinaryType()),
    ])
    return given.mapInPandas(cut, schema)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each piece, by Karmarkar-Karp multiway differencing."""
    n = len(sizes)
    # Nodes 0..n-1 are pieces; a node above joins the two that share a window.
    left, right = np.zeros(2 * n, np.int64), np.zeros(2 * n, np.int64)
    made = n
    heap = []
    for i in range(n):
        load, node = np.zeros(windows, np.int64), np.full(windows, -1)
        load[0], node[0] = sizes[i], i
        heap.append((-int(sizes[i]), i, load, node))
    heapq.heapify(heap)
    for turn in range(n, 2 * n - 1):
        _, _, a, a_node = heapq.heappop(heap)
        _, _, b, b_node = heapq.heappop(heap)
        load, b_node = a + b[::-1], b_node[::-1]
        both = np.flatnonzero((a_node >= 0) & (b_node >= 0))
        fresh = np.arange(made, made + len(both))
        left[fresh], right[fresh] = a_node[both], b_node[both]
        made += len(both)
        node = np.maximum(a_node, b_node)
        node[both] = fresh
        order = np.argsort(-load, kind="stable")
        load, node = load[order], node[order]
        load = load - load[-1]
        heapq.heappush(heap, (-int(load[0]), turn, load, node))
    window = np.full(2 * n, -1, np.int64)
    final = heap[0][3]
    window[final[final >= 0]] = np.flatnonzero(final >= 0)
    for k in range(made - 1, n - 1, -1):
        window[left[k]] = window[right[k]] = window[k]
    return window[:n]


def fill_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """A window for each piece so that none holds more than ``capacity`` tokens; full pieces stand alone."""
    window = np.zeros(len(lengths), np.int64)
    part = np.flatnonzero(lengths < capacity)
    windows = -(-int(lengths[part].sum()) // capacity)
    while len(part):
        window[part] = difference(lengths[part], windows)
        if np.bincount(window[part], lengths[part]).max() <= capacity:
            break
        windows += 1
    full = np.flatnonzero(lengths >= capacity)
    window[full] = windows + np.arange(len(full))
    return window


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """The pieces with ``sequence_id`` and ``offset`` (their place in that sequence, from 0).

    Needs ``length`` and a unique ``piece_no``; all other columns are carried along.
    """
    stored = cut_lineage(pieces, "token-pieces")
    tokens = stored.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(tokens / (capacity * WINDOWS_PER_GROUP)))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("piece_no", ignore_index=True)
        lengths = group["length"].to_numpy(np.int64)
        window = fill_windows(lengths, capacity)
        order = np.argsort(window, kind="stable")
        ends = np.cumsum(lengths[order])
        starts = ends - lengths[order]
        first = np.r_[True, np.diff(window[order]) > 0]
        offset = np.empty(len(group), np.int64)
        offset[order] = starts - np.maximum.accumulate(np.where(first, starts, 0))
        return group.drop(columns="__group").assign(sequence_id=(int(key[0]) << 32) + window, offset=offset)

    schema = T.StructType([
        *stored.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())
    ])
    dealt = stored.withColumn("__group", F.pmod(F.xxhash64("piece_no"), F.lit(groups)))
    return dealt.groupBy("__group").applyInPandas(pack, schema)


def pack_documents(
    documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, payload: Callable[[DataFrame], DataFrame] | None = None,
    **options,
) -> DataFrame:
    """Tokenize and pack whole documents; ``payload`` may replace the pieces' ``ids`` before they are stored."""
    pieces = token_pieces(documents, tokenizer_path, capacity=capacity, **options)
    return pack_pieces(payload(pieces) if payload else pieces, capacity).drop("piece_no")
