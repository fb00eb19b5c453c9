"""Packing tokenized documents into training sequences of a fixed length.

``token_pieces`` turns documents into pieces of at most one window: an overlong document is
cut into full windows and a rest. ``pack`` puts the pieces into windows by best-fit
decreasing: longest first, each into the fullest window that still has room.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Timer

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"
ID_BYTES = 4
CACHED_WORDS = 1 << 20
IDLE_SECONDS = 5.0
_PROBES = ["a b", "a  b", "One, two\n\nthree.", "it's 12 o'clock", "x\ny z"]


class WordwiseTokenizer:
    """Token ids of texts as little-endian 32-bit integers.

    Where a tokenizer drops white space and so treats each stretch between spaces on its own,
    every distinct stretch is encoded once and then looked up; else whole texts are encoded.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task per core
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}
        whole = self._encode(_PROBES)
        self.wordwise = whole == [b"".join(self._encode(self._split(p))) for p in _PROBES]

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    @staticmethod
    def _split(text: str) -> list[str]:
        return text.replace("\n", " ").split(" ")

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if not self.wordwise:
            yield from self._encode(texts)
            return
        for text in texts:
            stretches = self._split(text)
            new = list(set(stretches).difference(self.known))
            if len(self.known) + len(new) > CACHED_WORDS:
                self.known, new = {}, list(set(stretches))
            self.known.update(zip(new, self._encode(new)))
            yield b"".join(map(self.known.__getitem__, stretches))


_tokenizers: dict[str, WordwiseTokenizer] = {}
_releases: dict[str, Timer] = {}


@contextmanager
def _tokenizer(path: str) -> Iterator[WordwiseTokenizer]:
    """One tokenizer for all tasks of a Python worker.

    With its words it takes some hundred MB, and the worker lives on for other steps. So it is
    let go once no task has used it for IDLE_SECONDS.
    """
    if path in _releases:
        _releases.pop(path).cancel()
    tokenizer = _tokenizers[path] = _tokenizers.get(path) or WordwiseTokenizer(path)
    try:
        yield tokenizer
    finally:
        release = _releases[path] = Timer(IDLE_SECONDS, _tokenizers.pop, (path, None))
        release.daemon = True
        release.start()


def token_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = 2048) -> DataFrame:
    """The documents' token ids, each document followed by ``end_id``, in pieces of at most ``window`` ids.

    ``start`` counts the document's ids before the piece and ``ids`` holds the piece's ids as
    little-endian 32-bit integers. A null or empty text gives one piece with ``end_id`` alone;
    repeated rows give their pieces once per row. Other columns of ``docs`` are not read.
    ``tokenizer_path`` is read on the executors.
    """
    step, end = window * ID_BYTES, np.array([end_id], "<u4").tobytes()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _tokenizer(tokenizer_path) as tokenizer:
            for batch in batches:
                rows: list[tuple] = []
                texts = [t or "" for t in batch.column(1).to_pylist()]
                for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                    ids += end
                    total = len(ids) // ID_BYTES
                    rows += [(doc_id, at // ID_BYTES, min(window, total - at // ID_BYTES), total, ids[at:at + step])
                             for at in range(0, len(ids), step)]
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, kind) for c, kind in zip(zip(*rows), [pa.int64()] * 4 + [pa.binary()])],
                        ["doc_id", "start", "length", "doc_tokens", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pieces, PIECES)


class OpenWindows:
    """Windows with room left, found by the least room that is enough.

    Leaf ``r`` of a binary tree says whether some window has exactly ``r`` free places, and each
    inner node whether any leaf below it does.
    """

    def __init__(self, window: int):
        self.size = 1 << window.bit_length()
        self.any = bytearray(2 * self.size)
        self.windows: list[list[int]] = [[] for _ in range(self.size)]

    def put(self, room: int, window: int) -> None:
        self.windows[room].append(window)
        node = room + self.size
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (room, window) of the tightest window with ``length`` free places."""
        node = length + self.size
        if not self.any[node]:
            while node > 1 and (node & 1 or not self.any[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.size:
                node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.size
        window = self.windows[room].pop()
        if not self.windows[room]:
            self.any[node] = 0
            while node > 1 and not self.any[node ^ 1]:
                node >>= 1
                self.any[node] = 0
        return room, window


def best_fit_decreasing(lengths: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Window number and offset in it for pieces given longest first."""
    numbers, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    windows, used = OpenWindows(window), 0
    for i, length in enumerate(lengths.tolist()):
        found = windows.take(length) if length < window else None
        if found is None:
            found = window, used
            used += 1
        room, number = found
        numbers[i], offsets[i] = number, window - room
        if room > length:
            windows.put(room - length, number)
    return numbers, offsets


def pack(pieces: DataFrame, window: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset``: where each piece lies in sequences of at most ``window`` ids.

    Pieces are dealt out by hash and each partition packs its own, so padding is lost only in
    the last few windows of a partition; adaptive execution joins small partitions first. All
    other columns are carried along. No piece is cut, dropped or longer than its window.
    Sequence ids are unique, not consecutive.
    """
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(held) if (held := list(batches)) else None
        if rows is None or not rows.num_rows:
            return
        keys = [rows[c].to_numpy() for c in ("length", "doc_id", "start")]
        order = np.lexsort((keys[2], keys[1], -keys[0]))
        numbers, offsets = best_fit_decreasing(keys[0][order], window)
        first = TaskContext.get().partitionId() << 40
        rows = (rows.take(order).append_column("sequence_id", pa.array(numbers + first))
                .append_column("offset", pa.array(offsets)))
        yield from rows.to_batches(max_chunksize=10_000)

    dealt = pieces.repartition(F.xxhash64("doc_id", "start"))
    return dealt.mapInArrow(place, f"{fields}, sequence_id long, offset long")
