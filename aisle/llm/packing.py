"""Packing of tokenised documents into training sequences of fixed length.

A document is cut into full windows first.  What is left of each document is packed by
best-fit decreasing: the longest piece goes first, and each piece goes to the open
window with the least room that still holds it.  A segment tree over the remaining
room of the open windows finds that one in a few steps.
"""

from __future__ import annotations

import base64
from collections.abc import Generator, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame

from aisle.llm.words import as_array, blocks

WINDOW = 1024
#: Tokens that are packed together; they are held in memory by one task.
PACKED_TOKENS = 8_000_000
#: Where byte-level vocabularies of this kind split a text before they merge bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Text that stands for the end of a document and has one id of its own, the one after all others.
END_OF_TEXT = "<|endoftext|>"


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """Byte-level vocabulary from a file of ranks (a token in base64 and its id on every line).

    A worker keeps it for all tasks that it runs; it takes about 20 MB.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(number) for token, number in map(bytes.split, file)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={END_OF_TEXT: len(ranks)})


def token_ids(text: str, path: str) -> bytes:
    """Ids of a text as little-endian unsigned 32-bit numbers."""
    return encoding(path).encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


class OpenWindows:
    """Open windows by remaining room, under a segment tree that tells which rooms occur."""

    def __init__(self, window: int):
        self._leaves = 1 << window.bit_length()
        self._tree = [0] * (2 * self._leaves)
        self._by_room: list[list[int]] = [[] for _ in range(window + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self._leaves
        while node:
            self._tree[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self._by_room[room].append(window)
        self._add(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the window with the least room of at least ``size``, and its room."""
        node = size + self._leaves
        while not self._tree[node]:
            while node & 1:  # a right child: nothing to the right under this parent
                node >>= 1
            if not node:
                return None
            node += 1
            if node & (node - 1) == 0:  # past the last leaf of this level
                return None
        while node < self._leaves:
            node *= 2
            if not self._tree[node]:
                node += 1
        room = node - self._leaves
        self._add(room, -1)
        return self._by_room[room].pop(), room


def pack(sizes: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cut and place documents of the given token counts.

    Returns for each piece: document, start in the document, length, sequence (from 0) and
    offset in the sequence.
    """
    full = sizes // window
    starts = np.concatenate([[0], np.cumsum(full)])
    document = np.repeat(np.arange(len(sizes)), full)
    start = (np.arange(starts[-1]) - np.repeat(starts[:-1], full)) * window
    rest = sizes % window
    left = np.flatnonzero(rest)
    left = left[np.argsort(-rest[left], kind="stable")]
    opened, next_window, placed = OpenWindows(window), int(starts[-1]), []
    for size in rest[left].tolist():
        found = opened.take(size)
        if found is None:
            found = next_window, window
            next_window += 1
        placed.append((found[0], window - found[1]))
        if found[1] > size:
            opened.put(found[0], found[1] - size)
    sequence, offset = np.array(placed, dtype=np.int64).reshape(-1, 2).T
    return (
        np.concatenate([document, left]),
        np.concatenate([start, full[left] * window]),
        np.concatenate([np.full(len(document), window), rest[left]]),
        np.concatenate([np.arange(starts[-1]), sequence]),
        np.concatenate([np.zeros(len(document), np.int64), offset]),
    )


def _pack_partition(tokenizer: str, window: int, end_id: int):
    def packed(ids: list[bytes], keys: list[pa.Array], first_sequence: int, rows: int = 2000) -> Generator[pa.RecordBatch, None, int]:
        """Yield the pieces of documents with the given ids, some rows at a time, and return the next free sequence."""
        sizes = np.array([len(x) // 4 for x in ids], dtype=np.int64)
        pieces, names = pack(sizes, window), pa.concat_arrays(keys)
        for first in range(0, len(pieces[0]), rows):
            document, start, length, sequence, offset = (column[first : first + rows] for column in pieces)
            places = zip(document.tolist(), (4 * start).tolist(), (4 * (start + length)).tolist(), strict=True)
            columns = [
                names.take(pa.array(document)), pa.array(start), pa.array(length),
                pa.array([ids[d][a:b] for d, a, b in places], pa.binary()),
                pa.array(sizes[document]), pa.array(sequence + first_sequence), pa.array(offset),
            ]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            )
        return first_sequence + int(pieces[3].max(initial=-1)) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(end_id).to_bytes(4, "little")
        sequence = TaskContext.get().partitionId() << 40
        ids: list[bytes] = []
        keys: list[pa.Array] = []
        held = 0
        for batch in batches:
            texts = as_array(batch.column(1))
            for first, last in blocks(texts):
                new = [token_ids(text, tokenizer) + end for text in texts[first:last].to_pylist()]
                ids, held = ids + new, held + sum(map(len, new)) // 4
                keys.append(batch.column(0)[first:last])
                if held >= PACKED_TOKENS:
                    sequence = yield from packed(ids, keys, sequence)
                    ids, keys, held = [], [], 0
        if ids:
            yield from packed(ids, keys, sequence)

    return run


def pack_documents(documents: DataFrame, tokenizer: str, window: int = WINDOW, end_id: int = 0) -> DataFrame:
    """Pack all documents into sequences of at most ``window`` tokens.

    ``tokenizer`` is the path of a rank file (see :func:`encoding`) that every executor has.
    Each document ends with ``end_id``; null and empty texts are that id alone.  Returns one
    row for each piece: ``doc_id``, ``start`` (tokens of the document before it), ``length``,
    ``ids`` (bytes of little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset`` (tokens of the sequence before it).  Sequences never reach across input
    partitions, so a lost task is packed again by itself.
    """
    texts = documents.select(documents["doc_id"].cast("long").alias("doc_id"), documents["text"].alias("text"))
    return texts.mapInArrow(
        _pack_partition(tokenizer, window, end_id),
        "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long",
    )
