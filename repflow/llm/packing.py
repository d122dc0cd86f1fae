"""Packing token sequences into training windows by the sum-of-squares rule.

Each task packs the documents it reads, so nothing is shuffled. Whole windows are
cut off long documents; what is left of a document goes where it keeps the level
counts most even: with ``count[f]`` open windows filled to ``f``, the placement
that gives the least sum of squared counts wins. When a task has read its rows,
the pieces in its open windows are laid end to end and cut into full windows and
then into ever smaller powers of two, so that no sequence needs padding.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from repflow.llm.corpus import read_table

WINDOW = 2048
END_ID = 1
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
#: How byte-level vocabularies split a text before merging.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_pair_encoding(vocabulary: str):
    """A tiktoken encoding for a byte-level ``tokenizer.json`` whose ids follow its merges."""
    import tiktoken

    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    spec = json.loads(vocabulary)
    added = {token["content"] for token in spec.get("added_tokens", [])}
    ranks = {bytes(byte[c] for c in token): i for token, i in spec["model"]["vocab"].items()
             if token not in added}
    return tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


class OpenWindows:
    """Partly filled windows by fill level, and the sum-of-squares choice among them."""

    def __init__(self, window: int):
        self.window = window
        self.count = np.zeros(window + 1, np.int64)  # open windows by fill level
        self.at: list[list[list]] = [[] for _ in range(window + 1)]

    def place(self, piece: tuple, size: int) -> list | None:
        """Add ``piece`` to the best window; returns the window once it is full."""
        n = self.count
        levels = np.flatnonzero(n[: self.window - size + 1])
        # Moving a window from level f to f + size changes the sum of squares by this much;
        # full windows and level 0 aren't counted.
        change = np.where(levels + size < self.window, 2 * n[levels + size] + 1, 0) - (
            2 * n[levels] - 1)
        level = 0
        if len(levels) and change.min() <= (2 * n[size] + 1 if size < self.window else 0):
            level = int(levels[len(levels) - 1 - change[::-1].argmin()])  # the fullest of equals
        pieces = self.at[level].pop() if level else []
        n[level] -= bool(level)
        pieces.append(piece)
        if level + size == self.window:
            return pieces
        n[level + size] += 1
        self.at[level + size].append(pieces)
        return None

    def rest(self) -> list[tuple]:
        """The pieces of all open windows, fullest window first."""
        return [piece for level in reversed(self.at) for pieces in level for piece in pieces]


def cut_rest(pieces: list[tuple], window: int) -> Iterator[list[tuple]]:
    """Lay pieces end to end; cut them into full windows, then into powers of two."""
    left = sum(len(ids) for _, _, ids, _ in pieces)
    room = min(window, 1 << left.bit_length() - 1) if left else 0
    sequence: list[tuple] = []
    for doc, start, ids, total in pieces:
        while len(ids):
            part = ids[:room]
            sequence.append((doc, start, part, total))
            start, ids, room, left = start + len(part), ids[room:], room - len(part), left - len(part)
            if not room:
                yield sequence
                sequence = []
                room = min(window, 1 << left.bit_length() - 1) if left else 0


def pack_batches(batches: Iterator[pd.DataFrame], encode, first_sequence: int,
                 window: int = WINDOW) -> Iterator[pd.DataFrame]:
    """Encode and pack the rows of one task; each batch yields the pieces it completes."""
    windows, sequence, rows = OpenWindows(window), first_sequence, []
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def close(pieces: list[tuple]) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, total in pieces:
            rows.append((doc, start, len(ids), zlib.crc32(ids), total, sequence, offset))
            offset += len(ids)
        sequence += 1

    for batch in batches:
        for doc, text in zip(batch["doc_id"].astype(object), batch["text"]):
            ids = np.append(encode(text or ""), END_ID).astype("<u4")
            whole = len(ids) // window * window
            for start in range(0, whole, window):
                close([(doc, start, ids[start : start + window], len(ids))])
            if whole < len(ids):
                full = windows.place((doc, whole, ids[whole:].copy(), len(ids)), len(ids) - whole)
                if full:
                    close(full)
        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
        rows = []
    for pieces in cut_rest(windows.rest(), window):
        close(pieces)
    yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})


def pack(docs: DataFrame, tokenizer_file: str | None = None, window: int = WINDOW) -> DataFrame:
    """Pack every row of ``docs`` (``doc_id``, ``text``) into windows of ``window`` ids.

    ``tokenizer_file`` is a byte-level ``tokenizer.json``, by default
    ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names; the file's content
    goes out with the tasks. Each text is followed by id 1, so NULL and empty texts are
    one id long. Each row is packed as a document of its own, also under a repeated or
    NULL id. An empty table gives no sequences.

    Returns one row per piece: ``doc_id``, ``start`` (ids of its document before it),
    ``length``, ``ids_crc32`` (of its ids as little-endian 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (its place there). Every sequence is
    full or as long as a power of two.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoding = byte_pair_encoding(vocabulary.value)
        first = TaskContext.get().partitionId() << 40
        yield from pack_batches(
            batches, lambda text: encoding.encode_to_numpy(text, disallowed_special=()), first,
            window)

    return docs.select("doc_id", "text").mapInPandas(run, SCHEMA)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` packed into windows of 2048 ids."""
    return pack(read_table(spark, data_dir, "documents"))
