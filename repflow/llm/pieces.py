"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces reads a text once. At each position its output
links give the pieces that end there; each extends the best path to its own start, and
the best score stays (Viterbi). In unigram models scores are log chances and every path
is allowed. In byte-pair models a piece may follow another only if merging by rank would
keep the border between them; then each position has one path, the text's encoding.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table

SPACE = "▁"
NO_PIECE = -1
UNKNOWN_PENALTY = 10.0  # below the least score, for characters without a piece
MAX_CACHED = 300_000   # words, and borders of pieces, that a worker remembers
LONGEST_CACHED = 40    # characters; longer words seldom come again
ROWS_AT_ONCE = 500


class Model(NamedTuple):
    pieces: list[str]      # by id; '' for control and byte pieces
    scores: list[float]
    bytes: list[int]       # ids of the 256 byte pieces, or none
    unknown: int
    merges: bool           # a byte-pair model: scores are ranks of merges


def load_model(file: str) -> Model:
    """Read a SentencePiece model file."""
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(model_file=file)
    ids = range(own.vocab_size())
    plain = [not (own.is_byte(i) or own.is_control(i) or own.is_unknown(i)) for i in ids]
    scores = [own.get_score(i) for i in ids]
    ranks = [s for s, kept in zip(scores, plain) if kept and s > -1e8]
    return Model([own.id_to_piece(i) if plain[i] else "" for i in ids], scores,
                 [i for i in ids if own.is_byte(i)], own.unk_id(),
                 all(s == int(s) for s in ranks) and len(set(ranks)) == len(ranks))


class Codec:
    """Encodes and decodes texts; remembers the words it has met."""

    def __init__(self, model: Model):
        import ahocorasick

        self.model = model
        self.id_of = {piece: i for i, piece in enumerate(model.pieces) if piece}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.id_of.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.floor = min(model.scores, default=0.0) - UNKNOWN_PENALTY
        self.borders: dict[tuple[int, int], bool] = {}
        self.known: dict[str, bytes] = {}
        # If spaces only begin pieces, nothing joins a word to the next.
        apart = not any(SPACE in piece.lstrip(SPACE) for piece in self.id_of)
        self.parts = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+" if apart else "(?s).+")
        self.content = [piece.replace(SPACE, " ").encode() for piece in model.pieces]
        for value, i in enumerate(model.bytes):
            self.content[i] = bytes([value])
        self.content[model.unknown] = " ⁇ ".encode()

    def _keeps_border(self, left: int, right: int) -> bool:
        """Whether merging the characters of two pieces by rank leaves them apart."""
        one, two = self.model.pieces[left], self.model.pieces[right]
        parts, border, kept = list(one + two), len(one), True
        while kept:
            ranked = [(-self.model.scores[i], k) for k in range(len(parts) - 1)
                      if (i := self.id_of.get(parts[k] + parts[k + 1])) is not None]
            if not ranked:
                break
            k = min(ranked)[1]
            kept = k != border - 1
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
            border -= k < border
        if len(self.borders) >= MAX_CACHED:
            self.borders.clear()
        self.borders[left, right] = kept
        return kept

    def _segment(self, part: str) -> bytes:
        """Ids of one part of a text that no piece leaves, as 32-bit numbers."""
        scores, merges = self.model.scores, self.model.merges
        best: list[float | None] = [0.0] + [None] * len(part)
        last = [NO_PIECE] * (len(part) + 1)
        begin = [0] * (len(part) + 1)

        def pass_unknown(until: int) -> None:
            """Let characters that end no path stand for themselves."""
            at = until
            while best[at] is None:
                at -= 1
            for at in range(at + 1, until + 1):
                best[at], begin[at] = best[at - 1] + self.floor, at - 1

        borders = self.borders
        for end, (piece, size) in self.automaton.iter(part):
            to = end + 1
            if merges and best[to] is not None:
                continue  # the one path to this position is known
            start = to - size
            if best[start] is None:
                pass_unknown(start)
            before = last[start]
            if merges and before != NO_PIECE:
                kept = borders.get((before, piece))
                if not (self._keeps_border(before, piece) if kept is None else kept):
                    continue
            score = best[start] + scores[piece]
            if best[to] is None or score > best[to]:
                best[to], last[to], begin[to] = score, piece, start
        pass_unknown(len(part))
        out: list[int] = []
        end = len(part)
        while end:
            if last[end] != NO_PIECE:
                out.append(last[end])
            elif self.model.bytes:
                out.extend(self.model.bytes[b]
                           for b in reversed(part[end - 1].encode("utf-8", "replace")))
            elif not out or out[-1] != self.model.unknown:
                out.append(self.model.unknown)
            end = begin[end]
        return array("i", out[::-1]).tobytes()

    def encode(self, text: str | None) -> np.ndarray:
        """Ids of a text; a space is put before it. NULL and '' have none."""
        if not text:
            return np.zeros(0, np.int32)
        found = []
        for part in self.parts.findall(SPACE + text.replace(" ", SPACE)):
            ids = self.known.get(part)
            if ids is None:
                ids = self._segment(part)
                if len(part) <= LONGEST_CACHED:
                    if len(self.known) >= MAX_CACHED:
                        self.known.clear()
                    self.known[part] = ids
            found.append(ids)
        return np.frombuffer(b"".join(found), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the space that encoding puts before it."""
        raw = b"".join([self.content[i] for i in ids.tolist()])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """Encode every row of ``docs`` (``doc_id``, ``text``) and decode it again.

    ``model_file`` is a SentencePiece model without text normalisation, by default
    ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names. NULL and empty texts
    have no ids. Rows are encoded one by one, whatever their ids.

    Returns ``doc_id``, ``n_tokens``, ``ids`` and ``round_trip``, which is true if decoding
    gives the text back (a text with the character U+2581 gets a space for it).
    """
    if model_file is None:
        model_file = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = docs.sparkSession.sparkContext.broadcast(load_model(model_file)._asdict())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # A worker keeps the broadcast value, and so the codec with its known words.
        if "codec" not in model.value:
            model.value["codec"] = Codec(Model(**model.value))
        codec = model.value["codec"]
        for batch in (whole[k : k + ROWS_AT_ONCE] for whole in batches
                      for k in range(0, len(whole), ROWS_AT_ONCE)):
            ids = [codec.encode(text) for text in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"].astype("Int64").array, "n_tokens": [len(x) for x in ids],
                "ids": ids, "round_trip": [codec.decode(x) == (text or "")
                                           for x, text in zip(ids, batch["text"])]})

    return docs.select("doc_id", "text").mapInPandas(
        run, "doc_id bigint, n_tokens bigint, ids array<int>, round_trip boolean")


def decode_ids(rows: DataFrame, model_file: str, ids: str = "ids") -> DataFrame:
    """Add the column ``text``, decoded from the arrays in column ``ids`` (NULL stays NULL)."""
    model = rows.sparkSession.sparkContext.broadcast(load_model(model_file)._asdict())

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = Codec(Model(**model.value))
        for batch in batches:
            yield pd.Series([None if x is None else codec.decode(np.asarray(x, np.int64))
                             for x in batch], dtype=object)

    return rows.withColumn("text", decode(ids))


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of all ``documents``."""
    return encode_texts(read_table(spark, data_dir, "documents"))
