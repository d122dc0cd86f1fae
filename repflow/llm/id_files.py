"""Token ids in compact files: patched frame-of-reference blocks with an index.

Documents are sorted by id over the cluster and encoded where they then lie, so each task
writes the ids of a range of documents, in order. The files are Parquet, which Spark
commits as a whole or not at all; each row is a segment of whole documents. Its ids lie in
blocks of ``BLOCK``: the least id is taken off all of them, and what is left is packed at
the width that ``PERCENTILE`` percent of the ids need. The others are patched from a list of
exceptions after the block. The starts of the blocks are kept, so a reader can unpack some
of them only.
"""

from __future__ import annotations

import json
import os
import re
import struct
from array import array
from collections.abc import Iterator
from string import punctuation

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from repflow.llm.corpus import read_table
from repflow.session import workspace_path

BLOCK = 1024
SEGMENT = 1 << 16  # ids after which a segment ends with its document
PERCENTILE = 99
END_ID = 2
KNOWN_PARTS = 700_000
BATCH_CHARS = 1 << 24  # of texts encoded together, unless one is longer
#: How lower-case vocabularies without white space split a text.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: The characters that stand for bytes beyond ASCII in vocabularies over bytes.
BYTE_LEVEL = {byte: 256 + 33 + i for i, byte in enumerate([*range(127, 161), 173])}
HEAD = "<IHHB"  # least id, number of ids, number of exceptions, width
SCHEMA = ("shard int, start bigint, n_ids bigint, doc_ids array<bigint>, doc_lengths array<bigint>, "
          "block_starts array<bigint>, blocks binary")


def pack_block(ids: np.ndarray, percentile: int = PERCENTILE) -> bytes:
    """One block of 1 to 65,535 ids (unsigned 32-bit)."""
    least = ids.min()
    rest = (ids - least).astype("<u4")
    at = (len(rest) - 1) * percentile // 100
    width = int(np.partition(rest, at)[at]).bit_length()
    bits = np.unpackbits(rest.view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    above = rest.astype(np.uint64) >> np.uint64(width)
    patched = np.flatnonzero(above)
    return b"".join((
        struct.pack(HEAD, least, len(rest), len(patched), width),
        np.packbits(bits[:, :width], bitorder="little").tobytes(),
        patched.astype("<u2").tobytes(), above[patched].astype("<u4").tobytes()))


def unpack_block(data: bytes, start: int = 0) -> np.ndarray:
    """The ids of the block that begins at ``start``."""
    least, count, n_patched, width = struct.unpack_from(HEAD, data, start)
    start += struct.calcsize(HEAD)
    size = (count * width + 7) // 8
    packed = np.frombuffer(data, np.uint8, size, start)
    bits = np.zeros((count, 32), np.uint8)
    bits[:, :width] = np.unpackbits(packed, count=count * width, bitorder="little").reshape(count, width)
    ids = np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()
    patched = np.frombuffer(data, "<u2", n_patched, start + size)
    above = np.frombuffer(data, "<u4", n_patched, start + size + 2 * n_patched)
    ids[patched] |= (above.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(least)


class Parts(dict):
    """Ids by part of a word, as bytes; a new part is encoded when it is first looked up."""

    def __init__(self, model):
        self.model = model

    def __missing__(self, part: str) -> bytes:
        text = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_LEVEL)
        if len(self) >= KNOWN_PARTS:
            self.clear()
        found = self[part] = array("I", [token.id for token in self.model.tokenize(text)]).tobytes()
        return found


class Words:
    """Encodes texts word by word, each different word of a batch once.

    Many words are new only by the punctuation after them, so their parts are kept.
    """

    def __init__(self, tokenizer):
        self.tokenizer, self.parts = tokenizer, Parts(tokenizer.model)
        # The letters and the numbers below U+0100, in lower case.
        self.split = re.compile(SPLIT.replace(r"\p{L}", "a-zªµºß-öø-ÿ").replace(
            r"\p{N}", "0-9²³¹¼-¾")).findall

    def word_ids(self, word: str) -> bytes:
        if not word.isprintable() or not word.isascii() and max(word) > "ÿ":
            return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        word = word.lower()  # there is nothing else to normalise
        letters = word.rstrip(punctuation)
        if not letters.isalpha():
            return b"".join([self.parts[part] for part in self.split(word)])
        if letters == word:
            return self.parts[word]
        return self.parts[letters] + self.parts[word[len(letters):]]

    def __call__(self, texts: list[str]) -> list[bytes]:
        texts = pa.array(texts, pa.string())
        texts = pc.if_else(pc.string_is_ascii(texts), pc.ascii_lower(texts), texts)
        words = pc.ascii_split_whitespace(texts)
        coded = words.flatten().dictionary_encode()
        one_list = pa.ListArray.from_arrays(pa.array([0, len(coded.dictionary)], pa.int32()), coded.dictionary)
        found = [self.word_ids(word) for word in pc.binary_join(one_list, " ")[0].as_py().split(" ")]
        starts = np.cumsum([0, *map(len, found)]) // 4
        ids = pa.ListArray.from_arrays(
            pa.array(starts, pa.int32()), pa.array(np.frombuffer(b"".join(found), np.uint32))
        ).take(coded.indices)
        ends = ids.offsets.to_numpy()[words.offsets.to_numpy()]
        ids = ids.flatten().to_numpy()
        return [ids[a:b].tobytes() for a, b in zip(ends, ends[1:])]


def text_encoder(specification: str):
    """A function from texts to the ids of each as bytes, for the content of a ``tokenizer.json``."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(specification)
    tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
    parts = json.loads(specification)
    if (json.dumps(SPLIT) in json.dumps(parts["pre_tokenizer"])
            and "Lowercase" in json.dumps(parts["normalizer"])):
        return Words(tokenizer)
    return lambda texts: [array("I", tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
                          for text in texts]


def segment_row(shard: int, start: int, docs: list[tuple]) -> tuple:
    """A row of ``SCHEMA`` for successive documents (id, ids as bytes)."""
    ids = np.frombuffer(b"".join(raw for _, raw in docs), "<u4")
    blocks = [pack_block(ids[at : at + BLOCK]) for at in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0, *map(len, blocks)])[:-1]
    return (shard, start, len(ids), [doc for doc, _ in docs], [len(raw) // 4 for _, raw in docs],
            starts, b"".join(blocks))


def write_ids(docs: DataFrame, path: str, tokenizer_file: str | None = None,
              end_id: int = END_ID) -> None:
    """Encode ``docs`` (``doc_id``, ``text``) and write their ids below ``path``.

    ``tokenizer_file`` is a ``tokenizer.json``, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names. Each text is followed by ``end_id``, so NULL and empty
    texts have one id. Documents are in the order of their id, NULL first; rows with equal
    ids are documents of their own. An empty table gives files without rows.
    """
    if tokenizer_file is None:
        tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"specification": file.read()})
    end = struct.pack("<I", end_id)
    names = [field.split()[0] for field in SCHEMA.split(", ")]

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Kept in the broadcast dictionary, the known parts serve a worker's next tasks too.
        if "encoder" not in shared.value:
            shared.value["encoder"] = text_encoder(shared.value["specification"])
        encoder, shard = shared.value["encoder"], TaskContext.get().partitionId()
        start, size, held = 0, 0, []
        for batch in batches:
            batch["text"] = batch["text"].fillna("")
            for _, part in batch.groupby(batch["text"].str.len().cumsum() // BATCH_CHARS):
                for doc, ids in zip(part["doc_id"].astype(object), encoder(part["text"].tolist())):
                    held.append((None if pd.isna(doc) else int(doc), ids + end))
                    size += len(ids) // 4 + 1
                    if size >= SEGMENT:
                        yield pd.DataFrame([segment_row(shard, start, held)], columns=names)
                        start, size, held = start + size, 0, []
        if held:
            yield pd.DataFrame([segment_row(shard, start, held)], columns=names)

    # The text's hash spreads an id that very many rows share.
    order = [F.asc_nulls_first("doc_id"), F.xxhash64("text")]
    (docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInPandas(encode, SCHEMA).write.parquet(path))


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """The documents in files of ``write_ids``: ``doc_id``, ``start`` and ``ids``.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian unsigned
    32-bit numbers.
    """
    segments = spark.read.schema(SCHEMA).parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each task that wrote.
    shards = segments.groupBy("shard").agg(F.sum("n_ids").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("shard_start"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate([unpack_block(row.blocks, at) for at in row.block_starts])
                ends = np.cumsum(row.doc_lengths)
                starts = ends - row.doc_lengths
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": row.start + starts,
                    "ids": [ids[a:b].tobytes() for a, b in zip(starts, ends)]})

    return (segments.join(F.broadcast(shards), "shard")
            .select(F.expr("start + shard_start").alias("start"), "doc_ids", "doc_lengths",
                    "block_starts", "blocks")
            .mapInPandas(decode, "doc_id bigint, start bigint, ids binary"))


def document_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ids of all ``documents``, read them back and measure them."""
    path = workspace_path(spark, "corpus", "ids")
    write_ids(read_table(spark, data_dir, "documents"), path)
    return read_ids(spark, path).select(
        "doc_id", "start", F.expr("octet_length(ids) div 4").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
