"""Token-id files: exact round trips, and ids equal to those of the tokenizer library."""

import os
import tempfile
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from repflow.llm import id_files

DDL = "doc_id bigint, text string, start int, shard int"  # some names are also used inside


@pytest.mark.parametrize("size", [1, 2, 7, 1024, 65_535])
@pytest.mark.parametrize("limit", [1, 2, 300, 50_000, 2**32])
def test_blocks_keep_all_ids(size, limit):
    ids = np.random.default_rng(size).integers(0, limit, size, dtype=np.uint64).astype("<u4")
    ids[size // 2] = limit - 1  # an exception at most widths
    assert (id_files.unpack_block(b"head" + id_files.pack_block(ids), 4) == ids).all()
    assert (id_files.unpack_block(id_files.pack_block(ids, 50)) == ids).all()


def test_exceptions_keep_blocks_small():
    ids = np.full(1000, 7, "<u4")
    ids[[3, 500]] = 2**32 - 1
    assert len(id_files.pack_block(ids)) < 30


TEXTS = ["It's a DOG's life, isn't it? 1,000 times!!", "Ünïcode ÇA J̌ İx ΣΑΣ 中文字 ½  gap\x1csep",
         None, "", " \n\t ", "one", "one", "áb " * 300, "<|endoftext|> is text", "\U0001f600 ok\x00z",
         "word " * 70_000, "x" * 3000]


def own_ids(name, end):
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    own.encode_special_tokens = True
    return [np.array([*own.encode(t or "", add_special_tokens=False).ids, end], "<u4").tobytes()
            for t in TEXTS]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_files_hold_the_library_ids_in_order(spark, name):
    docs = spark.createDataFrame([(99 - i, t, 0, 0) for i, t in enumerate(TEXTS)], DDL)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    id_files.write_ids(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], name), end_id=9)
    got = sorted(map(tuple, id_files.read_ids(spark, path).collect()))
    want, start = [], 0
    for i, ids in sorted((99 - i, ids) for i, ids in enumerate(own_ids(name, 9))):
        want.append((i, start, ids))
        start += len(ids) // 4
    assert got == want


def word_tokenizer():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_that_differ_by_punctuation_or_case_are_encoded_once():
    encode, seen = id_files.text_encoder(word_tokenizer()), []

    class Model:
        def tokenize(self, text, real=encode.parts.model):
            seen.append(text)
            return real.tokenize(text)

    encode.parts.model = Model()
    encode(["Dogs run. dogs, run!", "DOGS\tété, Été."])
    encode(["(dogs) run, été!"])
    assert len(seen) == len(set(seen)) and seen.count("dogs") == seen.count("run") == 1


def test_all_latin_characters_have_the_library_ids():
    own = Tokenizer.from_str(word_tokenizer())
    texts = [before + chr(i) + after for i in range(0x180) for before in ("", "x", "J")
             for after in ("", "e, b", "\u0301x", "\u030c", "'S", "9")]
    got = id_files.text_encoder(word_tokenizer())(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in got] == [
        own.encode(text, add_special_tokens=False).ids for text in texts]


def test_equal_and_missing_ids_are_documents_of_their_own(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (1, "b"), (None, "c")], "doc_id bigint, text string")
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/ids"
    id_files.write_ids(docs, path)
    got = id_files.read_ids(spark, path).orderBy("start").collect()
    assert [(r["doc_id"], r["start"]) for r in got] == [(None, 0), (1, 2), (1, 4), (1, 6)]
    id_files.write_ids(docs.limit(0), path + "-none")
    assert id_files.read_ids(spark, path + "-none").count() == 0


def test_job_measures_what_the_files_hold(spark, sf001):
    got = id_files.document_ids(spark, sf001).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted(r["doc_id"] for r in got)
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(got, got[1:]))
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for r in got:
        ids = [*own.encode(texts[r["doc_id"]] or "", add_special_tokens=False).ids, id_files.END_ID]
        assert r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
