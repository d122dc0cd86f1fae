"""The corpus operators on small built tables, against direct statements of their rules."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import comb, log10

import numpy as np
import pytest

from repflow.llm import (
    extraction, maxent, near_duplicates, packing, pieces, private_data, quality, repeats, rules,
    syncmers,
)

DDL = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, n int"
WORDS = ["sun", "moon", "tree,", "stone", "river", "glass", "été", "naïve", "Door.", "9", "wind"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(WORDS, k=2)) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with copies, near copies, NULLs, repeated ids and rows, and odd spaces."""
    base = prose(1, 120)
    changed = base.split()
    changed[60] = "changed"
    rows = [(i, prose(100 + i, 60)) for i in range(20)]
    rows += [(20, base), (21, base), (22, " ".join(changed)), (23, prose(9, 50) + " " + base[:500])]
    rows += [(24, None), (25, ""), (26, " \n\t"), (27, "one"), (27, "two words"), (None, "no id"),
             (28, "a\n\na\nb  c"), (29, prose(3, 30)), (29, prose(3, 30)), (30, "x" * 5000),
             (31, "la " * 300)]
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    # Extra columns bear names that the operators use themselves.
    return spark.createDataFrame([(i, t, "en", "s", 0, "x", 1) for i, t in texts], DDL)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_repeats_equal_brute_force(docs, texts):
    split = [(t or "").encode().split() for _, t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    want = []
    for (doc, _), w in zip(texts, split):
        gone = set()
        for i in range(len(w) - 34):
            if seen[tuple(w[i : i + 35])] > 1:
                gone.update(range(i, i + 35))
        kept = b" ".join(x for i, x in enumerate(w) if i not in gone)
        want.append((doc, len(w), len(gone), hashlib.sha256(kept).hexdigest()))
    assert rows(repeats.measure_repeats(docs)) == sorted(want, key=repr)
    cut = repeats.remove_repeats(docs)
    assert cut.columns == docs.columns and cut.count() == len(texts)
    assert "a\n\na\nb  c" in {r["text"] for r in cut.collect()}


def test_near_duplicate_classes(docs):
    found = near_duplicates.classify(docs).select("doc_id", "class_id").collect()
    of = {r["doc_id"]: r["class_id"] for r in found}
    assert len(found) == docs.count()
    assert of[20] == of[21] == of[22] == 20 and of[23] == 23
    assert of[24] == of[25] == of[26] == 24
    assert all(of[i] == i for i in range(20))
    kept = near_duplicates.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert Counter(r["doc_id"] for r in kept.collect())[29] == 1


def test_near_duplicates_among_texts_of_one_template(spark):
    # Made-up texts: one long passage in all, then words of their own; some have a near copy.
    passage, made = prose(50, 300).split(), []
    for i in range(120):
        own = [f"{i}-{k}" for k in range(42)]
        made.append(passage + own)
        if i % 3 == 0:
            made.append(passage + own[:8] + [f"{i}+{k}" for k in range(34)])
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in made]
    want = list(range(len(made)))
    for b in range(len(made)):
        for a in range(b):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                want = [want[a] if x == want[b] else x for x in want]
    assert 1 < len(set(want)) < len(made)
    table = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(made)],
                                  "doc_id bigint, text string")
    found = near_duplicates.classify(table).select("doc_id", "class_id")
    assert rows(found) == sorted(enumerate(want), key=repr)


def test_dart_signatures_estimate_weighted_similarity():
    names = np.arange(1, 301, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    one = near_duplicates.dart_signature(names[:200], np.full(200, 1.5), 2048)
    two = near_duplicates.dart_signature(names[100:], np.full(200, 1.5), 2048)
    assert abs((one == two).mean() - 1 / 3) < 0.05


def test_fingerprints_of_edited_texts(docs, texts):
    order = sorted(texts, key=lambda r: (r[0] is None, -(r[0] or 0), r[1] or ""))
    want = []
    for k, (doc, text) in enumerate(order):
        text, after = text or "", order[(k + 1) % len(order)][1] or ""
        tail = len(text) // 3
        new = text[: len(text) - tail] + after[:tail]
        want.append((doc, len(text), hashlib.sha256(new.encode()).hexdigest()))
    got = syncmers.fingerprint_edits(docs)
    assert rows(got.select("doc_id", "n_chars", "edited_sha256")) == sorted(want, key=repr)
    by_id = {r["doc_id"]: r for r in got.collect()}
    assert by_id[20]["fingerprint"] == by_id[21]["fingerprint"]
    assert by_id[20]["near_edited"] > 0.4 and by_id[5]["near_next"] < 0.3


def test_fingerprints_tell_short_texts_apart():
    short = [prose(i, 9)[:n] for n in range(1, 33) for i in range(20)]
    marks = {text: syncmers.fingerprint(text) for text in short}
    assert all(marks.values())
    for n in range(16, 24):
        one, two = prose(1, 9)[:n], prose(2, 9)[:n]
        assert one != two and syncmers.likeness(marks[one], marks[two]) < 1


def test_packing_covers_every_id(docs, texts):
    from tokenizers import Tokenizer

    own = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = Counter()
    for doc, text in texts:
        ids[doc, tuple(own.encode(text or "", add_special_tokens=False).ids + [1])] += 1
    found = packing.pack(docs, window=256).collect()
    assert sum(r["length"] for r in found) == sum(len(x) * n for (_, x), n in ids.items())
    known = {}
    for (doc, x), _ in ids.items():
        known.setdefault((doc, len(x)), []).append(x)
    places = {}
    for r in found:
        sums = [zlib.crc32(np.array(x[r["start"] : r["start"] + r["length"]], "<u4").tobytes())
                for x in known[r["doc_id"], r["doc_tokens"]]]
        assert r["ids_crc32"] in sums
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for parts in places.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [at for at, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] == 256 or ends[-1] < 256 and ends[-1] & (ends[-1] - 1) == 0


def test_pieces_equal_the_library_and_decode(docs, texts):
    import sentencepiece

    own = sentencepiece.SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    got = pieces.encode_texts(docs)
    assert rows(got.select("doc_id", "ids")) == sorted(
        ((doc, own.encode(text or "")) for doc, text in texts), key=repr)
    assert all(r["round_trip"] for r in got.collect())


def test_unigram_pieces_take_the_best_score():
    names = ["<unk>", "a", "b", "ab", "ba", "aba", "▁"]
    scores = [0, -2.5, -2.5, -3.1, -3.7, -4.9, -1.0]
    codec = pieces.Codec(pieces.Model([""] + names[1:], scores, [], 0, False))

    def best(text):
        return 0 if not text else max(
            scores[i] + best(text[len(p):]) for i, p in enumerate(names) if i and text.startswith(p))
    for text in ("abab", "baab", "aababba"):
        ids = codec.encode(text)
        assert sum(scores[i] for i in ids) == pytest.approx(best("▁" + text))
        assert codec.decode(ids) == text


def test_base_scores_and_model_gain(docs, texts):
    def tokens(text):
        return (text or "").encode().lower().split() + [None]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in texts]
    count = Counter(w for (_, t), h in zip(texts, held) if not h for w in tokens(t))
    total, room = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    want = sorted((len(tokens(t)), sum(count[w] > 0 for w in tokens(t)), total,
                   round(sum(log10((count[w] + 0.1) / room) for w in tokens(t)), 6))
                  for _, t in texts)
    got = maxent.score_texts(docs)
    assert sorted((r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6))
                  for r in got.collect()) == want
    assert all(r["score"] < 0 for r in got.collect())


# Made-up personal data and keys.
PRIVATE = [
    "write to a.b+c@mail.example.com, or x@y or @z or b@c.d.",
    "at 10.0.0.1 not 10.0.0.256, 1.2.3.4.5.6.7.8 and 4111 1111 1111 1111",
    "call +1 (555) 010-0100 or +12 34", "card 4111-1111-1111-1112", "", "no data at all",
]


def test_shaped_spans_equal_plain_patterns():
    for text in PRIVATE:
        emails = [m.span() for m in re.finditer(
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [(a, b) for a, k, b in private_data.shaped_spans(text) if k == 0] == emails
    found = [[k for _, k, _ in private_data.shaped_spans(t)] for t in PRIVATE]
    assert found == [[0, 0], [1, 1, 1, 2], [3], [], [], []]


def test_spans_are_counted_by_kind(spark, tmp_path):
    texts = ["a@b.org, c@d.org and 10.0.0.1", "+44 20 7946 0958", None]  # made up
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    found = private_data.document_private_data(spark, str(tmp_path)).select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert rows(found) == [(0, 2, 1, 0, 0), (1, 0, 0, 0, 1), (2, 0, 0, 0, 0)]


def test_context_finds_unseen_identifiers(spark):
    keys = [hashlib.sha1(str(i).encode()).hexdigest() for i in range(30)]  # made up
    texts = [f'set the token = "{k}" here' for k in keys]
    texts += ['set the token = "Zx81-Qq7" here', "the year 2019-2020 was dry", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]]
             for r in private_data.find_private_data(docs).collect()}
    start = texts[30].index("Zx81")
    assert found[30] == [(start, 4, start + 8)]
    assert found[31] == found[32] == found[33] == []
    masked = {r["doc_id"]: r["text"] for r in private_data.mask_private_data(docs).collect()}
    assert masked[30] == 'set the token = "[SECRET]" here' and masked[31] == texts[31]
    assert masked[32] is None


@pytest.fixture(scope="module")
def judged(spark):
    """Made-up good and bad texts with their labels."""
    good = [(i, prose(i, 40 + i % 50), 1) for i in range(600)]
    bad = [(1000 + i, " ".join(f"{w}***" for w in prose(i, 40).split()), 0) for i in range(200)]
    both = spark.createDataFrame(good + bad + [(None, None, None), (2000, "", None)],
                                 "doc_id bigint, text string, quality int")
    return both.drop("quality"), both.select("doc_id", "quality")


def test_quality_scores_part_good_from_bad(judged):
    found = quality.score_quality(*judged).where("held_out and doc_id < 2000").collect()
    assert found and all(r["predicted"] == (r["doc_id"] < 1000) for r in found)
    assert quality.keep_good(*judged).where("doc_id >= 1000 and doc_id < 2000").count() == 0
    empty = judged[1].limit(0)
    assert {r["score"] for r in quality.score_quality(judged[0], empty).collect()} == {0.5}


def test_rules_reject_bad_texts_only(judged):
    found = {r["doc_id"]: r for r in rules.apply_rules(*judged).collect()}
    assert all(found[i]["kept"] != found[i]["base_failed"] for i in range(600))
    assert not any(found[1000 + i]["kept"] for i in range(200))
    assert found[2000]["base_failed"] and found[2000]["n_words"] == 0


def test_binomial_tail_is_exact():
    for n, k, p in ((10, 3, 0.2), (50, 0, 0.05), (7, 7, 0.5)):
        exact = sum(comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))
        assert rules.binomial_tail(k, n, p) == pytest.approx(exact)


# A made-up page.
PAGE = """<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav>
<div class="content-12"><h1>Ti&amp;tle</h1><p>First  <b>long</b> paragraph of the article text,
with more words.<p>Second paragraph of the article, also long enough.<br>End.
<div class="ads">Buy</div><form>Name</form></div>
<div id="comments"><p>A reader says a lot of words about this article here.</p></div>
<footer>&copy; Site</footer></body></html>"""


def test_main_text_of_pages(spark):
    pages = spark.createDataFrame(
        [(1, "http://h.example/1", PAGE), (2, "http://h.example/2", PAGE), (3, None, None),
         (4, "http://[bad", ""), (5, "http://h.example/3", "plain text")],
        "page_id bigint, url string, html string")
    found = {r["page_id"]: r["text"] for r in extraction.extract_pages(pages).collect()}
    assert found[1] == found[2] == (
        "Ti&tle\nFirst long paragraph of the article text, with more words.\n"
        "Second paragraph of the article, also long enough. End.")
    assert found[3] == found[4] == "" and found[5] == "plain text"


LONG = "Running text about one matter, with commas, that goes on for a while. " * 3


# Made-up pages whose names or marks are easy to misread.
@pytest.mark.parametrize("body, text", [
    ("<div class='content with-sidebar'><h1>T</h1><p>{0}</p></div><p>Out</p>", "T\n{0}"),
    ("<div class='with-sidebar'><article><p>{0}</p></article></div><p>Out</p>", "{0}"),
    ("<div class='post'><h1>T</h1><p>Intro</p><section><p>{0}</p><p>{0}</p></section></div>"
     "<div>Out</div>", "T\nIntro\n{0}\n{0}"),
    ("<article><p>{0}</p><div class='comment-policy-story'><p>Kept</p></div></article>"
     "<div class='comment-list'><article class='comment'>{0}{0}{0}</article></div>", "{0}\nKept"),
    ("<article><p title=\"5\" tall\">One</p><p>{0}</p></article><a href='cut", "One\n{0}"),
    ("<div class='ad'>{0}</div><article><p>Short</p></article>", "Short"),
])
def test_whole_articles(body, text):
    page = "<html><body>" + body.format(LONG.strip()) + "</body></html>" * ("cut" not in body)
    assert extraction.main_text(page, None) == text.format(LONG.strip())


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert extraction.extract_pages(none).count() == 0


def test_empty_tables(docs, judged):
    none = docs.limit(0)
    for job in (repeats.measure_repeats, near_duplicates.classify, syncmers.fingerprint_edits,
                packing.pack, pieces.encode_texts, maxent.score_texts,
                private_data.find_private_data):
        assert job(none).count() == 0, job
    assert quality.score_quality(none, judged[1]).count() == 0
    assert rules.apply_rules(none, judged[1]).count() == 0
