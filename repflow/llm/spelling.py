"""Spelling variants: words that differ by one character, found through pivotal grams.

One inserted, deleted or replaced character touches at most one of two disjoint bigrams.
So each word names two disjoint bigrams, its pivots, and at least one of them stands in
every word near it, moved by one place at most. With all bigrams in one order, the rarest
first, the pivots come from the first three bigrams of a word, its gram prefix, and must lie
in the gram prefix of a near word whose own prefix ends at the same bigram or later. So
pivots are looked up among gram prefixes only.

A bigram is looked up with its surroundings, which limit where the edit can be: it lies on
one side of the bigram, and there in the near or in the far half. All else is equal in both
words and forms the key, so a key brings few words together that aren't near.

Words are counted in each task before the shuffle, and from then on there is one row for
each distinct word, however often it occurs.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from repflow.llm.corpus import stored

WORD = "[A-Za-zÀ-ÿ]"
MIN_LENGTH = 7
MIN_COUNT = 2
RATIO = 10


def count_words(texts: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """How often (``n``) each ``word`` stands in ``text``: runs of letters, A-Z in lower case."""
    lower = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        run = re.compile(f"{WORD}{{{min_length},}}")  # from the first letter, so never a part
        for batch in batches:
            found = Counter()
            for text in batch["text"]:
                found.update(run.findall(text or ""))
            yield pd.DataFrame({"word": [word.translate(lower) for word in found],
                                "n": list(found.values())})

    return (texts.select("text").mapInPandas(count, "word string, n bigint")
            .groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count))


def pivots(prefix: list[tuple[int, int]]) -> tuple[int, int]:
    """The places of the two disjoint bigrams of ``prefix`` that are rarest together.

    ``prefix`` has the count and the place of each. From left to right, ``best`` is the
    rarest bigram that ends before the present one, so it is the best partner for it.
    """
    by_place = sorted(prefix, key=lambda gram: gram[1])
    chosen = best = None
    done = 0
    for count, place in by_place:
        while by_place[done][1] <= place - 2:
            best = by_place[done] if best is None else min(best, by_place[done])
            done += 1
        if best and (chosen is None or best[0] + count < chosen[0]):
            chosen = (best[0] + count, best[1], place)
    return chosen[1:]


def surroundings(word: str, place: int) -> set[str]:
    """What is the same in a near word that keeps the bigram at ``place``, for each half in
    which the edit can be (``|``)."""
    keys = set()
    end = place + 2
    # A near word's side can be one shorter, and then its half too.
    for half in {(len(word) - end) // 2, max(len(word) - end - 1, 0) // 2}:
        keys.add(word[: end + half] + "|")
        keys.add(word[:end] + "|" + word[len(word) - half :])
    for half in {place // 2, max(place - 1, 0) // 2}:
        keys.add("|" + word[place - half :])
        keys.add(word[:half] + "|" + word[place:])
    return keys


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of ``words`` (``word``, ``n``) one edit apart, in both directions.

    Returns ``word``, ``near`` and ``near_n``. Words need four characters or more.
    """
    grams = (words.select(F.explode(F.expr(
        "transform(sequence(1, length(word) - 1), at -> substr(word, at, 2))")).alias("gram"))
        .groupBy("gram").agg(F.count("*").alias("n")))
    # At most as many rows as there are pairs of letters in the alphabet of WORD (8,100).
    order = words.sparkSession.sparkContext.broadcast({
        row["gram"]: (rank, row["n"]) for rank, row in enumerate(grams.orderBy("n", "gram").collect())})

    def mark(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for word in batch["word"]:
                found = sorted((*order.value[word[at : at + 2]], at) for at in range(len(word) - 1))
                last = found[2][0]
                prefix = [gram for gram in found if gram[0] <= last]
                chosen = pivots([(n, at) for _, n, at in prefix])
                rows.append((last, list(set().union(*(surroundings(word, at) for at in chosen))),
                             list(set().union(*(surroundings(word, at) for _, _, at in prefix)))))
            yield batch.assign(**dict(zip(("last", "pivots", "prefix"), zip(*rows)))) if rows else (
                batch.assign(last=0, pivots=None, prefix=None))

    marked = stored(words.select("word", "n").mapInPandas(
        mark, "word string, n bigint, last int, pivots array<string>, prefix array<string>"), "grams")
    one = marked.select("word", "n", "last", F.explode("pivots").alias("key")).alias("one")
    two = marked.select("word", "n", "last", F.explode("prefix").alias("key")).alias("two")
    pairs = (one.join(two, "key")
             .where("one.last <= two.last and one.word != two.word")
             .where("levenshtein(one.word, two.word, 1) = 1")
             .select(F.expr("least(struct(one.word, one.n), struct(two.word, two.n))").alias("a"),
                     F.expr("greatest(struct(one.word, one.n), struct(two.word, two.n))").alias("b"))
             .distinct())
    ways = F.array(F.struct("a.word", F.col("b.word").alias("near"), F.col("b.n").alias("near_n")),
                   F.struct("b.word", F.col("a.word").alias("near"), F.col("a.n").alias("near_n")))
    return pairs.select(F.explode(ways).alias("way")).select("way.*")


def last_forms(forms: DataFrame) -> DataFrame:
    """``root`` of each ``word`` that has a ``form``: where following the forms ends.

    Each turn doubles the steps taken. Forms grow at least tenfold in count from step to
    step, so there are few turns.
    """
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        stepped = stored(roots.join(onward, "root", "left"), "roots")
        if stepped.where("further is not null").isEmpty():
            return roots
        roots = stepped.select("word", F.coalesce("further", "root").alias("root"))


def group_variants(words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """The usual form of every word of ``words`` (``word``, ``n``).

    Two words are near if they differ by one inserted, deleted or replaced character. A
    word's ``form`` is its most frequent near word (of equals the first in code-point
    order), if that occurs at least ``ratio`` times as often. An empty table gives no rows.

    Returns ``word``, ``form`` (or NULL), ``root`` (where the forms lead; the word itself if
    it has none), ``n``, ``n_near`` (how many words are near) and ``form_n``.
    """
    words = stored(words.select("word", "n"), "words")
    best = near_words(words).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("minus"), "near")).alias("top"))
    usual = F.expr(f"-top.minus >= {ratio} * n")
    formed = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(usual, F.col("top.near")).alias("form"), F.when(usual, -F.col("top.minus")).alias("form_n")),
        "forms")
    roots = last_forms(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(texts: DataFrame) -> DataFrame:
    """``group_variants`` for the words of ``text``, whole and in every row.

    Words are runs of Latin letters (``WORD``) of at least 7 characters, A-Z in lower case,
    that occur at least twice. NULL and empty texts have none; a repeated row counts again.
    """
    return group_variants(count_words(texts))
