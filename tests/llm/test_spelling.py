"""Spelling variants against a comparison of all words."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from repflow.llm import spelling


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    at = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[at:] == b[at + 1 :] or len(a) == len(b) and a[at + 1 :] == b[at + 1 :])


def plain_variants(count):
    near = {word: [] for word in count}
    for a, b in combinations(count, 2):
        if one_edit(a, b):
            near[a].append(b)
            near[b].append(a)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-count[other], other), default=None)
        if best and count[best] >= 10 * count[word]:
            form[word] = best
    rows = []
    for word in count:
        root = word
        while root in form:
            root = form[root]
        rows.append((word, form.get(word), root, count[word], len(near[word]), count.get(form.get(word))))
    return sorted(rows)


@pytest.fixture(scope="module")
def words():
    """Made-up words of few letters, so that very many are near, in chains and with ties."""
    rng, count = random.Random(3), {"aaaaaaa": 2, "aaaaaaaa": 2, "aaaaaaab": 40, "ababababab": 3}
    for _ in range(40):
        word = "".join(rng.choices("abcé÷", k=rng.randint(7, 12)))
        count[word] = 10 ** rng.randint(1, 4)
        for _ in range(12):
            at = rng.randrange(len(word))
            word = word[:at] + rng.choice(["", "a", "é", word[at : at + 1] * 2]) + word[at + 1 :]
            if len(word) >= 7:
                count.setdefault(word, rng.choice([2, 20, 200, 200]))
    return count


def test_variants_equal_comparing_all_words(spark, words):
    table = spark.createDataFrame(list(words.items()), "word string, n bigint").withColumn(
        "near", F.lit(1))
    assert sorted(map(tuple, spelling.group_variants(table).collect())) == plain_variants(words)


def test_pivots_are_the_rarest_disjoint_pair():
    rng = random.Random(5)
    for _ in range(300):
        places = rng.sample(range(9), rng.randint(3, 6))
        prefix = [(rng.randint(1, 9), at) for at in places]
        cost = dict((at, n) for n, at in prefix)
        best = min(cost[a] + cost[b] for a, b in combinations(sorted(places), 2) if b - a > 1)
        one, two = spelling.pivots(prefix)
        assert two - one > 1 and cost[one] + cost[two] == best


def test_words_of_whole_texts(spark):
    long = "mountain " * 30_000
    texts = ["Mountain, MOUNTAIN moûntain Éclairs éclairs", "seventh7 _seventh", None, "", long, long, "short"]
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r["word"]: r["n"] for r in spelling.count_words(docs).collect()}
    lower = "".join(chr(c + 32 * (65 <= c <= 90)) for c in map(ord, "\n".join(t or "" for t in texts)))
    want = {w: n for w, n in Counter(re.findall("[a-zÀ-ÿ]+", lower)).items() if len(w) > 6 and n > 1}
    assert got == want and "éclairs" not in got
    found = {r["word"]: r for r in spelling.spelling_variants(docs).collect()}
    assert found["mountain"]["n"] == 60_002 and found["seventh"]["root"] == "seventh"
    assert spelling.spelling_variants(docs.limit(0)).count() == 0
