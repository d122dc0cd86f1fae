"""Dataset manifests against a hash tree built row by row."""

import hashlib

import pytest

from repflow.llm.manifest import FANOUT, prove_rows

DDL = ("doc_id bigint, text string, lang string, source string, n_chars bigint, arrived string, "
       "root string, _place int")  # some names are also used inside


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def row(*fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def root_and_siblings(nodes):
    siblings, under = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), FANOUT)
        for at in runs:
            run = nodes[at : at + FANOUT]
            for k, leaves in enumerate(under[at : at + FANOUT]):
                for leaf in leaves:
                    siblings[leaf].append(("".join(run[:k]), "".join(run[k + 1 :])))
        under = [sum(under[at : at + FANOUT], []) for at in runs]
        nodes = [digest(*nodes[at : at + FANOUT]) for at in runs]
    return nodes[0], siblings


@pytest.fixture(scope="module")
def table():
    """Made-up rows: groups of 1, 8, 9 and 70 rows, NULLs, equal ids, a repeated row."""
    rows = []
    for lang, size in ((None, 9), ("", 1), ("de", 8), ("en", 70)):
        for i in range(size):
            text = [f"Text {i}", "", None, "é" * i][i % 4]
            rows.append((i, text, lang, "s" if i % 3 else None, i))
    rows += [(None, "no id", "en", None, None), (5, "same id", "en", "s", 1), (6, "Text", "en", "s", 1)]
    return rows + [rows[-1]]


def test_manifest_equals_a_plain_hash_tree(spark, table):
    def changed(text, doc):
        return text.lower() if text and doc == 4 else text
    docs = spark.createDataFrame([(*r, changed(r[1], r[0]), "x", 1) for r in table], DDL)
    groups = {}
    for doc, text, lang, source, n in table:
        groups.setdefault(lang, []).append(
            (doc is not None, doc or 0, row(doc, source, lang, n, text),
             row(doc, source, lang, n, changed(text, doc)), doc))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    below = {}
    for g in order:
        groups[g].sort(key=lambda r: r[:3])
        below[g] = root_and_siblings([r[2] for r in groups[g]])
    root, above = root_and_siblings([below[g][0] for g in order])
    want = []
    for g, path in zip(order, above):
        for (_, _, leaf, node, doc), siblings in zip(groups[g], below[g][1]):
            for left, right in siblings + path:
                node = digest(left, node, right)
            proof = digest(*(left + right for left, right in siblings + path))
            want.append((doc, leaf, below[g][0], root, proof, node, node == root))
    got = prove_rows(docs, {"text": "arrived"}).drop("proof").collect()
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    assert {r["doc_id"] for r in got if not r["verified"]} == {4}


def test_small_and_empty_tables(spark, table):
    docs = spark.createDataFrame([(*r, None, None, None) for r in table], DDL)
    alone = prove_rows(docs.where("lang = ''")).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"]
    assert alone["proof"] == [] and alone["proof_sha256"] == digest()
    assert prove_rows(docs.limit(0)).count() == 0
