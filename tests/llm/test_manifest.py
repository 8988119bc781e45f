"""The manifest of documents against a plain-Python Merkle tree over made-up rows."""

import hashlib

import pytest

from ratewise.llm import manifest
from ratewise.plans.common import job_session

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, received string, root string, place int"


def joined(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return joined(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def grow(nodes):
    """The root over ``nodes``, and for each its siblings as (left, right) per level."""
    own, steps, level = list(range(len(nodes))), [[] for _ in nodes], list(nodes)
    while len(level) > 1:
        for i, at in enumerate(own):
            first = at // 8 * 8
            steps[i].append(("".join(level[first:at]), "".join(level[at + 1 : first + 8])))
            own[i] = at // 8
        level = [joined(*level[i : i + 8]) for i in range(0, len(level), 8)]
    return level[0], steps


def expected(rows):
    languages = {}
    for row in sorted(rows, key=lambda r: r[0]):
        languages.setdefault(row[2], []).append(row)
    order = sorted(languages, key=lambda lang: (lang is not None, (lang or "").encode()))
    trees = {lang: grow([leaf(*row[:5]) for row in languages[lang]]) for lang in order}
    root, upper = grow([trees[lang][0] for lang in order])
    out = {}
    for lang, above in zip(order, upper):
        for row, below in zip(languages[lang], trees[lang][1]):
            path, node = below + above, leaf(row[0], row[5], *row[2:5])
            proof = joined(*(side for step in path for side in step))
            for left, right in path:
                node = joined(left, node, right)
            out[row[0]] = (leaf(*row[:5]), trees[lang][0], root, proof, node, node == root)
    return out


@pytest.fixture(scope="module")
def rows():
    """Invented documents: one large language, one of nine, lone ones, nulls, an empty and a very long text."""
    langs = ["en"] * 530 + ["de"] * 9 + [None] * 8 + ["", "ü", "z"]
    out = []
    for k, lang in enumerate(langs):
        text = None if k % 50 == 1 else "" if k % 50 == 2 else "Ünï Text " * (100_000 if k == 5 else k % 7)
        received = "Forged" if k % 11 == 0 else text
        out.append((k * 7919 % 10_007 - 50, text, lang, None if k % 13 == 0 else "s", None if k % 17 == 0 else k, received, "clash", k))
    return out


def test_copies_against_plain_tree(spark, rows):
    job_session(spark)
    found = manifest.check_copies(spark.createDataFrame(rows, SCHEMA).repartition(7), "received").collect()
    assert {tuple(row)[0]: tuple(row)[1:] for row in found} == expected(rows)
    assert len(found) == len(rows)
    assert {row.doc_id for row in found if not row.verified} == {r[0] for r in rows if r[1] != r[5]}


def test_one_document_is_its_own_root(spark):
    only = manifest.check_copies(spark.createDataFrame([(1, "a", "en", "s", 1, "a", "", 0)], SCHEMA)).first()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf(1, "a", "en", "s", 1)
    assert only.verified and only.proof_sha256 == joined()


def test_repeated_rows_and_no_rows(spark):
    row = (None, None, None, None, None, None, None, None)
    repeated = manifest.check_copies(spark.createDataFrame([row] * 20, SCHEMA)).collect()
    assert len(repeated) == 20 and all(r.verified for r in repeated)
    assert manifest.check_copies(spark.createDataFrame([], SCHEMA)).isEmpty()
