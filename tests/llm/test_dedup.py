"""Line, exact, near and passage dedup against plain Python on made-up texts."""

import hashlib
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratewise.llm import exact_dedup, line_dedup, near_dedup, substring_dedup
from ratewise.plans.common import job_session

SPACES = " \t\n\x0b\x0c\r"
SCHEMA = "doc_id long, text string, lang string, source string, n_dropped int, row string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented documents: shared lines and passages, exact and near copies, periodic, long, empty and null texts."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdeÉß", k=rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    passage, line = prose(45), "  Shared Line \x0b"
    texts = [None, "", " \n\t", "one", "one two three four", "one two three four five six", "a b c d e " * 9, "x " * 3000]
    for k in range(40):
        body = "\n".join(prose(rng.randint(3, 40)) for _ in range(rng.randint(1, 5)))
        texts.append(body + ("\n" + line + "\n" + line.upper() if k % 3 == 0 else "") + (" " + passage if k % 4 == 0 else ""))
    base = prose(120).split()
    for k in range(25):
        copy = list(base)
        for at in rng.sample(range(120), k // 2):
            copy[at] = f"edit{k}x{at}"
        texts += [" ".join(copy), "  ".join(copy)]
    return [(i * 7 % 1009, text, None, "s", 1, "clash") for i, text in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    job_session(spark)
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_shared_lines(docs, rows):
    key = lambda line: lowered(line.strip(SPACES))
    found = defaultdict(set)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            found[key(line)].add(i)
    expected = set()
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not key(x) or len(found[key(x)]) < 10]
        expected.add((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert {tuple(r) for r in line_dedup.line_report(docs).collect()} == expected
    assert any(row[2] for row in expected)
    assert line_dedup.drop_shared_lines(docs).columns == docs.columns


def test_lines_over_many_tasks(spark, docs):
    """A line on the edge of several tasks is counted over all of them."""
    job_session(spark)
    many = spark.range(60).select(F.col("id").alias("doc_id"), F.when(F.col("id") < 9, "rare\nall").otherwise("all").alias("text"))
    out = line_dedup.line_report(many.repartition(20)).groupBy("n_lines", "n_dropped").count().collect()
    assert sorted(map(tuple, out)) == [(1, 1, 51), (2, 1, 9)]


def test_exact_duplicates(docs, rows):
    squeezed = lambda text: re.sub(r"[\x20\x09-\x0D]", "", text or "")
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[squeezed(text)].append((-len(text or ""), i))
    expected = set()
    for i, text, *_ in rows:
        group = groups[squeezed(text)]
        keep = min(group)[1]
        expected.add((i, keep, len(group), keep == i, sha(squeezed(text))))
    assert {tuple(r) for r in exact_dedup.mark_duplicates(docs).collect()} == expected


def test_repeated_rows_keep_one(spark):
    out = exact_dedup.mark_duplicates(spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "ab"), (None, None)], "doc_id long, text string")).collect()
    assert sorted((r.group_size, r.kept) for r in out) == [(1, True), (3, False), (3, False), (3, True)]


def test_near_duplicates(docs, rows):
    sets = {}
    for i, text, *_ in rows:
        w = words(lowered(text))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    component = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if a < b and component[a] != component[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                    low, high = sorted((component[a], component[b]))
                    component = {k: low if v == high else v for k, v in component.items()}
        break
    expected = {(i, len(sets[i]), component[i], component[i] == i) for i in sets}
    assert {tuple(r) for r in near_dedup.near_duplicate_report(docs).collect()} == expected
    assert near_dedup.drop_near_duplicates(docs).count() == sum(row[3] for row in expected)


def test_one_row_of_each_near_group_stays(spark):
    """Rows loaded twice, near copies that share a doc_id, and copies without one."""
    job_session(spark)
    texts = [" ".join(f"{name}{k}" for k in range(40)) for name in "abcd"]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[1]), (2, texts[1] + " more"), (None, texts[2]), (None, texts[2]), (None, texts[2] + " more")]
    rows += [(None, texts[3]), (5, texts[3]), (6, None), (7, "")]
    out = near_dedup.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "-")[0]) for r in out) == [(0, "c"), (1, "a"), (2, "b"), (5, "d"), (6, "-"), (7, "-")]


def test_estimate_follows_similarity():
    import numpy as np

    rng = np.random.default_rng(1)
    shared, one, other = (np.sort(rng.integers(0, 1 << 63, n, np.uint64) * np.uint64(2)) for n in (6000, 1000, 1000))
    registers = near_dedup.registers(np.concatenate([shared, one, shared, other]), np.array([0, 7000, 14000]))
    assert abs(near_dedup.estimated_similarity(registers[:1], registers[1:])[0] - 0.75) < 0.15


def test_repeated_passages(docs, rows):
    seen, expected = set(), set()
    for i, text, *_ in sorted(rows, key=lambda row: row[0]):
        w = words(text)
        covered = [False] * len(w)
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                covered[k : k + 20] = [True] * 20
            seen.add(window)
        expected.add((i, len(w), sum(covered), sha(" ".join(x for x, gone in zip(w, covered, strict=True) if not gone))))
    assert {tuple(r) for r in substring_dedup.passage_report(docs).collect()} == expected
    assert sum(row[2] > 0 for row in expected) > 10


@pytest.mark.parametrize(
    "report", [line_dedup.line_report, exact_dedup.mark_duplicates, near_dedup.near_duplicate_report, substring_dedup.passage_report]
)
def test_odd_tables(spark, report):
    """Empty tables, and rows without an id or repeated, give one row each."""
    job_session(spark)
    assert report(spark.createDataFrame([], SCHEMA)).count() == 0
    odd = [(None, "some text here", None, None, 1, "x"), (None, None, None, None, 1, "x"), (4, "some text here", None, None, 1, "x"), (4, "some text here", None, None, 1, "x")]
    assert report(spark.createDataFrame(odd, SCHEMA)).count() == 4


def test_rows_without_an_id_are_told_apart_by_text(spark):
    """Made-up rows without ids: shared lines count, and only words of a repeated passage go."""
    job_session(spark)
    lined = [(None, f"own {k}\nshared") for k in range(12)]
    out = line_dedup.line_report(spark.createDataFrame(lined, "doc_id long, text string")).collect()
    assert {(r.n_lines, r.n_dropped) for r in out} == {(2, 1)}
    passage = " ".join(f"p{k}" for k in range(25))
    texts = [" ".join(f"t{k}x{i}" for i in range(30)) for k in range(3000)] + [f"first {passage}", f"second {passage} end"]
    report = substring_dedup.passage_report(spark.createDataFrame([(None, text) for text in texts], "doc_id long, text string"))
    assert sorted(r.n_removed for r in report.where("n_removed > 0").collect()) == [25]


def test_a_large_group_of_copies(spark):
    rows = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, "same").otherwise(F.concat(F.lit("text "), (F.col("id") / 6).cast("int"))).alias("text"))
    out = exact_dedup.mark_duplicates(rows.repartition(9))
    assert {tuple(r) for r in out.where("text_sha256 = '%s'" % sha("same")).select("keep_id", "group_size").distinct().collect()} == {(0, 2000)}
    assert out.count() == 6000 and out.where("kept").count() == out.select("text_sha256").distinct().count()


@pytest.mark.parametrize("report", [line_dedup.line_report, exact_dedup.mark_duplicates, substring_dedup.passage_report])
def test_very_long_texts(spark, report):
    """A text of twelve million characters passes whole."""
    job_session(spark)
    long = " ".join(f"w{k}" for k in range(1_500_000))
    out = report(spark.createDataFrame([(1, "short"), (2, long)], "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in out) == [1, 2]
