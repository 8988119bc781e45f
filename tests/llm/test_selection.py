"""Language ID, licences, decontamination, page text, mixing and URL rules on made-up rows."""

import random
import textwrap
import time

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.llm import decontaminate, html_text, language_id, licenses, mixing, url_filter
from ratewise.plans.common import job_session

# Invented sentences from common words of each language.
COMMON = {
    "en": "the of and to in is that for it was with as on be by this from have which house water morning people",
    "de": "der die das und ist nicht mit auf ein eine für von dem sich auch wird haus wasser morgen leute über",
    "fr": "le la les des et est dans pour que une sur avec par ce qui pas maison eau matin gens été très",
}


@pytest.fixture(scope="module")
def docs(spark):
    job_session(spark)
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(COMMON[lang].split(), k=rng.randint(8, 60))), lang, f"s{i % 3}") for i, lang in enumerate([*COMMON] * 60)]
    rows += [(1000, None, "en", None), (1001, "12 34 !", "de", "s1"), (1002, "", None, "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")


def test_languages(docs):
    out = language_id.language_report(docs).join(docs, "doc_id").collect()
    held = [r for r in out if r.held_out and r.doc_id < 1000]
    assert len(held) > 20
    assert sum(r.lang == r.lang_pred for r in held) >= 0.97 * len(held)
    assert {r.lang_pred for r in out if r.doc_id >= 1000} == {"und"}
    assert all(0 <= r.score <= 1 for r in out)
    assert language_id.keep_known_languages(docs).count() == 180
    assert language_id.language_report(docs.limit(0)).count() == 0
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert language_id.keep_known_languages(unlabelled).count() == 180


def test_benchmark_items(spark):
    """Items are found with up to 15% of their words edited, at any place, and clean texts are left alone."""
    job_session(spark)
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(12, 60)))) for i in range(40)]
    rows, expected = [], set()
    for doc in range(400):
        text = rng.choices(vocabulary, k=80)
        if doc % 2:
            item, passage = rng.choice(items)
            passage = passage.upper().split()
            for at in rng.sample(range(len(passage)), int(len(passage) * 0.15 * rng.random())):
                passage[at] = rng.choice(["", "new", passage[at] + " more"])
            text[30:30] = passage
            expected.add((doc, item))
        rows.append((doc, " ".join(text)))
    rows.append((999, None))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items, (77, None), (78, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontaminate.benchmark_matches(docs, benchmark).collect()}
    assert found <= expected
    assert len(found) >= 0.97 * len(expected)
    blocks = decontaminate.benchmark_matches(docs, benchmark, items_at_once=15)
    assert {(r.doc_id, r.item_id) for r in blocks.collect()} == found
    assert decontaminate.drop_contaminated(docs, benchmark).count() == 401 - len({d for d, _ in found})
    assert decontaminate.benchmark_matches(docs, benchmark.limit(0)).count() == 0


@pytest.mark.parametrize("size", [7, 8, 14, 16, 20, 23, 27, 40, 60])
def test_benchmark_items_at_the_bound(size):
    """Items of every size are found with the full 15% of their words edited."""
    rng = random.Random(size)
    vocabulary = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(2000)]
    items = [rng.choices(vocabulary, k=size) for _ in range(100)]
    texts = []
    for item in items:
        passage = list(item)
        for at in rng.sample(range(size), size * 15 // 100):
            passage[at] = rng.choice(["", "new", passage[at] + " more"])
        texts.append(" ".join([*rng.choices(vocabulary, k=30), *passage, *rng.choices(vocabulary, k=30)]))
    found = decontaminate.Items(list(range(100)), [" ".join(item) for item in items]).matches(pa.array(texts))
    assert [(row, item) for row, item, *_ in found] == [(k, k) for k in range(100)]


def test_short_benchmark_items():
    """Items of few words are found within running text, word for word, and not across two texts."""
    rng = random.Random(2)
    items = [" ".join(f"w{size}x{k}" for k in range(size)) for size in range(1, 8)]
    texts = [" ".join([*rng.choices("abcdefgh", k=20), item.upper() + ",", *rng.choices("abcdefgh", k=20)]) for item in items]
    texts += ["w3x0 w3x1", "w3x2 w5x0 w5x1 w5x2 new w5x4"]
    found = decontaminate.Items(list(range(1, 8)), items).matches(pa.array(texts))
    assert sorted(found) == [(size - 1, size, 20, size, 0) for size in range(1, 8)]


@pytest.fixture(scope="module")
def license_model(docs):
    return licenses.train_license_model(docs)


def test_licenses(docs, spark):
    notices = [(2000, "prose\nReleased under the MIT License."), (2001, "Licensed under the Apache License, Version 1.1."), (2002, "she was released under the bridge")]
    out = licenses.find_licenses(docs.select("doc_id", "text").unionByName(spark.createDataFrame(notices, "doc_id long, text string"))).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in out) == [(2000, 1, "MIT"), (2001, 0, "Apache")]


@pytest.mark.parametrize("width", [30, 72, 80, 1000])
def test_wrapped_licenses(spark, license_model, width):
    """Notices are found however their lines are wrapped, also as comments and within prose."""
    headers = {
        "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"
        ' (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge,'
        " publish, distribute, sublicense, and/or sell copies of the Software.",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met: 1. Redistributions of source code must retain the above copyright notice.",
        "GPL": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as"
        " published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "Apache": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
    }
    prose = " ".join(COMMON["en"].split() * 4)
    rows = []
    for k, header in enumerate(headers.values()):
        rows.append((k, "first line\n\n" + "\n".join(f" * {line}" for line in textwrap.wrap(header, width))))
        rows.append((k + 10, "\n".join(textwrap.wrap(f"{prose} {header} {prose}", width))))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string"), license_model).collect()
    assert sorted((r.doc_id, r.family) for r in found) == [(k + more, family) for more in (0, 10) for k, family in enumerate(headers)]
    assert {r.paragraph for r in found if r.doc_id < 10} == {2}


def test_license_families(spark, license_model):
    """Close families are told apart, also in wording that the model wasn't taught; unknown names give nothing."""
    lines = {
        "SPDX-License-Identifier: LGPL-2.1-only": "LGPL",
        "SPDX-License-Identifier: EPL-2.0": "EPL",
        "SPDX-License-Identifier: (WTFPL)": None,
        "// SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "SPDX-License-Identifier: 0BSD": None,
        "This file is free software; you may redistribute it and/or modify it under the terms of the GNU Lesser General Public License as"
        " published by the Free Software Foundation, version 3 of the License.": "LGPL",
        "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the"
        " License, or any later version. You can redistribute this program and modify it": "AGPL",
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that"
        " the above copyright notice and this permission notice appear in all copies.": "ISC",
        "This is free and unencumbered software, released into the public domain": "Unlicense",
        "The software is released under the zlib license": "Zlib",
        "To the extent possible under law, the authors have waived all copyright and related rights to this work": "CC0",
        "the software is provided as a service to the public, without fee": None,
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC",
    }
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = {r.doc_id: r.family for r in licenses.find_licenses(docs, license_model).collect()}
    assert found == {k: family for k, family in enumerate(lines.values()) if family}


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("<nav>x</nav>", ""),
        ("<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>one<b> two</b>three<br>four<p>five &eacute;</article><footer>f</footer>", "A & B one twothree four five é"),
        ("<div class='ad banner'>buy</div><div><p>long enough text here</p><p>more of it, with words</p></div><div id=comments>no</div>", "long enough text here more of it, with words"),
        (
            f"<body><h1>Title</h1>lead<div><section>{'<p>' + 'long text ' * 30 + '</p>'}</section><section><p>short one</p></section></div><div><p>end</p></div><ul><li><a href=/>x</a></ul>",
            "Title lead " + "long text " * 30 + "short one end x",
        ),
        ("<div class='content has-sidebar'><p>the text</p><div class=sidebar>side</div></div><p>and a longer end of it</p>", "the text and a longer end of it"),
        ("<div id=page class='ads'><article><p>kept</p></article></div><div class=promo>buy</div><p>much more text than in the article</p>", "kept much more text than in the article"),
        ("<form class=search><div><p>most of the text of the page</p></div></form><p>end</p>", "most of the text of the page end"),
        ("<article><p>cut <script>var a='</p>'</script>off &am", "cut off &am"),
    ],
)
def test_page_text(page, text):
    assert html_text.main_text(page) == text


LONG = "A sentence of the article that says something at length. " * 4
COMMENTS = f"<p>{'What a reader has to say about it, again and again. ' * 40}</p>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<article><p>short</p></article><div id=comments>{COMMENTS}</div>", "short"),
        (f"<article><p>short</p><section class=post-comments>{COMMENTS}</section></article>", "short"),
        (f"<div><p>{LONG}</p></div><ol id=commentList><li><article>{COMMENTS}</article></ol><main><p>short</p></main>", LONG + "short"),
        (f"<div class=site-header>s</div><div><p>{LONG}</div><div class='sidebar-left'><p>s</div><p class=cookie-banner>s</p><div id=site_footer><p>s", LONG),
        (f"<div class=entry-header><h1>Title</h1></div><div class='comments-open'><p>{LONG}</p></div>", "Title " + LONG),
        ('<article><img alt="5" screen"> seen <a title=\'x>y\' href="/">link</a> <p class="open>end</article>', "seen link end"),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><div>12 May</div><div><a href=/>one</a> <a href=/>two</a></div>", LONG + LONG),
        (f"<div><p>{LONG}</p><p>{LONG}</p></div><div><p>The end.</p></div>", LONG + LONG + "The end."),
        ("<div class=widget-area><p>all there is</p></div>", "all there is"),
    ],
)
def test_page_furniture(page, text):
    """Made-up pages: comments and furniture go by any part of their name, the article's own parts stay."""
    assert html_text.main_text(page) == text.strip()


@pytest.mark.parametrize("unit", ["<div ", "<b>x", "<div>x", '<a "', '<a b="', "<a b='\"", "<p><b>", "<li><div><b>", "</i><b>", "<!--", "<", "<script>"])
def test_broken_pages_take_linear_time(unit):
    start = time.perf_counter()
    html_text.main_text("<p>text</p>" + unit * 50_000)
    assert time.perf_counter() - start < 5


def test_mix_targets(spark):
    rows = [(i, "w " * (1 + i % 7), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(9000, None, "a")]
    report = mixing.mix_report(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    out = report.collect()
    assert len(out) == len(rows)
    assert all(r.taken <= 3 * r.size for r in out)
    source = {row[0]: row[2] for row in rows}
    targets = {source[r.doc_id]: r.target for r in out}
    taken = {name: sum(r.taken for r in out if source[r.doc_id] == name) for name in targets}
    assert abs(sum(targets.values()) - sum(r.size for r in out)) < 1e-6
    assert all(abs(taken[name] - target) <= 0.03 * target + 10 for name, target in targets.items())
    assert sorted(map(tuple, out)) == sorted(map(tuple, report.collect()))


def test_targets_stop_at_the_limit(spark):
    sources = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 2.0), ("c", 100, 1.0)], "source string, source_size long, weight double")
    assert {r.source: round(r.target, 6) for r in mixing.source_targets(sources).collect()} == {"a": 30, "b": 120, "c": 60}


@pytest.mark.parametrize("pick", [lambda rng: "", lambda rng: rng.choice("ab")])
def test_long_urls_are_mined(spark, pick):
    """Paths of 30 segments, equal and mixed ones; rules are learned from blocked hosts and found on another."""
    rng = random.Random(4)
    path = lambda start: start + "".join(f"/s{k}{pick(rng)}" for k in range(30))
    urls = [f"http://x{i % 3}.com{path('/casino')}" if i % 2 else f"http://y.net{path('/news')}" for i in range(100)]
    pages = spark.createDataFrame(list(enumerate([*urls, "http://z.org" + path("/casino")])), "page_id long, url string")
    out = {r.page_id: r.verdict for r in url_filter.judge_urls(pages, {"com/": "block", "net/": "allow"}).collect()}
    assert out == {i: "block" if i % 2 else "allow" for i in range(100)} | {100: "block"}


def test_url_verdicts(spark):
    job_session(spark)
    urls = ["http://A.Com/de/1", "https://x.com/fr/2?q=/de/", "http://com/en/", "http://x.net/de/5", "http://notcom/de/1", "no scheme", None, "http://x.com"] * 20
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    out = {r.page_id: r for r in url_filter.judge_urls(pages, {"com/fr/": "allow", "com/de/": "block"}).collect()}
    assert len(out) == len(urls)
    assert [(out[i].host, out[i].path, out[i].rule) for i in range(8)] == [
        ("a.com", "/de/1", "com/de/"), ("x.com", "/fr/2", "com/fr/"), ("com", "/en/", None), ("x.net", "/de/5", None),
        ("notcom", "/de/1", None), ("", "", None), ("", "", None), ("x.com", "", None),
    ]
    assert [out[i].verdict for i in range(4)] == ["block", "allow", "allow", "block"]
    assert url_filter.judge_urls(pages.limit(0), {"com/": "allow"}).count() == 0
