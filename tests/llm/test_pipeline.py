"""All stages of the corpus pipeline in turn, on made-up documents."""

import random

import corpus_pipeline
from ratewise.plans.common import job_session
from ratewise.sources.storage import work_dir


def test_stages_in_sequence(spark):
    job_session(spark)
    rng = random.Random(8)
    vocabulary = "the of and to in is that for it was with as on be by this from have which house water morning people".split()
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    item = " ".join(f"question{k}" for k in range(20))
    texts = [prose(60) for _ in range(40)]
    clean = list(range(40))
    texts[:12] = [f"{text}\nshared line" for text in texts[:12]]
    texts += [texts[20], texts[21] + " the", f"{prose(20)} {item} {prose(20)}", "12 34", None]
    rows = [(i, text, "en", f"s{i % 2}", len(text or "")) for i, text in enumerate(texts)]
    folder = work_dir(spark, "corpus-tables")
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
    kept = docs.collect()
    assert sorted(r.doc_id for r in kept) == clean
    assert not any("shared line" in r.text for r in kept)
    mixed = corpus_pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in mixed} <= set(clean) and len(mixed) > 20
