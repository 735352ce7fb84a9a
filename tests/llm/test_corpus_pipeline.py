"""The whole pipeline over small tables made up for the test."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.test_text_operators import ODD, prose

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def folder(spark, path, texts, toxic=(), items=()):
    rows = [(i, t, None if i % 3 else "en", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, int(i in toxic)) for i in range(len(texts))], "doc_id long, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_takes_out_what_it_should(spark, scratch):
    clean = [" ".join(prose(1000 + i, 120)) for i in range(90)]
    insults = [f"{' '.join(prose(2000 + i, 40))} grobian grobian" for i in range(60)]  # "grobian" stands for an insult
    item, passage = " ".join(prose(3000, 40)), " ".join(prose(3001, 70))
    copy, leak, repeat = clean[5] + " more", " ".join([clean[6], item]), [" ".join([w, passage]) for w in (clean[7][:300], clean[8][:300])]
    texts = [*ODD, *clean, *insults, copy, leak, *repeat]
    at = {name: len(ODD) + len(clean) + len(insults) + i for i, name in enumerate(("copy", "leak", "first", "second"))}
    toxic = range(len(ODD) + len(clean), at["copy"])
    root = folder(spark, scratch, texts, toxic, [item])
    found = {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, root).collect()}
    assert not set(toxic) & set(found) and at["copy"] not in found and at["leak"] not in found
    assert all(found[i + len(ODD)] == t for i, t in enumerate(clean))
    assert passage in found[at["first"]] and passage not in found[at["second"]]
    assert found[0] == found[1] == "" and found[5] == ODD[5]


def test_empty_table(spark, scratch):
    assert corpus_pipeline.run(spark, folder(spark, scratch, [])).collect() == []
