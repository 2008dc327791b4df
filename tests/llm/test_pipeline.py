"""The corpus pipeline keeps clean documents and its stages' decisions take effect."""

from __future__ import annotations

import random

import corpus_pipeline
from texts import prose


def test_stages_take_effect_and_clean_documents_stay(spark, tmp_path):
    # "vile..." words are made up for the test and mark toxic texts.
    pick, rows, labels = random.Random(3), [], []
    for k in range(240):
        words = prose(k, 120).split(" ")
        if k % 6 == 0:
            for _ in range(4):
                words.insert(pick.randrange(len(words)), "vile" + pick.choice(["ton", "rag", "mup"]))
        rows.append((k, " ".join(words), "en", f"s{k % 3}"))
        labels.append((k, int(k % 6 == 0)))
    item, passage = prose(900, 30), prose(901, 60)
    rows += [(1000 + k, rows[1][1] + " more" * k, "en", "s0") for k in range(4)]
    rows += [(1100 + k, prose(300 + k, 80) + "\n" + passage, "en", "s1") for k in range(3)]
    rows += [(1200, prose(400, 80) + " " + item + " " + prose(401, 20), "en", "s2")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    kept, found = docs, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        path = str(tmp_path / name)
        stage(spark, kept, str(tmp_path)).write.parquet(path)
        kept = spark.read.parquet(path)
        assert kept.columns == docs.columns
        found[name] = {r.doc_id: r.text for r in kept.collect()}
    clean = {k for k in range(240) if k % 6}
    last = found["benchmark"]
    assert len(clean - last.keys()) <= 2
    assert sum(k % 6 == 0 for k in last if k < 240) <= 4
    assert not {1000, 1001, 1002, 1003, 1200} & last.keys() and 1 in last
    assert all(last[1100 + k].split() == prose(300 + k, 80).split() for k in range(3))
    mixed = corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path))
    assert mixed.filter("mix_words > 0").count() == mixed.count() > len(last)
