"""All stages of the corpus pipeline on a small made-up export, and on an empty one."""

import random

import corpus_pipeline


def _export(spark, folder, documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    clean, copied, edited, item = (rng.choices(words, k=80) for _ in range(4))
    rows = [(1, " ".join(clean), 3), (2, " ".join(copied), 3), (3, "  ".join(copied), 3), (4, " ".join(edited), 3),
            (5, " ".join([*edited[:-1], "changed"]), 3), (6, " ".join(["before", *item, "after"]), 3), (7, "short", 3)]
    spark.createDataFrame(rows[:documents], "doc_id long, text string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, " ".join(item))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return dict((r[0], r[1]) for r in rows)


def test_copies_and_benchmark_texts_go_and_the_rest_is_encoded(spark, tmp_path):
    texts = _export(spark, tmp_path, 7)
    got = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert got == {i: texts[i] for i in (1, 3, 4, 7)}  # of equal texts the longest stays


def test_an_empty_export(spark, tmp_path):
    _export(spark, tmp_path, 0)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
