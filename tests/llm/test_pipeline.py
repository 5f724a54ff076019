"""The stages of the corpus pipeline on documents whose ids are null or repeat."""

import random

import corpus_pipeline


def test_rows_are_judged_one_by_one(spark, scratch):
    rng = random.Random(6)
    text = lambda: " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(60))  # made up for the test
    clean, item, copied, other = (text() for _ in range(4))
    rows = [(None, clean, "en"), (None, "123 456", "en"), (None, f"{text()} {item}", "en"), (7, copied, "en"), (7, copied, "en"), (9, copied, "en"),
            (None, copied, "en"), (None, other, "en"), (None, other, "en"), (None, "Все счастливые семьи похожи друг на друга. " * 3, None), (None, "的一是不了在人有我他这中大来上国" * 9, None)]
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.staged(stage(spark, docs, scratch), f"test-{name}")
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted([(0, clean), (7, copied), (0, other)])
    packed = corpus_pipeline.pack_sequences(spark, corpus_pipeline.redact_secrets(spark, docs, scratch), scratch)
    assert corpus_pipeline.ROW not in packed.columns and packed.where("start = 0").count() == 3
