"""The corpus pipeline keeps clean documents and each stage's decisions take effect."""

import corpus_pipeline


def test_stages_on_a_whole_table(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    kept, sizes = docs, [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, kept, sf0001).persist()
        assert after.columns == docs.columns
        assert after.join(kept, "doc_id", "left_anti").count() == 0
        sizes.append(after.count())
        kept = after
    assert sizes == sorted(sizes, reverse=True) and sizes[1] == sizes[2] and sizes[-1] > 0.5 * sizes[0]
    texts = [r["text"] for r in kept.where("length(trim(text)) > 0").collect()]
    assert len(set(texts)) == len(texts)
    packed = corpus_pipeline.STAGES[-1][1](spark, kept, sf0001)
    assert packed.select("doc_id").distinct().count() == sizes[-1]
