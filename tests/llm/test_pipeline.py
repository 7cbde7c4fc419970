"""The corpus pipeline: each stage filters what the one before kept."""

from __future__ import annotations

import corpus_pipeline
from tessera.llm import benchmark_leaks, exact_copies, near_copies, toxicity


def test_stages_filter_and_pack(spark, sf0001, tmp_path):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, size = docs.columns, docs.count()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, sf0001).write.parquet(str(tmp_path / str(number)))
        docs = spark.read.parquet(str(tmp_path / str(number)))
        assert docs.columns == columns, name
        assert 0.7 * size < docs.count() <= size, name
        size = docs.count()
    packed = corpus_pipeline.run(spark, sf0001)
    assert packed.select("doc_id").distinct().count() == size


def test_rows_without_an_id_of_their_own_are_judged_by_their_text(spark):
    # Made-up texts; rows share an id, have none, or are delivered twice.
    item, other = " ".join(f"item{i}" for i in range(30)), " ".join(f"other{i}" for i in range(30))
    docs = spark.createDataFrame([(None, item), (None, item), (None, other), (1, item), (1, other), (1, other), (2, "last")],
                                 "doc_id long, text string")

    def left(found):
        return sorted(((r.doc_id, r.text) for r in found.collect()), key=repr)

    once = sorted([(1, item), (1, other), (2, "last")], key=repr)
    assert left(exact_copies.without_copies(docs)) == once
    assert left(near_copies.without_near_copies(docs)) == once
    clean = sorted([(None, other), (1, other), (1, other), (2, "last")], key=repr)
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert left(benchmark_leaks.without_leaks(docs, items)) == clean
    model = toxicity.ToxicityModel(-5.0, {"item3$": 9.0})
    assert left(toxicity.without_toxic(docs, model)) == clean
