"""The stages from raw documents to training sequences, on small made-up rows."""

from __future__ import annotations

import numpy as np

import corpus_pipeline


def text(seed: int) -> str:
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 400, 60))


def test_different_texts_are_no_copies_whatever_their_ids(spark):
    rows = [(None, text(1)), (None, text(2)), (7, text(3)), (7, text(4)), (7, text(4)), (8, text(5)), (8, None), (8, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 6 and set(kept) == set(rows)


def test_decisions_hold_for_their_row_alone(spark, tmp_path):
    passage = text(10)
    spark.createDataFrame([(0, passage)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, passage), (None, text(1)), (7, passage), (7, text(2)), (8, text(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_contaminated(spark, docs, str(tmp_path)).collect()
    assert sorted(r.text for r in kept) == sorted(text(i) for i in (1, 2, 3))


def test_first_copy_stays_where_ids_are_missing_or_repeated(spark):
    rows = [(9, text(1)), (9, text(2)), (5, text(2) + " end"), (6, text(3)), (None, text(4)), (None, text(4)), (None, text(3))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert len(kept) == 4 and set(kept) == {rows[0], rows[2], rows[3], rows[4]}
