"""All stages in order on the smallest test tables and on the odd ones."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stages_only_drop_rows_until_the_last(spark, name):
    folder = data_dir(name)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    every, columns = {tuple(r) for r in docs.collect()}, docs.columns
    for _, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, folder)
        assert left.columns == columns
        rows = [tuple(r) for r in left.collect()]
        assert set(rows) <= every and 0 < len(rows)
        every = set(rows)
        docs = left.checkpoint()
    encoded = corpus_pipeline.run(spark, folder).collect()
    assert len(encoded) == docs.count() and all(r["round_trip"] for r in encoded)
