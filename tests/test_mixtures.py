"""Check that bundling mixture model blocks reduces shuffle size without changing the weights."""

from __future__ import annotations

import os
from contextlib import suppress
from random import Random

import numpy as np
import pytest

from chatterlens.operators import mixtures
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def documents(spark):
    rng = Random(1)
    rows = [(n, rng.sample(range(400), 32)) for n in range(2_000)]
    return make_df(spark, rows, "id long, words array<int>")


def weights(documents, scratch) -> np.ndarray:
    mixture = mixtures.fit_mixture(documents, 16, 7, scratch, max_passes=2)
    return np.array(
        [doc_weights for _, doc_weights in collect_sorted_rows(mixture.documents)]
    )


def get_shuffle_file_sizes(spark) -> dict[str, int]:
    sizes = {}
    for dirpath, _, filenames in os.walk(spark.conf.get("spark.local.dir")):
        for name in (name for name in filenames if name.startswith("shuffle_")):
            with suppress(FileNotFoundError):
                sizes[name] = os.path.getsize(f"{dirpath}/{name}")
    return sizes


def test_per_block_counts_are_not_shuffled(spark, documents, scratch, monkeypatch):
    n_cores = spark.sparkContext.defaultParallelism
    monkeypatch.setattr(mixtures, "MIN_BLOCKS", 16 * n_cores)
    existing_files = get_shuffle_file_sizes(spark)
    weights(documents, scratch)
    shuffle_bytes = sum(
        size
        for name, size in get_shuffle_file_sizes(spark).items()
        if name not in existing_files
    )
    # Each of three aggregations shuffles one partial sum per core, word and topic in both directions.
    partial_sum_bytes = 3 * n_cores * 400 * 16 * 8 * 2
    assert shuffle_bytes < 2 * partial_sum_bytes + 2_000_000


def test_weights_are_independent_of_bundle_size(spark, documents, scratch, monkeypatch):
    monkeypatch.setattr(
        mixtures, "MIN_BLOCKS", 3 * spark.sparkContext.defaultParallelism
    )
    tables_before = spark.catalog.listTables()
    bundled_weights = weights(documents, scratch)
    monkeypatch.setattr(mixtures, "MAX_BLOCKS_PER_BUNDLE", 1)
    assert np.allclose(bundled_weights, weights(documents, scratch), rtol=1e-6, atol=0)
    assert spark.catalog.listTables() == tables_before
