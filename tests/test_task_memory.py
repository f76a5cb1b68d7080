from __future__ import annotations

import tracemalloc

import numpy as np
from numpy.testing import assert_allclose

from ratinglab.matrix.arrays import sparse_product


def test_sparse_product_peak_memory_does_not_grow_with_entry_count():
    def measure_peak_bytes(n_entries: int) -> int:
        rng = np.random.default_rng(0)
        targets, sources = rng.integers(0, 5000, (2, n_entries), dtype=np.int32)
        weights = rng.normal(size=n_entries)
        vectors = rng.normal(size=(5000, 1))
        tracemalloc.start()
        product = sparse_product(targets, sources, weights, vectors, 5000)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert_allclose(
            product[:, 0],
            np.bincount(targets, weights * vectors[sources, 0]),
            atol=1e-9,
        )
        return peak

    assert measure_peak_bytes(5_000_000) < 1.2 * measure_peak_bytes(2_500_000)
