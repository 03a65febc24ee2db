"""Tests for Python worker memory usage in steps that process a whole group at once."""

import re
import subprocess
import sys
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from tillwise.llm import language_id, packing, shipping


def test_packs_group_longest_first_without_copying_token_ids():
    lengths = [2, 7, 3, 7, 1]
    token_ids = pa.array([bytes(4 * length) for length in lengths])
    group = pa.table(
        {"length": lengths, "draw": [0, 9, 1, 4, 2], "group": [1] * 5, "ids": token_ids}
    )
    packed = packing._pack_group(group, 10)
    assert [
        sequence_id - (1 << 32) for sequence_id in packed["sequence_id"].to_pylist()
    ] == [1, 1, 0, 0, 1]
    assert packed["offset"].to_pylist() == [7, 0, 7, 0, 9]
    assert packed["ids"].chunk(0).buffers()[2].address == token_ids.buffers()[2].address


def test_kmeans_holds_single_copy_of_feature_matrix():
    rng = np.random.default_rng(0)
    buckets = [
        rng.choice(20_000, 400, replace=False).astype(np.int32) for _ in range(400)
    ]
    vectors = pa.table(
        {
            "lang": ["north"] * 400,
            "buckets": buckets,
            "weights": [np.full(400, 0.05, np.float32)] * 400,
        }
    )
    tracemalloc.start()
    try:
        centroids = language_id._fit_spherical_kmeans(vectors, 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.5 * 400 * 20_000 * 4
    assert centroids.equals(
        language_id._fit_spherical_kmeans(vectors.take(rng.permutation(400)), 4)
    )


def megabytes_released() -> float:
    """Return the MB that ``release_memory`` reclaims from 100 MB of fragmented free heap, which libc would retain."""

    def get_rss_mb() -> float:
        return (
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
            / 1024
        )

    blocks = [b"x" * 50_000 for _ in range(4000)]
    del blocks[::2]
    rss_before = get_rss_mb()
    shipping.release_memory()
    return rss_before - get_rss_mb()


def test_freed_memory_is_returned_to_os():
    script = f"from {__name__} import megabytes_released; print(megabytes_released())"
    assert (
        float(
            subprocess.check_output(
                [sys.executable, "-c", script], cwd=Path(__file__).parents[2]
            )
        )
        > 50
    )
