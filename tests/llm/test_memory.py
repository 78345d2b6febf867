"""Tests that a finished task releases its working memory to the OS."""

import mmap
import multiprocessing
from concurrent.futures import ProcessPoolExecutor
from pathlib import Path

import numpy as np
import pyarrow as pa

from tallyweir.llm.memory import with_memory_release

WORKING_BYTES = 128 << 20


def resident_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def results_and_bytes_kept():
    retained_blocks = []

    def task(batches):
        blocks = [np.ones(1 << 16, np.uint8) for _ in range(WORKING_BYTES >> 16)]
        # A few long-lived blocks fragment the heap so that it cannot shrink automatically.
        retained_blocks.extend(blocks[::-64])
        yield from batches

    batches = [pa.record_batch({"n": [n]}) for n in range(3)]
    baseline_rss = resident_bytes()
    results = [
        batch["n"][0].as_py() for batch in with_memory_release(task)(iter(batches))
    ]
    return results, resident_bytes() - baseline_rss


def test_worker_releases_memory_after_task_finishes():
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as executor:
        results, retained_bytes = executor.submit(results_and_bytes_kept).result()
    assert results == [0, 1, 2] and retained_bytes < WORKING_BYTES / 4
