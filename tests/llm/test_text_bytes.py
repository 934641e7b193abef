"""What tasks over texts leave behind in their Python worker."""

import os
from pathlib import Path

import numpy as np

from tidewater.llm.text_bytes import releasing_memory


def _resident() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE")


def test_freed_memory_goes_back_to_the_machine():
    kept = []

    def run(batches):
        np.ones(3 << 20)  # once one is freed, the allocator keeps arrays of up to this size
        parts = [np.ones(1 << 19) for _ in range(50)]
        kept.append(np.ones(1 << 17))  # what stays lies behind them
        yield len(parts)

    before = _resident()
    assert list(releasing_memory(run)([])) == [50]
    assert _resident() - before < 50 << 20
