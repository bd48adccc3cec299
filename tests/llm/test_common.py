"""Helpers shared by the text operators."""

from __future__ import annotations

import subprocess
import sys

PROGRAM = """
from churnlake.llm.common import release_unused

def resident():
    with open("/proc/self/statm") as f:
        return int(f.read().split()[1]) * 4096

blocks = [bytearray(100_000) for _ in range(2000)]
last = blocks.pop()
full = resident()
del blocks
release_unused()
print(full - resident())
"""


def test_memory_below_a_block_in_use_is_given_back():
    found = subprocess.run([sys.executable, "-c", PROGRAM], capture_output=True, text=True, check=True)
    assert int(found.stdout) > 150_000_000
