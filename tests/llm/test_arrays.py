"""Test the nearest-smaller-value search against a monotonic stack reference."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stagebook.llm import arrays
from stagebook.llm.arrays import nearest_smaller


def compute_stack_reference(keys):
    indices, stack = [], []
    for i, key in enumerate(keys):
        while stack and keys[stack[-1]] >= key:
            stack.pop()
        indices.append(stack[-1] if stack else -1)
        stack.append(i)
    return indices


def assert_matches_stack_reference(keys):
    prev_smaller, next_smaller = nearest_smaller(np.array(keys, np.int64))
    assert prev_smaller.tolist() == compute_stack_reference(keys)
    assert next_smaller.tolist() == [
        len(keys) - 1 - i for i in reversed(compute_stack_reference(keys[::-1]))
    ]


@settings(deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(-3, 3) | st.integers(-1000, 1000), max_size=200))
def test_nearest_smaller_matches_stack_reference(keys):
    assert_matches_stack_reference(keys)


@pytest.mark.parametrize("step", [1, 0, -1])
def test_long_monotonic_run_takes_logarithmic_passes(monkeypatch, step):
    original_search, calls = arrays._last_below, []
    monkeypatch.setattr(
        arrays, "_last_below", lambda *args: calls.append(1) or original_search(*args)
    )
    assert_matches_stack_reference([*(step * i for i in range(2**16)), -(2**20)])
    assert len(calls) <= 2 * 18
