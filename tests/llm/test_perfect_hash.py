"""The perfect hash is minimal and has no collisions."""

import numpy as np
import pytest

from doorplate.llm.perfect_hash import find_pilots, lookup_slots


@pytest.mark.parametrize("size", [1, 2, 3, 4, 7, 64, 100_000])
@pytest.mark.parametrize("stride", [1, -(2**40)])
def test_hash_is_minimal_and_collision_free(size, stride):
    keys = np.arange(size) * stride
    assert sorted(lookup_slots(keys, find_pilots(keys))) == list(range(size))


def test_empty_input_yields_no_pilots():
    assert len(find_pilots(np.array([], np.int64))) == 0


def test_rejects_duplicate_keys():
    with pytest.raises(ValueError, match="distinct"):
        find_pilots(np.array([5, 6, 5]))
