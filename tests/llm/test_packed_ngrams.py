"""How n-grams are packed for the shuffle to their counts."""

import numpy as np

from castnet.llm import quality


def test_sorted_ngrams_take_less_room_as_steps():
    draw = np.random.default_rng(3)
    grams = np.sort(draw.integers(0, 1 << 46, 1_000, dtype=np.uint64) << np.uint64(18) | np.uint64(1 << 16))
    for some in (grams, grams[:1], grams[:0], np.repeat(grams, 2)):
        assert np.array_equal(quality._unpacked_sorted(quality._packed_sorted(some)), some)
    assert len(quality._packed_sorted(grams)) < 0.92 * len(quality._packed(grams))
