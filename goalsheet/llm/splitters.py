"""Range partitioning of fixed-width byte keys into ranges of roughly equal size.

Unlike with ``repartitionByRange``, a task can look up its range boundaries, so it can distinguish
groups fully contained in its range from those that continue in adjacent ranges.
"""

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalsheet.llm.frames import with_global_row_number, materialize_and_clean_shuffle
from goalsheet.llm.words import to_byte_buffer
from goalsheet.sources.scratch import release

SAMPLES_PER_RANGE = 32

# Size limit for the broadcast splitters. Past this limit, the ranges get larger instead.
_SPLITTER_BYTES = 256 * 2**20
_MIN_RANGES_PER_PASS = 24


def _heads(keys: np.ndarray) -> np.ndarray:
    return keys[:, :8].view(">u8").astype(np.uint64).ravel()


class Splitters:
    """Sorted upper bounds of all ranges but the last. Each row of ``keys`` has at least 8 bytes."""

    def __init__(self, keys: np.ndarray):
        self.keys, self._heads = keys, _heads(keys)

    @classmethod
    def from_sample(
        cls, sample_df: DataFrame, step: int, key_bytes: int
    ) -> "Splitters":
        """Build splitters from every ``step``-th ``key`` of the sorted sample."""
        sample_df = materialize_and_clean_shuffle(sample_df)
        ranked_df = with_global_row_number(sample_df, "rank", "key")
        step = max(step, math.ceil(ranked_df.count() * key_bytes / _SPLITTER_BYTES))
        keys = (
            ranked_df.where((F.col("rank") + 1) % step == 0)
            .toArrow()
            .sort_by("rank")["key"]
        )
        release(sample_df, ranked_df)
        return cls(
            to_byte_buffer(keys.combine_chunks())[0].reshape(-1, key_bytes).copy()
        )

    def ranges_of(self, keys: np.ndarray) -> np.ndarray:
        prefixes = _heads(keys)
        dtype = f"S{keys.shape[1]}"
        range_ids = np.searchsorted(self._heads, prefixes)
        tied = np.flatnonzero(range_ids < len(self._heads))
        tied = tied[self._heads[range_ids[tied]] == prefixes[tied]]
        range_ids[tied] = np.searchsorted(
            self.keys.view(dtype)[:, 0], keys[tied].view(dtype)[:, 0]
        )
        return range_ids.astype(np.int32)

    def around(self, range_id: int) -> np.ndarray:
        """Return a range's exclusive lower and inclusive upper bound; end ranges have only one."""
        return self.keys[max(range_id - 1, 0) : range_id + 1]

    def passes(self, max_passes: int) -> list[range]:
        """Split the range ids into at most ``max_passes`` groups, to be shuffled one at a time."""
        range_ids = range(len(self.keys) + 1)
        ranges_per_pass = max(
            math.ceil(len(range_ids) / max_passes), _MIN_RANGES_PER_PASS
        )
        return [
            range_ids[start : start + ranges_per_pass]
            for start in range_ids[::ranges_per_pass]
        ]
