"""Hashed max-sketches of sparse vectors with non-negative values.

Each key is hashed to several cells, and each cell stores the maximum value hashed to it. The minimum over a key's cells
is therefore an upper bound on its value, and is usually zero for keys not in the vector. See Bruch, Nardini, Ingber
and Liberty, "An Approximate Algorithm for Maximum Inner Product Search over Streaming Sparse Vectors" (2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from bidslate.llm.batches import from_byte_buffer, to_byte_buffer
from bidslate.llm.hashing import mix64

MAX_LEVEL = 255
MIN_CELLS = 256


@dataclass(frozen=True)
class MaxSketch:
    """Build and query max-sketches.

    Each sketch has at least `cells_per_key` bytes per key, so bounds are as tight for long vectors as for short ones.
    Widths are powers of two, so sketches can be grouped by width and each group read as a single matrix.
    """

    cells_per_key: int = 8
    hash_count: int = 3

    def __post_init__(self) -> None:
        if min(self.cells_per_key, self.hash_count) < 1:
            raise ValueError("a sketch needs at least one cell and one hash per key")

    def fold(
        self, hashes: np.ndarray, levels: np.ndarray, sizes: np.ndarray
    ) -> pa.Array:
        """Build one sketch per vector from concatenated key hashes and values (0 to `MAX_LEVEL`), split by `sizes`."""
        widths = 2 ** np.ceil(
            np.log2(np.maximum(sizes * self.cells_per_key, MIN_CELLS))
        ).astype(np.int64)
        offsets = np.cumulative_sum(widths, include_initial=True)
        starts = np.repeat(offsets[:-1], sizes)
        masks = np.repeat(widths - 1, sizes)
        cells = np.zeros(offsets[-1], np.uint8)
        for slots in self._slots(hashes):
            np.maximum.at(cells, starts + (slots & masks), levels.astype(np.uint8))
        return from_byte_buffer(cells, offsets).cast(pa.binary())

    def look_up(self, sketches: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return a keys x sketches matrix of upper bounds on each key's value."""
        widths = np.diff(to_byte_buffer(sketches)[1])
        slots_per_hash = list(self._slots(hashes))
        bounds_per_width = []
        for width in np.unique(widths):
            cells = (
                to_byte_buffer(sketches.filter(widths == width))[0]
                .reshape(-1, width)
                .T.copy()
            )
            bounds_per_width.append(
                reduce(
                    np.minimum, (cells[slots & width - 1] for slots in slots_per_hash)
                )
            )
        return np.hstack(bounds_per_width).take(
            np.argsort(np.argsort(widths, kind="stable")), axis=1
        )

    def _slots(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        return (mix64(hashes + seed).view(np.int64) for seed in range(self.hash_count))
