"""Convert between byte and code point offsets in UTF-8 without decoding it."""

from __future__ import annotations

import numpy as np

from mintlake.llm.arrays import lengths_to_offsets

# Lower bounds for the leading byte of two-, three- and four-byte characters.
_LEADING_BYTES = (0xC0, 0xE0, 0xF0)


class MultibyteIndex:
    """Offsets of multibyte characters in valid UTF-8, with a prefix sum of continuation bytes.

    Between consecutive multibyte characters, byte and code point offsets differ by a constant. The
    index is therefore empty for ASCII text, and a conversion is one binary search and one addition.
    """

    def __init__(self, data: np.ndarray):
        self.byte_starts = np.flatnonzero(data >= _LEADING_BYTES[0])
        self.excess = lengths_to_offsets(
            np.searchsorted(_LEADING_BYTES, data[self.byte_starts], "right")
        )
        self.point_starts = self.byte_starts - self.excess[:-1]

    def to_points(self, byte_offsets: np.ndarray) -> np.ndarray:
        """Convert byte offsets, which must be on character boundaries, to code point offsets."""
        return (
            byte_offsets - self.excess[np.searchsorted(self.byte_starts, byte_offsets)]
        )

    def to_bytes(self, point_offsets: np.ndarray) -> np.ndarray:
        """Convert code point offsets to byte offsets."""
        return (
            point_offsets
            + self.excess[np.searchsorted(self.point_starts, point_offsets)]
        )
