"""Variable-byte encoding of 32-bit integers, with lengths in separate control bytes (Stream VByte).

Each value is stored as its one to four low-order bytes. A control byte holds the lengths of four
values, two bits each, and so determines which of their sixteen bytes are stored. Encoding and
decoding both read that mask from a lookup table and copy all bytes in one vectorized operation.
"""

from __future__ import annotations

import numpy as np

_EXTRA_BYTES = (np.arange(256)[:, None] >> np.arange(0, 8, 2)) & 3
_STORED_BYTE_MASK = (np.arange(4) <= _EXTRA_BYTES[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode `values` and return the control bytes and data bytes."""
    values = np.ascontiguousarray(values, "<u4")
    extra_bytes = np.zeros(4 * control_size(len(values)), np.uint8)
    for limit in (0xFF, 0xFFFF, 0xFFFFFF):
        extra_bytes[: len(values)] += values > limit
    control = (
        extra_bytes[0::4]
        | extra_bytes[1::4] << 2
        | extra_bytes[2::4] << 4
        | extra_bytes[3::4] << 6
    )
    return control, values.view(np.uint8)[_stored_byte_indices(control, len(values))]


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    values = np.zeros(4 * count, np.uint8)
    values[_stored_byte_indices(control, count)] = data
    return values.view("<u4")


def _stored_byte_indices(control: np.ndarray, count: int) -> np.ndarray:
    return np.flatnonzero(_STORED_BYTE_MASK.take(control, axis=0).ravel()[: 4 * count])
