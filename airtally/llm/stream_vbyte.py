"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Byte lengths are stored separately from the data, four per control byte, starting at the lowest two
bits. A lookup table indexed by the control byte gives the byte layout of the next four integers.
"""

import numpy as np

_LENGTHS = (np.arange(256)[:, None] >> np.arange(0, 8, 2) & 3) + 1
# For each control byte, a mask of the stored bytes among the 16 of four little-endian integers.
_BYTE_MASKS = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def control_size(count: int) -> int:
    """Return the number of control bytes needed for ``count`` integers."""
    return (count + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode integers as control and data bytes, zero-padding the input to a multiple of four."""
    padded = np.zeros(4 * control_size(len(values)), "<u4")
    padded[: len(values)] = values
    len_codes = sum((padded >= 256**size).view(np.uint8) for size in (1, 2, 3))
    control = (
        len_codes[0::4]
        | len_codes[1::4] << 2
        | len_codes[2::4] << 4
        | len_codes[3::4] << 6
    )
    return control, padded.view(np.uint8).compress(
        _BYTE_MASKS.take(control, axis=0).ravel()
    )


def decode(control: np.ndarray, data: np.ndarray, count: int) -> np.ndarray:
    """Decode the first ``count`` integers from the control and data bytes."""
    decoded = np.zeros(16 * len(control), np.uint8)
    decoded[np.flatnonzero(_BYTE_MASKS.take(control, axis=0))] = data
    return decoded.view("<u4")[:count]
