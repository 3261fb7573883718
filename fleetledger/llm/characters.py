"""UTF-8 decoding to code point arrays, and Unicode property lookup tables indexed by code point."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fleetledger.llm.batches import to_binary_array

N_CODE_POINTS = sys.maxunicode + 1


def decode_utf8(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Decode valid UTF-8 bytes into code points and their starting byte offsets."""
    return np.frombuffer(
        data.tobytes().decode().encode("utf-32-le"), np.uint32
    ), np.flatnonzero(data & 0xC0 != 0x80)


def build_letter_and_number_masks() -> tuple[np.ndarray, np.ndarray]:
    """Return masks over all code points for the Unicode categories L (letter) and N (number).

    Uses Arrow's tables because they support a newer Unicode version than Python's.
    """
    code_points = np.arange(N_CODE_POINTS, dtype=np.uint32)
    code_points[0xD800:0xE000] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, np.append(decode_utf8(data)[1], len(data))).view(
        pa.string()
    )
    return np.array(pc.utf8_is_alpha(characters)), np.array(
        pc.utf8_is_numeric(characters)
    )
