"""Block encoding for unsigned integers, transposed into byte or bit planes that are compressed separately.

The high bytes of small integers are nearly constant and the low bytes are nearly random. Separating them gives each
plane its own entropy code, and planes above the largest value's bit width are omitted.

Block layout: the number of values (uint32), bits per plane (uint8), the number of planes (uint8), each plane's
compressed size (uint32), then the planes as zstandard frames, least significant first. Integers are little-endian.
"""

from __future__ import annotations

import struct
from functools import cache
from typing import BinaryIO

import numpy as np
import zstandard

BIT_PLANES, BYTE_PLANES = 1, 8

_HEADER = struct.Struct("<IBB")


def encode_block(
    values: np.ndarray, plane_bits: int = BYTE_PLANES, level: int = 1
) -> bytes:
    """Encode `values` as one self-delimiting block."""
    bit_width = int(values.max(initial=0)).bit_length()
    planes = [(values >> shift).astype(np.uint8) for shift in range(0, bit_width, 8)]
    if plane_bits == BIT_PLANES:
        planes = [
            np.packbits(planes[bit // 8] & (1 << bit % 8)) for bit in range(bit_width)
        ]
    frames = [_compressor(level).compress(plane) for plane in planes]
    sizes = struct.pack(f"<{len(frames)}I", *map(len, frames))
    return b"".join(
        [_HEADER.pack(len(values), plane_bits, len(frames)), sizes, *frames]
    )


def read_block(stream: BinaryIO) -> np.ndarray:
    """Decode the next block into the smallest dtype that holds its planes. A corrupt plane raises a checksum error."""
    num_values, plane_bits, num_planes = _HEADER.unpack(stream.read(_HEADER.size))
    values = np.zeros(
        num_values, np.min_scalar_type(2 ** (num_planes * plane_bits) - 1)
    )
    for plane_index, size in enumerate(
        struct.unpack(f"<{num_planes}I", stream.read(4 * num_planes))
    ):
        plane = np.frombuffer(_decompressor().decompress(stream.read(size)), np.uint8)
        if plane_bits == BIT_PLANES:
            plane = np.unpackbits(plane, count=num_values)
        values |= plane.astype(values.dtype) << plane_index * plane_bits
    return values


@cache
def _compressor(level: int) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=level, write_checksum=True)


@cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()
