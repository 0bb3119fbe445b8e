"""Compressed serialization of the arrays that are stored and shuffled during training."""

import math
import pickle

import numpy as np
import pyarrow as pa

_CODEC = "zstd"


def pack(values: np.ndarray, by_byte: bool = True) -> bytes:
    """Serialize and compress an array.

    :param by_byte: use byte stream split encoding, which groups the first bytes of all values, then the second and
        so on. This helps compress numbers of similar magnitude, but hides repeated values from the codec.
    """
    width = values.itemsize if by_byte else 1
    byte_planes = (
        np.ascontiguousarray(values)
        .reshape(-1)
        .view(np.uint8)
        .reshape(-1, width)
        .T.tobytes()
    )
    return pickle.dumps(
        (
            values.dtype,
            values.shape,
            width,
            pa.compress(byte_planes, _CODEC, asbytes=True),
        )
    )


def unpack(packed: bytes | pa.Buffer) -> np.ndarray:
    dtype, shape, width, compressed = pickle.loads(packed)
    n_bytes = math.prod(shape) * dtype.itemsize
    byte_planes = np.frombuffer(
        pa.decompress(compressed, n_bytes, _CODEC, asbytes=True), np.uint8
    )
    return (
        np.stack(np.split(byte_planes, width), axis=1)
        .reshape(-1)
        .view(dtype)
        .reshape(shape)
    )


def pack_keys(keys: np.ndarray) -> bytes:
    """Delta-encode and compress keys that are sorted in ascending order."""
    return pack(np.diff(keys, prepend=0))


def unpack_keys(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.cumsum(unpack(packed))


def pack_sparse(matrix: np.ndarray, offsets: np.ndarray | None = None) -> bytes:
    """Serialize a matrix as a bitmap and its non-zero values, so that each zero takes at most one bit.

    :param offsets: per-column float32 values that the reader adds to a float32 matrix before use. Each cell is then
        stored as the distance in ULPs from the offset to that sum, omitting the bits lost to rounding in the addition.
    """
    if offsets is not None:
        matrix = np.add(matrix, offsets, dtype=np.float32).view(
            np.int32
        ) - offsets.view(np.int32)
    is_nonzero = matrix != 0
    return pickle.dumps(
        (
            matrix.shape,
            offsets,
            pack(np.packbits(is_nonzero)),
            pack(matrix.compress(is_nonzero.ravel())),
        )
    )


def unpack_sparse(packed: bytes | pa.Buffer) -> np.ndarray:
    shape, offsets, bitmap, values = pickle.loads(packed)
    values = unpack(values)
    dense = np.zeros(math.prod(shape), values.dtype)
    dense[np.flatnonzero(np.unpackbits(unpack(bitmap)).view(bool))] = values
    dense = dense.reshape(shape)
    return (
        dense
        if offsets is None
        else (dense + offsets.view(np.int32)).view(np.float32) - offsets
    )
