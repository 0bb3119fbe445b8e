"""Vectorized tokenization, word hashing and rolling n-gram hashes over the UTF-8 bytes of a batch of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\v\f\r"
SPACE = ord(" ")

# Maps each byte to a class. A word is a run of bytes with the same nonzero class.
NON_WHITESPACE_TABLE = bytes(byte not in WHITESPACE for byte in range(256))

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MIX_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A tokenized batch of texts, with words indexed consecutively across the batch. Null texts have no words.

    :ivar data: the concatenated bytes of the texts, each followed by a line feed.
    :ivar text_bounds: the start offset of each text in ``data``, followed by the end offset of the last.
    :ivar starts, ends: the byte offsets of each word in ``data``.
    :ivar bounds: the index of each text's first word, followed by the total word count.
    :ivar counts: the word count of each text.
    """

    def __init__(self, texts: pa.Array, byte_classes: bytes = NON_WHITESPACE_TABLE):
        self.data, self.text_bounds = strings_to_bytes(
            pc.binary_join_element_wise(texts.fill_null(""), "", "\n")
        )
        classes = np.frombuffer(
            b"\0" + self.data.tobytes().translate(byte_classes), np.uint8
        )
        self._kinds = classes[1:]
        transitions = np.flatnonzero(classes[1:] != classes[:-1])
        start_indices = np.flatnonzero(self._kinds[transitions])
        self.starts = transitions[start_indices]
        self.ends = transitions[start_indices + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return group_indices(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return positions_in_group(self.counts)

    @cached_property
    def remaining(self) -> np.ndarray:
        """The number of words from each word (inclusive) to the end of its text."""
        return np.repeat(self.bounds[1:], self.counts) - np.arange(len(self))

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def windows(self, length: int) -> np.ndarray:
        """Return the start index of every window of ``length`` words that fits within a single text."""
        return np.flatnonzero(self.remaining >= length)

    def window_hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the rolling polynomial hash of the ``length`` words at each start index, in O(1) per window."""
        prefix_sums, inverse_powers = self._polynomial
        return mix(
            (prefix_sums[starts + length] - prefix_sums[starts])
            * inverse_powers[starts]
        )

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.full(len(self), _GOLDEN_GAMMA, np.uint64).cumprod(),
            out=prefix_sums[1:],
        )
        return (
            prefix_sums,
            np.full(len(self), pow(_GOLDEN_GAMMA, -1, 1 << 64), np.uint64).cumprod(),
        )

    def strings(self) -> pa.Array:
        return bytes_to_strings(
            self.data[self._kinds != 0], group_offsets(self.ends - self.starts)
        )

    def joined(self, starts: np.ndarray, ends: np.ndarray) -> map:
        """Return the bytes of each non-empty word range, with whitespace collapsed to single spaces."""
        normalized = self.data.copy()
        keep_mask = self._kinds != 0
        normalized[self.ends], keep_mask[self.ends] = SPACE, True
        offsets = group_offsets(self.ends - self.starts + 1)
        slices = map(slice, offsets[starts].tolist(), (offsets[ends] - 1).tolist())
        return map(normalized[keep_mask].tobytes().__getitem__, slices)


def strings_to_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(strings) + 1, 4 * strings.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a string array from a data buffer and value offsets. Inverse of `strings_to_bytes`."""
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list, or 0 for nulls."""
    return lists.value_lengths().fill_null(0).to_numpy()


def group_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive groups of the given sizes, followed by the end offset of the last."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def group_indices(sizes: np.ndarray) -> np.ndarray:
    """Return each element's group index, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(sizes)), sizes)


def positions_in_group(sizes: np.ndarray) -> np.ndarray:
    """Return each element's position within its group, given the sizes of consecutive groups."""
    offsets = group_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def sum_by_group(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each consecutive group of ``values``. Empty groups sum to 0."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def range_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a boolean mask of length ``size`` marking the positions covered by any of the half-open ranges."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return deltas[:size].cumsum() > 0


def is_code_point_start(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the UTF-8 bytes that start a code point."""
    return (data & 0xC0) != 0x80


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(_MIX_MULTIPLIERS[0])
    values ^= values >> 27
    values *= np.uint64(_MIX_MULTIPLIERS[1])
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    lanes = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    sizes = ends - starts
    hashes = mix(lanes[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])

    long_spans = np.flatnonzero(sizes > 8)
    n_extra_lanes = (sizes[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_extra_lanes)
    offsets = (positions_in_group(n_extra_lanes) + 1) << 3
    extra_lanes = (
        lanes[starts[span_indices] + offsets]
        & _LOW_BYTE_MASKS[np.minimum(sizes[span_indices] - offsets, 8)]
    )
    np.add.at(hashes, span_indices, mix(mix(extra_lanes) + offsets.view(np.uint64)))
    return mix(hashes + sizes.view(np.uint64) * np.uint64(_GOLDEN_GAMMA))


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = strings_to_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])
