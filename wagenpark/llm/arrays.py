"""NumPy and Arrow array helpers shared by the operators' executor-side code."""

import numpy as np
import pyarrow as pa

# The multipliers of the SplitMix64 generator.
GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MIX = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MIX = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values ^= values >> 27
    values *= _SECOND_MIX
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for all starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


def encode_varints(values: np.ndarray, row_offsets: np.ndarray) -> pa.BinaryArray:
    """Encode rows of non-negative integers as a binary column of base-128 varints. Values below 128 take one byte."""
    remaining = values.astype(np.uint64)
    byte_lengths = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        byte_lengths += remaining >= 1 << bits
    byte_offsets = lengths_to_offsets(byte_lengths)
    data = np.empty(byte_offsets[-1], np.uint8)
    positions = byte_offsets[:-1]
    while len(remaining):
        data[positions] = remaining.astype(np.uint8) | 128
        has_more = remaining > 127
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    data[byte_offsets[1:] - 1] &= 127
    buffers = [
        None,
        pa.py_buffer(byte_offsets[row_offsets].astype(np.int32)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.binary(), len(row_offsets) - 1, buffers)


def decode_varints(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode a column produced by `encode_varints` into its integers and row offsets."""
    rows = column.cast(pa.large_binary()).combine_chunks()
    byte_offsets = np.frombuffer(rows.buffers()[1], np.int64)[rows.offset :][
        : len(rows) + 1
    ]
    data = np.frombuffer(rows.buffers()[2], np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ]
    last_byte_positions = np.flatnonzero(data < 128)
    byte_lengths = np.diff(last_byte_positions, prepend=-1)
    values = data[last_byte_positions].astype(np.uint64)
    for bytes_read in range(1, byte_lengths.max(initial=0)):
        pending = np.flatnonzero(byte_lengths > bytes_read)
        values[pending] = (values[pending] << 7) | (
            data[last_byte_positions[pending] - bytes_read] & 127
        )
    return values, np.searchsorted(last_byte_positions, byte_offsets - byte_offsets[0])
