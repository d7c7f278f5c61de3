"""Ragged arrays in NumPy: flat values plus `offsets` marking each row's start and the last row's end."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> 30)
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first value and each value that differs from its predecessor."""
    is_run_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_run_start[1:])
    return is_run_start


def get_run_offsets(is_run_start: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(is_run_start), len(is_run_start))


def reduce_rows(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value=0
) -> np.ndarray:
    """Reduce each row with `ufunc`, returning `fill_value` for empty rows."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.full(len(is_nonempty), fill_value, reduced.dtype)
    result[is_nonempty] = reduced
    return result


def unpack_rows(rows: pa.Array, dtype=np.uint8) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of binary rows as flat `dtype` values, along with the row offsets."""
    _, offsets, data = rows.buffers()
    offset_dtype = (
        np.int64 if rows.type in (pa.large_binary(), pa.large_string()) else np.int32
    )
    offsets = np.frombuffer(offsets, offset_dtype)[rows.offset :][
        : len(rows) + 1
    ].astype(np.int64)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values and offsets into an Arrow binary array. The inverse of `unpack_rows`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_rows(rows: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary rows between consecutive offsets."""
    data, byte_offsets = unpack_rows(rows)
    return pack_rows(data, byte_offsets[offsets])


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte span, reading eight bytes at a time."""
    words64 = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )

    def hash_words(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return mix64(
            (words64[positions] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * GOLDEN_RATIO_64
        )

    hashes = hash_words(starts, lengths)
    long_spans = np.flatnonzero(lengths > 8)
    tail_word_counts = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, tail_word_counts)
    byte_offsets = 8 * concat_ranges(1, tail_word_counts)
    tail_hashes = hash_words(
        starts[span_indices] + byte_offsets, lengths[span_indices] - byte_offsets
    )
    hashes[long_spans] = mix64(
        hashes[long_spans]
        + np.add.reduceat(tail_hashes, lengths_to_offsets(tail_word_counts)[:-1])
    )
    return hashes


def hash_rows(rows: pa.Array) -> np.ndarray:
    data, offsets = unpack_rows(rows)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
