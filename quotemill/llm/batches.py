"""Arrow helpers for Spark tasks: splitting batches by byte size and dictionary-encoding their words."""

import ctypes
import gc
import platform
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose sizes total at most `max_size`. An oversized row gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable, max_bytes: int = SLICE_BYTES, column: str | None = None
) -> Iterator:
    """Split arrays, or record batches measured by `column`, into slices of about `max_bytes` bytes of text."""
    for batch in batches:
        sizes = (
            pc.binary_length(batch[column] if column else batch).fill_null(0).to_numpy()
        )
        for row_slice in slice_by_size(sizes, max_bytes):
            yield batch[row_slice]
        del batch
        release_memory()


def release_memory() -> None:
    """Release unused memory to the OS. Spark reuses Python workers, which would otherwise stay at peak memory usage."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `sizes` with a leading zero."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def get_list_offsets(lists: pa.ListArray) -> np.ndarray:
    """Return each list's start offset in `lists.flatten()`, followed by the end offset of the last list."""
    offsets = lists.offsets.to_numpy()
    return offsets - offsets[0]


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element of `lists.flatten()`."""
    return np.repeat(np.arange(len(lists)), np.diff(get_list_offsets(lists)))


def build_list_array(
    offsets: np.ndarray, values: pa.Array | np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def unpack_binary(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary values as `dtype` arrays. Return the offsets and the flattened numbers; null is treated as empty."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    numbers = np.frombuffer(b"".join(values.drop_null().to_pylist()), dtype)
    return sizes_to_offsets(sizes) // numbers.itemsize, numbers


def join_by_indices(
    values: pa.Array, indices: pa.ListArray, separator: str | bytes
) -> pa.Array:
    """For each list of indices, concatenate the corresponding `values` with `separator`."""
    selected = build_list_array(
        get_list_offsets(indices), values.take(indices.flatten())
    )
    return pc.binary_join(selected, pa.scalar(separator, values.type))


def dictionary_encode_words(
    texts: pa.Array, split: Callable[[pa.Array], pa.ListArray]
) -> tuple[pa.Array, pa.ListArray]:
    """Return a dictionary of the distinct words in `texts`, and each text as a list of indices into it.

    Texts are split on ASCII whitespace, then `split` is applied to each distinct chunk. A null text has no words.
    """
    chunks = pc.ascii_split_whitespace(texts.cast(pa.string()).fill_null(""))
    chunk_offsets = get_list_offsets(chunks)
    chunks = chunks.flatten().dictionary_encode()
    parts = split(chunks.dictionary)
    is_word = pc.binary_length(parts.flatten()).to_numpy() > 0
    words = parts.flatten().filter(is_word).dictionary_encode()
    word_indices = build_list_array(
        sizes_to_offsets(is_word)[get_list_offsets(parts)], words.indices
    ).take(chunks.indices)
    return words.dictionary, build_list_array(
        get_list_offsets(word_indices)[chunk_offsets], word_indices.flatten()
    )
