"""NumPy-based tokenization and shingle hashing for the texts within a single task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text a task processes at once. Intermediate arrays use about 20 times as much memory.
CHUNK_BYTES = 2 * 1024 * 1024

# 2^64 divided by the golden ratio: an odd multiplier with well-mixed bits.
HASH_MULTIPLIER = 0x9E3779B97F4A7C15

# A set's sketch stores the parity of the shingle count in each of 512 hash buckets.
SKETCH_LONGS = 8


def iter_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about `CHUNK_BYTES` of `text`."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        for start, end in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // CHUNK_BYTES)
        ):
            yield batch.slice(start, end - start)


class TokenizedTexts:
    """A flat word sequence for multiple texts, split on ASCII whitespace with A-Z lower-cased.

    Attributes:
        data: The concatenated text bytes, with a newline before and after each text.
        text_starts: The start offset of each text in `data`.
        starts, ends: The start and end offsets of each word in `data`.
        offsets: Text `i` contains the words from `offsets[i]` up to `offsets[i + 1]`.
        distinct, codes: Dictionary encoding in which word `j` is `distinct[codes[j]]`.
    """

    def __init__(self, texts: pa.Array):
        self.data = np.frombuffer(
            b"\n".join([b"", *texts.to_pylist(), b""]).lower(), np.uint8
        )
        self.text_starts = sizes_to_offsets(pc.binary_length(texts).to_numpy() + 1) + 1
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        self.starts = boundaries[::2]
        self.ends = boundaries[1::2]
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        buffers = map(
            pa.py_buffer,
            (sizes_to_offsets(self.ends - self.starts), self.data[in_word]),
        )
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self.starts), [None, *buffers]
        )
        encoded = words.dictionary_encode()
        self.distinct = encoded.dictionary
        self.codes = encoded.indices.to_numpy()

    def hashes(self, starts: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Return a 64-bit hash of the span of `length` words at each position in `starts`."""
        sums, inverse_powers = self._polynomial
        return mix_hashes(
            (sums[starts + length] - sums[starts]) * inverse_powers[starts]
        )

    def shingle_sets(
        self, starts: np.ndarray, lengths: np.ndarray, width: int
    ) -> ShingleSets:
        """Return each word span's distinct shingles. A span shorter than `width` is one shingle."""
        widths = np.minimum(lengths, width)
        counts = np.where(lengths > 0, lengths - widths + 1, 0)
        shingles = self.hashes(ranges(starts, counts), np.repeat(widths, counts))
        offsets = sizes_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_new = np.ones(len(shingles) + 1, bool)
        is_new[1:-1] = shingles[1:] != shingles[:-1]
        is_new[offsets] = True
        return ShingleSets(shingles[is_new[:-1]], sizes_to_offsets(is_new)[offsets])

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        """Polynomial prefix sums and inverse powers for hashing any word span in constant time."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
        powers, inverse_powers = (
            np.cumprod(np.full(len(self.codes), base, np.uint64))
            for base in (HASH_MULTIPLIER, pow(HASH_MULTIPLIER, -1, 2**64))
        )
        sums = np.zeros(len(self.codes) + 1, np.uint64)
        np.cumsum(word_hashes[self.codes] * powers, out=sums[1:])
        return sums, inverse_powers


class ShingleSets:
    """Sets of shingle hashes: set `i` is `shingles[offsets[i]:offsets[i + 1]]`, sorted ascending."""

    def __init__(self, shingles: np.ndarray, offsets: np.ndarray):
        self.shingles = shingles
        self.offsets = offsets
        self.sizes = np.diff(offsets)

    def digests(self) -> np.ndarray:
        """Return a signed 64-bit digest of each set. Equal sets have equal digests."""
        return np.diff(sizes_to_offsets(self.shingles.view(np.int64))[self.offsets])

    def owners(self) -> np.ndarray:
        """Return the index of the set that each shingle belongs to."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    def sketches(self) -> pa.ListArray:
        """Return bitmaps whose Hamming distance is at most the sets' symmetric difference size."""
        longs, bits = np.divmod(self.shingles.view(np.int64) % (64 * SKETCH_LONGS), 64)
        parities = np.zeros(len(self.sizes) * SKETCH_LONGS, np.int64)
        np.bitwise_xor.at(parities, self.owners() * SKETCH_LONGS + longs, 1 << bits)
        return list_array(np.arange(len(self.offsets)) * SKETCH_LONGS, parities)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to uint64 values to break linear relations between them."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(HASH_MULTIPLIER)
    return values ^ (values >> np.uint64(29))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges of `counts[i]` consecutive integers beginning at `starts[i]`."""
    offsets = sizes_to_offsets(counts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], counts)


def list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
