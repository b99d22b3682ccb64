"""Executor-side MinHash bucketing of paragraphs and word runs for paragraph deduplication."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from haulwatch.llm.words import (
    ShingleSets,
    TokenizedTexts,
    iter_chunks,
    list_array,
    sizes_to_offsets,
    ranges,
    run_offsets,
    mix_hashes,
)

SPAN_FIELDS = "start:long, end:long"
SIGNATURE_COLUMNS = f"buckets array<long>, stretches array<struct<{SPAN_FIELDS}, bucket:long, content:long>>"
DETAIL_COLUMNS = (
    f"paragraphs array<struct<{SPAN_FIELDS}, node:long, buckets:array<long>, sketch:array<long>, "
    f"shingles:array<long>>>, runs array<struct<{SPAN_FIELDS}, content:long>>"
)


def tune_lsh_bands(threshold: float, recall: float, max_hashes: int) -> tuple[int, int]:
    """Return the band count and rows per band that achieve `recall` at similarity `threshold`.

    Picks the most rows per band that fit within `max_hashes`, which minimises false positives.
    """
    for rows_per_band in range(max_hashes, 0, -1):
        for n_bands in range(1, max_hashes // rows_per_band + 1):
            if 1 - (1 - threshold**rows_per_band) ** n_bands >= recall:
                return n_bands, rows_per_band
    raise ValueError(
        f"{max_hashes} hashes cannot reach a recall of {recall} at {threshold}"
    )


@dataclass(frozen=True)
class MinHasher:
    """Hashes paragraphs of at least `min_paragraph_words` words and all `min_words`-word runs."""

    min_words: int
    min_paragraph_words: int
    width: int
    bands: int
    rows: int
    seed: int

    def sign(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each row's paragraph `buckets` and `stretches` (consecutive runs in one bucket)."""
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts(chunk["text"])
            paragraph_starts, _, _, buckets = self._paragraphs(tokens)
            row_indices = np.repeat(
                _positions_to_rows(tokens, paragraph_starts), self.bands
            )
            run_starts, minhashes = self._runs(tokens)
            boundaries = run_offsets(minhashes + _positions_to_rows(tokens, run_starts))
            span_starts = run_starts[boundaries[:-1]]
            lengths = np.diff(boundaries) + self.min_words - 1
            content_hashes = tokens.hashes(span_starts, lengths).view(np.int64)
            fields = {"bucket": minhashes[boundaries[:-1]], "content": content_hashes}
            yield pa.record_batch(
                {
                    "row_key": chunk["row_key"],
                    "buckets": _group_by_row(row_indices, buckets.ravel(), len(chunk)),
                    "stretches": _build_spans(
                        tokens, span_starts, lengths, lengths > 0, **fields
                    ),
                }
            )

    def detail(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the data needed to verify candidate paragraphs and runs in a `shared` bucket."""
        for chunk in iter_chunks(batches):
            tokens = TokenizedTexts(chunk["text"])
            shared_buckets = chunk["shared"].flatten().to_numpy()
            paragraph_starts, lengths, shingle_sets, buckets = self._paragraphs(tokens)
            is_shared = np.isin(buckets, shared_buckets)
            paragraphs = _build_spans(
                tokens,
                paragraph_starts,
                lengths,
                is_shared.any(axis=1),
                node=shingle_sets.digests(),
                buckets=list_array(
                    sizes_to_offsets(is_shared.sum(axis=1)), buckets[is_shared]
                ),
                sketch=shingle_sets.sketches(),
                shingles=list_array(
                    shingle_sets.offsets, shingle_sets.shingles.view(np.int64)
                ),
            )
            run_starts, minhashes = self._runs(tokens)
            content_hashes = tokens.hashes(run_starts, self.min_words).view(np.int64)
            runs = _build_spans(
                tokens,
                run_starts,
                self.min_words,
                np.isin(minhashes, shared_buckets),
                content=content_hashes,
            )
            details = {
                "row_key": chunk["row_key"],
                "paragraphs": paragraphs,
                "runs": runs,
            }
            yield pa.record_batch(details)

    def _paragraphs(
        self, tokens: TokenizedTexts
    ) -> tuple[np.ndarray, np.ndarray, ShingleSets, np.ndarray]:
        """Return each paragraph's first word index, length, shingles and LSH bucket per band."""
        boundaries = self._paragraph_edges(tokens)
        meets_min_length = np.diff(boundaries) >= self.min_paragraph_words
        starts = boundaries[:-1][meets_min_length]
        lengths = np.diff(boundaries)[meets_min_length]
        shingle_sets = tokens.shingle_sets(starts, lengths, self.width)

        rng = np.random.default_rng(self.seed)
        multipliers = (
            rng.integers(2**32, size=(self.bands, self.rows), dtype=np.uint32) | 1
        )
        truncated_hashes = shingle_sets.shingles.astype(np.uint32)
        buckets = np.zeros((self.bands, len(starts)), np.uint64)
        for (band, _), multiplier in np.ndenumerate(multipliers):
            minhashes = np.minimum.reduceat(
                truncated_hashes * multiplier, shingle_sets.offsets[:-1]
            )
            buckets[band] = mix_hashes(buckets[band] + minhashes)
        return starts, lengths, shingle_sets, buckets.view(np.int64).T

    def _paragraph_edges(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return paragraph boundaries, merging short lines up to blank lines, then across them."""
        line_breaks = np.searchsorted(
            tokens.starts, np.flatnonzero(tokens.data == ord("\n"))
        )
        boundaries, n_breaks = np.unique(line_breaks, return_counts=True)
        for hard_boundaries in (
            np.union1d(tokens.offsets, boundaries[n_breaks > 1]),
            tokens.offsets,
        ):
            meets_min_length = np.pad(
                np.diff(boundaries) >= self.min_paragraph_words, 1
            )
            boundaries = boundaries[
                np.isin(boundaries, hard_boundaries)
                | meets_min_length[:-1]
                | meets_min_length[1:]
            ]
        return boundaries

    def _runs(self, tokens: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return each run's first word index and MinHash, using shingles a third of its length."""
        run_counts = np.maximum(np.diff(tokens.offsets) - self.min_words + 1, 0)
        starts = ranges(tokens.offsets[:-1], run_counts)
        shingle_width = math.ceil(self.min_words / 3)
        minhashes = tokens.hashes(
            np.arange(len(tokens.codes) - shingle_width + 1), shingle_width
        )
        window_size = 1
        n_shingles = self.min_words - shingle_width + 1
        while window_size < n_shingles:
            step = min(window_size, n_shingles - window_size)
            minhashes = np.minimum(minhashes[:-step], minhashes[step:])
            window_size = window_size + step
        return starts, minhashes[starts].view(np.int64)


def _positions_to_rows(tokens: TokenizedTexts, positions: np.ndarray) -> np.ndarray:
    return np.searchsorted(tokens.offsets, positions, side="right") - 1


def _group_by_row(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.ListArray:
    return list_array(
        sizes_to_offsets(np.bincount(row_indices, minlength=n_rows)), values
    )


def _build_spans(
    tokens: TokenizedTexts,
    first_indices: np.ndarray,
    lengths: np.ndarray | int,
    mask: np.ndarray,
    **fields: np.ndarray | pa.Array,
) -> pa.ListArray:
    """Return each text's spans selected by `mask`, with text-relative byte offsets and `fields`."""
    row_indices = _positions_to_rows(tokens, first_indices)
    last_indices = first_indices + lengths - 1
    text_starts = tokens.text_starts[row_indices]
    offsets = {
        "start": tokens.starts[first_indices] - text_starts,
        "end": tokens.ends[last_indices] - text_starts,
    }
    spans = pa.record_batch(offsets | fields).filter(mask).to_struct_array()
    return _group_by_row(row_indices[mask], spans, len(tokens.offsets) - 1)
