"""Partition the shingle hash space so that similar sets are guaranteed to match in at least one segment."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from equity_engine.llm.batches import lengths_to_offsets
from equity_engine.llm.shingles import hashed_shingles, mix64

SKETCH_TYPE = "struct<n_shingles:long, bands:array<struct<tolerance:int, signatures:array<long>>>>"
SEGMENTS_TYPE = "array<struct<resident:boolean, quota:int, segments:array<struct<signature:long, shingles:array<long>>>>>"


class _SegmentedSet(NamedTuple):
    """A shingle set split into the segments of one size band."""

    resident: bool
    tolerance: int
    quota: int
    signatures: np.ndarray
    shingles: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class SegmentPartitioner:
    """Groups sets into size bands, each splitting the shingle hash range into its own number of equal segments.

    A set is ``resident`` in the band for its size, and is also added to the band below if it could match
    sets there. A segment's signature is the XOR of its shingles and a salt for the band and segment, so
    XORing the signature with one of its shingles gives the signature of the subset without that shingle.
    """

    shingle_words: int
    threshold: Fraction

    def sketches(self, texts: pa.Array) -> pa.Array:
        """Return a ``SKETCH_TYPE`` per text. A matching set differs in at most ``tolerance`` segments of a band."""
        shingle_sets = hashed_shingles(texts, self.shingle_words)
        entries, offsets = self._cut_all(shingle_sets)
        bands = _to_struct_array(
            tolerance=[entry.tolerance for entry in entries],
            signatures=_to_list_array([entry.signatures for entry in entries]),
        )
        return _to_struct_array(
            n_shingles=[len(shingles) for shingles in shingle_sets],
            bands=pa.ListArray.from_arrays(offsets, bands),
        )

    def segments(self, texts: pa.Array) -> pa.Array:
        """Return a ``SEGMENTS_TYPE`` per text. A match of equal or smaller size differs in under ``quota`` shingles."""
        entries, offsets = self._cut_all(hashed_shingles(texts, self.shingle_words))
        signatures = _to_list_array([entry.signatures for entry in entries])
        segment_offsets = lengths_to_offsets(
            _to_list_array([entry.lengths for entry in entries]).values.to_numpy()
        )
        subsets = pa.ListArray.from_arrays(
            segment_offsets,
            _to_list_array([entry.shingles for entry in entries]).values,
        )
        segments = pa.ListArray.from_arrays(
            signatures.offsets,
            _to_struct_array(signature=signatures.values, shingles=subsets),
        )
        bands = _to_struct_array(
            resident=[entry.resident for entry in entries],
            quota=[entry.quota for entry in entries],
            segments=segments,
        )
        return pa.ListArray.from_arrays(offsets, bands)

    def most_differences(self, size: int, other_size: int) -> int:
        """Return the maximum symmetric difference at which sets of these sizes meet the Jaccard threshold."""
        numerator, denominator = self.threshold.as_integer_ratio()
        return (
            (size + other_size) * (denominator - numerator) // (denominator + numerator)
        )

    def largest_partner(self, size: int) -> int:
        """Return the maximum size of a set that can match a set of the given size."""
        return size * self.threshold.denominator // self.threshold.numerator

    def _cut_all(
        self, shingle_sets: list[np.ndarray]
    ) -> tuple[list[_SegmentedSet], np.ndarray]:
        sizes = [len(shingles) for shingles in shingle_sets]
        upper_bounds = [0]
        while upper_bounds[-1] < max(sizes):
            upper_bounds.append(
                max(
                    self.largest_partner(upper_bounds[-1] + 1),
                    upper_bounds[-1] * 3 // 2,
                )
            )
        bounds_per_set = (
            upper_bounds[band - 1 : band + 1] if band else []
            for band in np.searchsorted(upper_bounds, sizes).tolist()
        )
        entries_per_set = [
            list(entries) for entries in map(self._cut, shingle_sets, bounds_per_set)
        ]
        return [
            entry for entries in entries_per_set for entry in entries
        ], lengths_to_offsets([len(entries) for entries in entries_per_set])

    def _cut(
        self, shingles: np.ndarray, upper_bounds: list[int]
    ) -> Iterator[_SegmentedSet]:
        size = len(shingles)
        prefix_xor = np.zeros(len(shingles) + 1, np.uint64)
        np.bitwise_xor.accumulate(shingles, out=prefix_xor[1:])
        for upper_bound in upper_bounds:
            if size > self.largest_partner(upper_bound):
                continue
            # Allocate extra segments so that each set can skip its most frequent ones.
            n_segments = (
                self.most_differences(upper_bound, self.largest_partner(upper_bound))
                * 17
                // 16
                + 2
            )
            segment_ids = np.arange(n_segments, dtype=np.uint64)
            offsets = np.append(
                shingles.searchsorted(segment_ids * np.uint64(2**64 // n_segments)),
                size,
            )
            yield _SegmentedSet(
                resident=size <= upper_bound,
                tolerance=self.most_differences(
                    size,
                    self.largest_partner(size) if size <= upper_bound else upper_bound,
                ),
                quota=self.most_differences(size, min(size, upper_bound)) + 1,
                signatures=prefix_xor[offsets[1:]]
                ^ prefix_xor[offsets[:-1]]
                ^ mix64(segment_ids + np.uint64(upper_bound << 32)),
                shingles=shingles,
                lengths=offsets[1:] - offsets[:-1],
            )


def _to_list_array(arrays: list[np.ndarray]) -> pa.ListArray:
    values = np.concatenate(arrays).view(np.int64) if arrays else np.empty(0, np.int64)
    return pa.ListArray.from_arrays(
        lengths_to_offsets([len(array) for array in arrays]), values
    )


def _to_struct_array(**fields: pa.Array | list) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
