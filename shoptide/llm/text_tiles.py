"""Compare documents within tiles: screen by sketch, then verify with exact Jaccard similarity.

A tile is a size-bounded group of rows. Rows with the same ``label`` are already known to be connected
and are not compared. One label per tile is the ``anchor``. Candidate pairs stay local to the task.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from shoptide.llm.arrays import (
    lengths_to_offsets,
    union_edges,
    lengths_to_row_indices,
    concat_ranges,
    run_start_mask,
)
from shoptide.llm.setsketch import REGISTER_DTYPE, JointLikelihood, SetSketch
from shoptide.llm.tasks import Columns, from_binary_column
from shoptide.llm.words import build_shingle_sets

_PAIRS_PER_BATCH = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings.

    With the defaults, the false negative probability is below 1e-5 for a pair exactly at the threshold and
    below 1e-8 at 80 percent similarity. A lower threshold requires more bands or fewer registers per band.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 64
    registers_per_band: int = 5
    min_shared_bands: int = 3
    # Skip verifying a pair if its log-likelihood at the threshold is more than this far below that at its estimate.
    max_log_likelihood_gap: float = 12.0

    @property
    def sketch(self) -> SetSketch:
        return SetSketch(self.bands * self.registers_per_band)


def screen_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Yield ``tile``, ``node``, ``label`` and ``anchor`` for rows whose sketches may match another in their tile."""
    tiles, candidate_offsets = _sort_with_candidate_offsets(tiles, bounds)
    registers = from_binary_column(tiles["registers"], REGISTER_DTYPE)[0].reshape(
        len(tiles), -1
    )
    sizes = tiles["n_shingles"].to_numpy()
    pair_counts = np.repeat(bounds[1:], np.diff(bounds)) - candidate_offsets
    is_candidate = np.zeros(len(tiles), bool)
    batch_starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(pair_counts)[:-1] // _PAIRS_PER_BATCH)
    )
    for start, end in pairwise([*batch_starts, len(tiles)]):
        left = start + lengths_to_row_indices(pair_counts[start:end])
        right = concat_ranges(candidate_offsets[start:end], pair_counts[start:end])
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        needs_check = ~(is_candidate[left] & is_candidate[right]) & (
            100 * min_sizes >= similarity.min_percent * max_sizes
        )
        left = left[needs_check]
        right = right[needs_check]
        likelihood = JointLikelihood(
            similarity.sketch,
            registers[left],
            registers[right],
            sizes[left],
            sizes[right],
        )
        estimate = likelihood.estimate()
        gap = likelihood.log_at(estimate) - likelihood.log_at(
            np.maximum(estimate, similarity.min_percent / 100)
        )
        is_plausible = gap <= similarity.max_log_likelihood_gap
        is_candidate[left[is_plausible]] = is_candidate[right[is_plausible]] = True
    yield tiles.select(["tile", "node", "label", "anchor"]).filter(is_candidate).columns


def verify_tiles(
    tiles: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Iterator[Columns]:
    """Merge labels by exact Jaccard similarity on the full shingle sets of ``text``.

    Yield an edge from each merged label to its root, which is the anchor or another label in its component.
    """
    tiles, candidate_offsets = _sort_with_candidate_offsets(tiles, bounds)
    shingles, set_offsets = build_shingle_sets(tiles["text"], similarity.shingle_words)
    sizes = np.diff(set_offsets)
    labels = tiles["label"].to_numpy()
    # Use each label's last row as its union-find representative.
    roots = candidate_offsets - 1
    for start, end in pairwise(bounds):
        unique_shingles, codes = np.unique(
            shingles[set_offsets[start] : set_offsets[end]], return_inverse=True
        )
        offsets = set_offsets[start : end + 1] - set_offsets[start]
        adjacency = np.zeros((end - start, end - start), bool)
        for row in np.flatnonzero(candidate_offsets[start:end] < end):
            first_candidate = candidate_offsets[start + row] - start
            in_row = np.zeros(len(unique_shingles), bool)
            in_row[codes[offsets[row] : offsets[row + 1]]] = True
            intersection = np.add.reduceat(
                in_row[codes[offsets[first_candidate] :]],
                offsets[first_candidate:-1] - offsets[first_candidate],
                dtype=int,
            )
            union = (
                sizes[start + row] + sizes[start + first_candidate : end] - intersection
            )
            adjacency[row, first_candidate:] = (
                100 * intersection >= similarity.min_percent * union
            )
        tile_roots = roots[start:end] - start
        union_edges(tile_roots, *np.nonzero(adjacency))
        roots[start:end] = tile_roots + start
    row_indices = np.arange(len(tiles))
    is_merged = (candidate_offsets - 1 == row_indices) & (roots != row_indices)
    yield [labels[is_merged], labels[roots[is_merged]]]


def _sort_with_candidate_offsets(
    tiles: pa.RecordBatch, bounds: np.ndarray
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Sort each tile by label, anchor last. Also return, for each row, the index of the first row after its label."""
    sort_indices = np.lexsort(
        [
            tiles[name].to_numpy(zero_copy_only=False)
            for name in ("label", "anchor", "tile")
        ]
    )
    tiles = tiles.take(sort_indices)
    is_label_start = run_start_mask(tiles["label"].to_numpy())
    is_label_start[bounds[:-1]] = True
    return (
        tiles,
        np.append(np.flatnonzero(is_label_start), len(tiles))[
            np.cumsum(is_label_start)
        ],
    )
