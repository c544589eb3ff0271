"""Per-block alternating least squares (ALS): solve a block's factors and build messages for partner blocks.

A *cell* aggregates the ratings of one user-movie pair, as a count and a sum for each of several fits trained
together. Normally both ids store the cell, and each receives its partner's factor vector. To mitigate skew, a hot
id does not: its partner's block pre-aggregates the normal equations of such cells and sends the partial sums instead.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd

from starcast.functions.arrays import (
    GOLDEN_RATIO_64,
    list_sums,
    mix64,
    lengths_to_offsets,
    run_offsets,
    stable_argsort,
    is_run_start,
)
from starcast.functions.lasso import solve_lasso
from starcast.functions.parcels import (
    pack_arrays,
    assign_hash_ranges,
    unpack_and_concat,
)

# Number of hot ids whose normal equations are held in memory at a time.
HOT_IDS_PER_CHUNK = 256

# (destination block, factor vectors, hot ids, partial sums for those ids)
BlockMessage = tuple[int, bytes, bytes, bytes]

_CELLS_PER_PRODUCT = 2**12
_IDS_PER_SOLVE = 2**11
# Which side stores a cell: only the id it is partitioned by, both ids, or only the partner.
_OWN, _BOTH, _PARTNER = range(3)


@dataclass(frozen=True)
class Cells:
    """Cells in a CSR-style layout, with one group per least-squares problem.

    Attributes:
        offsets: The start offset of each group.
        known: Per cell, the index of the fixed factor vector.
        counts: Per cell and fit, the number of ratings.
        totals: Per cell and fit, the sum of ratings.
    """

    offsets: np.ndarray
    known: np.ndarray
    counts: np.ndarray
    totals: np.ndarray

    def designs(
        self, vectors: np.ndarray, fit: int, groups: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield batches of similarly sized groups with their padded design matrices and targets."""
        if not len(self.known):
            return
        _, n_fits, dims = vectors.shape
        flat_vectors = vectors.reshape(-1, dims)
        counts = self.counts[:, fit]
        totals = self.totals[:, fit]
        sizes = (self.offsets[groups + 1] - self.offsets[groups]).clip(1)
        # Round sizes up to three significant bits, so padding adds at most 25%.
        granularity = 2 ** (np.log2(sizes).astype(int) - 2).clip(0)
        widths = -(-sizes // granularity) * granularity
        for width in np.unique(widths):
            bucket = groups[widths == width]
            batch_size = max(_CELLS_PER_PRODUCT // width, 1)
            for start in range(0, len(bucket), batch_size):
                batch = bucket[start : start + batch_size]
                cell_idx = self.offsets[batch, None] + np.arange(width)
                is_valid = cell_idx < self.offsets[batch + 1, None]
                cell_idx *= is_valid
                scales = np.sqrt(counts[cell_idx] * is_valid, dtype=float)
                design = flat_vectors.take(
                    self.known[cell_idx].astype(np.intp) * n_fits + fit, axis=0
                ).astype(float)
                is_scaled = scales != 1
                design[is_scaled] *= scales[is_scaled][:, None]
                yield batch, design, (totals[cell_idx] * is_valid / scales.clip(1))[
                    ..., None
                ]

    def equations(self, vectors: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """Return the Gram matrix, right-hand side and count per group and fit. ``groups`` must be ascending."""
        _, n_fits, dims = vectors.shape
        sums = np.zeros((len(groups), n_fits, dims, dims + 2))
        sums[..., -1] = self.n_ratings[groups, :, None]
        for fit in range(n_fits if len(groups) else 0):
            for batch, design, target in self.designs(vectors, fit, groups):
                idx = np.searchsorted(groups, batch)
                sums[idx, fit, :, :dims], sums[idx, fit, :, dims:-1] = (
                    design.mT @ design,
                    design.mT @ target,
                )
        return sums

    @cached_property
    def n_ratings(self) -> np.ndarray:
        """The number of ratings per group and fit."""
        return list_sums(self.counts.astype(float), self.offsets)


class MessageAccumulator:
    """Collects one block's incoming messages. Each hot id keeps a running total in ``sums`` across all senders."""

    def __init__(self) -> None:
        self.sums: dict[int, np.ndarray] = {}
        self._vectors: dict[int, bytes] = {}

    def take(self, sender: int, vectors: bytes, ids: bytes, sums: bytes) -> None:
        """Add a message produced by :meth:`Block.letters`."""
        if not ids:
            self._vectors[sender] = vectors
            return
        hot_ids = np.frombuffer(ids, np.int64).tolist()
        for hot_id, partial_sum in zip(
            hot_ids, np.frombuffer(sums).reshape(len(hot_ids), -1), strict=True
        ):
            self.sums[hot_id] = self.sums.get(hot_id, 0) + partial_sum

    def vectors(self) -> np.ndarray:
        """Return all received vectors as a flat array, ordered by block and id."""
        return np.frombuffer(
            b"".join(self._vectors[sender] for sender in sorted(self._vectors)),
            np.float32,
        )


@dataclass(frozen=True)
class Block:
    """A partition of users or movies.

    Attributes:
        ids: The ids in ascending order.
        held: Their cells, grouped by id. ``known`` indexes the received vectors, ordered by block and id.
        routes: Sorted (partner block, local id index) rows listing the vectors each partner block needs.
        lent: The cells stored on behalf of hot partners, grouped by partner.
        borrowers: Sorted (block, id) rows for those hot partners.
    """

    ids: np.ndarray
    held: Cells
    routes: np.ndarray
    lent: Cells
    borrowers: np.ndarray

    @classmethod
    def of(cls, payloads: Sequence[bytes]) -> "Block":
        """Build a block from its :func:`partition_cells` payloads, summing the cells of duplicate pairs."""
        entity, partner, partner_block, owner, counts, totals = unpack_and_concat(
            payloads
        )
        local_idx, ids = pd.factorize(entity, sort=True)
        route_keys = np.sort((partner_block * len(ids) + local_idx)[owner != _OWN])
        routes = np.divmod(route_keys[is_run_start(route_keys)], len(ids))

        stored_rows = np.flatnonzero(owner != _PARTNER)
        partner_idx, partners = pd.factorize(partner[stored_rows], sort=True)
        blocks = np.zeros_like(partners)
        blocks[partner_idx] = partner_block[stored_rows]
        receive_order = np.argsort(blocks, kind="stable")
        received_idx = np.argsort(receive_order).astype(np.int32)[partner_idx]

        pair_keys = local_idx[stored_rows] * len(partners) + received_idx
        order = np.argsort(pair_keys)
        stored_rows, runs = stored_rows[order], run_offsets(pair_keys[order])
        cell_rows = stored_rows[runs[:-1]]
        vector_idx = received_idx[order[runs[:-1]]]
        row_values = (
            values.reshape(len(local_idx), -1)[stored_rows]
            for values in (counts.astype(float), totals.view(float))
        )
        counts, totals = (_downcast(list_sums(values, runs)) for values in row_values)

        hot_cells = np.flatnonzero(owner[cell_rows] == _OWN)
        hot_cells = hot_cells[np.argsort(vector_idx[hot_cells], kind="stable")]
        hot_offsets = run_offsets(vector_idx[hot_cells])
        return cls(
            ids,
            Cells(
                lengths_to_offsets(
                    np.bincount(local_idx[cell_rows], minlength=len(ids))
                ),
                vector_idx,
                counts,
                totals,
            ),
            np.column_stack(routes).astype(np.int32, order="F"),
            Cells(
                hot_offsets,
                local_idx[cell_rows[hot_cells]].astype(np.int32),
                counts[hot_cells],
                totals[hot_cells],
            ),
            np.column_stack([blocks, partners])[
                receive_order[vector_idx[hot_cells[hot_offsets[:-1]]]]
            ],
        )

    def solve(
        self, messages: MessageAccumulator, n_fits: int, dims: int, l2: float, l1: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the factor vector that minimises the regularised loss, and the rating count, per id and fit."""
        fixed_vectors = messages.vectors().reshape(-1, n_fits, dims)
        hot_sums = {
            hot_id: sums.reshape(n_fits, dims, dims + 2)
            for hot_id, sums in messages.sums.items()
        }
        # Skip dimensions that are zero for all partners, as they solve to zero. In a sparse model, most are.
        is_active = fixed_vectors[:1].any(axis=(0, 1))
        if not is_active.all():
            is_active = np.any(
                [
                    fixed_vectors.any(axis=(0, 1)),
                    *[s[..., :dims].any(axis=(0, 1)) for s in hot_sums.values()],
                ],
                0,
            )
        if is_active.all() or not is_active.any():
            return self._solve(fixed_vectors, hot_sums, l2, l1)
        column_mask = np.append(is_active, [True, True])
        hot_sums = {
            hot_id: sums[:, is_active][..., column_mask]
            for hot_id, sums in hot_sums.items()
        }
        factors = np.zeros((len(self.ids), n_fits, dims), np.float32)
        factors[..., is_active], n = self._solve(
            fixed_vectors.compress(is_active, axis=2), hot_sums, l2, l1
        )
        return factors, n

    def _solve(
        self,
        fixed_vectors: np.ndarray,
        hot_sums: dict[int, np.ndarray],
        l2: float,
        l1: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        _, n_fits, dims = fixed_vectors.shape
        is_hot = np.isin(self.ids, np.array(list(hot_sums), np.int64))
        n = self.held.n_ratings.copy()
        factors = np.zeros((len(self.ids), n_fits, dims, 1), np.float32)

        # Use the normal equations for hot ids, which have no full design matrix, and for the lasso solver.
        normal_eq_idx = np.flatnonzero(is_hot | (l1 > 0))
        for start in range(0, len(normal_eq_idx), _IDS_PER_SOLVE):
            chunk = normal_eq_idx[start : start + _IDS_PER_SOLVE]
            sums = self.held.equations(fixed_vectors, chunk)
            for i in np.flatnonzero(is_hot[chunk]):
                sums[i] += hot_sums[self.ids[chunk[i]]]
            n[chunk] = sums[:, :, 0, -1]
            for fit, weights in enumerate(n[chunk].clip(1).T):
                grams = sums[:, fit, :, :dims] + l2 * weights[:, None, None] * np.eye(
                    dims
                )
                factors[chunk, fit, :, 0] = solve_lasso(
                    grams, sums[:, fit, :, dims], l1 * weights
                )

        penalties = l2 * n.clip(1)[:, :, None, None]
        for fit in range(n_fits):
            for batch, design, target in self.held.designs(
                fixed_vectors, fit, np.delete(np.arange(len(n)), normal_eq_idx)
            ):
                ridge = penalties[batch, fit] * np.eye(min(design.shape[1:]))
                # With fewer ratings than latent dimensions, the dual system is smaller.
                if design.shape[1] == 1:
                    factors[batch, fit] = design.mT * (
                        target / (np.vecdot(design, design)[..., None] + ridge)
                    )
                elif design.shape[1] < dims:
                    factors[batch, fit] = design.mT @ np.linalg.solve(
                        design @ design.mT + ridge, target
                    )
                else:
                    factors[batch, fit] = np.linalg.solve(
                        design.mT @ design + ridge, design.mT @ target
                    )
        return factors[..., 0], n

    def letters(self, vectors: np.ndarray) -> Iterator[list[BlockMessage]]:
        """Yield the messages for partner blocks in chunks: factor vectors, then partial sums."""
        yield build_vector_messages(self.routes, vectors)
        yield from self.sum_letters(vectors)

    def sum_letters(self, vectors: np.ndarray) -> Iterator[list[BlockMessage]]:
        """Yield partial-sum messages for hot partners, in chunks because their number is unbounded."""
        for start in range(0, len(self.borrowers), HOT_IDS_PER_CHUNK):
            blocks, ids = self.borrowers[start : start + HOT_IDS_PER_CHUNK].T
            sums = self.lent.equations(vectors, start + np.arange(len(ids)))
            yield [
                (blocks[a], b"", ids[a:b].tobytes(), sums[a:b].tobytes())
                for a, b in pairwise(run_offsets(blocks))
            ]


def partition_cells(
    ids: np.ndarray,
    partners: np.ndarray,
    hotness_diff: np.ndarray,
    ratings: np.ndarray,
    fit_mask: np.ndarray,
    blocks: np.ndarray,
) -> Iterator[tuple[int, bytes]]:
    """Hash-partition ratings by ``ids`` and yield a serialized payload of cells for each non-empty block.

    A cell stored only by the partner just records which block needs the id's vector. Duplicate cells are
    combined map-side, so neither a hot id nor a repeated pair overloads a block.

    Args:
        ids: The user or movie id of each rating.
        partners: The id on the other side of each rating.
        hotness_diff: Positive if the id is the hotter key, negative if its partner is.
        ratings: The rating values.
        fit_mask: Per rating and fit, whether the rating is in that fit's training set.
        blocks: The ids of all blocks.
    """
    block_idx, partner_block_idx = (
        assign_hash_ranges(mix64(keys.view(np.uint64)), len(blocks))
        for keys in (ids, partners)
    )
    owner = _BOTH + np.sign(hotness_diff)
    keys = ids, partners * (owner != _PARTNER), blocks[partner_block_idx], owner
    hashes = mix64(
        mix64(ids.view(np.uint64))
        + keys[1].view(np.uint64) * GOLDEN_RATIO_64
        + partner_block_idx.view(np.uint64)
    )
    bits = len(blocks).bit_length()
    order = stable_argsort(block_idx.view(np.uint64) << 64 - bits | hashes >> bits)
    for start, end in pairwise(run_offsets(block_idx[order])):
        rows = order[start:end]
        columns, is_counted = [key[rows] for key in keys], fit_mask[rows] & (
            owner[rows, None] != _PARTNER
        )
        runs = run_offsets(*columns)
        values = is_counted.astype(np.int64), np.where(
            is_counted, ratings[rows, None], 0.0
        )
        sums = [list_sums(per_fit, runs).ravel() for per_fit in values]
        yield blocks[block_idx[rows[0]]], pack_arrays(
            *[column[runs[:-1]] for column in columns], *sums
        )


def build_vector_messages(
    routes: np.ndarray, vectors: np.ndarray
) -> list[BlockMessage]:
    """Build one message per destination block in ``routes``, containing the vectors it needs."""
    runs = pairwise(run_offsets(routes[:, 0]))
    return [
        (routes[a, 0], vectors.take(routes[a:b, 1], 0).tobytes(), b"", b"")
        for a, b in runs
    ]


def _downcast(values: np.ndarray) -> np.ndarray:
    """Cast ``values`` to a smaller dtype if the conversion is lossless."""
    with np.errstate(invalid="ignore", over="ignore"):
        candidates = (
            values.astype(dtype) for dtype in (np.uint8, np.float16, np.float32)
        )
        return next(
            (
                candidate
                for candidate in candidates
                if np.array_equal(candidate, values)
            ),
            values,
        )
