"""Executor side of the grouped prefix join: filter the group pairs of two tiles, then verify their members."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LINKS_SCHEMA = "member bigint, linked_docs bigint, leader bigint"
_MATRIX_CELLS = 4 << 20


def verify_tile_pairs(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Yield the linked document count and component root (``leader``) for each linked member of a tile pair.

    Each input row holds the groups of the ``left`` and ``right`` tiles; a null ``right`` means a self-join.
    Each tile pair produces at most one row per member, regardless of the number of links.
    """
    for batch in batches:
        results = [np.zeros((3, 0), np.int64)]
        for left, right in zip(batch["left"], batch["right"]):
            results.extend(_compute_tile_links(left.values, right.values, percent))
        yield pa.record_batch(
            list(np.hstack(results)), ["member", "linked_docs", "leader"]
        )


def _compute_tile_links(
    left: pa.StructArray, right: pa.StructArray | None, percent: int
) -> Iterator[np.ndarray]:
    is_self_join = right is None
    right = left if is_self_join else right
    left_sizes, right_sizes = (tile.field("size").to_numpy() for tile in (left, right))
    candidates = (
        _compute_intersection_sizes(left.field("prefix"), right.field("prefix")) > 0
    )
    candidates &= 100 * np.minimum.outer(
        left_sizes, right_sizes
    ) >= percent * np.maximum.outer(left_sizes, right_sizes)
    if not candidates.any():
        return

    left_members, left_groups = _expand_groups(left, candidates.any(axis=1))
    right_members, right_groups = _expand_groups(right, candidates.any(axis=0))
    intersection_sizes = _compute_intersection_sizes(
        left_members.field("shingles"), right_members.field("shingles")
    )
    union_sizes = (
        np.add.outer(left_sizes[left_groups], right_sizes[right_groups])
        - intersection_sizes
    )
    links = candidates[np.ix_(left_groups, right_groups)] & (
        100 * intersection_sizes >= percent * union_sizes
    )
    if is_self_join:
        np.fill_diagonal(links, False)

    left_ids = left_members.field("member").to_numpy()
    left_roots, right_roots = _find_component_roots(
        links | np.eye(len(links), dtype=bool) if is_self_join else links, left_ids
    )
    yield np.stack(
        [left_ids, links @ right_members.field("docs").to_numpy(), left_roots]
    )[:, links.any(axis=1)]
    if not is_self_join:
        linked_docs = left_members.field("docs").to_numpy() @ links
        yield np.stack(
            [right_members.field("member").to_numpy(), linked_docs, right_roots]
        )[:, links.any(axis=0)]


def _expand_groups(
    groups: pa.StructArray, group_mask: np.ndarray
) -> tuple[pa.StructArray, np.ndarray]:
    """Return the members of the groups selected by ``group_mask``, and each member's group index."""
    members = groups.field("members")
    group_indices = pc.list_parent_indices(members).to_numpy()
    return (
        members.flatten().filter(group_mask[group_indices]),
        group_indices[group_mask[group_indices]],
    )


def _compute_intersection_sizes(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute the pairwise intersection sizes of the left and right sets by multiplying incidence matrices."""
    sides = [
        (len(sets), pc.list_parent_indices(sets).to_numpy(), sets.flatten().to_numpy())
        for sets in (left, right)
    ]
    common_values = np.intersect1d(sides[0][2], sides[1][2])
    counts = np.zeros((len(left), len(right)), np.int64)
    chunk_size = _MATRIX_CELLS // max(counts.shape)
    for start in range(0, len(common_values), chunk_size):
        left_matrix, right_matrix = (
            _build_incidence_matrix(*side, common_values[start : start + chunk_size])
            for side in sides
        )
        counts += (left_matrix @ right_matrix.T).astype(np.int64)
    return counts


def _build_incidence_matrix(
    n_sets: int, set_indices: np.ndarray, values: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    column_indices = np.searchsorted(columns, values).clip(max=len(columns) - 1)
    is_present = columns[column_indices] == values
    matrix = np.zeros((n_sets, len(columns)), np.float32)
    matrix[set_indices[is_present], column_indices[is_present]] = 1
    return matrix


def _find_component_roots(
    links: np.ndarray, row_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and column of a link matrix with the minimum row ID in its connected component."""
    row_roots, column_roots = (np.full(size, -1) for size in links.shape)
    for start in np.argsort(row_ids):
        rows = [start] if row_roots[start] < 0 else []
        while len(rows):
            columns = np.flatnonzero(links[rows].any(axis=0) & (column_roots < 0))
            row_roots[rows] = column_roots[columns] = row_ids[start]
            rows = np.flatnonzero(links[:, columns].any(axis=1) & (row_roots < 0))
    return row_roots, column_roots
