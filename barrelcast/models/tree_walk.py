"""Vectorized traversal of saved trees with NumPy, run inside Spark tasks.

This module is pickled by value and shipped to the executors with the functions that use it, so it
must not import anything else from the package.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

LEAF = -1

# Evaluate many rows against a few trees at a time to keep the nodes in the CPU cache.
_TRAVERSAL_BATCH_SIZE = 16_384
_UNKNOWN_CATEGORY = -1


class Trees(NamedTuple):
    """A batch of trees stored as flat node arrays. A leaf's child pointers refer to itself.

    Each node compares one column of the feature matrix with its threshold. The matrix holds every
    numeric feature twice, with nulls filled as -inf and as +inf, so the choice of column encodes the
    node's missing-value direction. Next come the categorical features, encoded as one-hot indices and
    tested for equality. Last come any `shared_inputs`: one-hot features that more than one
    categorical column can set.
    """

    roots: np.ndarray
    depth: int
    children: np.ndarray
    column: np.ndarray
    threshold: np.ndarray
    outputs: np.ndarray
    categories: list[tuple[list[str], np.ndarray]]
    shared_inputs: np.ndarray


def build_trees(
    nodes: pa.Table,
    encoders: Sequence[pa.Table],
    numeric_count: int,
    contribution_groups: Sequence[int] = (),
) -> Trees:
    """Build flat arrays from the nodes of complete trees. `encoders` holds one table per categorical column.

    A node's first output is its value. `contribution_groups` optionally lists the group of each
    numeric feature, followed by one group for all one-hot features. Each group adds an output: the
    cumulative change in value from splits on that group's features along the path from the root.
    """
    node_key = (nodes["tree_no"].to_numpy().astype(np.int64) << 32) + nodes[
        "node_no"
    ].to_numpy()
    order = np.argsort(node_key, kind="stable")
    node_key = node_key[order]
    fields = {name: nodes.column(name).to_numpy()[order] for name in nodes.column_names}
    roots = np.flatnonzero(fields["node_no"] == 0)
    is_internal = fields["left_node"] != LEAF
    internal = np.flatnonzero(is_internal)
    children = np.arange(len(node_key), dtype=np.int32).repeat(2).reshape(-1, 2)
    for side, name in enumerate(("left_node", "right_node")):
        children[internal, side] = np.searchsorted(
            node_key,
            node_key[internal] - fields["node_no"][internal] + fields[name][internal],
        )
    levels = list(_iter_internal_levels(roots, children, is_internal))

    split_feature = fields["input_index"]
    outputs = fields["node_value"][:, np.newaxis]
    if contribution_groups:
        group_mask = np.eye(max(contribution_groups) + 1)[
            np.take(contribution_groups, np.minimum(split_feature, numeric_count))
        ]
        outputs = np.hstack(
            [
                outputs,
                _compute_path_contributions(
                    fields["node_value"], group_mask, levels, children
                ),
            ]
        )

    categorical_nodes = np.flatnonzero(is_internal & (split_feature >= numeric_count))
    one_hot_indices = np.unique(split_feature[categorical_nodes])
    pruned_encoders = [
        encoder.filter(np.isin(encoder["input_index"], one_hot_indices))
        for encoder in encoders
    ]
    categories = [
        (encoder["category"].to_pylist(), encoder["input_index"].to_numpy())
        for encoder in pruned_encoders
    ]
    source_column, source_count = np.zeros((2, len(one_hot_indices)), int)
    for column_index, (_, feature_indices) in enumerate(categories):
        in_column = np.isin(one_hot_indices, feature_indices)
        source_column[in_column], source_count = column_index, source_count + in_column
    shared_inputs = one_hot_indices[source_count > 1]
    source_column[source_count > 1] = len(encoders) + np.arange(len(shared_inputs))

    column = np.where(
        is_internal, split_feature + numeric_count * ~fields["missing_left"], 0
    )
    column[categorical_nodes] = (
        2 * numeric_count
        + source_column[
            np.searchsorted(one_hot_indices, split_feature[categorical_nodes])
        ]
    )
    threshold = fields["threshold"].astype(float, copy=False)
    # Remap each categorical node's children to the branches taken for one-hot values 0 and 1.
    branches = (np.arange(2) > threshold[categorical_nodes, np.newaxis]).astype(int)
    children[categorical_nodes], threshold[categorical_nodes] = (
        np.take_along_axis(children[categorical_nodes], branches, axis=1),
        split_feature[categorical_nodes],
    )
    column = column.astype(np.min_scalar_type(column.max(initial=0)))
    return Trees(
        roots,
        len(levels),
        children.ravel(),
        column,
        threshold,
        outputs,
        categories,
        shared_inputs,
    )


def _iter_internal_levels(
    roots: np.ndarray, children: np.ndarray, is_internal: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the internal nodes at each depth, in breadth-first order."""
    level = roots
    while (parents := level[is_internal[level]]).size:
        yield parents
        level = children[parents].ravel()


def _compute_path_contributions(
    node_values: np.ndarray,
    group_mask: np.ndarray,
    levels: Sequence[np.ndarray],
    children: np.ndarray,
) -> np.ndarray:
    """For each node and feature group, sum the value changes from that group's splits on the path from the root."""
    contributions = np.zeros(group_mask.shape)
    for parents in levels:
        for child in children[parents].T:
            contributions[child] = (
                contributions[parents]
                + group_mask[parents]
                * (node_values[child] - node_values[parents])[:, np.newaxis]
            )
    return contributions


def sum_leaf_outputs(
    trees: Trees, numeric_features: Sequence[pa.Array], names: Sequence[pa.Array]
) -> np.ndarray:
    """Sum each row's leaf outputs across all trees, in tree order. `names` holds the categorical features."""
    row_count = len(numeric_features[0])
    sums = np.zeros((row_count, trees.outputs.shape[1]))
    for start in range(0, row_count, _TRAVERSAL_BATCH_SIZE):
        batch = slice(start, start + _TRAVERSAL_BATCH_SIZE)
        matrix = _build_feature_matrix(
            trees,
            [values[batch] for values in numeric_features],
            [values[batch] for values in names],
        )
        trees_per_batch = _TRAVERSAL_BATCH_SIZE // len(matrix)
        for roots in np.split(
            trees.roots, range(trees_per_batch, len(trees.roots), trees_per_batch)
        ):
            for leaves in _traverse_to_leaves(
                trees, roots, matrix, 2 * len(numeric_features)
            ):
                sums[batch] += trees.outputs.take(leaves, axis=0)
    return sums


def _build_feature_matrix(
    trees: Trees, numeric_features: Sequence[pa.Array], names: Sequence[pa.Array]
) -> np.ndarray:
    numeric_columns = [
        values.fill_null(fill_value)
        for fill_value in (-np.inf, np.inf)
        for values in numeric_features
    ]
    encoded_columns = []
    for values, (categories, feature_indices) in zip(
        names, trees.categories, strict=True
    ):
        category_indices = pc.index_in(
            values, value_set=pa.array(categories, values.type)
        ).fill_null(len(categories))
        encoded_columns.append(
            np.append(feature_indices, _UNKNOWN_CATEGORY)[category_indices.to_numpy()]
        )
    shared_columns = [
        np.where(np.equal(encoded_columns, index).any(axis=0), index, _UNKNOWN_CATEGORY)
        for index in trees.shared_inputs
    ]
    return np.column_stack([*numeric_columns, *encoded_columns, *shared_columns])


def _traverse_to_leaves(
    trees: Trees, roots: np.ndarray, matrix: np.ndarray, categorical_offset: int
) -> np.ndarray:
    """Return the index of the leaf each row reaches from each root, as an array of shape (trees, rows)."""
    flat_matrix = matrix.ravel()
    node = np.repeat(roots, len(matrix))
    row_offsets = np.tile(np.arange(len(matrix)) * matrix.shape[1], len(roots))
    # All indices are in bounds, and mode="wrap" is twice as fast as bounds checking.
    for _ in range(trees.depth):
        column = trees.column.take(node, mode="wrap")
        threshold = trees.threshold.take(node, mode="wrap")
        value = flat_matrix.take(row_offsets + column, mode="wrap")
        # Numeric splits go right above the threshold; categorical splits go right on equality.
        goes_right = (value > threshold) ^ (
            (value >= threshold) & (column >= categorical_offset)
        )
        node += node
        node += goes_right
        node[:] = trees.children.take(node, mode="wrap")
    return node.reshape(len(roots), len(matrix))


def add_node_depths(tree: pa.Table) -> pa.Table:
    """Add `depth` and `parent_rows` (the parent's `row_count`) to a single tree with contiguous node numbers."""
    tree = tree.sort_by("node_no")
    left, right, row_count = (
        tree[name].to_numpy() for name in ("left_node", "right_node", "row_count")
    )
    depth = np.zeros(len(tree), np.int32)
    parent_rows = row_count.copy()
    level = np.array([0])
    while (parents := level[left[level] != LEAF]).size:
        level = np.concatenate([left[parents], right[parents]])
        depth[level] = depth[parents[0]] + 1
        parent_rows[level] = np.tile(row_count[parents], 2)
    return tree.append_column("depth", [depth]).append_column(
        "parent_rows", [parent_rows]
    )
