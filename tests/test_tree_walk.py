"""Tests for tree traversal with high-cardinality categorical features."""

import pyarrow as pa

from barrelcast.models import tree_walk
from barrelcast.models.scoring import NODE_COLUMNS


def make_stumps(
    splits: list[tuple[int, float]], *encoders: dict[str, int]
) -> tree_walk.Trees:
    """Build one stump per (feature index, threshold), predicting 0 on the left and its 1-based number on the right."""
    node_rows = []
    for tree_no, (feature_index, threshold) in enumerate(splits, 1):
        node_rows.append((tree_no, 0, feature_index, threshold, True, 1, 2, 0.0))
        node_rows += [
            (tree_no, 1 + side, -1, 0.0, True, -1, -1, float(side * tree_no))
            for side in (0, 1)
        ]
    encoder_tables = [
        pa.table({"category": list(encoder), "input_index": list(encoder.values())})
        for encoder in encoders
    ]
    return tree_walk.build_trees(
        pa.table(list(zip(*node_rows, strict=True)), names=NODE_COLUMNS),
        encoder_tables,
        1,
    )


def test_feature_matrix_uses_one_column_per_categorical_feature_regardless_of_cardinality():
    trees = make_stumps(
        [(i, 0.5) for i in range(1, 3000)], {f"city {i}": i for i in range(1, 3000)}
    )
    features = [pa.array([1.0, None, 2.0, 3.0])], [
        pa.array(["city 7", "city 2999", "unseen", None])
    ]
    assert tree_walk._build_feature_matrix(trees, *features).shape == (4, 3)
    assert tree_walk.sum_leaf_outputs(trees, *features).ravel().tolist() == [
        7,
        2999,
        0,
        0,
    ]


def test_categories_match_one_hot_encoding_at_any_threshold_and_with_shared_indices():
    trees = make_stumps(
        [(1, 0.0), (2, 1.0), (2, -0.5), (9, 0.5), (2, 0.5)],
        {"a": 1, "b": 2, "c": 2},
        {"x": 1},
    )
    categorical_columns = [
        pa.array(["a", "b", "c", None]),
        pa.array([None, "x", None, None]),
    ]
    assert tree_walk.sum_leaf_outputs(
        trees, [pa.array([0.0] * 4)], categorical_columns
    ).ravel().tolist() == [4, 9, 8, 3]
