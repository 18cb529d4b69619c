"""Tests for near-duplicate embedding detection on synthetic vectors and against brute force."""

import numpy as np
import pytest

from tallyline.llm import queries
from tallyline.llm.corpus import read_table
from tallyline.llm.embedding_dedup import (
    SearchConfig,
    find_near_duplicate_embeddings,
    estimate_link_recall,
)
from tallyline.llm.multi_index import MultiIndex
from tallyline.llm.numerics import normalize_rows
from tests import brute_force
from tests.comparing import assert_rows_equal

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, node string, vector string"


def rotate_vectors(vectors, cosine, rng):
    direction = rng.normal(size=vectors.shape)
    direction = normalize_rows(
        direction - (direction * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * direction


def reference_dedup(vectors):
    is_similar = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    components = brute_force.connected_components(
        list(map(tuple, np.argwhere(is_similar).tolist()))
    )
    return [
        (i, int(is_similar[i].sum()) - 1, keep_id, i == keep_id)
        for i, keep_id, _ in components
    ]


def test_dataset_embeddings_match_brute_force(spark, data_dir):
    rows = read_table(spark, data_dir, "embeddings").orderBy("vec_id").collect()
    expected = reference_dedup(np.array([row.embedding for row in rows]))
    assert_rows_equal(queries.near_vectors(spark, data_dir), expected)


def test_cells_are_probed_in_distance_order():
    rng = np.random.default_rng(0)
    codebook_a, codebook_b, vectors = (
        rng.normal(size=shape) for shape in ((5, 4), (5, 3), (20, 7))
    )
    centroids = np.array([[*a, *b] for a in codebook_a for b in codebook_b])
    expected = np.argsort(((vectors[:, None] - centroids) ** 2).sum(axis=2), axis=1)
    assert (
        MultiIndex((codebook_a, codebook_b), visits=25).cells(vectors) == expected
    ).all()


@pytest.mark.parametrize("target", [0.8, SearchConfig.target_recall])
def test_meets_target_recall_at_threshold_without_false_positives(build, target):
    rng = np.random.default_rng(1)
    base = normalize_rows(rng.normal(size=(3000, 64)))
    positives = rotate_vectors(base[:2000], 0.9501, rng)
    negatives = rotate_vectors(base[2000:], 0.9499, rng)
    vectors = np.vstack([base, positives, negatives])
    config = SearchConfig(target_recall=target, cell_rows=8)
    embeddings_df = build.table(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_embeddings(embeddings_df, config)
    n_links = np.array(
        [row.n_links for row in result_df.orderBy("vec_id").collect()]
    ).reshape(2, 3000)
    assert (
        (n_links[0] == n_links[1]).all()
        and n_links.max() == 1
        and not n_links[:, 2000:].any()
    )
    assert n_links[0, :2000].mean() >= target - 0.03
    assert estimate_link_recall(embeddings_df, result_df) == pytest.approx(
        n_links[0, :2000:20].mean()
    )
    index = MultiIndex.fit(vectors, 28, 0.95, target)
    assert index.visits < 0.1 * index.side**2


def test_dense_near_duplicate_cluster_is_tiled_and_counted_exactly(build):
    rng = np.random.default_rng(2)
    base = normalize_rows(rng.normal(size=(600, 16)))
    cluster = rotate_vectors(base[:1].repeat(300, axis=0), 0.985, rng)
    vectors = np.vstack([base, cluster, cluster[:40], 3 * base[5:9]])
    embeddings_df = build.table(EMBEDDINGS_SCHEMA, enumerate(vectors.tolist()))
    result_df = find_near_duplicate_embeddings(
        embeddings_df, SearchConfig(target_recall=1, tile_rows=100)
    )
    assert_rows_equal(result_df, reference_dedup(vectors))


def test_edge_case_rows(build):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, np.nan],
        [np.inf, 0.0],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (10, [1e200, 0.0]),
        (11, [1e-200, 0.0]),
        (None, [2.0, 0.1]),
    ]
    rows += [
        (12, [1.0, 0.0, 0.0]),
        (13, [0.0, 1.0]),
        (13, [0.0, 1.0]),
        (14, [1.0]),
        (15, [2.0]),
    ]
    expected = [
        (vec_id, 0, vec_id, True) for vec_id in (*range(len(invalid_vectors)), 12)
    ]
    expected += [(10, 2, 10, True), (11, 2, 10, False), (None, 2, 10, False)]
    expected += [
        (13, 1, 13, True),
        (13, 1, 13, True),
        (14, 1, 14, True),
        (15, 1, 14, False),
    ]
    assert_rows_equal(
        find_near_duplicate_embeddings(build.table(EMBEDDINGS_SCHEMA, rows)), expected
    )


def test_empty_input(build):
    assert find_near_duplicate_embeddings(build.table(EMBEDDINGS_SCHEMA, [])).isEmpty()
