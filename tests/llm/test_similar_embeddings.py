import numpy as np
import pyarrow as pa
import pytest

from airtrust.llm import queries, similar_embeddings
from airtrust.llm.pivot_index import NO_CORE, Pivots, PivotSettings, candidates
from airtrust.llm.recipe import SCHEMAS, load
from airtrust.llm.similar_embeddings import group_similar_embeddings
from tests.builders import make_df, rows
from tests.llm.brute_force import vector_groups
from tests.llm.corpus import with_clashing_columns


def table(spark, vectors):
    return make_df(
        spark, SCHEMAS["embeddings"], enumerate(vectors.tolist())
    ).repartition(3)


def normalize_vectors(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    """For each unit vector, return a random unit vector with exactly the given cosine similarity to it."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_vectors(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_describe_returns_nearest_pivots_in_order():
    pivots = Pivots(
        PivotSettings(described=3, posted=1, shared=1),
        0.9,
        {4: np.eye(4, dtype=np.float32)},
    )
    nearest_pivots, cores = pivots.describe(
        pa.array([[1.0, 5, -9, 3], [1.0, 2], [0.0, 1, 2, 9.6], [0.0, 1, 2, 9.8]])
    )
    assert nearest_pivots.tolist() == [[1, 3, 0], [0, 1, 2], [3, 2, 1], [3, 2, 1]]
    assert cores.tolist() == [NO_CORE, NO_CORE, NO_CORE, 3]


def test_candidates_share_enough_pivots_and_use_lowest_shared_posting_list():
    nearest_pivots = np.array([[5, 2, 7, 8], [2, 5, 7, 9], [5, 6, 7, 8], [5, 3, 1, 4]])
    candidate_mask = candidates(
        nearest_pivots,
        nearest_pivots,
        5,
        PivotSettings(described=4, posted=2, shared=3),
    )
    assert np.argwhere(np.triu(candidate_mask, 1)).tolist() == [[0, 2]]


@pytest.mark.parametrize(("length", "bias"), [(64, 0.0), (256, 0.6)])
def test_recall_near_threshold_is_at_least_90_percent_without_false_positives(
    spark, length, bias
):
    rng = np.random.default_rng(length)
    originals = normalize_vectors(rng.normal(bias, 1, (2_000, length)))
    vectors = np.vstack(
        [
            originals,
            make_vectors_at_cosine(originals[:1_000], 0.9001, rng),
            make_vectors_at_cosine(originals[1_000:], 0.8999, rng),
        ]
    )
    actual = np.array(
        rows(group_similar_embeddings(table(spark, vectors)), "vec_id", "n_links")
    )[:, 1]
    expected = np.array(vector_groups(vectors, 0.9))[:, 1]
    assert (
        actual <= expected
    ).all() and actual.sum() >= 0.9 * expected.sum() >= 0.9 * 2_000


@pytest.mark.parametrize(("task_rows", "block_vectors"), [(200_000, 1536), (150, 60)])
def test_clusters_duplicates_and_chains_match_brute_force(
    with_task_rows, task_rows, block_vectors
):
    rng = np.random.default_rng(5)
    random_vectors = normalize_vectors(rng.normal(size=(300, 32)))
    chain = [random_vectors[:1]]
    for _ in range(30):
        chain.append(make_vectors_at_cosine(chain[-1], 0.945, rng))
    cluster = np.vstack(
        [
            make_vectors_at_cosine(random_vectors[[1] * size], cosine, rng)
            for size, cosine in ((250, 0.995), (3, 0.972))
        ]
    )
    duplicates = random_vectors[[1] * 40 + [2] * 300]
    vectors = rng.permutation(
        np.vstack(
            [random_vectors, *chain[1:], cluster, duplicates, 8 * random_vectors[3:9]]
        )
    ).astype(np.float32)
    result = group_similar_embeddings(
        table(with_task_rows(task_rows), vectors), block_vectors=block_vectors
    )
    assert rows(result) == vector_groups(vectors, 0.9)


def test_tight_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(6)
    tile_row_counts = []
    original_tiles = similar_embeddings._tiles
    random_vectors = normalize_vectors(rng.normal(size=(600, 64)))
    vectors = np.vstack(
        [random_vectors, make_vectors_at_cosine(random_vectors[[0] * 3_000], 0.98, rng)]
    ).astype(np.float32)
    monkeypatch.setattr(
        similar_embeddings,
        "_tiles",
        lambda *args: tile_row_counts.append(original_tiles(*args).count())
        or original_tiles(*args),
    )
    assert rows(
        group_similar_embeddings(table(spark, vectors), block_vectors=100)
    ) == vector_groups(vectors, 0.9)
    assert tile_row_counts[0] < 2 * PivotSettings().posted * len(vectors)


def test_loose_cluster_links_are_independent_of_tile_size(spark):
    rng = np.random.default_rng(7)
    random_vectors = normalize_vectors(rng.normal(size=(400, 32)))
    vectors = np.vstack(
        [
            random_vectors,
            *(
                make_vectors_at_cosine(random_vectors[[0] * 200], cosine, rng)
                for cosine in (0.95, 0.99)
            ),
        ]
    )
    untiled, tiled = (
        rows(group_similar_embeddings(table(spark, vectors), block_vectors=size))
        for size in (1536, 50)
    )
    actual, expected = (
        np.array(groups)[:, 1]
        for groups in (untiled, vector_groups(vectors.astype(np.float32), 0.9))
    )
    assert (
        tiled == untiled
        and (actual <= expected).all()
        and actual.sum() > 0.98 * expected.sum()
    )


def test_invalid_vectors_have_no_links_and_duplicate_rows_link_to_each_other(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
        [-float("inf"), 1.0],
    ]
    records = [
        *enumerate(invalid_vectors * 2),
        (None, [1.0, 1.0]),
        (30, [1.0, -1.0]),
        (30, [1.0, -1.0]),
    ]
    records += [
        (20, [1e300, 1e300]),
        (21, [1e-300, 1e-300]),
        (22, [1.0, 1.0, 0.0]),
        (23, [-1.0, -1.0]),
    ]
    records += [(40, [1.0] * 100_000), (41, [2.0] * 100_000)]
    result = group_similar_embeddings(
        with_clashing_columns(
            make_df(spark, "vec_id bigint, embedding array<double>", records)
        )
    )
    assert rows(result) == [
        (None, 0, None, True),
        *[(vec_id, 0, vec_id, True) for vec_id in range(14)],
        (20, 1, 20, True),
        (21, 1, 20, False),
        (22, 0, 22, True),
        (23, 0, 23, True),
        (30, 1, 30, True),
        (30, 1, 30, True),
        (40, 1, 40, True),
        (41, 1, 40, False),
    ]


def test_cosine_threshold_is_inclusive_and_empty_input_returns_no_rows(spark):
    at_threshold = group_similar_embeddings(
        table(spark, np.array([[1.0, 1, 0], [0, 1, 1]])), min_cosine=0.5
    )
    assert rows(at_threshold) == [(0, 1, 0, True), (1, 1, 0, False)]
    assert (
        rows(group_similar_embeddings(make_df(spark, SCHEMAS["embeddings"], []))) == []
    )


def test_report_matches_brute_force_on_sample_table(spark, small_data):
    vectors = np.array(
        [
            vector
            for _, vector in rows(
                load(spark, small_data, "embeddings"), "vec_id", "embedding"
            )
        ]
    )
    assert rows(queries.embedding_duplicates(spark, small_data)) == vector_groups(
        vectors, 0.9
    )
