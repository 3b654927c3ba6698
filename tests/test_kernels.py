"""Compare the NumPy kernels with plain Python on generated inputs with many ties."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays as matrices

from kinlist.functions import arrays, least_squares

deterministic = settings(derandomize=True, database=None, deadline=None)

SCORES = st.sampled_from(
    [-np.inf, -1.0, 0.0, 0.25, 0.25 + 1e-12, 0.25 + 1e-8]
) | st.floats(-9, 9)


@deterministic
@given(
    scores=matrices(
        float, st.tuples(st.integers(1, 3), st.integers(1, 120)), elements=SCORES
    ),
    depth=st.integers(1, 6),
    floor=st.sampled_from([-np.inf, 0.0]),
)
def test_top_k_of_candidates_matches_full_row_sort(scores, depth, floor):
    rows, columns = arrays.find_top_k_candidates(scores, depth, floor)
    quantized = arrays.quantize_scores(scores[rows, columns])
    top_k, lengths = arrays.top_k_per_row(rows, quantized, np.full(len(scores), depth))
    for row, actual in zip(
        scores, arrays.to_lists(columns[top_k], lengths).to_pylist(), strict=True
    ):
        ranked = sorted(
            (-round(score * 1e9), i) for i, score in enumerate(row) if score > floor
        )
        assert actual == [column for _, column in ranked[:depth]]


@deterministic
@given(
    matrix=matrices(
        float, st.tuples(st.integers(1, 30), st.just(2)), elements=st.integers(0, 2)
    ),
    most=st.integers(1, 4),
)
def test_mask_keeps_first_n_occurrences_of_each_row(matrix, most):
    rows = matrix.tolist()
    expected = [rows[:i].count(row) < most for i, row in enumerate(rows)]
    assert arrays.first_occurrences_mask(matrix, most).tolist() == expected


@deterministic
@given(
    observed=matrices(float, (12, 4), elements=st.floats(-3, 3)), cut=st.integers(0, 12)
)
def test_normal_equations_are_additive_across_blocks(observed, cut):
    vectors = observed[:, :-1]
    ratings = observed[:, -1]
    partials = least_squares.build_normal_equations(
        np.array([cut, 12 - cut]), vectors, ratings
    )
    [expected] = least_squares.build_normal_equations(np.array([12]), vectors, ratings)
    np.testing.assert_allclose(partials.sum(axis=0), expected, atol=1e-9)


def test_initial_vector_depends_only_on_id_and_seed():
    ids = np.array([1, 2, 10**18 - 1])
    vectors = least_squares.generate_seeded_vectors(ids, 10, seed=1)
    assert len(np.unique(vectors)) == 30 and 0 < vectors.min() and vectors.max() <= 1
    assert (
        least_squares.generate_seeded_vectors(ids[::-2], 10, seed=1) == vectors[::-2]
    ).all()
    assert (least_squares.generate_seeded_vectors(ids, 10, seed=2) != vectors).all()
