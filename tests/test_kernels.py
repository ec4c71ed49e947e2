"""The NumPy helpers against direct computations, on drawn inputs."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.kernels import arrays, blocks, clusters, ridge, scores, sums

drawn = settings(max_examples=40, deadline=None, database=None, derandomize=True)
seeds = st.integers(0, 2**32)


@st.composite
def equation_sets(draw):
    chance = np.random.default_rng(draw(seeds))
    sizes = np.array(
        draw(
            st.lists(
                st.one_of(st.integers(1, 40), st.just(9000)), min_size=1, max_size=8
            )
        )
    )
    vectors = chance.normal(size=(25, draw(st.integers(1, 12))))
    vectors[0] = 0
    n = sizes.sum()
    rows = chance.integers(0, 25, n)
    targets = chance.normal(3, 1, n)
    weights = chance.choice([1, 1, 2.5], n)
    return ridge.Equations(sizes, rows, targets, weights, vectors)


def problems(equations):
    for part in np.split(
        np.arange(len(equations.rows)), np.cumsum(equations.sizes)[:-1]
    ):
        weights = equations.weights[part]
        yield equations.vectors[equations.rows[part]] * weights[
            :, None
        ], equations.targets[part] * weights


@st.composite
def tied_scores(draw):
    chance = np.random.default_rng(draw(seeds))
    shape = draw(st.integers(1, 6)), draw(
        st.one_of(st.integers(1, 12), st.integers(120, 400))
    )
    values = chance.integers(-3, draw(st.sampled_from([0, 50, 999])), shape)
    return np.where(chance.random(shape) < 0.2, -np.inf, values)


@drawn
@given(equation_sets())
def test_ridge_solutions_have_no_gradient(equations):
    solutions = ridge.solve(equations, 0.1 * equations.sizes)
    for (design, targets), x, error in zip(
        problems(equations), solutions, ridge.squared_errors(equations, solutions)
    ):
        np.testing.assert_allclose(
            design.T @ (targets - design @ x) / len(design), 0.1 * x, atol=1e-10
        )
        assert error == pytest.approx(((targets - design @ x) ** 2).sum())


@drawn
@given(equation_sets(), st.sampled_from([1e-4, 0.1]))
def test_nonnegative_solutions_meet_the_optimality_conditions(equations, reg_param):
    solutions = ridge.solve(equations, reg_param * equations.sizes, nonnegative=True)
    for (design, targets), x in zip(problems(equations), solutions):
        gradient = design.T @ (design @ x - targets) / len(design) + reg_param * x
        assert (
            (x >= 0).all()
            and (gradient > -1e-7).all()
            and (abs(gradient[x > 0]) < 1e-7).all()
        )


@drawn
@given(equation_sets())
def test_condensed_equations_keep_every_error(equations):
    rows, sizes = ridge.condense(equations)
    assert (sizes <= rows.shape[1]).all()
    x = np.linspace(-1, 2, rows.shape[1] - 1)
    for (design, targets), part in zip(
        problems(equations), np.split(rows, np.cumsum(sizes)[:-1])
    ):
        assert ((part[:, :-1] @ x - part[:, -1]) ** 2).sum() == pytest.approx(
            ((design @ x - targets) ** 2).sum()
        )


@drawn
@given(tied_scores(), st.integers(1, 40))
def test_selections_agree_with_a_stable_sort(matrix, k):
    order = np.argsort(-matrix, axis=1, kind="stable")
    np.testing.assert_array_equal(scores.full_order(matrix), order)

    cells, places = scores.best(matrix, k)
    expected = [
        (r, c, p)
        for r, row in enumerate(order)
        for p, c in enumerate(row[:k], 1)
        if matrix[r, c] > -np.inf
    ]
    assert list(zip(*cells, places)) == expected

    everywhere = scores.Cells(*np.nonzero(np.isfinite(matrix)))
    ahead = scores.count_ahead(
        matrix, everywhere, matrix[everywhere], np.ones(len(everywhere.rows), bool)
    )
    np.testing.assert_array_equal(ahead, order.argsort(axis=1)[everywhere])


def test_scores_that_agree_at_the_given_decimals_tie():
    cells, _ = scores.best(
        np.array([[0.1, 0.5 - 1e-12, 0.5, 0.5 + 1e-12]]), 2, decimals=9
    )
    assert cells.columns.tolist() == [1, 2]


@drawn
@given(
    st.lists(
        st.lists(st.integers(-(2**63), 2**63 - 1), max_size=4), min_size=2, max_size=6
    )
)
def test_packed_columns_can_be_sliced_and_chunked(lists):
    packed = arrays.pack(*arrays.from_lists(pa.array(lists, pa.list_(pa.int64()))))
    for column, expected in [
        (packed[1:], lists[1:]),
        (pa.chunked_array([packed[:1], packed[1:]]), lists),
    ]:
        assert arrays.to_lists(*arrays.unpack(column, np.int64)).to_pylist() == expected


def test_vectors_of_unequal_length_are_refused():
    with pytest.raises(ValueError, match="same length"):
        arrays.to_matrix(pa.array([[1.0], [1.0, 2.0, 3.0]]))


def test_random_vectors_depend_on_id_and_seed_only():
    ids = np.array([5, -1, 2**40])
    vectors = blocks.random_vectors(ids, 200, seed=1)
    np.testing.assert_array_equal(
        blocks.random_vectors(ids[::-1].copy(), 200, seed=1), vectors[::-1]
    )
    assert len(np.unique([vectors, blocks.random_vectors(ids, 200, seed=2)])) == 1200
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), 1, atol=0.1)


@drawn
@given(equation_sets())
def test_equations_compacted_in_parts_give_the_same_solutions_in_any_order(equations):
    keys = np.arange(len(equations.sizes))
    rank = equations.vectors.shape[1]
    whole = blocks.KeyedEquations(keys, equations.sizes, equations)
    parts = whole.between(0, 2), whole.between(2, 9), whole
    parts = [part._replace(equations=ridge.compact(part.equations)) for part in parts]
    assert all((part.equations.sizes <= rank + 1).all() for part in parts)
    for order in (parts, parts[::-1]):
        twice = blocks.KeyedEquations.stack(
            [whole.from_bytes(part.to_bytes(), rank, "float64") for part in order]
        )
        solutions = ridge.solve(twice.equations, 0.1 * twice.n_ratings)
        np.testing.assert_allclose(
            solutions, ridge.solve(equations, 0.1 * equations.sizes), atol=1e-9
        )


@pytest.mark.parametrize("n_equations", [3, 40, 9000])
def test_one_huge_equation_does_not_drown_the_others(n_equations):
    chance = np.random.default_rng(n_equations)
    vectors = chance.normal(size=(n_equations, 5))
    targets = chance.normal(size=n_equations)

    def solution(weight):
        weights = np.append(weight, np.ones(n_equations - 1))
        equations = ridge.Equations(
            np.array([n_equations]), np.arange(n_equations), targets, weights, vectors
        )
        return ridge.solve(equations, np.ones(1))

    # From some weight on, the first equation simply holds, and the others settle the rest.
    np.testing.assert_allclose(solution(1e10), solution(1e4), atol=1e-3)


def test_every_cluster_has_a_member():
    points = np.random.default_rng(0).normal(size=(60, 3))
    centres = clusters.kmeans(points, 40, seed=0)
    assert set(clusters.nearest(points, centres).ravel()) == set(range(len(centres)))


def packed_sums(part, n_blocks, dtype):
    total = sums.EquationSums(
        len(part.keys), part.equations.vectors.shape[1], 0.1, dtype
    )
    for _ in range(n_blocks):
        total.add(part)
    return list(total.packed_sections([(0, 2), (2, len(part.keys))]))


@pytest.mark.parametrize("nonnegative", [False, True])
@pytest.mark.parametrize("dtype, tolerance", [("float64", 1e-9), ("float32", 1e-5)])
def test_sums_over_blocks_and_tasks_give_the_solutions_of_all_equations(
    monkeypatch, dtype, tolerance, nonnegative
):
    monkeypatch.setattr(sums, "MAX_DOUBLE_BYTES", 0)
    monkeypatch.setattr(arrays, "CHUNK_BYTES", 1)
    chance = np.random.default_rng(0)
    sizes = np.array([1, 3, 9, 40, 500, 9000])
    vectors = chance.normal(0, 0.4, (300, 30)).astype(dtype)
    rows = chance.integers(1, 300, sizes.sum())
    vectors[0], rows[20] = 80 * vectors[0], 0
    targets = chance.normal(3, 1, len(rows))
    repeats = chance.choice([1, 6], len(rows))
    equations = ridge.Equations(sizes, rows, targets, np.sqrt(repeats), vectors)
    counts = np.add.reduceat(repeats, arrays.starts_of(sizes))
    total = sums.EquationSums(6, 30, 0.1, dtype)
    found = np.full((6, 30), np.nan)
    for section in 2 * packed_sums(
        blocks.KeyedEquations(np.arange(6), counts, equations), 3, dtype
    ):
        total.add_packed(section)
    *summed, others = total.problems()
    for keys, n_ratings, grams in summed:
        found[keys] = ridge.solve_normal(
            grams[:, :-1, :-1], grams[:, :-1, -1:], 0.1 * n_ratings, nonnegative
        )
    found[others.keys] = ridge.solve(
        others.equations, 0.1 * others.n_ratings, nonnegative
    )
    assert others.keys.tolist() == [0, 3]
    np.testing.assert_allclose(
        found, ridge.solve(equations, 0.1 * counts, nonnegative), atol=tolerance
    )


def test_sums_stop_growing_with_the_number_of_blocks():
    chance = np.random.default_rng(0)
    sizes = np.full(50, 4)
    equations = ridge.Equations(
        sizes,
        np.arange(200),
        chance.random(200),
        np.ones(200),
        chance.random((200, 10)),
    )
    part = blocks.KeyedEquations(np.arange(50), sizes, equations)
    few, many = (
        sum(
            len(value)
            for section in packed_sums(part, n, "float64")
            for value in section
        )
        for n in (3, 60)
    )
    assert many < 1.1 * few


@drawn
@given(equation_sets())
def test_a_kept_layout_serves_other_vectors(equations):
    layout = list(ridge.lay_out(equations))
    moved = equations._replace(vectors=np.cos(equations.vectors))
    for own in (equations, moved):
        penalties = 0.1 * own.sizes
        np.testing.assert_array_equal(
            ridge.solve(own, penalties, layout=layout), ridge.solve(own, penalties)
        )


@pytest.mark.parametrize("outlier, most_bytes", [(1, 0.7), (1e9, 0.9)])
def test_sums_along_principal_axes_are_smaller_and_as_precise(
    monkeypatch, outlier, most_bytes
):
    monkeypatch.setattr(sums, "MAX_DOUBLE_BYTES", 0)
    chance = np.random.default_rng(0)
    sizes = np.tile([1, 8, 25, 60, 400], 8)
    tastes = chance.normal(0, 0.4, (3000, 4)) @ chance.normal(0, 0.1, (4, 75))
    vectors = np.float32(0.25 + tastes + chance.normal(0, 0.02, tastes.shape))
    rows = chance.integers(0, 3000, 3952)
    vectors[rows[-1]] *= outlier
    vectors[rows[0]] = 0
    equations = ridge.Equations(
        sizes, rows, chance.integers(1, 11, len(rows)) / 2, np.ones(len(rows)), vectors
    )
    n_bytes = []
    for axes in (None, sums.principal_axes(vectors, np.ones(len(vectors)))):
        sent, received = (
            sums.EquationSums(40, 75, 0.1, "float32", axes) for _ in range(2)
        )
        sent.add(blocks.KeyedEquations(np.arange(40), sizes, equations))
        (section,) = sent.packed_sections([(0, 40)])
        n_bytes.append(sum(map(len, section)))
        received.add_packed(section)
        (*summed, others), found = received.problems(), np.full((40, 75), np.nan)
        for keys, n_ratings, grams in summed:
            found[keys] = ridge.solve_normal(
                grams[:, :-1, :-1], grams[:, :-1, -1:], 0.1 * n_ratings
            )
        found[others.keys] = ridge.solve(others.equations, 0.1 * others.n_ratings)
        np.testing.assert_allclose(
            found, ridge.solve(equations, 0.1 * sizes), atol=1e-5
        )
    assert n_bytes[1] < most_bytes * n_bytes[0]


@pytest.mark.parametrize(
    "miss, tolerance, most_bytes",
    [(0.003, 1e-5, 0.75), (0.3, 5e-5, 0.75), (1e25, 1e-5, 0.95)],
    ids=["near", "far", "huge"],
)
def test_a_forecast_makes_sums_smaller_and_never_decides_the_solutions(
    monkeypatch, miss, tolerance, most_bytes
):
    monkeypatch.setattr(sums, "MAX_DOUBLE_BYTES", 0)
    chance = np.random.default_rng(0)
    sizes = np.tile([1, 8, 25, 60, 400], 4)
    vectors = np.float32(0.22 + chance.normal(0, 0.04, (9000, 75)))

    def part():
        rows = chance.integers(0, 9000, sizes.sum())
        targets = chance.normal(3.5, 0.5, sizes.sum())
        equations = ridge.Equations(sizes, rows, targets, np.ones(len(rows)), vectors)
        return blocks.KeyedEquations(np.arange(20), sizes, equations)

    parts = [part() for _ in range(12)]
    axes = sums.principal_axes(vectors, np.ones(9000))
    _, counts, equations = blocks.KeyedEquations.stack(parts)
    exact = ridge.solve(equations, 0.1 * counts)
    expected = np.float32(exact + chance.normal(0, miss, exact.shape))
    n_bytes = []
    for forecast in (
        None,
        sums.Forecast(
            expected, counts, sums.gram_steps(expected, expected, 0.1 * counts)
        ),
    ):
        received, *senders = (
            sums.EquationSums(20, 75, 0.1, "float32", axes) for _ in range(13)
        )
        n_bytes.append(0)
        for sent, own in zip(senders, parts):
            sent.add(own)
            (section,) = sent.packed_sections([(0, 20)], forecast)
            n_bytes[-1] += sum(map(len, section))
            received.add_packed(section)
        (summed, others), found = received.problems(), np.full((20, 75), np.nan)
        keys, n_ratings, grams = summed
        found[keys] = ridge.solve_normal(
            grams[:, :-1, :-1], grams[:, :-1, -1:], 0.1 * n_ratings
        )
        found[others.keys] = ridge.solve(others.equations, 0.1 * others.n_ratings)
        np.testing.assert_allclose(found, exact, atol=tolerance)
        errors = summed.squared_errors(exact[keys])
        np.testing.assert_allclose(
            errors, ridge.squared_errors(equations, exact)[keys], rtol=1e-4
        )
    assert n_bytes[1] < most_bytes * n_bytes[0]
