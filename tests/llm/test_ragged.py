import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from tallyvane.llm.ragged import Ragged

VECTORS = st.lists(st.lists(st.integers(-9, 9), max_size=6), max_size=6)


def make_ragged(vectors: list[list[int]]) -> Ragged:
    return Ragged.of(pa.array(vectors, pa.list_(pa.int64())))


@given(VECTORS, VECTORS)
def test_dot_products_match_zero_padded_vectors(left, right):
    expected = [[sum(x * y for x, y in zip(a, b)) for b in right] for a in left]
    assert make_ragged(left).products(make_ragged(right)).tolist() == expected


def test_unit_length_handles_extreme_values():
    normalised = Ragged.of(
        pa.array([[3e300, -4e300], [1e-320], [0.0, 0.0, 2.0]])
    ).unit_length()
    assert np.allclose(normalised.columns(0, 3), [[0.6, -0.8, 0], [1, 0, 0], [0, 0, 1]])


def test_usual_length_ignores_outliers():
    assert make_ragged([[1, 2]] * 20 + [[1] * 999]).usual_length() == 2
    assert make_ragged([[], []]).usual_length() == 1
