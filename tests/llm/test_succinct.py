import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm.succinct import (
    EliasFano,
    PackedInts,
    from_varints,
    read_structures,
    to_varints,
)
from flagfall.llm.workers import rebatch_by_key

hypothesis_settings = settings(max_examples=60, deadline=None, database=None)
numbers = st.lists(st.one_of(st.integers(0, 300), st.integers(0, 2**55))).map(
    lambda x: np.array(x, np.int64)
)


@hypothesis_settings
@given(numbers, numbers)
def test_elias_fano_indexing_and_successor_search_match_numpy(values, targets):
    values, targets = np.sort(values), np.concatenate([targets, values, values + 1])
    encoded = EliasFano(memoryview(EliasFano.encode(values)))
    positions, is_exact_match = encoded.successors(targets)
    assert encoded[np.arange(len(values))].tolist() == values.tolist()
    assert positions.tolist() == np.searchsorted(values, targets).tolist()
    assert is_exact_match.tolist() == np.isin(targets, values).tolist()


@hypothesis_settings
@given(numbers)
def test_concatenated_structures_and_varints_round_trip(values):
    buffer = memoryview(EliasFano.encode(np.sort(values)) + PackedInts.encode(values))
    assert (
        read_structures(buffer, EliasFano, PackedInts)[1][
            np.arange(len(values))
        ].tolist()
        == values.tolist()
    )
    assert from_varints(to_varints(values)[0]).tolist() == values.tolist()


def test_elias_fano_is_within_one_bit_per_offset_of_optimal_and_supports_random_access():
    offsets = np.cumsum(np.random.default_rng(0).integers(1, 2000, 50_000))
    encoded = EliasFano(memoryview(EliasFano.encode(offsets)))
    assert (
        8 * encoded.nbytes / len(offsets)
        < np.log2(np.e * offsets[-1] / len(offsets)) + 1
    )
    for position in (0, 255, 256, 257, 31_337, 49_999):
        assert encoded[np.array([position])] == offsets[position]
        assert encoded.successors(offsets[[position]])[0] == position


def test_elias_fano_rejects_decreasing_sequence():
    with pytest.raises(ValueError, match="must not decrease"):
        EliasFano.encode(np.array([2, 1]))


def test_rebatch_by_key_splits_at_key_boundaries():
    batches = [
        pa.record_batch({"k": pa.array(keys, pa.int64())})
        for keys in ([1, 1], [1, 2], [], [2], [3], [3, 4, 5])
    ]
    assert [batch["k"].to_pylist() for batch in rebatch_by_key(iter(batches), "k")] == [
        [1, 1, 1],
        [2, 2],
        [3, 3, 4],
        [5],
    ]
