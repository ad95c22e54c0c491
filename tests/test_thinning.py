"""Test that a task reduces its rows in bounded memory, regardless of row width or count."""

import numpy as np
import pyarrow as pa
import pytest

from milepost.streaming.state import _reduce_in_chunks


def generate_record_batches(n_batches: int, n_keys: int):
    for i in range(n_batches):
        keys = np.arange(5000 * i, 5000 * (i + 1)) % n_keys
        yield pa.record_batch({"key": keys, "file_name": ["gateway/" * 20] * len(keys)})


def distinct(rows: pa.Table) -> pa.Table:
    return rows.group_by(rows.column_names, use_threads=False).aggregate([])


@pytest.mark.parametrize("n_keys", [10, 600_000])
def test_chunk_size_is_bounded_in_bytes(n_keys):
    chunk_sizes = []

    def record_size_and_deduplicate(rows: pa.Table) -> pa.Table:
        chunk_sizes.append(rows.nbytes)
        return distinct(rows)

    keys = [
        batch["key"].to_numpy()
        for batch in _reduce_in_chunks(
            generate_record_batches(120, n_keys), record_size_and_deduplicate
        )
    ]
    assert np.array_equal(np.unique(np.concatenate(keys)), np.arange(n_keys))
    assert max(chunk_sizes) < 6 << 20


def test_full_reduction_returns_one_row_per_key_when_keys_exceed_one_chunk():
    reduced_batches = _reduce_in_chunks(
        generate_record_batches(30, 50_000), distinct, to_the_end=True
    )
    assert sum(map(len, reduced_batches)) == 50_000
