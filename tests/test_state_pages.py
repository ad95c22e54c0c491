"""Test that a vehicle state page is updated without buffering all input reports in memory."""

import weakref
from types import SimpleNamespace

import numpy as np
import pandas as pd
from pyspark.sql import GroupedData

from milepost.streaming.state import get_previous_rows
from tests.support import make_df


def test_state_update_processes_one_pandas_batch_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(
        GroupedData, "applyInPandasWithState", lambda _, func, *args: func
    )
    df = make_df(spark, "vid BIGINT, seq BIGINT", [])
    update_state = get_previous_rows(df, "vid", ["seq"], ["vid", "seq"], depth=3)
    batch_refs = []
    live_batch_counts = []
    saved_state = []

    def generate_batches():
        for n in range(40):
            batch_pdf = pd.DataFrame(
                {"vid": [1, 2], "seq": n * 7 % 40, "_row": 0, "_file_order": 0}
            )
            batch_refs.append(weakref.ref(batch_pdf))
            live_batch_counts.append(sum(ref() is not None for ref in batch_refs))
            yield batch_pdf

    assert (
        list(
            update_state(
                (0,),
                generate_batches(),
                SimpleNamespace(exists=False, update=saved_state.extend),
            )
        )
        == []
    )
    state_rows = np.frombuffer(saved_state[0], np.int64).reshape(-1, 2).tolist()
    assert state_rows == [[vid, seq] for vid in (1, 2) for seq in (37, 38, 39)]
    assert max(live_batch_counts) <= 3
