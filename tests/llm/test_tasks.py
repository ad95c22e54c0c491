"""Tests that tasks receive texts in small batches regardless of partition size."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import rpad

from milepost.llm.tasks import (
    SLICE_SIZE,
    add_computed_columns,
    flat_map_slices,
    sanitized_text,
)

N_TEXTS, TEXT_BYTES = 3000, 4000
SCHEMA = "n_bytes LONG, batch_bytes LONG"


@pytest.fixture
def session(spark) -> SparkSession:
    """Return a fresh session that no operator has configured yet."""
    return spark.newSession()


def make_texts(
    session: SparkSession, n_texts: int = N_TEXTS, text_bytes: int = TEXT_BYTES
) -> DataFrame:
    return session.range(0, n_texts, 1, 1).select(
        rpad("id", text_bytes, "x").alias("text")
    )


def measure_batch_sizes(docs: DataFrame, use_flat_map: bool = False) -> DataFrame:
    """Return the size in bytes of each text and of the Arrow batch it was sliced from."""

    def compute_sizes(texts: pa.Array) -> list:
        return [pc.binary_length(texts), [texts.buffers()[2].size] * len(texts)]

    if use_flat_map:
        return flat_map_slices(docs, compute_sizes, SCHEMA)
    return add_computed_columns(docs, sanitized_text(), compute_sizes, SCHEMA, keep=[])


@pytest.mark.parametrize("summarized", [False, True])
def test_batches_do_not_exceed_slice_size(session, summarized):
    rows = measure_batch_sizes(make_texts(session), summarized).collect()
    assert [row.n_bytes for row in rows] == [TEXT_BYTES] * N_TEXTS
    assert max(row.batch_bytes for row in rows) <= SLICE_SIZE


def test_oversized_text_arrives_unsplit_in_its_own_batch(session):
    size = SLICE_SIZE + 1000
    assert (
        measure_batch_sizes(make_texts(session, 3, size)).collect()
        == [(size, size)] * 3
    )


def test_parquet_texts_are_read_in_small_batches(session, tmp_path):
    make_texts(session).write.parquet(path := str(tmp_path / "texts"))
    sizes = measure_batch_sizes(session.read.parquet(path))
    assert len(sizes.collect()) == N_TEXTS
    node = sizes._jdf.queryExecution().executedPlan()
    while node.nodeName() != "ColumnarToRow":
        node = node.children().head()
    assert (
        N_TEXTS * TEXT_BYTES / node.metrics().apply("numInputBatches").value()
        <= SLICE_SIZE
    )


def test_preserves_batch_size_configured_on_session(session):
    session.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "64m")
    rows = measure_batch_sizes(make_texts(session)).collect()
    assert {row.batch_bytes for row in rows} == {N_TEXTS * TEXT_BYTES}
