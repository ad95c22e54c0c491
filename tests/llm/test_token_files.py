"""Round-trip tests for bit packing, single token files and whole corpora."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from milepost.llm.packed_file import PackedReader, PackedWriter, bits_for, pack, unpack
from milepost.llm.token_files import read_manifest, read_token_files, write_token_files
from tests.llm.corpus import (
    BYTE_BPE,
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_prose,
)
from tests.support import assert_same_rows, session_settings

REFERENCE_TOKENIZER = Tokenizer.from_file(BYTE_BPE)


def test_bit_width_is_minimal_for_vocabulary_size():
    sizes = [1, 2, 3, 32_000, 50_257, 65_536, 65_537]
    assert list(map(bits_for, sizes)) == [1, 1, 2, 15, 16, 16, 17]


@given(st.integers(1, 32), st.data())
def test_ids_are_packed_in_little_endian_order(bits, data):
    ids = data.draw(st.lists(st.integers(0, 2**bits - 1)))
    packed = pack(np.array(ids, np.int64), bits)
    expected_int = sum(value << bits * i for i, value in enumerate(ids))
    assert packed == expected_int.to_bytes((len(ids) * bits + 7) // 8, "little")
    assert (
        unpack(packed, bits, len(ids) // 2, len(ids)).tolist() == ids[len(ids) // 2 :]
    )


def test_rejects_id_exceeding_bit_width():
    with pytest.raises(ValueError, match="15 bits"):
        pack(np.array([2**15]), 15)


def test_reader_supports_arbitrary_range_reads():
    ids = np.arange(23) * 300
    sink = pa.BufferOutputStream()
    writer = PackedWriter(sink, bits=13, block_ids=5)
    writer.append([None, 4], ids[:9], np.array([0, 2, 9]))
    writer.append([7], ids[9:], np.array([0, 14]))
    writer.finish()
    buffer = sink.getvalue()

    reader = PackedReader(pa.BufferReader(buffer))
    assert reader.doc_ids.to_pylist() == [None, 4, 7]
    assert reader.document(1).tolist() == ids[2:9].tolist()
    for end in range(24):
        assert all(
            reader.ids(start, end).tolist() == ids[start:end].tolist()
            for start in range(end + 1)
        )
    with pytest.raises(ValueError, match="complete"):
        PackedReader(pa.BufferReader(buffer[:-1]))


def test_edge_case_rows_round_trip_as_one_stream_in_doc_id_order(spark, tmp_path):
    output_dir = str(tmp_path / "two wörds")
    write_token_files(
        make_edge_case_documents(spark), output_dir, BYTE_BPE, end_id=70_000
    )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    expected = [
        (row[0], [*REFERENCE_TOKENIZER.encode(row[1] or "").ids, 70_000])
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows([(row.doc_id, row.ids) for row in rows], expected)
    doc_ids = [row.doc_id for row in rows]
    assert doc_ids == [None, None, *sorted(doc_ids[2:])]
    assert [row.start for row in rows] == [
        0,
        *np.cumsum([r.n_tokens for r in rows[:-1]]),
    ]


def test_multiple_files_form_contiguous_stream_and_orphan_file_is_ignored(
    spark, tmp_path
):
    texts = [generate_prose(seed, 20) for seed in range(40)]
    small_batch_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "4",
    }
    with session_settings(spark, small_batch_conf):
        write_token_files(
            make_documents(spark, texts), str(tmp_path), BYTE_BPE, 0, file_ids=100
        )
    (tmp_path / "lost-attempt.tokens").write_bytes(b"half done")

    assert read_manifest(spark, str(tmp_path)).count() >= 10
    stream = [
        token_id
        for text in texts
        for token_id in [*REFERENCE_TOKENIZER.encode(text).ids, 0]
    ]
    rows = read_token_files(spark, str(tmp_path)).collect()
    assert sum(row.n_tokens for row in rows) == len(stream)
    assert all(row.ids == stream[row.start : row.start + row.n_tokens] for row in rows)
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, texts), str(tmp_path), BYTE_BPE, 0)
