"""Write a corpus as bit-packed token IDs for training, and read it back.

A corpus is a folder of files in the `packed_file` format, each written by one task, plus a Parquet
`manifest` that lists each file with its offset in the global token stream. Every task attempt
writes to unique file names, and Spark commits the manifest rows of only one attempt, so readers
never see partial output from a lost executor.

The folder must be on a file system that both Spark and PyArrow can access from every executor.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain
from urllib.parse import quote, urlparse

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, xxhash64
from tokenizers import Tokenizer

from milepost.llm.byte_bpe import ByteBpe, read_tokenizer_json
from milepost.llm.packed_file import PackedReader, PackedWriter, bits_for
from milepost.llm.tasks import (
    SLICE_SIZE,
    bounded_ranges,
    bounded_slices,
    broadcast_per_worker,
    make_table_builder,
    sanitized_text,
)
from milepost.llm.text_arrays import cut_bytes, cut_lists
from milepost.sources.folders import HadoopFolder
from milepost.sources.scratch import materialize

TOKEN_IDS_PER_FILE = 1 << 27

_FILE_SCHEMA = (
    "file STRING, first_doc_id LONG, last_doc_id LONG, n_docs LONG, n_ids LONG"
)


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    file_ids: int = TOKEN_IDS_PER_FILE,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token IDs in `doc_id` order.

    A null text is stored as just `end_id`. Rows with a null `doc_id` come first. Rows with duplicate
    IDs are all stored, ordered by text hash. Other columns are ignored. Empty input produces an
    empty manifest. A task rolls over to a new file after about `file_ids` tokens. The texts are
    shuffled once, and the folder must not already contain a corpus.
    """
    output_folder = HadoopFolder(docs.sparkSession, folder)
    if output_folder.has("manifest"):
        raise FileExistsError(output_folder.child("manifest"))
    tokenizer_json = read_tokenizer_json(tokenizer_path)
    bit_width = bits_for(
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    encoder = broadcast_per_worker(docs.sparkSession, ByteBpe, tokenizer_json)
    folder_uri = _resolve_folder_uri(output_folder)
    make_table = make_table_builder(_FILE_SCHEMA)

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        fs.create_dir(root)
        slices = bounded_slices(batches)
        for first_slice in slices:
            file_name = f"{uuid.uuid4().hex}.tokens"
            with fs.open_output_stream(f"{root}/{file_name}") as sink:
                writer = PackedWriter(sink, bit_width)
                for batch in chain([first_slice], slices):
                    ids, bounds = encoder.value.encode(batch["text"])
                    with_end_ids = np.insert(
                        ids, bounds[1:], end_id
                    ), bounds + np.arange(len(bounds))
                    writer.append(batch["doc_id"].to_pylist(), *with_end_ids)
                    if writer.n_ids >= file_ids:
                        break
                writer.finish()
            doc_ids = writer.doc_ids
            entry = make_table(
                [file_name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], [writer.n_ids]
            )
            yield from entry.to_batches()

    files_df = materialize(
        docs.select(sanitized_text(), col("doc_id").cast("long").alias("doc_id"))
        .orderBy("doc_id", xxhash64("text"))
        .mapInArrow(write_partition, _FILE_SCHEMA)
        .withColumn("place", monotonically_increasing_id())
    )
    # An unpartitioned window is safe here because there is only one row per file.
    start_offset = F.sum("n_ids").over(Window.orderBy("place")) - col("n_ids")
    files_df.withColumn("start", start_offset).drop("place").write.parquet(
        output_folder.child("manifest")
    )


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest, one row per file. `start` is the total token count of all preceding files."""
    return spark.read.schema(f"{_FILE_SCHEMA}, start LONG").parquet(
        f"{folder}/manifest"
    )


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the global token stream, `n_tokens` and `ids`.

    `ids` is an array, or a binary of little-endian unsigned 32-bit integers if `as_bytes` is set.
    """
    schema = f"doc_id LONG, start LONG, n_tokens LONG, ids {'BINARY' if as_bytes else 'ARRAY<INT>'}"
    folder_uri = _resolve_folder_uri(HadoopFolder(spark, folder))
    make_table = make_table_builder(schema)
    split_ids = cut_bytes if as_bytes else cut_lists

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(folder_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{root}/{entry['file']}") as source:
                reader = PackedReader(source)
                for start, end in bounded_ranges(np.diff(reader.starts), SLICE_SIZE):
                    bounds = reader.starts[start : end + 1]
                    ids = split_ids(
                        reader.ids(int(bounds[0]), int(bounds[-1])), bounds - bounds[0]
                    )
                    starts_and_lengths = bounds[:-1] + entry["start"], np.diff(bounds)
                    yield from make_table(
                        reader.doc_ids[start:end], *starts_and_lengths, ids
                    ).to_batches()

    manifest_df = read_manifest(spark, folder).select("file", "start")
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _resolve_folder_uri(folder: HadoopFolder) -> str:
    """Return the folder's fully qualified URI in the format PyArrow expects."""
    uri = quote(folder.uri(), safe=":/@%")
    return uri if urlparse(uri).netloc else uri.replace(":/", ":///", 1)
