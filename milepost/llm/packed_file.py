"""A file format for token ids, bit-packed at the minimum width for the vocabulary.

Both byte order and bit order are little-endian. The layout is:

    blocks           `block_ids` token ids each (the last may have fewer), byte-aligned
    block offsets    int64 per block, followed by the end offset of the last block
    document starts  int64 token offset per document, followed by the total token count
    document ids     int64 per document
    footer           magic, bits per id, block_ids, block count, document count, null id count

Documents with a null id come first.
"""

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from milepost.llm.text_arrays import sizes_to_offsets

IDS_PER_BLOCK = 1 << 16

_MAGIC = b"MPTOKEN1"
_FOOTER_FORMAT = "<8s5q"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)


def bits_for(vocabulary_size: int) -> int:
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids into fields of up to 32 bits.

    Eight ids fill exactly `bits` bytes, so packing is vectorized across groups of eight.
    """
    if len(ids) and not 0 <= ids.min() <= ids.max() < 1 << bits:
        raise ValueError(f"an id does not fit in {bits} bits")
    groups = np.pad(ids.astype(np.uint64), (0, -len(ids) % 8)).reshape(-1, 8)
    packed = np.zeros((len(groups), bits), np.uint8)
    for position in range(8):
        first_byte, shift = divmod(position * bits, 8)
        shifted = groups[:, position] << shift
        for byte in range((shift + bits + 7) // 8):
            packed[:, first_byte + byte] |= (shifted >> 8 * byte).astype(np.uint8)
    return packed.tobytes()[: (len(ids) * bits + 7) // 8]


def unpack(data: bytes, bits: int, start: int, end: int) -> np.ndarray:
    """Unpack the ids in [`start`, `end`), extracting each from a 64-bit word at its byte offset."""
    unaligned_words = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    bit_offsets = np.arange(start, end) * bits
    return (
        unaligned_words[bit_offsets >> 3] >> (bit_offsets & 7).astype(np.uint64)
        & (1 << bits) - 1
    ).astype("<u4")


class PackedWriter:
    """Streaming writer for packed token files. Buffers one block and the index in memory."""

    def __init__(self, sink: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK):
        self._sink = sink
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.zeros(0, np.int64)
        self._block_sizes: list[int] = []
        self._doc_sizes: list[int] = []
        self.doc_ids: list[int | None] = []
        self.n_ids = 0

    def append(
        self, doc_ids: list[int | None], token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        self.doc_ids += doc_ids
        self._doc_sizes += np.diff(offsets).tolist()
        self.n_ids += len(token_ids)
        self._pending = np.concatenate([self._pending, token_ids])
        while len(self._pending) >= self._block_ids:
            self._write_block()

    def finish(self) -> None:
        if len(self._pending):
            self._write_block()
        doc_ids = [doc_id or 0 for doc_id in self.doc_ids]
        for section in (
            sizes_to_offsets(self._block_sizes),
            sizes_to_offsets(self._doc_sizes),
            doc_ids,
        ):
            self._sink.write(np.asarray(section, "<i8").tobytes())
        counts = len(self._block_sizes), len(doc_ids), self.doc_ids.count(None)
        self._sink.write(
            struct.pack(_FOOTER_FORMAT, _MAGIC, self._bits, self._block_ids, *counts)
        )

    def _write_block(self) -> None:
        block, self._pending = np.split(self._pending, [self._block_ids])
        self._block_sizes.append(self._sink.write(pack(block, self._bits)))


class PackedReader:
    """Random-access reader for packed token files. Reads only the blocks a request needs."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        footer_offset = max(source.size() - _FOOTER_BYTES, 0)
        footer = source.read_at(_FOOTER_BYTES, footer_offset)
        if len(footer) < _FOOTER_BYTES or not footer.startswith(_MAGIC):
            raise ValueError("not a complete file of packed token ids")
        _, self.bits, self._block_ids, n_blocks, n_docs, n_null_ids = struct.unpack(
            _FOOTER_FORMAT, footer
        )
        index_size = 8 * (n_blocks + 2 * n_docs + 2)
        index = np.frombuffer(
            source.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._offsets, self.starts, doc_ids = np.split(
            index, [n_blocks + 1, n_blocks + n_docs + 2]
        )
        self.doc_ids = pa.array(doc_ids, mask=np.arange(n_docs) < n_null_ids)

    def ids(self, start: int, end: int) -> np.ndarray:
        """Read the token ids at positions [`start`, `end`)."""
        if not 0 <= start <= end <= self.starts[-1]:
            raise IndexError(f"the file has no ids from {start} up to {end}")
        parts = [np.zeros(0, "<u4")]
        block_size = self._block_ids
        for block in range(start // block_size, -(-end // block_size)):
            offset, next_offset = self._offsets[block : block + 2].tolist()
            data = self._source.read_at(next_offset - offset, offset)
            block_start = block * block_size
            parts.append(
                unpack(
                    data,
                    self.bits,
                    max(start - block_start, 0),
                    min(end - block_start, block_size),
                )
            )
        return np.concatenate(parts)

    def document(self, doc_index: int) -> np.ndarray:
        """Read the token ids of the document at the given zero-based index."""
        return self.ids(int(self.starts[doc_index]), int(self.starts[doc_index + 1]))
