"""Token ids in files of independent zstandard frames with a seek table.

Every document is a frame of its own: its ids as little-endian 32-bit numbers,
with a checksum.  The document ids follow in a skippable frame, and the file ends
with a seek table in the zstandard seekable format, so a reader fetches and
decompresses just the documents it wants, and plain ``zstd -d`` still works.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow.fs
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from muniflow.llm.corpus import keyed, public_id, read, stored
from muniflow.llm.words import WordCache
from muniflow.session import scratch_path

IDS_MAGIC, TABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
CHECKSUMS = 0x80
END = (0).to_bytes(4, "little")
READ_BYTES = 8 << 20


def open_store(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """The file system of ``path`` and the path in it; local disks and remote stores alike."""
    return pyarrow.fs.FileSystem.from_uri(re.sub("^file:/+", "/", path))


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


def _skippable(magic: int, data: bytes) -> bytes:
    return magic.to_bytes(4, "little") + len(data).to_bytes(4, "little") + data


def write_frames(out, documents: Iterable[tuple[int, bytes]]) -> tuple[int, int]:
    """Write ``(id, token bytes)`` pairs; returns how many documents and bytes of tokens."""
    packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
    ids, table, size = [], [], 0
    for doc_id, tokens in documents:
        frame = packer.compress(tokens)
        out.write(frame)
        ids.append(doc_id)
        table.append((len(frame), len(tokens), _checksum(tokens)))
        size += len(tokens)
    own = _skippable(IDS_MAGIC, np.array(ids, "<i8").tobytes())
    out.write(own)
    table.append((len(own), 0, _checksum(b"")))
    footer = len(table).to_bytes(4, "little") + bytes([CHECKSUMS]) + SEEKABLE_MAGIC.to_bytes(4, "little")
    out.write(_skippable(TABLE_MAGIC, np.array(table, "<u4").tobytes() + footer))
    return len(ids), size


class TokenFile:
    """Random access to the documents of one file."""

    def __init__(self, path: str):
        fs, name = open_store(path)
        self._file = fs.open_input_file(name)
        end = self._file.size()
        footer = self._file.read_at(9, end - 9)
        if int.from_bytes(footer[5:], "little") != SEEKABLE_MAGIC:
            raise ValueError(f"{path} has no seek table")
        n = int.from_bytes(footer[:4], "little")
        self._table = np.frombuffer(self._file.read_at(12 * n, end - 9 - 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self._starts = np.concatenate([[0], self._table[:, 0].cumsum()])
        self.ids = np.frombuffer(self._file.read_at(int(self._table[-1, 0]) - 8, int(self._starts[n - 1]) + 8), "<i8")

    def read(self, first: int, last: int) -> Iterator[bytes]:
        """Token bytes of the documents at positions ``first`` up to ``last``, checked."""
        unpacker = zstandard.ZstdDecompressor()
        while first < last:
            fitting = int(np.searchsorted(self._starts, self._starts[first] + READ_BYTES, "right")) - 1
            stop = min(max(fitting, first + 1), last)
            start = int(self._starts[first])
            data = self._file.read_at(int(self._starts[stop]) - start, start)
            for i in range(first, stop):
                size, checksum = self._table[i, 1:]
                tokens = unpacker.decompress(data[self._starts[i] - start:self._starts[i + 1] - start], max_output_size=int(size) or 1)
                if len(tokens) != size or _checksum(tokens) != checksum:
                    raise ValueError(f"document {i} is damaged")
                yield tokens
            first = stop

    def close(self) -> None:
        self._file.close()


def byte_pair_cache(path: str) -> WordCache:
    """Encodes with the byte-level tokenizer in ``path``; a special token that a text spells out gets its own id."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    vocabulary = tokenizer.get_vocab()
    sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
    for token, i in vocabulary.items():
        sizes[i] = len(token)  # a byte-level token has one character per byte

    def encode(new: list[str]) -> list[bytes]:
        """Encode ``new`` as one text and cut the ids at the ends of its words."""
        text = "".join(new)
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")
        lengths = map(len, new) if text.isascii() else [len(w.encode()) for w in new]
        cuts = (np.searchsorted(sizes[ids].cumsum(), np.fromiter(lengths, np.int64, len(new)).cumsum(), "right") * 4).tolist()
        data = ids.tobytes()
        return [data[start:end] for start, end in zip([0, *cuts], cuts, strict=False)]

    return WordCache(encode)


def write_token_files(docs: DataFrame, tokenizer: str, folder: str) -> DataFrame:
    """Tokenize ``docs`` and write one file per partition, in ascending ``doc_id`` order.

    ``tokenizer`` is the path of a tokenizer file that all executors can read.
    Every document ends with id 0; a null text is just that.  Rows without an id
    come last.  Returns the finished files as ``part, path, n_docs, n_ids``; a task
    that runs again writes a new file, and only the files listed here count.
    """
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cache, part = byte_pair_cache(tokenizer), TaskContext.get().partitionId()
        path = f"{folder}/{part:06d}-{uuid.uuid4().hex}.tokens.zst"
        fs, name = open_store(path)
        fs.create_dir(os.path.dirname(name), recursive=True)
        with fs.open_output_stream(name, compression=None) as out:
            n, size = write_frames(out, ((i, cache.encode(t) + END) for rows in batches for i, t in zip(rows["_id"], rows["_text"], strict=True)))
        if n:
            yield pd.DataFrame({"part": [part], "path": [path], "n_docs": [n], "n_ids": [size // 4]})

    ordered = keyed(docs).withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(
        "_id", "_text_hash", "_row").sortWithinPartitions("_id", "_text_hash", "_row")
    return stored(ordered.select("_id", "_text").mapInPandas(write, "part int, path string, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document in ``files``.

    ``start`` counts the ids of all documents before it.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for path, offset in zip(rows["path"], rows["_offset"], strict=True):
                file = TokenFile(path)
                found = [(len(t) // 4, zlib.crc32(t)) for t in file.read(0, len(file.ids))]
                sizes, sums = (np.array(x, np.int64) for x in zip(*found, strict=True))
                yield pd.DataFrame({"_id": file.ids, "start": offset + sizes.cumsum() - sizes, "n_tokens": sizes, "ids_crc32": sums})
                file.close()

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    placed = files.select("path", "part", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("_offset"))
    return placed.repartitionByRange(max(files.count(), 1), "part").select("path", "_offset").mapInPandas(
        scan, "_id long, start long, n_tokens long, ids_crc32 long").select(public_id(), "start", "n_tokens", "ids_crc32")


def token_file_report(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the tokens of ``documents`` below the shared checkpoint folder and list what the files hold."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return read_token_files(write_token_files(read(spark, folder, "documents"), tokenizer, scratch_path(spark, "tokens")))
