"""Token ids as length-delimited binary records with a separate offset index.

File format, all numbers little-endian. A record is
    length     8 bytes   bytes of the payload
    check      4 bytes   masked CRC-32 of the 8 length bytes
    payload
    check      4 bytes   masked CRC-32 of the payload
and its payload is the byte width of an id (1 byte) followed by the ids. Masking rotates a
CRC right by 15 bits and adds a constant, so that a CRC of data that holds CRCs stays safe.

The index is a Parquet table with one row per record: its file, offset and length, its
document and the number of ids. A reader can take any subset of records in any order from
it. Each task writes one file under a fresh name and returns its index rows, so a repeated
task leaves at most an unlisted file behind.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortkit.llm.columns import in_small_batches, named, text_or_empty
from cohortkit.llm.token_encoder import shared_encoder
from cohortkit.session import work_path

TOKENIZER_FILE = "byte_bpe_50k.json"
MASK = 0xA282EAD8
INDEX_SCHEMA = "doc_id long, file string, position long, length long, n_tokens long, file_start long"


def read_tokenizer(path: str | None = None) -> str:
    """The tokenizer description at ``path``, by default ``byte_bpe_50k.json`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def masked_crc(data: bytes) -> int:
    crc = zlib.crc32(data)
    return ((crc >> 15 | crc << 17) + MASK) & 0xFFFFFFFF


def frame(payload: bytes) -> bytes:
    length = struct.pack("<Q", len(payload))
    return b"".join((length, struct.pack("<I", masked_crc(length)), payload, struct.pack("<I", masked_crc(payload))))


def unframe(record: bytes) -> bytes:
    """The payload of one whole record; ``ValueError`` if a length or checksum is wrong."""
    if len(record) < 16:
        raise ValueError("record is cut short")
    length, check = struct.unpack_from("<QI", record)
    if masked_crc(record[:8]) != check or length != len(record) - 16:
        raise ValueError("record length is damaged")
    payload = record[12:-4]
    if masked_crc(payload) != struct.unpack("<I", record[-4:])[0]:
        raise ValueError("record payload is damaged")
    return payload


def ids_of(payload: bytes) -> np.ndarray:
    return np.frombuffer(payload, f"<u{payload[0]}", offset=1)


def _open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder URI, as Spark's settings write them."""
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def write_records(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """Encode every text, append ``end_id`` and write the ids to record files in ``folder``
    in ascending order of ``id_col``; returns the offset index, also kept in the folder.

    Missing texts are empty and hold ``end_id`` alone. Rows with a missing id come first;
    rows that repeat an id are ordered by text. An empty table gives an empty index.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: a few MB
    store, root = _open_folder(folder)
    store.create_dir(f"{root}/records", recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        encoder = shared_encoder(shared.value)
        head = bytes([encoder.width])
        name, out, position, before = f"records/{uuid.uuid4().hex}.rec", None, 0, 0
        for batch in batches:
            rows = []
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1), end_id)):
                record, n = frame(head + ids.tobytes()), len(ids)
                out = out or store.open_output_stream(f"{root}/{name}")
                out.write(record)
                rows.append((doc, name, position, len(record), n, before))
                position, before = position + len(record), before + n
            if rows:
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.string(), *[pa.int64()] * 4))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "file", "position", "length", "n_tokens", "file_start"])
        if out:
            out.close()

    ordered = (
        docs.select(named(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    in_small_batches(ordered).mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return docs.sparkSession.read.parquet(f"{folder}/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, in any order: its rows with ``ids_crc32``, the
    CRC-32 of the ids as unsigned 32-bit numbers. Damaged records raise ``ValueError``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _open_folder(folder)
        name, source = None, None
        for batch in batches:
            counts, checks = [], []
            for file, position, length in zip(*(batch.column(c).to_pylist() for c in ("file", "position", "length"))):
                if file != name:
                    name, source = file, store.open_input_file(f"{root}/{file}")
                source.seek(position)
                ids = ids_of(unframe(source.read(length)))
                counts.append(len(ids))
                checks.append(zlib.crc32(ids.astype("<u4").tobytes()))
            columns = [*batch.columns, pa.array(counts, pa.int64()), pa.array(checks, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_read", "ids_crc32"])

    return index.mapInArrow(read, f"{INDEX_SCHEMA}, n_read long, ids_crc32 long")


def file_offsets(index: DataFrame) -> DataFrame:
    """``(file, file_offset)``: the number of ids in all files before each. Only one row per
    file passes through the single window that adds them up."""
    files = index.groupBy("file").agg(
        F.sum("n_tokens").alias("n"), F.min(F.struct(F.col("doc_id").isNotNull(), "doc_id", "file")).alias("first"))
    w = Window.orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    return files.select("file", F.coalesce(F.sum("n").over(w), F.lit(0)).alias("file_offset"))


def token_record_report(spark, data_dir: str) -> DataFrame:
    """Write every document's token ids as records, read the files back, and return each
    document's position in the id stream, its number of ids and their checksum."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = work_path(spark, "token-records")
    index = write_records(docs, folder, read_tokenizer())
    start = (F.col("file_offset") + F.col("file_start")).alias("start")
    return read_records(index, folder).join(file_offsets(index), "file").select(
        "doc_id", start, F.col("n_read").alias("n_tokens"), "ids_crc32")
