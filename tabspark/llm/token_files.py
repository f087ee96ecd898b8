"""Token ids in compressed byte planes.

A file is one binary value: a header, a chunk index and the chunks. Ids are
32-bit and cut into blocks of fixed size; each block is transposed into four
byte planes, so that the nearly constant high bytes compress to almost nothing,
and every plane is one zstandard chunk. The index lists the chunks' sizes, so a
reader can fetch a single block. Files are rows of a Parquet table beside the
ids and lengths of their documents; they reach any storage that Spark reaches.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabspark.llm.common import load_encoder, read_table, tokenizer_path
from tabspark.session import work_dir

END_ID = 2
BLOCK_IDS = 1 << 16
FILE_IDS = 1 << 20
HEADER = struct.Struct("<4sIQ")
MAGIC = b"IDP1"


def encode_ids(ids: np.ndarray, block_ids: int = BLOCK_IDS) -> bytes:
    """Header (magic, ids per block, ids in all), chunk sizes, then the chunks: four planes per block."""
    compress = zstandard.ZstdCompressor(level=3).compress
    ids = np.ascontiguousarray(ids, "<u4")
    chunks = [compress(plane.tobytes()) for at in range(0, len(ids), block_ids)
              for plane in ids[at:at + block_ids].view(np.uint8).reshape(-1, 4).T]
    index = np.array([len(c) for c in chunks], "<u4").tobytes()
    return HEADER.pack(MAGIC, block_ids, len(ids)) + index + b"".join(chunks)


def decode_ids(data: bytes) -> np.ndarray:
    magic, block_ids, total = HEADER.unpack_from(data)
    if magic != MAGIC:
        raise ValueError("not a token file")
    blocks = -(-total // block_ids)
    sizes = np.frombuffer(data, "<u4", 4 * blocks, HEADER.size)
    ends = HEADER.size + sizes.nbytes + np.cumsum(sizes, dtype=np.int64)
    decompress, out = zstandard.ZstdDecompressor().decompress, np.empty((total, 4), np.uint8)
    for i, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
        at = i // 4 * block_ids
        out[at:at + block_ids, i % 4] = np.frombuffer(decompress(data[end - size:end]), np.uint8)
    return out.reshape(-1).view("<u4")


def write_token_files(docs: DataFrame, path: str, vocabulary: str, end_id: int = END_ID) -> None:
    """Tokenises all rows in ascending doc_id order (nulls first, ties in table order) and writes their ids.

    A null or empty text is the end id alone. A file closes after the document
    that fills it, so no document spans two files.
    """
    ordered = docs.select(F.col("doc_id"), "text", F.monotonically_increasing_id().alias("row"))
    ordered = ordered.repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part, number = load_encoder(vocabulary), TaskContext.get().partitionId(), 0
        keys, arrays, held = [], [], 0

        def file() -> pd.DataFrame:
            return pd.DataFrame({"part": [part], "file": [number], "doc_ids": [keys],
                                 "lengths": [[len(a) for a in arrays]], "data": [encode_ids(np.concatenate(arrays))]})

        for batch in batches:
            for name, ids in zip(batch["doc_id"], encoder.encode_all(batch["text"], end_id)):
                keys.append(name)
                arrays.append(ids)
                held += len(arrays[-1])
                if held >= FILE_IDS:
                    yield file()
                    keys, arrays, held, number = [], [], 0, number + 1
        if keys:
            yield file()

    # Ids pass through pandas as text: a null among integers would turn them into floats.
    texts = ordered.select(F.col("doc_id").cast("string").alias("doc_id"), "text")
    texts.mapInPandas(encode, "part int, file int, doc_ids array<string>, lengths array<long>, data binary").write.option(
        "compression", "uncompressed").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), n_tokens and ids (little-endian 32-bit) per document."""
    files = spark.read.parquet(path)
    sizes = files.select("part", "file", F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("n"))
    parts = sizes.groupBy("part").agg(F.sum("n").alias("part_ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("part_ids").over(earlier), F.lit(0)).alias("part_start"))
    inside = Window.partitionBy("part").orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("file_start", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(parts, "part").select(
        "part", "file", (F.col("part_start") + F.col("file_start")).alias("before"))

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for f in batch.itertuples():
                ids, ends = decode_ids(f.data), np.cumsum(f.lengths)
                begins = ends - f.lengths
                yield pd.DataFrame({"part": f.part, "file": f.file, "doc_id": f.doc_ids, "begin": begins,
                                    "n_tokens": f.lengths, "ids": [ids[a:b].tobytes() for a, b in zip(begins, ends)]})

    read = files.select("part", "file", "doc_ids", "lengths", "data").mapInPandas(
        decode, "part int, file int, doc_id string, begin long, n_tokens long, ids binary")
    return read.join(F.broadcast(starts) if files.count() < 100_000 else starts, ["part", "file"]).select(
        F.col("doc_id").cast("long").alias("doc_id"), (F.col("before") + F.col("begin")).alias("start"), "n_tokens", "ids")


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every document's ids, reads the files back and returns each document's place and checksum."""
    docs = read_table(spark, tables_dir, "documents")
    path = f"{work_dir(spark)}/token-files-{uuid.uuid4().hex}"
    write_token_files(docs, path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
