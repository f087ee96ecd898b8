"""Packing tokenised documents into fixed-length training sequences.

Documents are cut into full sequences and one remainder. Pieces are dealt into
random groups of bounded size, and each group is packed by first-fit
decreasing: a tournament tree over the free space of its sequences finds the
first one that a piece fits in.
"""

from __future__ import annotations

import uuid

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabspark.llm.common import load_encoder, read_table, tokenizer_path
from tabspark.session import work_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
GROUP_PIECES = 20_000
PIECE = "start long, length long, doc_tokens long, ids binary"


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; each document ends with the end id.

    ``ids`` holds a piece's ids as little-endian unsigned 32-bit numbers.
    """

    @F.pandas_udf(f"array<struct<{PIECE}>>")
    def cut(texts: pd.Series) -> pd.Series:
        out = []
        for ids in load_encoder(vocabulary).encode_all(texts, END_ID):
            pieces = [(at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
            out.append([{"start": at, "length": len(p), "doc_tokens": len(ids), "ids": p.tobytes()} for at, p in pieces])
        return pd.Series(out, dtype=object)

    return docs.select("doc_id", F.inline(cut("text")))


def first_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) per length. Every inner node of the tree holds the larger free space of its two children."""
    leaves = 1 << max(0, int(len(lengths) - 1).bit_length())
    free = [capacity] * (2 * leaves)
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[i]), 1
        while node < leaves:
            node *= 2
            if free[node] < need:
                node += 1
        bins[i], offsets[i] = node - leaves, capacity - free[node]
        free[node] -= need
        while node > 1:
            node //= 2
            free[node] = max(free[2 * node], free[2 * node + 1])
    return bins, offsets


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds sequence_id and offset to pieces; sequences never span two groups.

    The rows are written to the work folder before they are dealt out, so a
    repeated task sees the same groups. Only lengths are dealt; the pieces then get their
    places by a join. Ids are the group number times 2^32 plus the place in it.
    """
    spark = pieces.sparkSession
    folder = f"{work_dir(spark)}/pieces-{uuid.uuid4().hex}"
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    groups = max(1, -(-pieces.count() // group_pieces))
    dealt = pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("pack_group"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets = first_fit_decreasing(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"piece": group["piece"], "sequence_id": group["pack_group"] * 2**32 + bins, "offset": offsets})

    places = dealt.groupBy("pack_group").applyInPandas(pack, "piece long, sequence_id long, offset long")
    return pieces.join(places, "piece").drop("piece")


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of all rows with their ids and their place in a sequence.

    A null or empty text is a document of the end id alone; repeated rows are
    packed each; an empty table gives no rows; other columns are ignored.
    """
    return pack_pieces(cut_documents(docs, vocabulary, capacity), capacity)


def pack_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies: its sequence and offset, and the checksum of its packed ids."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
