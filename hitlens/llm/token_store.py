"""Token ids as directly addressable codes.

An id is split into 8-bit chunks. Level 0 holds the low chunk of every id;
each further level holds the next chunk of those ids that have one, which a
continuation bitmap marks. A rank directory counts the marks before every 512th
position, so one id is found by one small count per level, without decoding
its neighbours.

A stored table has one row per document, in ascending doc_id order over its
part files: part, doc_id, position of its first id within the part, and the codes.
Null texts are empty documents; repeated ids keep all their rows.
"""

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hitlens.llm.bpe import WordEncoder, kept_encoder

RANK_STEP = 512


def pack(ids) -> bytes:
    """Codes of a list of ids below 2**32."""
    rest, out = np.asarray(ids, np.uint32), []
    while len(rest):
        more = rest > 255
        marks = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), RANK_STEP), dtype=np.uint32)
        ranks = np.r_[np.uint32(0), np.cumsum(counts[:-1], dtype=np.uint32)].astype("<u4")
        out += [struct.pack("<I", len(rest)), (rest & 255).astype(np.uint8).tobytes(), marks.tobytes(), ranks.tobytes()]
        rest = rest[more] >> 8
    return b"".join(out)


def _levels(codes: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    at = 0
    while at < len(codes):
        n = struct.unpack_from("<I", codes, at)[0]
        n_marks, n_ranks = -(-n // 8), -(-n // RANK_STEP)
        at += 4
        yield (np.frombuffer(codes, np.uint8, n, at), np.frombuffer(codes, np.uint8, n_marks, at + n),
               np.frombuffer(codes, "<u4", n_ranks, at + n + n_marks))
        at += n + n_marks + 4 * n_ranks


def token_at(codes: bytes, position: int) -> int:
    """The id at one position."""
    value, shift = 0, 0
    for chunks, marks, ranks in _levels(codes):
        value |= int(chunks[position]) << shift
        if not marks[position >> 3] >> (position & 7) & 1:
            return value
        block = position // RANK_STEP
        before = np.unpackbits(marks[block * RANK_STEP // 8:(position >> 3) + 1], bitorder="little")
        position = int(ranks[block]) + int(before[:position - block * RANK_STEP].sum())
        shift += 8
    raise IndexError(position)


def unpack(codes: bytes) -> np.ndarray:
    """All ids."""
    above = np.zeros(0, np.uint32)
    for chunks, marks, _ in reversed(list(_levels(codes))):
        ids = chunks.astype(np.uint32)
        ids[np.unpackbits(marks, count=len(ids), bitorder="little").astype(bool)] |= above << np.uint32(8)
        above = ids
    return above


def write(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> None:
    """Encode every text, append ``end_id`` and store the ids in doc_id order."""
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, position = kept_encoder(WordEncoder, tokenizer_file), 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                coded = encoder.encode([text or "" for text in rows.column("text").to_pylist()])
                ids = [np.append(np.frombuffer(packed, np.uint32), np.uint32(end_id)) for packed in coded]
                sizes = np.array([len(i) for i in ids], np.int64)
                ends = position + np.cumsum(sizes)
                position = int(ends[-1])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), pa.array(map(pack, ids), pa.binary()), pa.array(ends - sizes)],
                    ["doc_id", "n_tokens", "codes", "offset"])

    # Texts are ordered before they are encoded: finding the ranges reads the rows twice.
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tie = F.xxhash64("text")
    texts = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(parts, "doc_id", tie).sortWithinPartitions("doc_id", tie)
    texts.mapInArrow(code, "doc_id long, n_tokens long, codes binary, offset long").withColumn(
        "part", F.spark_partition_id()
    ).write.parquet(folder)


def read(spark: SparkSession, folder: str) -> DataFrame:
    """doc_id, start (ids of all documents before), n_tokens and codes."""
    stored = spark.read.parquet(folder)
    # One row per part file: the window runs over the number of parts, not of documents.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base")
    )
    return stored.join(F.broadcast(parts), "part").select(
        "doc_id", (F.col("base") + F.col("offset")).alias("start"), "n_tokens", "codes"
    )


def checksums(stored: DataFrame) -> DataFrame:
    """Token count and crc32 of each document's ids, decoded from the codes."""
    @F.pandas_udf("n_tokens long, ids_crc32 long")
    def check(codes: pd.Series) -> pd.DataFrame:
        ids = [unpack(c) for c in codes]
        return pd.DataFrame({"n_tokens": [len(i) for i in ids], "ids_crc32": [zlib.crc32(i.astype("<u4").tobytes()) for i in ids]})

    return stored.select("doc_id", "start", check("codes").alias("c")).select("doc_id", "start", "c.*")
