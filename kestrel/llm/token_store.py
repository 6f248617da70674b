"""Token ids of a corpus as a folder of shards, each one wavelet matrix.

A shard holds whole documents in ascending id order.  Shards are rows of
Parquet files, so they can be written to and read from any store that Spark
reaches, and a task that is run again writes its own shards only.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.common import read
from kestrel.llm.encoding import ID_TYPE, encoder, tokenizer_file
from kestrel.llm.wavelet import WaveletMatrix
from kestrel.session import output_path

SHARD_TOKENS = 1_000_000
"""A shard is closed by the document that brings it to this many tokens."""

SHARD_SCHEMA = ("part int, start_in_part long, n_tokens long, doc_ids array<long>, "
                "lengths array<long>, matrix binary")

_SHARD = pa.schema([("part", pa.int32()), ("start_in_part", pa.int64()), ("n_tokens", pa.int64()),
                    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                    ("matrix", pa.binary())])


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode every text, close each document with ``end_id`` and write the shards.

    A null or empty text gives the end id alone.  Rows with a null id come
    first; rows that share an id follow each other in the order of their texts.
    """
    end = np.array([end_id], dtype=ID_TYPE).tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, part, start = encoder(tokenizer), TaskContext.get().partitionId(), 0
        doc_ids, lengths, ids = [], [], bytearray()

        def shard() -> pa.RecordBatch:
            matrix = WaveletMatrix.build(np.frombuffer(bytes(ids), dtype=ID_TYPE)).to_bytes()
            return pa.RecordBatch.from_pylist([{
                "part": part, "start_in_part": start, "n_tokens": sum(lengths),
                "doc_ids": doc_ids, "lengths": lengths, "matrix": matrix}], _SHARD)

        for b in batches:
            for doc_id, text in zip(*(b[c].to_pylist() for c in ("doc_id", "text")), strict=True):
                own = tokens.encode(text) + end
                ids += own
                doc_ids.append(doc_id)
                lengths.append(len(own) // ID_TYPE.itemsize)
                if len(ids) >= SHARD_TOKENS * ID_TYPE.itemsize:
                    yield shard()
                    start += sum(lengths)
                    doc_ids, lengths, ids = [], [], bytearray()
        if lengths:
            yield shard()

    (docs.select("doc_id", "text").repartitionByRange("doc_id")
     .sortWithinPartitions("doc_id", "text")
     .mapInArrow(shards, SHARD_SCHEMA).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: its id, the place of its first token, its ids and their checksum.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    shards = spark.read.schema(SHARD_SCHEMA).parquet(path)
    # One row for each task that wrote, however many documents there are.
    parts = shards.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("part_start"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for s in b.to_pylist():
                ids = WaveletMatrix.from_bytes(s["matrix"]).tokens().astype(ID_TYPE)
                lengths = np.array(s["lengths"])
                ends = np.cumsum(lengths)
                own = [ids[e - n:e].tobytes() for e, n in zip(ends, lengths, strict=True)]
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([s["part"]] * len(own), pa.int32()),
                    "doc_id": pa.array(s["doc_ids"], pa.int64()),
                    "start": s["start_in_part"] + ends - lengths, "n_tokens": lengths,
                    "ids_crc32": pa.array(map(zlib.crc32, own), pa.int64()),
                    "ids": pa.array(own, pa.binary())})

    found = shards.select("part", "start_in_part", "doc_ids", "lengths", "matrix").mapInArrow(
        documents, "part int, doc_id long, start long, n_tokens long, ids_crc32 long, ids binary")
    return (found.join(F.broadcast(parts), "part")
            .select("doc_id", (F.col("start") + F.col("part_start")).alias("start"),
                    "n_tokens", "ids_crc32", "ids"))


def stored_document_tokens(spark: SparkSession, base: str, path: str | None = None,
                           tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents and return what the files hold, without the ids."""
    path = path or output_path(spark, "llm", "tokens")
    write_tokens(read(spark, base, "documents"), path, tokenizer or tokenizer_file())
    return read_tokens(spark, path).drop("ids")
