"""Packing documents into token sequences of one length by concatenating and cutting.

Every document is tokenised once. The token totals of the partitions give each
partition its place in one long stream, so each document knows its global
offset without a global sort; the stream is then cut at fixed windows, and a
document that crosses a cut becomes several pieces.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from cellpulse.llm.chunks import ID_BYTES, ChunkEncoder, slices
from cellpulse.llm.staging import stage, table, tokenizer_file

SEQUENCE_TOKENS = 2048
END_ID = 1


def _encoder(vocabulary: str, end_id: int):
    def encode(batches):
        part, at = TaskContext.get().partitionId(), 0
        end, encoder = np.array([end_id], dtype="<u4").tobytes(), ChunkEncoder.of(vocabulary)
        for batch in batches:
            texts = batch.column(1).to_pylist()
            for a, b in slices(texts):
                ids = encoder.encode(texts[a:b], end)
                sizes = np.array([len(x) // ID_BYTES for x in ids], dtype=np.int64)
                starts = at + np.cumsum(sizes) - sizes
                at += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a), pa.array(np.full(b - a, part, np.int32)),
                     pa.array(starts), pa.array(sizes), pa.array(ids, pa.binary())],
                    ["doc_id", "part", "part_offset", "doc_tokens", "doc_ids"])
    return encode


def pack(docs: DataFrame, vocabulary: str, sequence_tokens: int = SEQUENCE_TOKENS,
         end_id: int = END_ID) -> DataFrame:
    """The pieces of ``docs`` (doc_id, text) in sequences of ``sequence_tokens`` tokens.

    Returns doc_id, start (the document's ids before the piece), length,
    doc_tokens, sequence_id, offset (place in the sequence) and ids (little-endian
    unsigned 32-bit). ``end_id`` closes every document, so a null or empty text is
    a piece of one token. Sequences are full except the last. Rows that repeat are
    packed as often as they occur, a null doc_id is kept, and other columns are
    ignored. An empty table gives no pieces.
    """
    wanted = docs.select(F.col("doc_id"), F.col("text"))
    schema = StructType([wanted.schema["doc_id"], StructField("part", IntegerType()),
                         StructField("part_offset", LongType()), StructField("doc_tokens", LongType()),
                         StructField("doc_ids", BinaryType())])
    encoded = stage(wanted.mapInArrow(_encoder(vocabulary, end_id), schema), "packing")
    # One row per partition of the input, so the running total is small.
    before = (encoded.groupBy("part").agg(F.max(F.col("part_offset") + F.col("doc_tokens")).alias("total"))
              .select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("base")))
    begin = F.col("base") + F.col("part_offset")
    window = F.lit(sequence_tokens).cast("long")

    def piece(sequence):
        first = F.greatest(F.col("begin"), sequence * window)
        length = F.least(F.col("begin") + F.col("doc_tokens"), (sequence + 1) * window) - first
        start = first - F.col("begin")
        ids = F.substring(F.col("doc_ids"), (start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
        return F.struct(start.alias("start"), length.alias("length"), sequence.alias("sequence_id"),
                        (first - sequence * window).alias("offset"), ids.alias("ids"))

    cuts = F.sequence(F.floor(F.col("begin") / window),
                      F.floor((F.col("begin") + F.col("doc_tokens") - 1) / window))
    return (encoded.join(F.broadcast(before), "part").withColumn("begin", begin)
            .select("doc_id", "doc_tokens", F.explode(F.transform(cuts, piece)).alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "doc_tokens", "piece.sequence_id",
                    "piece.offset", "piece.ids"))


def sequences(pieces: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids and the offsets where documents begin anew."""
    ordered = F.array_sort(F.collect_list(F.struct("offset", "start", "ids")))
    return (pieces.groupBy("sequence_id").agg(ordered.alias("parts"))
            .select("sequence_id",
                    F.aggregate("parts.ids", F.lit(b""), lambda a, x: F.concat(a, x)).alias("ids"),
                    F.col("parts.offset").alias("boundaries")))


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document packed into sequences of 2048 tokens: one row per piece, with its ids' checksum."""
    pieces = pack(table(spark, source_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
