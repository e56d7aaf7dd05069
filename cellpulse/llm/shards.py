"""Token-id shard files with constant-time access by document id.

A shard holds the ids of a range of documents as raw unsigned integers.
In front of them lies a minimal perfect hash index: a document id is hashed to
one bit of a few levels of bits, the rank of that bit is its slot, and the slot
stores a fingerprint of the id and where its ids begin and end. Ids that are
not in the shard are told apart by the fingerprint.

File layout, all little-endian: 8 bytes of magic; unsigned 64-bit counts of
documents, levels and bytes an id (2 if every id of the vocabulary fits, else 4); the levels' sizes in 64-bit words; the words of all
levels; the number of bits set before each word; then per slot the fingerprint,
start and length as unsigned 64-bit integers; then the ids.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from cellpulse.llm.chunks import ID_BYTES, ChunkEncoder, slices
from cellpulse.llm.staging import stage, table, tokenizer_file
from cellpulse.sources.lake import new_run_root

MAGIC = b"CPULSE01"
END_ID = 0
#: A task starts a new shard after so many ids, which bounds what it holds in memory.
SHARD_TOKENS = 2**25
WORD = 64


def mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each 64-bit key."""
    x = keys.astype(np.uint64) + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct 64-bit keys to the slots 0 to n-1."""

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        counts = [np.bitwise_count(w).astype(np.uint64) for w in levels]
        flat = np.concatenate(counts) if counts else np.zeros(0, np.uint64)
        self.before = np.cumsum(flat, dtype=np.uint64) - flat
        self.first_word = np.cumsum([0] + [len(w) for w in levels])

    @classmethod
    def build(cls, keys: np.ndarray) -> "PerfectHash":
        levels, left = [], keys
        while len(left):
            words = max(1, -(-2 * len(left) // WORD))
            at = mix(left, len(levels)) % np.uint64(words * WORD)
            alone = np.bincount(at.astype(np.int64), minlength=words * WORD) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            left = left[~alone[at.astype(np.int64)]]
        return cls(levels)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot; -1 where no level knows the key."""
        out = np.full(len(keys), -1, np.int64)
        open_ = np.arange(len(keys))
        for level, words in enumerate(self.levels):
            at = mix(keys[open_], level) % np.uint64(len(words) * WORD)
            word, bit = (at // np.uint64(WORD)).astype(np.int64), at % np.uint64(WORD)
            hit = (words[word] >> bit) & np.uint64(1) == 1
            below = words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            rank = self.before[self.first_word[level] + word] + np.bitwise_count(below)
            out[open_[hit]] = rank[hit].astype(np.int64)
            open_ = open_[~hit]
        return out


FINGERPRINT_SEED = 1 << 20


def shard_bytes(keys: np.ndarray, ids: list[bytes], width: int) -> Iterator[bytes]:
    """A shard file's content: the index, then the ids in the order given. ``keys`` are distinct."""
    index = PerfectHash.build(keys)
    slots = index.slots(keys)
    sizes = np.array([len(x) // ID_BYTES for x in ids], np.uint64)
    rows = np.zeros((3, len(keys)), "<u8")
    rows[:, slots] = mix(keys, FINGERPRINT_SEED), np.cumsum(sizes) - sizes, sizes
    yield MAGIC + np.array([len(keys), len(index.levels), width, *map(len, index.levels)], "<u8").tobytes()
    yield b"".join(w.tobytes() for w in index.levels) + index.before.astype("<u8").tobytes() + rows.tobytes()
    yield from (np.frombuffer(x, "<u4").astype(f"<u{width}").tobytes() for x in ids)


class Shard:
    """An open shard: looks documents up by id and reads only their ids."""

    def __init__(self, file):
        self.file = file
        magic, (documents, levels, width) = file.read(8), self._numbers(3)
        if magic != MAGIC:
            raise ValueError("not a token shard")
        self.width = int(width)
        sizes = self._numbers(int(levels)).astype(int)
        words = [self._numbers(n) for n in sizes]
        self.index = PerfectHash(words)
        self._numbers(int(sizes.sum()))
        self.rows = self._numbers(3 * int(documents)).reshape(3, -1)
        self.payload = file.tell()

    def _numbers(self, n: int) -> np.ndarray:
        return np.frombuffer(self.file.read(8 * n), "<u8")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and length of each key's ids in the shard; length -1 for absent keys."""
        slots = self.index.slots(keys)
        if not self.rows.size:
            return np.zeros(len(keys), np.int64), np.full(len(keys), -1, np.int64)
        known = (slots >= 0) & (self.rows[0, slots] == mix(keys, FINGERPRINT_SEED))
        return self.rows[1, slots].astype(np.int64), np.where(known, self.rows[2, slots].astype(np.int64), -1)

    def read(self, start: int, length: int) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        self.file.seek(self.payload + self.width * int(start))
        return np.frombuffer(self.file.read(self.width * int(length)), f"<u{self.width}").astype("<u4").tobytes()


def _writer(root: str, vocabulary: str, end_id: int, shard_tokens: int):
    def write(batches):
        from pyarrow import fs

        encoder, end = ChunkEncoder.of(vocabulary), np.array([end_id], "<u4").tobytes()
        width = 2 if max(encoder.known.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        filesystem, base = fs.FileSystem.from_uri(root)
        filesystem.create_dir(base, recursive=True)

        def close(keys: list[int], ids: list[bytes]) -> pa.RecordBatch:
            # Every attempt of a task writes files of its own; the manifest names those that count.
            name = f"{uuid.uuid4().hex}.ids"
            with filesystem.open_output_stream(f"{base}/{name}") as out:
                for data in shard_bytes(np.array(keys, np.int64), ids, width):
                    out.write(data)
            return pa.RecordBatch.from_pydict({
                "file": [name], "first_key": [keys[0]], "last_key": [keys[-1]],
                "documents": [len(keys)], "tokens": [sum(map(len, ids)) // ID_BYTES]})

        keys, ids, size, last = [], [], 0, None
        for batch in batches:
            found, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for a, b in slices(texts):
                for key, encoded in zip(found[a:b], encoder.encode(texts[a:b], end)):
                    if key == last:
                        continue
                    if size >= shard_tokens * ID_BYTES:
                        yield close(keys, ids)
                        keys, ids, size = [], [], 0
                    last = key
                    keys.append(key), ids.append(encoded)
                    size += len(encoded)
        if keys:
            yield close(keys, ids)
    return write


MANIFEST = StructType([StructField("file", StringType()), StructField("first_key", LongType()),
                       StructField("last_key", LongType()), StructField("documents", LongType()),
                       StructField("tokens", LongType())])


def write_shards(docs: DataFrame, root: str, vocabulary: str, end_id: int = END_ID, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Write ``docs`` (doc_id, text) to shard files under ``root``, in ascending doc_id order.

    Returns the manifest, one row per file. A null text counts as empty; each
    document ends with ``end_id``. Rows without a doc_id cannot be looked up and
    are left out; of rows that share a doc_id the smallest text is stored. Other
    columns are ignored. An empty table writes no file. ``root`` must be a folder
    that all executors reach.
    """
    ordered = (docs.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    return stage(ordered.mapInArrow(_writer(root, vocabulary, end_id, shard_tokens), MANIFEST), "shard-manifest")


def _reader(root: str, manifest: list):
    firsts = np.array([m["first_key"] for m in manifest], np.int64)
    bases = np.concatenate([[0], np.cumsum([m["tokens"] for m in manifest])]).astype(np.int64)

    def read(batches):
        from pyarrow import fs

        filesystem, base = fs.FileSystem.from_uri(root)
        number, shard = -1, None
        for batch in batches:
            keys = batch.column(0).to_numpy()
            owner = np.searchsorted(firsts, keys, side="right") - 1
            for n in np.unique(owner[owner >= 0]):
                mine = keys[owner == n]
                if n != number:
                    if shard:
                        shard.file.close()
                    number, shard = n, Shard(filesystem.open_input_file(f"{base}/{manifest[n]['file']}"))
                starts, lengths = shard.find(mine)
                found = lengths >= 0
                mine, starts, lengths = mine[found], starts[found], lengths[found]
                for a in range(0, len(mine), 1000):
                    part = slice(a, a + 1000)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(mine[part]), pa.array(starts[part] + bases[n]), pa.array(lengths[part]),
                         pa.array([shard.read(s, k) for s, k in zip(starts[part], lengths[part])], pa.binary())],
                        ["doc_id", "start", "n_tokens", "ids"])
        if shard:
            shard.file.close()
    return read


def read_documents(keys: DataFrame, root: str, manifest: DataFrame) -> DataFrame:
    """The stored ids of the documents in ``keys`` (doc_id), by keyed access to the shard files.

    Returns doc_id, start (the ids of all documents stored before it), n_tokens
    and ids. Unknown and null keys give no row; a key asked for twice gives two.
    """
    files = manifest.orderBy("first_key").collect()  # one row per file
    ordered = (keys.filter(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return ordered.mapInArrow(_reader(root, files), "doc_id long, start long, n_tokens long, ids binary")


def store_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document written to token shards and read back by its id: place, size and checksum of its ids."""
    docs = table(spark, source_dir, "documents")
    root = new_run_root(spark, "token-shards")
    manifest = write_shards(docs, root, tokenizer_file("byte_bpe_50k.json"))
    return (read_documents(docs.select("doc_id"), root, manifest)
            .select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))
