"""A binary store of token ids with random access to individual documents.

Each document is stored as one zstandard frame. Short frames compress poorly on their own, so all
frames share a dictionary trained on serialised id arrays. A store has this directory layout:

    dictionary.zstd   the compression dictionary
    shards/*.bin      "MRTOKEN1", the dictionary's SHA-256, then frames in ascending ``doc_id``
    index/            Parquet: doc_id, start, n_tokens, shard, offset, length
    manifest.json     the token id dtype and the dictionary's SHA-256; written last

Each task attempt writes uniquely named shards, and the index references only those from successful
attempts, so a lost executor leaves at most an orphaned file.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, find_run_starts, sizes_to_offsets
from millrace.llm.keys import text_or_empty
from millrace.llm.tokenizing import Encoder, Encoding
from millrace.operators.frames import get_shuffle_partitions
from millrace.sources import files
from millrace.sources.workspace import materialize, scratch_scope

MAGIC = b"MRTOKEN1"

_ENCODE_BATCH_BYTES = 24 * 2**20
_READ_BATCH_TOKENS = 2**18
_SAMPLE_TEXT_BYTES = 4096
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
_FRAME_SCHEMA = "doc_id long, part int, before long, n_tokens long, shard string, offset long, length long"


def write_token_store(
    docs: DataFrame,
    folder: str,
    encoding: Encoding,
    dictionary_bytes: int = 2**16,
    dictionary_documents: int = 2000,
    level: int = 3,
) -> None:
    """Tokenize each row's full text and write the ids to ``folder``, which must not exist yet.

    Null or empty text is stored as just the end-of-text id. Rows are not deduplicated; null
    ``doc_id`` values sort last, and ties are broken by a hash of the text. The dictionary is
    trained on at most ``dictionary_documents`` short documents. A single shuffle range-partitions
    the texts by ``doc_id``, and each partition becomes a shard.
    """
    spark = docs.sparkSession
    if files.exists(spark, folder):
        raise FileExistsError(folder)
    texts_df = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
    dictionary = _train_dictionary(
        texts_df, encoding, dictionary_bytes, dictionary_documents, level
    )
    files.make_dirs(spark, f"{folder}/shards")
    store_uri = _resolve_uri(spark, folder)
    fs, root = FileSystem.from_uri(store_uri)
    with fs.open_output_stream(f"{root}/dictionary.zstd", compression=None) as file:
        file.write(dictionary)

    # The input partition id is only a tiebreaker, to split large groups of otherwise equal rows.
    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"
    write_partition = partial(
        _write_shard,
        address=store_uri,
        encoding=encoding,
        dictionary=dictionary,
        level=level,
    )
    with scratch_scope():
        frames_df = materialize(
            texts_df.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .select("doc_id", "text", F.spark_partition_id().alias("part"))
            .mapInArrow(write_partition, _FRAME_SCHEMA)
        )
        _build_index(frames_df).write.parquet(f"{folder}/index")
    manifest = {
        "id_type": encoding.id_type().str,
        "end_id": encoding.end_id,
        "tokenizer_sha256": hashlib.sha256(encoding.definition.encode()).hexdigest(),
        "dictionary_sha256": hashlib.sha256(dictionary).hexdigest(),
    }
    files.create_text(spark, f"{folder}/manifest.json", json.dumps(manifest))


def read_token_store(
    spark: SparkSession, folder: str, where: Column | None = None
) -> DataFrame:
    """Read the stored documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` holds little-endian unsigned
    32-bit integers. ``where`` filters the index, so only matching frames are fetched. A
    mismatched dictionary or a corrupt frame raises an error.
    """
    manifest = json.loads(files.read_text(spark, f"{folder}/manifest.json"))
    store_uri = _resolve_uri(spark, folder)
    fs, root = FileSystem.from_uri(store_uri)
    with fs.open_input_file(f"{root}/dictionary.zstd") as file:
        dictionary = file.read()
    if hashlib.sha256(dictionary).hexdigest() != manifest["dictionary_sha256"]:
        raise ValueError(
            f"the dictionary in {folder} is not the one that its manifest names"
        )
    index_df = spark.read.parquet(f"{folder}/index")
    read_partition = partial(
        _read_frames,
        address=store_uri,
        dictionary=dictionary,
        id_type=manifest["id_type"],
    )
    return (
        (index_df if where is None else index_df.filter(where))
        .repartitionByRange(get_shuffle_partitions(spark), "start")
        .sortWithinPartitions("start")
        .mapInArrow(read_partition, _DOCUMENT_SCHEMA)
    )


def _resolve_uri(spark: SparkSession, folder: str) -> str:
    """Resolve ``folder`` to a fully qualified URI supported by Arrow file systems."""
    fs, path = files.get_fs_and_path(spark, folder)
    return re.sub("^s3a:", "s3:", fs.makeQualified(path).toUri().toASCIIString())


def _build_header(dictionary: bytes) -> bytes:
    return MAGIC + hashlib.sha256(dictionary).digest()


def _train_dictionary(
    texts_df: DataFrame,
    encoding: Encoding,
    dictionary_bytes: int,
    max_docs: int,
    level: int,
) -> bytes:
    """Train a dictionary on short documents, falling back to the raw samples if there are too few."""

    def serialise(texts: pa.Array) -> pa.Array:
        return pa.array(
            [ids.tobytes() for ids in Encoder(encoding).encode(texts)], pa.binary()
        )

    sampled_df = texts_df.sample(min(1.0, max_docs / max(texts_df.count(), 1)), seed=0)
    short_df = (
        sampled_df.filter(F.octet_length("text") <= _SAMPLE_TEXT_BYTES)
        .limit(max_docs)
        .coalesce(1)
    )
    serialised_df = short_df.select(map_texts(serialise, "binary", F.col("text")))
    samples = [bytes(ids) for (ids,) in serialised_df.collect()]
    try:
        return zstandard.train_dictionary(
            dictionary_bytes, samples, k=64, d=6, level=level
        ).as_bytes()
    except zstandard.ZstdError:
        return MAGIC + b"".join(samples)[:dictionary_bytes]


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    address: str,
    encoding: Encoding,
    dictionary: bytes,
    level: int,
) -> Iterator[pa.RecordBatch]:
    batches = _coalesce_batches(batches)
    first_batch = next(batches, None)
    if first_batch is None:
        return
    encoder = Encoder(encoding)
    compressor = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    )
    fs, root = FileSystem.from_uri(address)
    shard = f"{first_batch['part'][0].as_py():06d}-{uuid.uuid4().hex}.bin"
    token_offset = 0
    with fs.open_output_stream(f"{root}/shards/{shard}", buffer_size=2**20) as file:
        byte_offset = file.write(_build_header(dictionary))
        for batch in chain([first_batch], batches):
            encoded_docs = encoder.encode(batch["text"])
            sizes = [
                (len(ids), file.write(compressor.compress(ids))) for ids in encoded_docs
            ]
            pa.default_memory_pool().release_unused()
            token_counts, lengths = np.array(sizes, np.int64).T
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "part": batch["part"],
                    "before": token_offset + sizes_to_offsets(token_counts),
                    "n_tokens": token_counts,
                    "shard": pa.repeat(shard, len(batch)),
                    "offset": byte_offset + sizes_to_offsets(lengths),
                    "length": lengths,
                }
            )
            token_offset, byte_offset = (
                token_offset + token_counts.sum(),
                byte_offset + lengths.sum(),
            )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge batches into larger ones so that more repeated words are encoded only once."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= _ENCODE_BATCH_BYTES:
            merged, buffer = pa.concat_batches(buffer), []
            yield merged
    if buffer:
        merged, buffer = pa.concat_batches(buffer), []
        yield merged


def _build_index(frames_df: DataFrame) -> DataFrame:
    """Convert shard-local token offsets to global ones using a running sum of per-shard totals."""
    shards_df = frames_df.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    shard_offset = F.sum("tokens").over(Window.orderBy("part")) - F.col("tokens")
    start = (F.col("earlier") + F.col("before")).alias("start")
    joined_df = frames_df.join(
        F.broadcast(shards_df.select("part", shard_offset.alias("earlier"))), "part"
    )
    return joined_df.select("doc_id", start, "n_tokens", "shard", "offset", "length")


def _read_frames(
    batches: Iterable[pa.RecordBatch], address: str, dictionary: bytes, id_type: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(address)
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    header = _build_header(dictionary)
    for run in chain.from_iterable(map(_split_contiguous_runs, batches)):
        shard, lengths = run["shard"][0].as_py(), run["length"].to_numpy()
        with fs.open_input_file(f"{root}/shards/{shard}") as file:
            if file.read(len(header)) != header:
                raise ValueError(
                    f"the shard {shard} was written with another dictionary"
                )
            data = file.read_at(int(lengths.sum()), run["offset"][0].as_py())
        encoded_docs = [
            np.frombuffer(
                decompressor.decompress(data[start : start + length]), id_type
            )
            for start, length in zip(sizes_to_offsets(lengths), lengths)
        ]
        yield pa.record_batch(
            {
                "doc_id": run["doc_id"],
                "start": run["start"],
                "n_tokens": [len(ids) for ids in encoded_docs],
                "ids": [ids.astype("<u4").tobytes() for ids in encoded_docs],
            }
        )


def _split_contiguous_runs(index: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split index rows into bounded runs that each cover a contiguous byte range of one shard."""
    offsets, lengths, token_counts = (
        index[name].to_numpy() for name in ("offset", "length", "n_tokens")
    )
    run_keys = (
        index["shard"].dictionary_encode().indices.to_numpy(),
        offsets - sizes_to_offsets(lengths),
        sizes_to_offsets(token_counts) // _READ_BATCH_TOKENS,
    )
    run_starts = np.unique(np.concatenate([find_run_starts(key) for key in run_keys]))
    for start, end in zip(run_starts, [*run_starts[1:], len(index)]):
        yield index.slice(start, end - start)
