"""Tests that the token store returns the same token IDs as tokenizing each full text directly."""

import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from millrace.llm.queries import compute_token_checksums
from millrace.llm.token_store import MAGIC, read_token_store, write_token_store
from millrace.llm.tokenizing import Encoder, Encoding
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"


def get_tokenizer_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_reference_token_ids(name, texts, end_id):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoded = [tokenizer.encode(text or "", add_special_tokens=False) for text in texts]
    return [np.array([*tokens.ids, end_id], "<u4") for tokens in encoded]


@pytest.mark.parametrize(
    "name, by_words, end_id", [(WORDS, True, 2), (BYTES, False, 70_000)]
)
def test_round_trip(spark, tmp_path, name, by_words, end_id):
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT,
        "it 's IT'S 1234 a<|startoftext|>b ",
        *EDGE_CASE_TEXTS,
    ]
    store_path = str(tmp_path / "a store")
    encoding = Encoding.from_file(get_tokenizer_path(name), end_id, by_words)
    write_token_store(documents(spark, texts).repartition(5), store_path, encoding)
    rows = sorted(read_token_store(spark, store_path).collect())
    start = 0
    for row, ids in zip(
        rows, compute_reference_token_ids(name, texts, end_id), strict=True
    ):
        assert (row.start, row.n_tokens, row.ids) == (start, len(ids), ids.tobytes())
        start += len(ids)


def test_word_level_encoding_matches_reference_ids():
    rng = random.Random(0)
    fragments = [
        *"aAsStT'.,;:!?#$%&*<|> \n\t\x0b\x1c1éßΣİ😀",
        "\u0301",
        "\u00a0",
        "\u037e",
        "\u0338",
    ]
    fragments += ["'re", "'LL", "the", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(5000)]
    texts += [
        "".join(map(chr, rng.choices(range(65, 600), k=3))) for _ in range(20_000)
    ]
    encoder = Encoder(Encoding.from_file(get_tokenizer_path(WORDS), 2, by_words=True))
    actual = [ids.tolist() for ids in encoder.encode(pa.array(texts))]
    assert actual == [
        ids.tolist() for ids in compute_reference_token_ids(WORDS, texts, 2)
    ]


def test_sample_checksums_match_reference(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [zlib.crc32(ids) for ids in compute_reference_token_ids(WORDS, texts, 2)]
    assert (
        collect_ordered_by_id(compute_token_checksums(spark, sample_dir), "ids_crc32")
        == expected
    )


@pytest.fixture
def store(spark, tmp_path):
    texts = [generate_text(n, 30) for n in range(1500)]
    encoding = Encoding.from_file(get_tokenizer_path(WORDS), 2, by_words=True)
    write_token_store(documents(spark, texts), str(tmp_path / "store"), encoding, 2**13)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, texts), str(tmp_path / "store"), encoding)
    return tmp_path / "store"


def test_document_is_readable_by_offset_and_dictionary_improves_compression(
    spark, store
):
    (expected,) = compute_reference_token_ids(WORDS, [generate_text(700, 30)], 2)
    filtered_df = read_token_store(spark, str(store), F.col("doc_id").isin(700, 702))
    assert collect_ordered_by_id(filtered_df, "ids")[0] == expected.tobytes()

    (entry,) = pq.read_table(
        store / "index", filters=[("doc_id", "=", 700)]
    ).to_pylist()
    dictionary = (store / "dictionary.zstd").read_bytes()
    shard = (store / "shards" / entry["shard"]).read_bytes()
    assert shard.startswith(MAGIC + hashlib.sha256(dictionary).digest())
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    frame = shard[entry["offset"] :][: entry["length"]]
    ids = zstandard.ZstdDecompressor(compression_dict).decompress(frame)
    assert ids == expected.astype("<u2").tobytes()
    assert compression_dict.dict_id() and len(frame) < len(zstandard.compress(ids))


def test_detects_corruption_and_ignores_orphaned_shards(spark, store):
    shard = min((store / "shards").iterdir())
    (store / "shards" / "000000-lost-attempt.bin").write_bytes(shard.read_bytes()[:99])
    assert read_token_store(spark, str(store)).count() == 1500

    shard.write_bytes(shard.read_bytes()[:-2] + b"??")
    with pytest.raises(PythonException, match="checksum"):
        read_token_store(spark, str(store)).collect()
    (store / "dictionary.zstd").write_bytes(b"another")
    with pytest.raises(ValueError, match="not the one"):
        read_token_store(spark, str(store))


def test_word_level_encoding_rejects_whitespace_preserving_tokenizer():
    with pytest.raises(ValueError, match="white space"):
        Encoder(Encoding.from_file(get_tokenizer_path(BYTES), 2, by_words=True))
