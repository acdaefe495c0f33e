"""Token ids against the tokenizers library, and round trips of the compressed store."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from spendscope.llm.bpe import decode_ids, encode_texts
from spendscope.llm.id_coder import decode_blocks, encode_blocks
from spendscope.llm.token_store import read_token_store, write_token_store
from spendscope.llm.word_ids import tokenizer_path

# Made-up texts: odd letters, marks, special tokens and white space in any order.
PARTS = ["a", "The", "the", "word", "'s", "'", "Σ", "İ", "é", "<|endoftext|>", "<|", "1", "½", "中", "　", "\t", " ", "\n", "!", ".", "\x00", "😀", "≠", "***"]


@pytest.fixture(scope="module")
def texts():
    random.seed(4)
    return [None, "", "  \n", "ab" * 5000, *("".join(random.choices(PARTS, k=random.randint(1, 30))) for _ in range(400))]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_encoding_and_decoding_equal_the_library(spark, texts, tokenizer):
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumnRenamed("doc_id", "decoded")
    rows = decode_ids(encode_texts(df, tokenizer_path()), tokenizer_path(), text="again").collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = tokenizer.encode(texts[row["decoded"]] or "", add_special_tokens=False).ids
        assert row["token_ids"] == ids
        assert row["again"] == tokenizer.decode(ids, skip_special_tokens=False)


def test_store_returns_what_was_written(spark, texts, tokenizer, tmp_path):
    ids = [7 * n for n in range(len(texts))]
    rows = [*zip(ids, texts, strict=True), (0, "again")]
    write_token_store(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "store"), tokenizer_path(), end_id=1)
    found = sorted(read_token_store(spark, str(tmp_path / "store")).collect(), key=lambda r: (r["doc_id"], r["start"]))
    assert [r["doc_id"] for r in found] == sorted([*ids, 0])
    start = 0
    for row in found:
        assert (row["start"], row["n_tokens"]) == (start, len(row["token_bytes"]) // 4)
        start += row["n_tokens"]
        if row["doc_id"]:
            want = [*tokenizer.encode(texts[row["doc_id"] // 7] or "", add_special_tokens=False).ids, 1]
            assert np.frombuffer(row["token_bytes"], "<u4").tolist() == want


def test_empty_store(spark, tmp_path):
    write_token_store(spark.createDataFrame([], "doc_id long, text string"), str(tmp_path / "store"), tokenizer_path(), end_id=1)
    assert read_token_store(spark, str(tmp_path / "store")).count() == 0


@pytest.mark.parametrize("bits", [1, 8, 16, 20, 31])
def test_blocks_of_any_ids_survive_coding(bits):
    made = np.random.default_rng(bits)
    blocks = [made.integers(0, 1 << bits, n) for n in (0, 1, 5, 700)] + [np.zeros(900, np.int64), np.tile([0, 1, 1], 300), np.full(9, (1 << bits) - 1)]
    coded = encode_blocks(blocks, bits)
    assert all((a == b).all() and len(a) == len(b) for a, b in zip(blocks, decode_blocks(coded, [len(b) for b in blocks], bits), strict=True))
    assert len(coded[4]) < 100  # repeats cost next to nothing


def test_a_damaged_block_is_noticed(spark, tmp_path):
    path, broken = str(tmp_path / "store"), str(tmp_path / "broken")
    write_token_store(spark.createDataFrame([(1, "some words")], "doc_id long, text string"), path, tokenizer_path(), end_id=1)
    spark.read.parquet(path).selectExpr("* except (block_crc32)", "transform(block_crc32, c -> c + 1) AS block_crc32").write.parquet(broken)
    with pytest.raises(Exception, match="damaged"):
        read_token_store(spark, broken).collect()
    assert zlib.crc32(b"") == 0
