"""Token ids of a corpus in compressed files, in document order.

A store is a folder of Parquet files with one row per page.  A page holds whole documents
and codes their ids in blocks, each with a checksum and a fresh model, so that a damaged or
wanted block is read alone.  ``shard`` numbers the files in document order.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendscope.llm.id_coder import BLOCK_IDS, bit_lengths, decode_blocks, encode_blocks
from spendscope.llm.word_ids import library_table, share_tokenizer
from spendscope.llm.words import slices

# Ids on a page, unless one document has more, and ids coded at once.
PAGE_IDS = 1 << 16
BATCH_IDS = 1 << 22

PAGE = "shard int, start bigint, id_bits int, doc_ids array<bigint>, n_tokens array<bigint>, block_ids array<int>, block_crc32 array<bigint>, blocks array<binary>"


def write_token_store(df: DataFrame, path: str, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of each whole text and ``end_id`` after them to a new store at ``path``, by ascending ``doc_id``.

    A null text is empty: only ``end_id`` is written.  Repeated ids stay, side by side.
    """
    shared = share_tokenizer(df.sparkSession, tokenizer_path)

    def pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard, start = library_table(shared), TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        ids: list[np.ndarray] = []
        gathered = 0
        for batch in batches:
            names, at = batch.column(0).to_pylist(), 0
            for part in slices(batch.column(1)):
                found = table.texts(part)
                for k in range(len(part)):
                    docs.append(names[at + k])
                    ids.append(np.append(found.ids[found.offsets[k] : found.offsets[k + 1]], np.uint32(end_id)))
                    gathered += len(ids[-1])
                at += len(part)
                if gathered >= BATCH_IDS:
                    yield _coded_pages(shard, start, docs, ids)
                    start, docs, ids, gathered = start + gathered, [], [], 0
        if docs:
            yield _coded_pages(shard, start, docs, ids)

    ordered = df.select(F.col(doc_id).cast("bigint"), F.col(text)).repartitionByRange(doc_id).sortWithinPartitions(doc_id)
    ordered.mapInArrow(pages, PAGE).write.parquet(path)


def _coded_pages(shard: int, start: int, docs: list[int | None], ids: list[np.ndarray]) -> pa.RecordBatch:
    """Documents in a row as pages, all blocks coded together."""
    sizes = np.array([len(i) for i in ids], np.int64)
    before = np.cumsum(sizes) - sizes
    page_of = before // PAGE_IDS
    firsts = np.flatnonzero(np.diff(page_of, prepend=-1))
    bits = int(max(1, bit_lengths(np.array([i.max() for i in ids])).max()))
    rows, blocks = [], []
    for first, last in zip(firsts, [*firsts[1:], len(ids)], strict=True):
        whole = np.concatenate(ids[first:last])
        own = [whole[k : k + BLOCK_IDS] for k in range(0, len(whole), BLOCK_IDS)]
        rows.append({"shard": shard, "start": start + int(before[first]), "id_bits": bits, "doc_ids": docs[first:last], "n_tokens": sizes[first:last].tolist(), "block_ids": [len(b) for b in own]})
        blocks += own
    coded, at = iter(encode_blocks(blocks, bits)), 0
    for row in rows:
        row["blocks"] = [next(coded) for _ in row["block_ids"]]
        row["block_crc32"] = [zlib.crc32(b) for b in row["blocks"]]
    kinds = {"shard": pa.int32(), "start": pa.int64(), "id_bits": pa.int32(), "doc_ids": pa.list_(pa.int64()), "n_tokens": pa.list_(pa.int64()), "block_ids": pa.list_(pa.int32()), "block_crc32": pa.list_(pa.int64()), "blocks": pa.list_(pa.binary())}
    return pa.RecordBatch.from_pylist(rows, pa.schema(list(kinds.items())))


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``token_bytes``.

    ``token_bytes`` holds the ids as little-endian unsigned 32-bit integers.  A block whose
    checksum is wrong ends the read with an error.
    """
    store = spark.read.schema(PAGE).parquet(path)
    # One row per shard, hence as few as the store has files.
    sizes = store.groupBy("shard").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("bigint"), lambda a, n: a + n)).alias("size"))
    before = sizes.select("shard", (F.sum("size").over(Window.orderBy("shard")) - F.col("size")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pages = batch.to_pylist()
            for group in _groups(pages):
                coded = [b for p in group for b in p["blocks"]]
                for block, crc in zip(coded, (c for p in group for c in p["block_crc32"]), strict=True):
                    if zlib.crc32(block) != crc:
                        raise ValueError("a block of the token store is damaged")
                ids = np.concatenate(decode_blocks(coded, [n for p in group for n in p["block_ids"]], group[0]["id_bits"]))
                sizes = np.array([n for p in group for n in p["n_tokens"]], np.int64)
                ends = np.cumsum(sizes)
                first = np.array([p["start"] - e for p, e in zip(group, np.cumsum([0, *(sum(p["n_tokens"]) for p in group[:-1])]), strict=True)])
                starts = ends - sizes + np.repeat(first, [len(p["doc_ids"]) for p in group])
                data = ids.astype("<u4").tobytes()
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([d for p in group for d in p["doc_ids"]], pa.int64()),
                        pa.array(np.repeat([p["shard"] for p in group], [len(p["doc_ids"]) for p in group]), pa.int32()),
                        pa.array(starts, pa.int64()),
                        pa.array(sizes),
                        pa.array([data[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist(), strict=True)], pa.binary()),
                    ],
                    ["doc_id", "shard", "in_shard", "n_tokens", "token_bytes"],
                )

    found = store.mapInArrow(documents, "doc_id bigint, shard int, in_shard bigint, n_tokens bigint, token_bytes binary")
    return found.join(F.broadcast(before), "shard").select("doc_id", (F.col("before") + F.col("in_shard")).alias("start"), "n_tokens", "token_bytes")


def _groups(pages: list[dict]) -> Iterator[list[dict]]:
    """Pages in a row that are decoded together: the same id size, and about a batch of ids."""
    group: list[dict] = []
    for page in pages:
        if group and (page["id_bits"] != group[0]["id_bits"] or sum(sum(p["n_tokens"]) for p in group) >= BATCH_IDS):
            yield group
            group = []
        group.append(page)
    if group:
        yield group
