"""Packing documents into training sequences of fixed length.

Documents are dealt over tasks by a hash of their id, and each task fills its own bins.  A
document longer than a sequence is cut into pieces first; nothing is dropped.  Pieces come
longest first, and each goes to the bin with the least room that still holds it and has
neither its source nor its cluster of duplicates yet, so that no sequence repeats itself or
comes from one place.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.memory import release_memory
from spendscope.llm.minhash import near_groups, signatures
from spendscope.llm.shared import kept
from spendscope.llm.word_ids import library_table, share_tokenizer
from spendscope.llm.words import by_slices, once

SEQUENCE_TOKENS = 2048
# Documents that one task packs, about.
TASK_DOCUMENTS = 50_000
# Bits by which a bin knows its sources and clusters.  Two that share a bit only part needlessly.
MARK_BITS = 256


class Bins:
    """Open bins by the room they have left, and within that by the sources they hold and by the last cluster.

    So all bins that hold a source are passed over at once.  Copies have one size and come in a row,
    and all bins that hold a copy are passed over at once too.
    """

    def __init__(self, room: int):
        self.room = room
        self.rooms = 0  # bit r is set if a bin has room r left
        self.open: list[dict[int, dict[int, list[tuple[int, int]]]]] = [{} for _ in range(room + 1)]
        self.count = 0

    def put(self, size: int, source: int, cluster: int) -> tuple[int, int]:
        """Place a piece, given its size and the bits of its source and cluster; returns the bin and the offset in it."""
        found = self._take(size, source, cluster)
        if found is None:
            found = self.room, 0, self.count, 0
            self.count += 1
        room, sources, number, clusters = found
        left = room - size
        if left:
            self.open[left].setdefault(sources | source, {}).setdefault(cluster, []).append((number, clusters | cluster))
            self.rooms |= 1 << left
        return number, self.room - room

    def _take(self, size: int, source: int, cluster: int) -> tuple[int, int, int, int] | None:
        """Remove and return the tightest compatible bin: its room, sources, number and clusters."""
        rooms = self.rooms >> size
        while rooms:
            room = size + (rooms & -rooms).bit_length() - 1
            rooms &= rooms - 1
            for sources, groups in self.open[room].items():
                if sources & source:
                    continue
                found = self._last_without(groups, cluster)
                if found:
                    if not groups:
                        del self.open[room][sources]
                        if not self.open[room]:
                            self.rooms ^= 1 << room
                    return room, sources, *found
        return None

    @staticmethod
    def _last_without(groups: dict[int, list[tuple[int, int]]], cluster: int) -> tuple[int, int] | None:
        """Remove and return a bin, its number and clusters, that holds none of these copies."""
        for last, bins in groups.items():
            if last == cluster:
                continue
            for at in range(len(bins) - 1, -1, -1):
                found = bins[at]
                if not found[1] & cluster:
                    bins[at] = bins[-1]
                    bins.pop()
                    if not bins:
                        del groups[last]
                    return found
        return None


def encode_documents(df: DataFrame, tokenizer_path: str, end_id: int, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` of each whole text, ``end_id`` last, their number ``n_tokens``, ``cluster``, a hash of them, and ``signature`` of the text.

    A null text is empty.  Columns of ``df`` with these names are replaced.
    """
    shared = share_tokenizer(df.sparkSession, tokenizer_path)
    kind = pa.struct([("token_ids", pa.list_(pa.int32())), ("cluster", pa.int64()), ("signature", pa.list_(pa.int16()))])

    def work(texts: pa.Array) -> pa.Array:
        found = library_table(shared).texts(texts)
        data, ends = found.ids.tobytes(), found.offsets.tolist()
        codes = np.array([xxhash.xxh64_intdigest(data[4 * a : 4 * b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], np.uint64)
        ids = np.insert(found.ids.view(np.int32), found.offsets[1:], end_id)
        lists = pa.ListArray.from_arrays(pa.array(found.offsets + np.arange(len(ends)), pa.int32()), pa.array(ids))
        return pa.StructArray.from_arrays([lists, pa.array(codes.view(np.int64)), signatures(texts)], names=["token_ids", "cluster", "signature"])

    @once
    @F.arrow_udf("token_ids array<int>, cluster bigint, signature array<smallint>")
    def encoded(texts: pa.Array) -> pa.Array:
        found = by_slices(texts, work, kind)
        release_memory()
        return found

    found = df.withColumn("_found", encoded(F.col(text)))
    return found.withColumns({"token_ids": F.col("_found.token_ids"), "n_tokens": F.size("_found.token_ids").cast("bigint"), "cluster": F.col("_found.cluster"), "signature": F.col("_found.signature")}).drop("_found")


def pack(df: DataFrame, documents: int, sequence_tokens: int = SEQUENCE_TOKENS, doc_id: str = "doc_id", source: str | None = "source") -> DataFrame:
    """Pack the rows of ``df``, which have ``n_tokens`` and ``cluster``, into sequences.

    ``documents`` is about how many rows there are.  Returns one row per piece: ``doc_id``,
    ``piece`` from 0, ``piece_start`` (tokens of the document before it), ``n_tokens``,
    ``sequence`` and ``offset`` (tokens of the sequence before it).  Pieces of one sequence have
    different sources and clusters; a null source counts as a source, and the pieces of a
    document never meet.  Rows without tokens get no piece.  With ``source=None`` pieces may share
    a sequence wherever they come from.
    """
    tasks = max(1, math.ceil(documents / TASK_DOCUMENTS))
    marks = lambda c, salt: F.pmod(F.xxhash64(F.col(c), F.lit(salt)), F.lit(MARK_BITS)).cast("int")
    pieces = F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_tokens") - 1) / sequence_tokens)))
    cut = df.where("n_tokens > 0").select(F.col(doc_id).alias("doc_id"), (marks(source, "source") if source else F.lit(-1)).alias("source"), marks("cluster", "cluster").alias("cluster"), "n_tokens", pieces.alias("piece"))
    sized = cut.withColumn("piece_start", F.col("piece") * sequence_tokens).withColumn("n_tokens", F.least(F.lit(sequence_tokens), F.col("n_tokens") - F.col("piece_start")))
    ordered = sized.repartition(tasks, F.xxhash64("doc_id", "piece")).sortWithinPartitions(F.desc("n_tokens"), "cluster", "doc_id", "piece", "source")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins, first = Bins(sequence_tokens), TaskContext.get().partitionId() << 40
        for batch in batches:
            columns = [batch[c].to_pylist() for c in ("n_tokens", "source", "cluster")]
            put = [bins.put(size, 1 << s if s >= 0 else 0, 1 << c) for size, s, c in zip(*columns, strict=True)]
            placed = [pa.array([first + b for b, _ in put], pa.int64()), pa.array([o for _, o in put], pa.int64())]
            same = ["doc_id", "piece", "piece_start", "n_tokens"]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in same), *placed], [*same, "sequence", "offset"])

    kind = df.schema[doc_id].dataType.simpleString()
    return ordered.mapInArrow(fill, f"doc_id {kind}, piece bigint, piece_start bigint, n_tokens bigint, sequence bigint, offset bigint")


def join_near_copies(df: DataFrame) -> DataFrame:
    """``df`` with one ``cluster`` for all texts that are nearly the same, and without their ``signature``.

    ``cluster`` must tell different texts apart; one without near copies keeps its own.
    """
    groups = near_groups(df, "cluster", "signature").withColumnRenamed("node", "cluster")
    return df.drop("signature").join(groups, "cluster", "left").withColumn("cluster", F.coalesce("component", "cluster")).drop("component")


def pack_documents(df: DataFrame, tokenizer_path: str, end_id: int, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Encode and pack whole documents, near copies apart; see ``pack``.  Every piece holds its ``token_ids``, and ``end_id`` ends each document.

    Places are found from the documents' lengths alone, and the tokens join them once at the end.
    """
    rows = df.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(source).alias("source"))
    encoded = kept(encode_documents(rows, tokenizer_path, end_id).drop("text"), "encoded")
    places = pack(join_near_copies(encoded.drop("doc_id", "token_ids")), encoded.count(), doc_id="row").withColumnRenamed("doc_id", "row")
    starts = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col("n_tokens") - 1) / SEQUENCE_TOKENS))
    piece = lambda n: F.struct(n.alias("piece"), F.slice("token_ids", (n * SEQUENCE_TOKENS + 1).cast("int"), F.lit(SEQUENCE_TOKENS)).alias("token_ids"))
    pieces = encoded.select("row", "doc_id", F.inline(F.transform(starts, piece)))
    return places.join(pieces, ["row", "piece"]).select("doc_id", "piece", "piece_start", "n_tokens", "sequence", "offset", "token_ids")
