"""Best-fit packing of tokenised documents into training sequences.

A sequence is a bin with three capacities: tokens, documents, and attention
cost (the sum of squared piece lengths). The lengths of pieces take few
values, so packing works on how many pieces there are of each length: longest
first, each length goes to the open kind of sequence that scores best under
every capacity, as many pieces at once as there are sequences of that kind.
The driver sees one number per length, whatever the size of the corpus; the
plan it makes is a short table by which the executors place every piece.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from offerlake.llm.common import read, save

#: How the vocabulary's tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 2
#: Spaces that tokens may span; a text without them splits safely at each space and line end.
WIDE_SPACE = re.compile(r"\s\s|[^\S \n]")


class Encoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    Remembers the ids of up to ``remember`` words, so that common words cost
    one lookup. New words are encoded together, and their ids dealt back by the
    number of bytes that each token stands for. Tokens that the vocabulary's
    JSON file, beside the rank file, adds to the ranks keep their single id.
    """

    def __init__(self, ranks_file: str, remember: int = 400_000):
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.coder = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks,
                                       special_tokens={})
        self.widths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)
        with open(os.path.splitext(ranks_file)[0] + ".json", encoding="utf-8") as file:
            self.added = {t["content"]: t["id"].to_bytes(4, "little") for t in json.load(file)["added_tokens"]}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.added_at = re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")
        self.known: dict[str, bytes] = {}
        self.remember = remember

    def plain(self, text: str) -> bytes:
        return b"".join(self.added[part] if i % 2 else array("I", self.coder.encode_ordinary(part)).tobytes()
                        for i, part in enumerate(self.added_at.split(text)))

    def _learn(self, words: list[str]) -> None:
        joined = []
        for word in words:
            if len(word) > 1 and word[0] == " ":
                joined.append(word)
            else:
                self.known[word] = self.plain(word)
        ids = np.array(self.coder.encode_ordinary("".join(joined)), np.uint32)
        ends = np.cumsum(self.widths[ids])
        cuts = np.searchsorted(ends, np.cumsum([len(w.encode()) for w in joined]), side="right") * 4
        data, start = ids.tobytes(), 0
        for word, end in zip(joined, cuts.tolist()):
            self.known[word] = data[start:end]
            start = end

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [None if WIDE_SPACE.search(t) or self.added_at.search(t) else
                 t.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in t else None
                 for t in texts]
        if len(self.known) > self.remember:
            self.known.clear()
        self._learn(list({w for words in split if words for w in words}.difference(self.known)))
        ids = self.known.__getitem__
        return [b"".join(map(ids, words)) if words else self.plain(t)
                for t, words in zip(texts, split)]


def pieces(docs: DataFrame, ranks_file: str, max_tokens: int, keep_ids: bool) -> DataFrame:
    """Cut every document's ids into pieces; only the first may be short.

    ``part, nth`` number the pieces of one length within one task.
    """
    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
              "ids_crc32": pa.int64(), "part": pa.int64(), "nth": pa.int64()}
    if keep_ids:
        fields["ids"] = pa.list_(pa.int32())
    kinds = {pa.int64(): "long", pa.int32(): "int"}
    ddl = ", ".join(f"{k} {kinds.get(v, 'array<int>')}" for k, v in fields.items())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, seen = Encoder(ranks_file), TaskContext.get().partitionId(), Counter()
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows: list[tuple] = []
                ids, texts = (c.to_pylist() for c in batch.slice(at, 200).columns)
                for doc, data in zip(ids, encoder.encode([t or "" for t in texts])):
                    data += END_OF_DOCUMENT.to_bytes(4, "little")
                    total, start, piece = len(data) // 4, 0, 0
                    while start < total:
                        end = start + ((total - start - 1) % max_tokens + 1)
                        own = data[4 * start:4 * end]
                        rows.append((doc, piece, start, end - start, zlib.crc32(own), part,
                                     seen[end - start], *([np.frombuffer(own, "<i4")] * keep_ids)))
                        seen[end - start] += 1
                        start, piece = end, piece + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), fields.values())], list(fields))

    return docs.select("doc_id", "text").mapInArrow(cut, ddl)


def plan_sequences(counts: dict[int, int], capacity: tuple[int, int, int],
                   rule: str = "norm") -> list[tuple[int, int, int, int, int]]:
    """Place ``counts[length]`` pieces of each length into sequences.

    ``capacity`` holds tokens, documents and attention cost. ``rule`` picks the
    kind of sequence: ``norm`` takes the smallest weighted norm of what stays
    free, ``dot`` the largest weighted dot product of piece and free room;
    weights are each capacity's share of the total demand. Returns rows
    ``(length, first piece, pieces, first sequence, offset)``.
    """
    full = np.array(capacity, float)
    sizes = lambda n: np.array([n, 1, n * n], float)
    demand = sum((c * sizes(n) / full for n, c in counts.items()), np.zeros(3))
    weight = demand / max(demand.sum(), 1e-9)
    free, first, many, live = np.zeros((64, 3)), [0] * 64, np.zeros(64, np.int64), 0
    plan, opened = [], 0

    def add(room: np.ndarray, at: int, n: int) -> None:
        nonlocal free, first, many, live
        if live == len(many):
            keep = np.flatnonzero(many)
            free, first, many = free[keep], [first[i] for i in keep], many[keep]
            live, grown = len(keep), max(64, len(keep))
            free = np.concatenate([free, np.zeros((grown, 3))])
            first += [0] * grown
            many = np.concatenate([many, np.zeros(grown, np.int64)])
        free[live], first[live], many[live] = room, at, n
        live += 1

    for length in sorted(counts, reverse=True):
        size, left, done = sizes(length), counts[length], 0
        if (size > full).any():
            raise ValueError(f"a piece of {length} tokens fits no sequence")
        while left:
            fits = np.flatnonzero((many[:live] > 0) & (free[:live] >= size).all(axis=1))
            if not len(fits):
                need = -(-left // int((full // size).min()))
                add(full, opened, need)
                opened += need
                continue
            room = free[fits] / full
            score = (room @ (weight * size / full) if rule == "dot"
                     else -((room - size / full) ** 2 @ weight))
            best = int(fits[np.argmax(score)])
            take, at, room = min(left, int(many[best])), first[best], free[best].copy()
            plan.append((length, done, take, at, int(full[0] - room[0])))
            first[best] += take
            many[best] -= take
            add(room - size, at, take)
            left, done = left - take, done + take
    return plan


def pack(docs: DataFrame, ranks_file: str, max_tokens: int = 1024, max_docs: int | None = None,
         max_cost: int | None = None, rule: str = "norm", keep_ids: bool = False) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    Each document's ids end with the end-of-document id. Documents longer than
    ``max_tokens`` are cut into pieces of that length, the first one shorter.
    ``max_docs`` and ``max_cost`` default to what ``max_tokens`` implies.
    ``keep_ids`` adds the token ids. A null or empty text is a document of one
    token; repeated rows are packed each; an empty table gives an empty result.
    """
    capacity = (max_tokens, max_docs or max_tokens, max_cost or max_tokens ** 2)
    cut = save(pieces(docs, ranks_file, max_tokens, keep_ids), "pieces")
    per_part = cut.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    by_part = W.partitionBy("length").orderBy("part").rowsBetween(W.unboundedPreceding, 0)
    per_part = save(per_part.withColumn("base", F.sum("n").over(by_part) - F.col("n")), "lengths")
    counts = {r.length: r.n for r in per_part.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan: dict[int, list[np.ndarray]] = {}
    for length, *row in plan_sequences(counts, capacity, rule):
        plan.setdefault(length, []).append(np.array(row))
    tables = {length: np.stack(rows, axis=1) for length, rows in plan.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            sequence, offset = np.zeros_like(rank), np.zeros_like(rank)
            for n in np.unique(length):
                rows = np.flatnonzero(length == n)
                begins, _, first, offsets = tables[int(n)]
                at = np.searchsorted(begins, rank[rows], side="right") - 1
                sequence[rows] = first[at] + rank[rows] - begins[at]
                offset[rows] = offsets[at]
            out = batch.drop_columns(["rank"])
            yield pa.RecordBatch.from_arrays([*out.columns, pa.array(sequence), pa.array(offset)],
                                             [*out.schema.names, "sequence_id", "offset"])

    ranked = (cut.join(per_part.drop("n"), ["length", "part"])
              .select("doc_id", "piece", "start", "length", "ids_crc32",
                      *(["ids"] if keep_ids else []), (F.col("base") + F.col("nth")).alias("rank")))
    kinds = ranked.drop("rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, kinds)


def ranks_path(folder: str | None = None) -> str:
    """The vocabulary's rank file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in as few sequences of at most 1,024 tokens as best fit finds."""
    return pack(read(spark, base_dir, "documents"), ranks_path())
