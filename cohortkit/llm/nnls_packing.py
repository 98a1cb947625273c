"""Pack documents into fixed windows by non-negative least squares over their lengths.

Each task packs blocks of documents. Full windows are cut from long documents first. The
lengths of what remains form a histogram; combinations of up to three lengths that fill a
window are enumerated, and non-negative least squares finds how often to use each so that
the histogram is used up. Rounded counts are laid out, and the leftover pieces are packed
greedily: they fill the small gaps, cut where needed, and then new windows. What a block
leaves open goes on to the next. The task's last window is split into power-of-two lengths,
which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.columns import in_small_batches, named, text_or_empty
from cohortkit.llm.token_encoder import shared_encoder
from cohortkit.llm.token_records import read_tokenizer

UNITS = 64  # length classes per window
BLOCK_TOKENS = 4_000_000
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "sequence_length long")


@lru_cache(maxsize=4)
def combinations(units: int) -> np.ndarray:
    """Every way to fill ``units`` with up to three lengths, as columns of counts per length."""
    ways = [(a, b, units - a - b) for a in range(units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    counts = np.zeros((units + 1, len(ways)))
    for i, way in enumerate(ways):
        np.add.at(counts[:, i], list(way), 1)
    return counts[1:]  # length 0 stands for an unused place


def solve_nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|`` by the active-set method."""
    gram, target = a.T @ a, a.T @ b
    x, active = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        slope = np.where(active, -np.inf, target - gram @ x)
        if slope.max() <= 1e-7 * max(1.0, b.max()):
            break
        active[slope.argmax()] = True
        while True:
            idx = np.flatnonzero(active)
            best = np.linalg.lstsq(gram[np.ix_(idx, idx)], target[idx], rcond=None)[0]
            if best.min() > 0:
                x[:] = 0
                x[idx] = best
                break
            low = best <= 0
            step = (x[idx][low] / np.maximum(x[idx][low] - best[low], 1e-300)).min()
            x[idx] += step * (best - x[idx])
            active[idx[low & (x[idx] <= 1e-9)]] = False
            x[~active] = 0
            if not active.any():
                break
    return x


def pack_lengths(pieces: list[tuple[int, int, int]], window: int) -> tuple[list[list], list]:
    """Lay out pieces ``(document, start, length)``, each at most ``window`` long.

    Returns full windows as lists of pieces, and the pieces left over, which hold less than
    one window. Pieces may be cut; every token stays in exactly one.
    """
    unit = -(-window // UNITS)
    bins: list[list] = [[] for _ in range(-(-window // unit) + 1)]
    for piece in pieces:
        bins[-(-piece[2] // unit)].append(piece)
    a = combinations(len(bins) - 1)
    counts = solve_nnls(a, np.array([len(b) for b in bins[1:]], float))
    laid, pool = [], []
    for way in np.flatnonzero(counts > 0.5):
        lengths = np.repeat(np.arange(1, len(bins)), a[:, way].astype(int))
        for _ in range(round(counts[way])):
            if any(len(bins[n]) < k for n, k in zip(*np.unique(lengths, return_counts=True))):
                break
            laid.append([bins[n].pop() for n in lengths])
    pool = [p for b in bins for p in b]
    full, at = [], 0
    while at < len(laid) or pool:
        row = laid[at] if at < len(laid) else []
        at += 1
        gap = window - sum(p[2] for p in row)
        while gap:
            if not pool and at < len(laid):
                pool = laid.pop()
            if not pool:
                return full, row
            doc, start, length = pool.pop()
            row.append((doc, start, min(length, gap)))
            if length > gap:
                pool.append((doc, start + gap, length - gap))
            gap -= min(length, gap)
        full.append(row)
    return full, []


def split_tail(pieces: list, window: int) -> list[list]:
    """Cut less than a window of pieces into sequences whose lengths are powers of two."""
    left, out, pieces = sum(p[2] for p in pieces), [], list(reversed(pieces))
    while left:
        room = 1 << (left.bit_length() - 1)
        left, row = left - room, []
        while room:
            doc, start, length = pieces.pop()
            row.append((doc, start, min(length, room)))
            if length > room:
                pieces.append((doc, start + room, length - room))
            room -= min(length, room)
        out.append(row)
    return out


def pack_documents(docs: DataFrame, tokenizer_json: str, window: int = 1024, end_id: int = 0, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per piece: its document, the ids before it there, its length, the CRC-32 of
    its ids as unsigned 32-bit numbers, the document's ids in all, and its place: sequence,
    offset in it, and the sequence's length.

    Every text's ids are followed by ``end_id``; a missing text is empty and holds that id
    alone. Repeated rows are packed each for itself. Sequence ids are unique, with gaps.
    An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)  # a vocabulary file: a few MB

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(shared.value)
        sequence = TaskContext.get().partitionId() << 33
        held: list[tuple] = []  # (doc_id, ids) of the open block
        pieces: list[tuple[int, int, int]] = []
        size = 0

        def rows(sequences: list[list]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            out = []
            for row in sequences:
                offset, total = 0, sum(p[2] for p in row)
                for doc, start, length in row:
                    ids = held[doc][1]
                    check = zlib.crc32(ids[start : start + length].astype("<u4").tobytes())
                    out.append((held[doc][0], start, length, check, len(ids), sequence, offset, total))
                    offset += length
                sequence += 1
            if out:
                names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "sequence_length"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_all(batch.column(1), end_id)):
                pieces += [(len(held), at, min(window, len(ids) - at)) for at in range(0, len(ids), window)]
                held.append((doc, ids))
                size += len(ids)
                if size >= BLOCK_TOKENS:
                    full = [[p] for p in pieces if p[2] == window]
                    packed, left = pack_lengths([p for p in pieces if p[2] < window], window)
                    yield from rows(full + packed)
                    used = sorted({p[0] for p in left})
                    held = [held[d] for d in used]
                    pieces = [(used.index(d), start, length) for d, start, length in left]
                    size = sum(p[2] for p in pieces)
        full = [[p] for p in pieces if p[2] == window]
        packed, left = pack_lengths([p for p in pieces if p[2] < window], window)
        yield from rows(full + packed + split_tail(left, window))

    slim = docs.select(named(id_col).cast("long").alias("doc_id"), text_or_empty(text_col).alias("text"))
    return in_small_batches(slim).mapInArrow(pack, SCHEMA)


def packing_plan(spark, data_dir: str) -> DataFrame:
    """Pack every document into windows of 1024 tokens."""
    return pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), read_tokenizer())
