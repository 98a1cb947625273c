"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into byte ranges. Where a token of each ends at the same byte, the
text up to there forms a group: the smallest run of tokens of one that spells the same bytes
as a run of the other. The two last tokens of a group are linked. How often two vocabulary
entries are linked in a whole corpus tells which entries correspond.

Groups come from merging the two sorted lists of token ends. The merge is cut into pieces of
equal work by binary searches along diagonals of the merge grid, so a piece holds the same
number of tokens whether texts are short or very long, and is merged by itself. Only a pair of
equal ends that a cut separates is left to join afterwards.

Of two linked tokens the shorter one ends the longer one. The vocabularies thus bound the
number of linked pairs, about half a million for 50,000 and 32,000 entries, whatever the size
of the corpus. That makes the table of pair counts safe to hand to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from cohortkit.llm.columns import in_small_batches, named, text_or_empty
from cohortkit.llm.process_memory import free_kept, kept
from cohortkit.llm.text_arrays import TextSlice, text_slices
from cohortkit.llm.token_encoder import TokenEncoder, _PartIds
from cohortkit.llm.token_records import read_tokenizer
from cohortkit.session import materialize

PIECE_FILE = "piece_bpe_32k.model"
BATCH_ROWS = 200
PIECE_WORK = 1 << 16  # token ends merged at a time
GROUPS = "a_ids array<int>, b_ids array<int>, a_counts array<int>, b_counts array<int>"


def read_piece_model(path: str | None = None) -> bytes:
    """The SentencePiece model at ``path``, by default ``piece_bpe_32k.model`` in the folder
    that the environment variable TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE), "rb") as f:
        return f.read()


class Spellings:
    """The bytes of each vocabulary entry, by id."""

    def __init__(self, entries: list[bytes]):
        self.entries = pa.array(entries, pa.large_binary())
        self.sizes = np.array([len(e) for e in entries])

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """The joined bytes of a row of ids."""
        data = self.entries.take(pa.array(ids)).buffers()[2]
        return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)


class ByteLevelEncoder(TokenEncoder):
    """Byte-level BPE that reads the strings of special tokens as plain text."""

    def __init__(self, tokenizer_json: str):
        super().__init__(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        special, self.special = self.special, []
        byte_of = {letter: b for b, letter in self.letters.items()}
        names = [self.tokenizer.id_to_token(i) or "" for i in range(self.tokenizer.get_vocab_size())]
        self.spellings = Spellings([n.encode() if n in special else bytes(byte_of[c] for c in n) for n in names])


class PieceEncoder(TokenEncoder):
    """SentencePiece BPE ids of texts that begin with a space, which the model adds itself.

    No entry holds a space after another character, so a word's pieces never depend on the
    word before it, and each distinct word is encoded once.
    """

    def __init__(self, piece_model: bytes):
        self.model = SentencePieceProcessor(model_proto=piece_model)
        size = self.model.get_piece_size()
        self.width = 2 if size <= 1 << 16 else 4
        self.tokenizer = SimpleNamespace(encode=lambda text, **_: SimpleNamespace(ids=self.model.encode(text[1:], num_threads=1)))
        self.parts = _PartIds(self.width)
        names = [self.model.id_to_piece(i) for i in range(size)]
        self.spellings = Spellings([
            bytes([int(n[1:-1], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)
        ])
        self.by_word = not any("▁" in n.lstrip("▁") for n in names)

    def _encode_part(self, part: bytes) -> bytes:
        return np.array(self.model.encode(part[1:].decode(), num_threads=1), f"<u{self.width}").tobytes()

    def _is_plain(self, text: str) -> bool:
        return self.by_word and "  " not in text and text[-1:] != " "


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``BATCH_ROWS``, as working memory follows them."""
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def cut_merge(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """Where each piece of the merge of two ascending arrays starts and ends in both of them,
    equal values of ``a`` coming first. All pieces but the last take ``work`` values."""
    total = len(a) + len(b)
    diagonal = np.append(np.arange(0, total, work), total)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (low < high).any():
        rows = np.flatnonzero(low < high)
        middle = (low[rows] + high[rows]) // 2
        taken = a[middle] <= b[diagonal[rows] - middle - 1]
        low[rows[taken]] = middle[taken] + 1
        high[rows[~taken]] = middle[~taken]
    return low, diagonal - low


def common_ends(a: np.ndarray, b: np.ndarray, work: int = PIECE_WORK) -> tuple[np.ndarray, np.ndarray]:
    """The places of equal values in two strictly ascending arrays, found piece by piece."""
    in_a, in_b = cut_merge(a, b, work)
    found = []
    for i, i_end, j, j_end in zip(in_a[:-1], in_a[1:], in_b[:-1], in_b[1:]):
        place = j + np.searchsorted(b[j:j_end], a[i:i_end])
        inside = np.flatnonzero(place < j_end)
        inside = inside[b[place[inside]] == a[i + inside]]
        found.append((i + inside, place[inside]))
        if i_end > i and j_end < len(b) and a[i_end - 1] == b[j_end]:  # the cut parts an equal pair
            found.append((np.array([i_end - 1]), np.array([j_end])))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([x for x, _ in found]), np.concatenate([y for _, y in found])


def _lists(sizes: np.ndarray, values: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values, pa.int32()))


def _spelled(part: TextSlice, ids: list[np.ndarray], spellings: Spellings) -> np.ndarray:
    """Which texts of the slice their ids spell byte for byte."""
    flat = np.concatenate(ids)
    bytes_, stops = spellings.spell(flat), np.append(0, np.cumsum(spellings.sizes[flat]))
    bounds = stops[np.append(0, np.cumsum([len(x) for x in ids]))]
    spans = zip(bounds[:-1], bounds[1:], part.starts, part.ends)
    return np.array([a < b and np.array_equal(bytes_[a:b], part.data[c:d]) for a, b, c, d in spans])


def align_slice(part: TextSlice, a: TokenEncoder, b: TokenEncoder) -> list[pa.ListArray]:
    """For each text its ids in both vocabularies, and how many of each every group takes."""
    ids = [[x.astype(np.int64) for x in e.encode_slice(part)] for e in (a, b)]
    whole = _spelled(part, ids[0], a.spellings) & _spelled(part, ids[1], b.spellings)
    ids = [[x if ok else x[:0] for x, ok in zip(side, whole)] for side in ids]
    flat = [np.concatenate(side) for side in ids]
    links = common_ends(*(np.cumsum(e.spellings.sizes[x]) for e, x in zip((a, b), flat)))
    sizes = [np.array([len(x) for x in side]) for side in ids]
    groups = np.diff(np.searchsorted(links[0], np.append(0, np.cumsum(sizes[0]))))
    return [_lists(n, x) for n, x in zip(sizes, flat)] + [_lists(groups, np.diff(x, prepend=-1)) for x in links]


def align_tokens(docs: DataFrame, tokenizer_json: str, piece_model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row ``(id, a_ids, b_ids, a_counts, b_counts)`` for each row of ``docs``.

    The ids are those of a space and the whole text; group ``k`` takes the next
    ``a_counts[k]`` and ``b_counts[k]`` of them. Missing and empty texts, and texts that a
    tokenizer cannot spell byte for byte, have empty arrays.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = ("aligned", hash(tokenizer_json), hash(piece_model))
        a, b = kept(key, lambda: (ByteLevelEncoder(tokenizer_json), PieceEncoder(piece_model)))
        for batch in _few_rows(batches):
            texts = batch.column(1)
            nothing, space = pa.scalar("", texts.type), pa.scalar(" ", texts.type)
            spaced = pc.if_else(pc.equal(texts, nothing), texts, pc.binary_join_element_wise(nothing, texts, space))
            for part in text_slices(spaced):
                rows = batch.column(0).slice(part.first, len(part.starts))
                yield pa.RecordBatch.from_arrays([rows, *align_slice(part, a, b)], ["id", "a_ids", "b_ids", "a_counts", "b_counts"])

    texts = docs.select(named(id_col).cast("long").alias("id"), text_or_empty(text_col).alias("text"))
    return in_small_batches(texts).mapInArrow(run, f"id long, {GROUPS}")


def _links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The two last ids of every group of a batch of aligned texts."""
    ids, counts = ([np.asarray(batch.column(c).flatten()) for c in names] for names in (("a_ids", "b_ids"), ("a_counts", "b_counts")))
    a, b = (x[np.cumsum(n) - 1].astype(np.int64) for x, n in zip(ids, counts))
    return a, b


def count_links(aligned: DataFrame) -> DataFrame:
    """``(a_id, b_id, links)``: how often each pair of ids ends together. Tasks count their own
    rows first, so a pair moves about once a task, however common it is."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        pairs, links = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _few_rows(batches):
            a, b = _links(batch)
            new, times = np.unique(a << 32 | b, return_counts=True)
            pairs, place = np.unique(np.append(pairs, new), return_inverse=True)
            links = np.bincount(place, np.append(links, times)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (pairs >> 32, pairs & 0xFFFFFFFF, links)], ["a_id", "b_id", "links"])

    counted = in_small_batches(aligned.select("a_ids", "b_ids", "a_counts", "b_counts")).mapInArrow(run, "a_id long, b_id long, links long")
    return counted.groupBy("a_id", "b_id").agg(F.sum("links").alias("links"))


class GroupWriter:
    """Writes the groups of a text as decimal ids, ``a1,a2|b1;a3|b2,b3``."""

    def __init__(self, ids: int):
        self.words = pa.array([f"{i}{mark}".encode() for i in range(ids) for mark in ",|;"], pa.large_binary())

    def write(self, a: np.ndarray, b: np.ndarray, a_counts: np.ndarray, b_counts: np.ndarray) -> memoryview:
        a_ends, b_ends, groups = np.cumsum(a_counts), np.cumsum(b_counts), np.arange(len(a_counts))
        words = np.zeros(len(a) + len(b), np.int64)
        words[np.arange(len(a)) + np.repeat(b_ends - b_counts, a_counts)] = 3 * a
        words[np.arange(len(b)) + np.repeat(a_ends, b_counts)] = 3 * b
        words[a_ends + b_ends - b_counts - 1] += 1
        words[a_ends + b_ends - 1] += 2
        data = self.words.take(pa.array(words)).buffers()[2]
        return memoryview(data)[: self._length(words) - 1] if len(groups) else memoryview(b"")

    def _length(self, words: np.ndarray) -> int:
        if not hasattr(self, "sizes"):
            self.sizes = np.diff(np.frombuffer(self.words.buffers()[1], np.int64)[: len(self.words) + 1])
        return int(self.sizes[words].sum())


def alignment_digests(aligned: DataFrame, links: DataFrame) -> DataFrame:
    """For each aligned text its numbers of tokens, groups and links, the links whose pair is
    the commonest of its second id, the sum of the pairs' counts, and a digest of its groups."""
    known = links.orderBy("a_id", "b_id").toPandas()  # bounded by the vocabularies, see above
    a_id, b_id, counts = (known[c].to_numpy(np.int64) for c in ("a_id", "b_id", "links"))
    most = np.zeros(int(b_id.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b_id, counts)
    pairs, best = a_id << 32 | b_id, counts == most[b_id]
    vocabulary = int(max(a_id.max(initial=0), b_id.max(initial=0)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_kept()
        writer = None
        for batch in _few_rows(batches):
            lists = [batch.column(c) for c in ("a_ids", "b_ids", "a_counts", "b_counts")]
            values = [np.asarray(x.flatten()).astype(np.int64) for x in lists]
            stops = [np.append(0, np.cumsum(np.asarray(x.value_lengths()))) for x in lists]
            if writer is None:
                writer = GroupWriter(max(vocabulary, *(int(x.max(initial=0)) for x in values[:2])) + 1)
            place = np.searchsorted(pairs, np.bitwise_or(*(x << s for x, s in zip(_links(batch), (32, 0)))))
            of_text = np.repeat(np.arange(batch.num_rows), np.diff(stops[2]))
            n_best = np.bincount(of_text[best[place]], minlength=batch.num_rows)
            sums = np.append(0, np.cumsum(counts[place]))[stops[2]]
            digests = []
            for i in range(batch.num_rows):
                own = [x[s[i] : s[i + 1]] for x, s in zip(values, stops)]
                digests.append(hashlib.sha256(writer.write(*own)).hexdigest() if len(own[0]) else "")
            n_a, n_b, groups = (np.diff(s) for s in stops[:3])
            numbers = [pa.array(x, pa.int64()) for x in (n_a, n_b, groups, groups, n_best, np.diff(sums))]
            yield pa.RecordBatch.from_arrays([batch.column("id"), *numbers, pa.array(digests, pa.string())],
                                             ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    return in_small_batches(aligned).mapInArrow(run, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, "
                                   "groups_sha256 string")


def alignment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align both tokenizers over every document and report each one's groups and links."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    aligned = materialize(align_tokens(docs, read_tokenizer(), read_piece_model()), "aligned-tokens")
    return alignment_digests(aligned, count_links(aligned))
