"""Byte-level BPE token ids of whole texts, encoding each distinct word once.

A byte-level BPE tokenizer cuts a text into words first and merges bytes inside each word
alone, so a word's ids never depend on its neighbours, and a new word always begins at a
space that stands before other than white space. The encoder therefore cuts texts at their
spaces, hashes all parts at once, has the library encode those not met before, and gathers
the ids of all parts from one array. Texts with runs of spaces, with characters outside the
range checked here, or with a special token's string go through the library whole. Ids thus
equal those of ``Tokenizer.encode(text, add_special_tokens=False)``, but for the chance, under
one in a billion for a million parts, that two of them share a 64-bit hash.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from cohortkit.llm.process_memory import kept
from cohortkit.llm.text_arrays import TextSlice, hash_words, text_slices

# The published word pattern of this tokenizer family, for texts that PLAIN accepts.
WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Line ends, ASCII, and marks and letters up to Latin Extended-B, whose classes are the same
# in every Unicode version; not the raised digits and fractions among them.
PLAIN = re.compile(r"[\n\x20-\x7e\xa1-\xac\xae-\xb1\xb4-\xb8\xba\xbb\xbf-\u024f\u2013\u2014\u2018-\u201e\u2022\u2026\u20ac]*")
MOST_PARTS = 1 << 21  # about 80 MB in each process


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in a byte-level vocabulary."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    shifted = iter(range(256, 512))
    return [chr(b) if b in own else chr(next(shifted)) for b in range(256)]


class _PartIds:
    """Ids of parts of texts by the part's hash: an open-addressed table into one array."""

    def __init__(self, width: int, room: int = MOST_PARTS):
        self.room = max(room, MOST_PARTS)
        self.slots = np.zeros(2 * self.room, np.uint64)
        self.entry = np.zeros(2 * self.room, np.int32)
        self.ends = np.zeros(1, np.int64)
        self.ids = np.zeros(0, f"<u{width}")

    def __len__(self) -> int:
        return len(self.ends) - 1

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key's entry, or -1."""
        at, rows = (keys % len(self.slots)).astype(np.int64), np.arange(len(keys))
        out = np.full(len(keys), -1, np.int64)
        while len(rows):
            held = self.slots[at]
            hit = held == keys[rows]
            out[rows[hit]] = self.entry[at[hit]]
            further = ~hit & (held != 0)
            rows, at = rows[further], (at[further] + 1) % len(self.slots)
        return out

    def add(self, keys: np.ndarray, ids: list[bytes]) -> None:
        """Add distinct new keys."""
        numbers = np.arange(len(self), len(self) + len(keys))
        sizes = np.array([len(x) for x in ids], np.int64) // self.ids.itemsize
        self.ends = np.append(self.ends, self.ends[-1] + np.cumsum(sizes))
        self.ids = np.append(self.ids, np.frombuffer(b"".join(ids), self.ids.dtype))
        at = (keys % len(self.slots)).astype(np.int64)
        while len(keys):
            free = self.slots[at] == 0
            self.slots[at[free]] = keys[free]
            mine = free & (self.slots[at] == keys)
            self.entry[at[mine]] = numbers[mine]
            keys, numbers, at = keys[~mine], numbers[~mine], (at[~mine] + 1) % len(self.slots)

    def gather(self, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all entries in a row, and where each one's end."""
        starts = self.ends[entries]
        sizes = self.ends[entries + 1] - starts
        ends = np.cumsum(sizes)
        return self.ids[np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)], ends


class TokenEncoder:
    """Encodes texts with the byte-level BPE tokenizer described by ``tokenizer_json``."""

    def __init__(self, tokenizer_json: str):
        described = json.loads(tokenizer_json)
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.width = id_width(tokenizer_json)
        self.special = [t["content"] for t in described["added_tokens"]]
        self.letters = dict(enumerate(_byte_letters()))
        self.written = [i.to_bytes(self.width, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.parts = _PartIds(self.width)
        splits = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True}
        self.by_word = described["normalizer"] is None and described["pre_tokenizer"] == splits

    def _encode_part(self, part: bytes) -> bytes:
        out = []
        for word in WORDS.findall(part.decode()):
            letters = word.encode().decode("latin-1").translate(self.letters)
            out += [self.written[t.id] for t in self.model.tokenize(letters)]
        return b"".join(out)

    def _is_plain(self, text: str) -> bool:
        spaced = "  " in text or " \n" in text or text[-1:] == " "
        return self.by_word and not spaced and bool(PLAIN.fullmatch(text)) and not any(s in text for s in self.special)

    def encode_slice(self, part: TextSlice) -> list[np.ndarray]:
        """The ids of each text of the slice."""
        data = part.data
        opens = data == 32
        opens[part.starts[part.starts < part.ends]] = True
        starts = np.flatnonzero(opens)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        keys = hash_words(data, starts, ends) | np.uint64(1)
        if len(self.parts) + len(keys) > self.parts.room:
            self.parts = _PartIds(self.width, len(keys))
        entries = self.parts.find(keys)
        new, where = np.unique(keys[entries < 0], return_index=True)
        if len(new):
            raw, rows = data.tobytes(), np.flatnonzero(entries < 0)
            spans = zip(starts[rows[where]].tolist(), ends[rows[where]].tolist())
            self.parts.add(new, [self._encode_part(raw[a:b]) for a, b in spans])
            entries[rows] = self.parts.find(keys[rows])
        ids, stops = self.parts.gather(entries)
        stops = np.append(0, stops)
        bounds = stops[np.searchsorted(starts, np.append(part.starts, len(data)))]
        out = []
        for i, (a, b) in enumerate(zip(part.starts.tolist(), part.ends.tolist())):
            text = data[a:b].tobytes().decode()
            if self._is_plain(text):
                out.append(ids[bounds[i] : bounds[i + 1]])
            else:
                whole = self.tokenizer.encode(text, add_special_tokens=False).ids
                out.append(np.array(whole, ids.dtype))
        return out

    def encode_all(self, texts: pa.Array, end_id: int) -> Iterator[np.ndarray]:
        """The ids of each text, followed by ``end_id``."""
        for part in text_slices(texts):
            for ids in self.encode_slice(part):
                yield np.append(ids, ids.dtype.type(end_id))


def shared_encoder(tokenizer_json: str) -> TokenEncoder:
    """One encoder for all tasks of a process, so that they share the words met so far."""
    return kept(tokenizer_json, lambda: TokenEncoder(tokenizer_json))


def id_width(tokenizer_json: str) -> int:
    """Bytes that hold any id of the vocabulary: 2 or 4."""
    described = json.loads(tokenizer_json)
    ids = [*described["model"]["vocab"].values(), *(t["id"] for t in described["added_tokens"])]
    return 2 if max(ids) < 1 << 16 else 4
