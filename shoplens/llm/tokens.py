"""Byte-level BPE token ids of whole texts, at the cost of each distinct word once.

A byte-level BPE tokenizer never merges across the boundary before a space or a line break,
as long as white space comes in runs of one or two characters. Texts are therefore cut there,
and each worker keeps the ids of the pieces it has met. Texts with longer runs of white
space, or with the text of a special token, go to the tokenizer whole.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

CACHED_PIECES = 600_000
SLICE_BYTES = 8 << 20
LONG_GAP = re.compile(r"\s{3}|\s{2}\Z")
WORD = re.compile(r"(\n?[^\W\d_]+)([^\w\s]*)\Z")
SOLID = re.compile(r"\n?\S+\Z")
#: Byte-level models write a byte as the Latin-1 character of its value where that prints, and
#: the others, in order, as the characters from U+0100 on.
UNPRINTED = [*range(0, 33), *range(127, 161), 173]
BYTE_SYMBOLS = {byte: 256 + i for i, byte in enumerate(UNPRINTED)}
BLANK = chr(BYTE_SYMBOLS[32])


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level BPE file in ``folder``, by default in $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class WordCachedEncoder:
    """Encodes texts with a byte-level BPE tokenizer file; equals ``Tokenizer.encode`` without
    added special tokens.

    A piece is either a line break with the word after it, or a word that follows a blank,
    kept without that blank."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        wide = self.tokenizer.get_vocab_size(with_added_tokens=True) > 1 << 16
        self.dtype = np.dtype("<u4" if wide else "<u2")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.line_break = self.plain("\n")
        self.ids: dict[str, bytes] = {}
        self.signs: dict[str, bytes] = {"": b""}
        self.with_gap: set[str] = set()

    def plain(self, text: str) -> bytes:
        ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        return np.array(ids, self.dtype).tobytes()

    def _learn(self, pieces: list[str]) -> None:
        """Add the ids of new pieces. A word of letters goes straight to the merge model, unless it
        is known; the signs that close it are encoded on their own."""
        ids, words, merge = self.ids, {}, self.tokenizer.model.tokenize
        kind = "H" if self.dtype.itemsize == 2 else "I"
        for p in pieces:
            m = WORD.match(p)  # special tokens mix signs and letters, as <|endoftext|>
            if not m:
                if not SOLID.match(p) or any(s in p for s in self.special):
                    self.with_gap.add(p)
                ids[p] = self.plain(p if p[:1] == "\n" else " " + p)
                continue
            w, signs = m.groups()
            known = ids.get(w) or words.get(w)
            if known is None:
                opens_line = w[0] == "\n"
                symbols = w[1:] if opens_line else BLANK + w
                if not w.isascii():
                    symbols = (w[1:] if opens_line else " " + w).encode().decode("latin-1") \
                        .translate(BYTE_SYMBOLS)
                known = array(kind, [t.id for t in merge(symbols)]).tobytes()
                words[w] = known = self.line_break + known if opens_line else known
            if signs:
                if signs not in self.signs:
                    self.signs[signs] = self.plain(signs)
                known += self.signs[signs]
            ids[p] = known

    def encode(self, texts: pa.Array, end_id: int | None = None) -> list[bytes]:
        """The ids of every text as little-endian bytes, ``end_id`` last if given; a null text
        counts as empty."""
        texts = pc.fill_null(texts, "")
        marked = pc.binary_join_element_wise(
            "\n", pc.replace_substring(texts, "\n", " \n"), "")
        lists = pc.split_pattern(marked, " ")
        words = lists.flatten().dictionary_encode()
        at = words.indices.to_numpy()
        pieces = words.dictionary.to_pylist()
        if len(self.ids) > CACHED_PIECES:  # keep what is in use
            self.ids = {p: self.ids[p] for p in pieces if p in self.ids}
            self.signs = {"": b""}
            self.with_gap.intersection_update(self.ids)
        new = [p for p in pieces if p not in self.ids]
        collects = gc.isenabled()
        gc.disable()  # many small objects and no cycles: searching for some takes a fifth of the time
        try:
            self._learn(new)
        finally:
            if collects:
                gc.enable()
        found = list(map(self.ids.__getitem__, pieces))
        flat = np.frombuffer(b"".join(found), self.dtype)
        # 32-bit positions: a slice is far smaller than that, unless a single text is not
        kind = np.int32 if marked.nbytes < 1 << 30 else np.int64
        size = np.fromiter(map(len, found), kind, len(found)) // self.dtype.itemsize
        start = np.cumsum(size, dtype=kind) - size
        n = size[at]
        ends = np.cumsum(n, dtype=kind)
        place = np.repeat(start[at] - ends + n, n)
        place += np.arange(len(place), dtype=kind)
        ids = flat[place]
        bounds = np.r_[0, ends][lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        # every text was given a line break in front: leave out its id
        raw, width = ids.tobytes(), self.dtype.itemsize
        end = b"" if end_id is None else self.dtype.type(end_id).tobytes()
        out = [raw[a + width:b] + end
               for a, b in zip((bounds[:-1] * width).tolist(), (bounds[1:] * width).tolist())]
        if not self.with_gap.isdisjoint(pieces):
            gap = np.fromiter((p in self.with_gap for p in pieces), bool, len(pieces))[at]
            before = np.r_[0, np.cumsum(gap)][lists.offsets.to_numpy() - lists.offsets[0].as_py()]
            for i in np.flatnonzero(np.diff(before)).tolist():
                text = texts[i].as_py()
                if LONG_GAP.search("\n" + text) or any(s in text for s in self.special):
                    out[i] = self.plain(text) + end
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> WordCachedEncoder:
    """One encoder for each Python worker."""
    return WordCachedEncoder(path)


def slices(texts: pa.Array):
    """Consecutive parts of a text array of about SLICE_BYTES each, one text at least."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        limit = (ends[start - 1] if start else 0) + SLICE_BYTES
        stop = max(start + 1, int(np.searchsorted(ends, limit, "right")))
        yield texts[start:stop]
        start = stop


def token_bytes(text: Column, tokenizer: str, end_id: int | None = None) -> Column:
    """The ids of ``text`` as little-endian bytes, two bytes an id if the vocabulary allows,
    else four; ``end_id`` follows the last one."""

    @F.arrow_udf("binary")
    def encode(texts: pa.Array) -> pa.Array:
        enc = encoder(tokenizer)
        return pa.array([ids for part in slices(texts) for ids in enc.encode(part, end_id)],
                        pa.binary())

    return encode(text)


def crc32_of_ids(ids: np.ndarray) -> int:
    """The unsigned CRC-32 of ids as little-endian unsigned 32-bit integers."""
    return zlib.crc32(ids.astype("<u4").tobytes())
