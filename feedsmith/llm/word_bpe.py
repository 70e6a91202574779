"""Exact BPE for tokenizers that drop white space and encode every word by itself.

The text between two ASCII white spaces never depends on its surroundings, so of a batch of documents
only the distinct words not met before are encoded. Those are walked as a trie: sorted, each word shares the finished states of the prefix it has in common with the
word before it. The state of a prefix is where its last token starts; the token before that is the last
token of a shorter prefix, so one pointer per prefix holds the whole encoding of every prefix.

A token may end a prefix only if BPE, run on it together with the token before it, gives those two
tokens back. Exactly one token passes, because an encoding is valid when each adjacent pair is.
"""

from __future__ import annotations

import gc
import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa

from feedsmith.llm.words import Words, find_words, hash_words

# What a Python worker keeps between batches; beyond these numbers it starts anew.
KNOWN_WORDS = 1_000_000
CACHED_PARTS = 100_000
CACHED_PAIRS = 200_000

# Latin letters, then ASCII punctuation other than the apostrophe, which can open a contraction.
LATIN_WORD = re.compile(r"([A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u00FF]*)([!-&(-/:-;=?@\[-`{}~]*)")
# Byte-level vocabularies name each UTF-8 byte by a character: printable bytes by their own, the others by U+0100 on.
PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTES = {b: chr(b) for b in PRINTABLE} | {
    b: chr(0x100 + i) for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)
}
BYTE_NAMES = {c: "".join(BYTES[b] for b in chr(c).encode()) for c in range(0x80, 0x100)}


class WordTable:
    """Ids of the words met so far, found by the words' 64-bit numbers, in a few bytes a word.

    ``slots`` is an open-addressing hash table of row numbers, searched for a whole array at once. Two
    words of one table share a number with odds under one in a million even when it is full; a full
    table starts anew.
    """

    def __init__(self, ids: int):
        self.slots = np.full(1 << 16, -1, np.int32)
        self.keys = np.zeros(1 << 15, np.uint64)
        self.starts, self.sizes = np.zeros(1 << 15, np.int64), np.zeros(1 << 15, np.int32)
        self.ids = np.zeros(1 << 16, np.uint16 if ids <= 1 << 16 else np.uint32)
        self.rows = self.used = 0

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The row of each key, -1 where the table lacks it."""
        mask = len(self.slots) - 1
        slot = (keys & np.uint64(mask)).astype(np.int64)
        rows = self.slots[slot]
        open_ = np.flatnonzero((rows >= 0) & (self.keys[rows] != keys))
        while len(open_):
            slot[open_] = (slot[open_] + 1) & mask
            rows[open_] = self.slots[slot[open_]]
            open_ = open_[(rows[open_] >= 0) & (self.keys[rows[open_]] != keys[open_])]
        return rows

    def _place(self, rows: np.ndarray) -> None:
        mask = len(self.slots) - 1
        slot = (self.keys[rows] & np.uint64(mask)).astype(np.int64)
        while len(rows):
            free = self.slots[slot] < 0
            self.slots[slot[free]] = rows[free]  # of rows that want one slot, the last gets it
            left = self.slots[slot] != rows
            rows, slot = rows[left], (slot[left] + 1) & mask

    def add(self, keys: np.ndarray, encoded: list[tuple[int, ...]]) -> None:
        """Rows for ``keys``, which are distinct and new to the table."""
        sizes = np.fromiter(map(len, encoded), np.int32, len(encoded))
        rows, total = self.rows + len(keys), self.used + int(sizes.sum())
        if rows > len(self.keys):
            for name in ("keys", "starts", "sizes"):
                setattr(self, name, np.resize(getattr(self, name), rows + rows // 4))
        if total > len(self.ids):
            self.ids = np.resize(self.ids, total + total // 4)
        self.ids[self.used:total] = np.fromiter(chain.from_iterable(encoded), self.ids.dtype, total - self.used)
        self.keys[self.rows:rows] = keys
        self.sizes[self.rows:rows] = sizes
        self.starts[self.rows:rows] = self.used + np.cumsum(sizes, dtype=np.int64) - sizes
        first, self.rows, self.used = self.rows, rows, total
        if 2 * rows > len(self.slots):
            self.slots = np.full(1 << (2 * rows).bit_length(), -1, np.int32)
            first = 0
        self._place(np.arange(first, rows, dtype=np.int32))


class WordBpe:
    """Encoder of one tokenizer file; ``encode_words`` returns the ids of each word."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or not self.suffix:
            raise ValueError(f"{path} is not a BPE vocabulary of whole words")
        self.library = Tokenizer.from_file(path)
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.special_text = re.compile(f"({'|'.join(map(re.escape, self.special)) or '(?!)'})")
        self.vocab = model["vocab"]
        pairs = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.rank = {(a, b): i for i, (a, b) in enumerate(pairs)}
        self.names = {i: t for t, i in self.vocab.items()} | {
            i: t for t in self.special if (i := self.library.token_to_id(t)) is not None
        }
        self.longest = max(len(t.removesuffix(self.suffix)) for t in self.vocab)
        # Only tokens that BPE makes of their own text can appear in an encoding.
        self.inner = {t: t for t in self.vocab if not t.endswith(self.suffix) and self._merge(list(t)) == [t]}
        self.final = {
            t.removesuffix(self.suffix): t for t in self.vocab
            if t.endswith(self.suffix) and t != self.suffix and self._merge(self._symbols(t)) == [t]
        }
        # The short way for Latin words is taken only where it splits as this file's own rules do.
        letters = [chr(c) for c in range(0xC0, 0x100) if chr(c).isalpha()]
        probes = ["Word", "wOrd.", "ab),", *(f"a{c}B{m}" for c in letters for m in ("", "...")),
                  *(f"a{chr(c)}" for c in range(0x21, 0x7F) if not chr(c).isalnum())]
        self.latin = all(self._latin_pieces(w) in (None, self._library_pieces(w)) for w in probes)
        self.fits: dict[tuple[str, str], bool] = {}
        self.parts: dict[str, tuple[int, ...]] = {}
        self.table = WordTable(max(self.names) + 1)

    def _symbols(self, token: str) -> list[str]:
        if not token.endswith(self.suffix):
            return list(token)
        plain = token.removesuffix(self.suffix)
        return [*plain[:-1], plain[-1] + self.suffix]

    def _merge(self, parts: list[str]) -> list[str]:
        """Plain BPE on a few symbols: join the pair of the lowest rank, leftmost first."""
        rank = self.rank
        while len(parts) > 1:
            best = min(range(len(parts) - 1), key=lambda i: rank.get((parts[i], parts[i + 1]), 1 << 60))
            if (parts[best], parts[best + 1]) not in rank:
                break
            parts[best:best + 2] = [parts[best] + parts[best + 1]]
        return parts

    def _fits(self, left: str, right: str) -> bool:
        known = self.fits.get((left, right))
        if known is None:
            if len(self.fits) >= CACHED_PAIRS:
                self.fits.clear()
            known = self._merge([*left, *self._symbols(right)]) == [left, right]
            self.fits[left, right] = known
        return known

    def walk(self, pieces: Iterable[str], every_prefix: bool = False) -> Iterator[tuple[str, list[str], list[int]]]:
        """Depth first over the trie of ``pieces``: each piece, its tokens, and its prefixes' token counts.

        ``counts[j]`` is the number of tokens of the first ``j`` characters encoded as a text of their
        own; it is filled when ``every_prefix`` is set. Prefixes shared with the piece before keep theirs.
        """
        inner, final, known, start_of = self.inner, self.final, self.fits, self._start_of_last
        # By length of a prefix whose word goes on: its last token, that token's start, its number of tokens.
        last, starts, depth, counts = [""], [0], [0], [0]
        before = ""
        for piece in sorted(set(pieces)):
            n = len(piece)
            shared, most = 0, min(len(before), n, len(last) - 1)
            while shared < most and before[shared] == piece[shared]:
                shared += 1
            del last[shared + 1:], starts[shared + 1:], depth[shared + 1:], counts[shared + 1:]
            for end in range(shared + 1, n + every_prefix):
                if every_prefix:
                    counts.append(depth[start_of(piece, end, last, starts, final)] + 1)
                start = starts[end - 1]  # mostly the last token grows by a character
                token = piece[start:end]
                if token not in inner or start and not known.get((last[start], token)):
                    start = start_of(piece, end, last, starts, inner)
                    token = piece[start:end]
                last.append(token)
                starts.append(start)
                depth.append(depth[start] + 1)
            start = start_of(piece, n, last, starts, final)
            tokens = [final[piece[start:]]]
            while start:
                tokens.append(last[start])
                start = starts[start]
            tokens.reverse()
            yield piece, tokens, counts
            before = piece

    def _start_of_last(self, piece: str, end: int, last: list[str], starts: list[int], tokens: dict[str, str]) -> int:
        """Where the last token of the first ``end`` characters starts."""
        known = self.fits
        first = max(0, end - self.longest)
        for start in range(end - 1, first - 1, -1):
            token = tokens.get(piece[start:end])
            if token is not None:
                if not start:
                    return 0
                ok = known.get((last[start], token))
                if ok or ok is None and self._fits(last[start], token):
                    return start
        raise ValueError(f"no token ends {piece[:end]!r}")

    def _latin_pieces(self, word: str) -> list[str] | None:
        """The parts of a word of Latin letters and closing punctuation, None for any other word."""
        m = LATIN_WORD.fullmatch(word)
        if not m:
            return None
        letters, marks = m.groups()
        letters = letters.lower()
        return [p for p in (letters if letters.isascii() else letters.translate(BYTE_NAMES), marks) if p]

    def pieces(self, word: str) -> list[str | int]:
        """The parts of a word that BPE encodes separately; a special token's text is given as its id."""
        if self.latin and (parts := self._latin_pieces(word)) is not None:
            return parts
        found: list[str | int] = []
        for i, part in enumerate(self.special_text.split(word)):  # every second part is a special token
            found += [self.library.token_to_id(part)] if i % 2 else self._library_pieces(part)
        return found

    def _library_pieces(self, word: str) -> list[str]:
        plain = self.library.normalizer.normalize_str(word)
        return [p for p, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)] if plain else []

    def encode_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word, as the library gives them without added special tokens."""
        collecting = gc.isenabled()
        gc.disable()  # the many small tuples made here hold no cycles; searching them for some costs much
        try:
            split = [self.pieces(w) for w in words]
            vocab, done = self.vocab, self.parts
            if len(done) > CACHED_PARTS:
                done.clear()
            for piece, tokens, _ in self.walk(
                {p for parts in split for p in parts if isinstance(p, str) and p not in done}
            ):
                done[piece] = tuple([vocab[t] for t in tokens])
            return [
                done[parts[0]] if len(parts) == 1 and isinstance(parts[0], str)
                else tuple([i for p in parts for i in ((p,) if isinstance(p, int) else done[p])])
                for parts in split
            ]
        finally:
            if collecting:
                gc.enable()

    def encode_texts(self, texts: pa.Array) -> Encoded:
        """The ids of every text of a slice; only words that this worker has not met yet are encoded."""
        words = find_words(texts)
        keys = hash_words(words)
        if self.table.rows > KNOWN_WORDS:
            self.table = WordTable(max(self.names) + 1)
        rows = self.table.find(keys)
        new = np.flatnonzero(rows < 0)
        if len(new):
            distinct, at = np.unique(keys[new], return_index=True)
            data, at = words.data.tobytes(), new[at]
            spans = zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True)
            self.table.add(distinct, self.encode_words([data[a:b].decode() for a, b in spans]))
            rows[new] = self.table.find(keys[new])
        return Encoded(words, rows, self.table)


class Encoded:
    """The texts of one slice: each word's row in a :class:`WordTable`."""

    def __init__(self, words: Words, rows: np.ndarray, table: WordTable):
        self.words, self.rows, self.table = words, rows, table
        self.sizes = table.sizes[rows].astype(np.int64)
        before = np.zeros(len(rows) + 1, np.int64)
        np.cumsum(self.sizes, out=before[1:])
        self.before = before  # tokens of the slice before each word
        self.first = before[words.first]  # and before each text

    def counts(self) -> np.ndarray:
        """Tokens of each text."""
        return np.diff(self.first)

    def ids(self) -> np.ndarray:
        """All ids of the slice; text ``t`` has those from ``first[t]`` to ``first[t + 1]``."""
        shift = np.repeat(self.table.starts[self.rows] - self.before[:-1], self.sizes)
        return self.table.ids[np.arange(len(shift)) + shift].astype("<u4")


@lru_cache(maxsize=2)
def word_bpe(path: str) -> WordBpe:
    """One encoder per Python worker and file, so that what it has met lasts over tasks."""
    return WordBpe(path)


def release_memory() -> None:
    """Forget the encoders that this Python worker keeps, for operators that encode nothing."""
    word_bpe.cache_clear()
    pa.default_memory_pool().release_unused()
