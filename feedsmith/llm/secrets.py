"""Finds credentials in whole texts: known forms by pattern, unknown ones by their sliding-window entropy.

Only words long enough to hold a key are looked at one by one; assignments, which may have spaces around
their sign, are searched in the texts that contain a sign and a name.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from math import log2
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from feedsmith.llm.batches import map_rows
from feedsmith.llm.words import Words, find_words, text_slices

KINDS = ("assign", "access", "hex", "entropy")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGNED_CHARS = 6
ACCESS = re.compile(rb"AKIA[A-Z0-9]{16,}")
HEX = re.compile(rb"[0-9a-f]{24,}")
SHORTEST_KEY = 20


class CharacterClass(NamedTuple):
    """Candidates are runs of ``chars``; one is a secret if some window of it has ``bits`` a character."""

    chars: re.Pattern[bytes]
    window: int
    bits: float


CLASSES = (
    CharacterClass(re.compile(rb"[0-9A-Fa-f]{32,}"), 32, 3.2),
    CharacterClass(re.compile(rb"[A-Za-z0-9+/_=-]{20,}"), 20, 3.8),
)
# Strings that look random and are none: identifiers, dates and numbers, paths and compounds of plain words. A
# word has one case throughout or only its first letter large, since keys of letters alone mix both.
ALLOWED = re.compile(
    rb"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"
    rb"|[0-9+/_=-]+"
    rb"|[/_=+-]*(([A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+)([/_=+-]+(([A-Z]?[a-z]+|[A-Z]+)[0-9]{0,4}|[0-9]+))*[/_=+-]*"
)


def peak_entropy(text: bytes, window: int) -> float:
    """The highest Shannon entropy, in bits a character, of any ``window`` neighbouring characters.

    With counts ``c`` the entropy is ``log2(w) - sum(c * log2(c)) / w``; a step changes two counts.
    """
    window = min(window, len(text))
    gain = [0.0] + [c * log2(c) for c in range(1, window + 1)]
    counts = [0] * 256
    total = 0.0
    least = float("inf")
    for i, char in enumerate(text):
        total += gain[counts[char] + 1] - gain[counts[char]] if counts[char] < window else 0.0
        counts[char] += 1
        if i >= window:
            old = text[i - window]
            total += gain[counts[old] - 1] - gain[min(counts[old], window)]
            counts[old] -= 1
        if i >= window - 1:
            least = min(least, total)
    return log2(window) - least / window


def between(spans: Iterable[tuple[int, int]], end: int) -> list[tuple[int, int]]:
    """What ``spans`` leave of the places from 0 to ``end``."""
    left, at = [], 0
    for a, b in sorted(spans):
        if a > at:
            left.append((at, a))
        at = max(at, b)
    return [*left, (at, end)] if at < end else left


def word_secrets(word: bytes, assigned: Iterable[tuple[int, int]] = ()) -> Iterator[tuple[int, int, int]]:
    """Start, end and kind (its place in ``KINDS``) of each key in one word.

    Entropy is measured in what known forms and the ``assigned`` spans leave of the word.
    """
    taken = list(assigned)
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(word):
            taken.append(m.span())
            yield *m.span(), kind
    for chars, window, bits in CLASSES:
        for a, b in between(taken, len(word)):
            for m in chars.finditer(word, a, b):
                if not ALLOWED.fullmatch(m[0]) and peak_entropy(m[0], window) >= bits:
                    taken.append(m.span())
                    yield *m.span(), 3


def find_in_slice(texts: pa.Array) -> list[list[tuple[int, int, int]]]:
    """Start, end (code points) and kind of every secret of each text, in order of start and kind."""
    words: Words = find_words(texts)
    found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    bounds = bounds - bounds[0]
    signs = np.flatnonzero((words.data == ord("=")) | (words.data == ord(":")))
    assigned: list[tuple[int, int]] = []  # in bytes of the slice, ascending
    for t in np.unique(np.searchsorted(bounds, signs, "right") - 1).tolist():
        text = texts[t].as_py()
        lower = text.lower()
        if any(name in lower for name in NAMES):
            at, byte = 0, int(bounds[t])
            for m in ASSIGN.finditer(text):
                if len(m[2]) >= ASSIGNED_CHARS:
                    found[t].append((m.start(), m.end(), 0))
                    byte += len(text[at:m.start()].encode())
                    at = m.end()
                    assigned.append((byte, byte := byte + m.end() - m.start()))  # assignments are ASCII
    long = np.flatnonzero(words.ends - words.starts >= SHORTEST_KEY)
    owners = np.searchsorted(words.first, long, "right") - 1
    by_text: dict[int, list[tuple[int, int, int]]] = {}
    spans = zip(owners.tolist(), words.starts[long].tolist(), words.ends[long].tolist(), strict=True)
    for t, a, b in spans:
        own = assigned[bisect_right(assigned, a, key=itemgetter(1)):bisect_left(assigned, b, key=itemgetter(0))]
        own = [(max(start, a) - a, min(end, b) - a) for start, end in own]
        for start, end, kind in word_secrets(words.data[a:b].tobytes(), own):
            by_text.setdefault(t, []).append((a + start, a + end, kind))
    for t, keys in by_text.items():
        data = words.data[bounds[t]:bounds[t + 1]]
        points = np.cumsum((data & 0xC0) != 0x80)  # code points up to and with each byte
        for a, b, kind in keys:
            start = int(points[a - bounds[t]]) - 1
            found[t].append((start, start + b - a, kind))  # keys are ASCII
    for spans_ in found:
        spans_.sort(key=lambda s: (s[0], s[2], s[1]))
    return found


def scan(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The secrets of each whole text: the id and ``spans``, an array of (kind, start, end) in code points.

    Kinds are ``assign``, ``access``, ``hex`` and ``entropy``; the last never overlaps the others. A NULL
    or empty text has an empty array; a NULL id is kept; repeated rows give repeated results; other columns
    are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_slices(batch.column(1)):
            spans = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in found] for found in find_in_slice(texts)
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(texts)], pa.array(spans, pa.list_(span))], [id_column, "spans"]
            )

    return map_rows(
        docs.select(id_column, text_column), convert,
        f"`{id_column}` {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>",
    )


def redact(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text_column`` replaced by ``mark``; touching secrets share one.

    All rows and columns stay, NULL texts stay NULL, and texts without secrets stay as they are.
    """
    place = docs.columns.index(text_column)

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for row, texts in text_slices(batch.column(place)):
            part = batch.slice(row, len(texts))
            found = find_in_slice(texts)
            if any(found):
                column = part.column(place).to_pylist()
                for t, spans in enumerate(found):
                    if spans:
                        kept, at = [], 0
                        for a, b, _ in spans:
                            if a >= at:
                                kept += [column[t][at:a], mark] if a > at or not kept else []
                            at = max(at, b)
                        column[t] = "".join(kept) + column[t][at:]
                columns = part.columns
                columns[place] = pa.array(column, part.column(place).type)
                part = pa.RecordBatch.from_arrays(columns, schema=part.schema)
            yield part

    return docs.mapInArrow(lambda batches: (out for b in batches if b.num_rows for out in convert(b)), docs.schema)
