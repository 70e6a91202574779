"""Aligns two tokenizers' ids over whole texts and counts how often ids meet in the corpus.

A text is read as a space followed by the text, which is what both tokenizers take for the start of a word.
Both end a token before every space that follows another character, because their tokens hold spaces only in
front. These shared ends part a text in windows, mostly single words; the byte lengths of both tokenizers'
tokens are checked against each window's bytes. A window's text and its two tuples of ids determine each other,
so each is tokenized and aligned once, and later texts look its alignment up.

A partition's windows are numbered in chapters of bounded size. The counts of id pairs are summed by Spark over
all chapters and brought back to each, where they are added up for its texts.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedsmith.llm.batches import stored
from feedsmith.llm.word_bpe import BYTES, release_memory
from feedsmith.llm.words import text_slices

# Where a chapter ends: distinct windows, their characters, and windows of its texts.
CHAPTER_WINDOWS = 400_000
CHAPTER_CHARACTERS = 64 << 20
CHAPTER_USES = 16_000_000
PAIRS_A_ROW = 100_000
ENCODED_WINDOWS = 2_000

WORD = re.compile(r"(?<![\s\u180e]) ")
SHIFT = 32
COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
ARROW = pa.schema([
    ("chapter", pa.int64()), *((name, pa.int64()) for name in COUNTS), ("groups_sha256", pa.string()),
    ("windows", pa.binary()), ("links", pa.binary()), ("pairs", pa.list_(pa.int64())), ("uses", pa.list_(pa.int64())),
])
SCHEMA = "chapter long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, windows binary, " \
    "links binary, pairs array<long>, uses array<long>"


class Tokenizers:
    """Ids and token bytes of a byte-level vocabulary (a) and of one with word marks and byte fallback (b)."""

    def __init__(self, path_a: str, path_b: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
        import sentencepiece
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(path_a)
        self.a.encode_special_tokens = True
        byte_of = {name: b for b, name in BYTES.items()}
        self.bytes_a = {
            i: bytes(byte_of[c] for c in token) if all(c in byte_of for c in token) else token.encode()
            for token, i in self.a.get_vocab(with_added_tokens=True).items()
        }
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        names = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(re.search("[^▁]▁", name) for name in names):
            raise ValueError(f"{path_b} has tokens that go on over a space")
        self.space = [self.b.piece_to_id("▁")]  # what ends a text that ends with a space
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if self.b.is_byte(i) else name.replace("▁", " ").encode()
            for i, name in enumerate(names)
        ]

    def encode(self, windows: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of each window, given without the space that it starts with."""
        for row in range(0, len(windows), ENCODED_WINDOWS):
            some = windows[row:row + ENCODED_WINDOWS]
            ids_a = self.a.encode_batch_fast([f" {w}" for w in some], add_special_tokens=False)
            for a, b in zip(ids_a, self.b.encode(some, num_threads=1), strict=True):
                yield a.ids, b or self.space


@lru_cache(maxsize=1)
def tokenizers(path_a: str, path_b: str) -> Tokenizers:
    return Tokenizers(path_a, path_b)


def aligned(ids_a: list[int], sizes_a: list[int], ids_b: list[int], sizes_b: list[int]) -> tuple[list[int], str, int]:
    """Links of overlapping tokens as numbers, the groups between shared ends as text, and how many there are.

    Both lists of tokens cover the same bytes. A link is ``a << 32 | b``.
    """
    links, groups = [], []
    i = j = first_a = first_b = 0
    end_a, end_b = sizes_a[0], sizes_b[0]
    while True:
        links.append(ids_a[i] << SHIFT | ids_b[j])
        if end_a == end_b:
            i, j = i + 1, j + 1
            groups.append(f"{','.join(map(str, ids_a[first_a:i]))}|{','.join(map(str, ids_b[first_b:j]))}")
            if i == len(ids_a):
                return links, ";".join(groups), len(groups)
            first_a, first_b = i, j
            end_a, end_b = end_a + sizes_a[i], end_b + sizes_b[j]
        elif end_a < end_b:
            i += 1
            end_a += sizes_a[i]
        else:
            j += 1
            end_b += sizes_b[j]


class Chapter(dict):
    """Numbers of the windows met so far, by text, and their alignments; a new window gets the next number."""

    def __init__(self, number: int, tools: Tokenizers):
        super().__init__()
        self.number, self.tools = number, tools
        self.new: list[str] = []
        self.groups: list[str] = []
        self.counts = np.zeros((0, len(COUNTS)), np.int64)
        self.sound = np.zeros(0, dtype=bool)  # both tokenizers give the window's own bytes
        self.loose = np.zeros(0, dtype=bool)  # ends with white space, so a space after it may start no window
        self.links: list[np.ndarray] = []
        self.uses = np.zeros(0, np.int64)
        self.characters = self.used = 0

    def __missing__(self, window: str) -> int:
        self.new.append(window)
        self[window] = number = len(self)
        return number

    def full(self, windows: int) -> bool:
        return len(self) > windows or self.characters > CHAPTER_CHARACTERS or self.used > CHAPTER_USES

    def align_new(self) -> None:
        """Tokenize and align the windows that were met since the last call."""
        if not self.new:
            return
        counts, sound, links = [], [], []
        bytes_a, bytes_b = self.tools.bytes_a, self.tools.bytes_b
        for window, (a, b) in zip(self.new, self.tools.encode(self.new), strict=True):
            data = f" {window}".encode()
            tokens_a, tokens_b = [bytes_a[i] for i in a], [bytes_b[i] for i in b]
            good = b"".join(tokens_a) == data == b"".join(tokens_b)
            found, text, groups = aligned(a, list(map(len, tokens_a)), b, list(map(len, tokens_b))) if good else ([], "", 0)
            counts.append((len(a), len(b), groups, len(found)))
            sound.append(good)
            links.append(found)
            self.groups.append(text)
        self.counts = np.concatenate([self.counts, np.array(counts, np.int64)])
        self.sound = np.append(self.sound, sound)
        self.loose = np.append(self.loose, [not w or w[-1].isspace() or w[-1] == "\u180e" for w in self.new])
        self.links.append(np.fromiter(chain.from_iterable(links), np.int64))
        self.uses = np.append(self.uses, np.zeros(len(self.new), np.int64))
        self.characters += sum(map(len, self.new))
        self.new = []

    def numbered(self, texts: list[str]) -> list[np.ndarray]:
        """The numbers of each text's windows, all of them aligned; none for an empty text."""
        def look_up(windows: list[str]) -> np.ndarray:
            return np.fromiter(map(self.__getitem__, windows), np.int32, len(windows))

        found = [look_up(t.split(" ")) if t else np.zeros(0, np.int32) for t in texts]
        self.align_new()
        for i, numbers in enumerate(found):
            if self.loose[numbers[:-1]].any():
                found[i] = look_up(WORD.split(f" {texts[i]}")[1:])
        self.align_new()
        return found

    def rows(self, texts: list[str]) -> list[pa.Array]:
        """The columns of :data:`ARROW` for some texts."""
        found = self.numbered(texts)
        found = [n if self.sound[n].all() else n[:0] for n in found]
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.concatenate(found)
        self.uses += np.bincount(flat, minlength=len(self))
        self.used += len(flat)
        name = self.groups.__getitem__
        digests = [hashlib.sha256(";".join(map(name, n.tolist())).encode()).hexdigest() if len(n) else "" for n in found]
        return [
            pa.array(np.full(len(texts), self.number)), *(pa.array(sums(c[flat], sizes)) for c in self.counts.T),
            pa.array(digests, pa.string()), pa.array([n.tobytes() for n in found], pa.binary()),
            *(pa.nulls(len(texts), field.type) for field in list(ARROW)[-3:]),
        ]

    def summary(self) -> Iterator[list[pa.Array]]:
        """Rows with the links of all windows and with the uses of each id pair."""
        links, sizes = np.concatenate(self.links), self.counts[:, 3]
        pairs, at = np.unique(links, return_inverse=True)
        uses = np.bincount(at, np.repeat(self.uses, sizes), len(pairs)).astype(np.int64)
        pairs, uses = pairs[uses > 0], uses[uses > 0]
        for row in range(0, max(1, len(pairs)), PAIRS_A_ROW):
            yield [
                pa.array([self.number]), *(pa.nulls(1, pa.int64()) for _ in COUNTS), pa.nulls(1, pa.string()),
                *(pa.array([None if row else x.tobytes()], pa.binary()) for x in (sizes, links)),
                *(pa.array([x[row:row + PAIRS_A_ROW]], pa.list_(pa.int64())) for x in (pairs, uses)),
            ]


def align_tokens(
    docs: DataFrame, tokenizer_a: str, tokenizer_b: str, id_column: str = "doc_id", text_column: str = "text",
    chapter_windows: int = CHAPTER_WINDOWS,
) -> DataFrame:
    """Align the tokens of a byte-level vocabulary (a) and a word-marking one (b) in every whole text.

    Tokens are linked where their bytes overlap; bytes where tokens of both end part them in groups. Returns one
    row per input row: the id, ``n_a``, ``n_b``, ``n_groups``, ``n_links``; ``n_best``, the links whose id pair is
    the most frequent one of its b id in all texts, ties included; ``count_sum``, the frequencies of all links'
    pairs added up; and ``groups_sha256``, the digest of the groups as ``a1,a2|b1;a3|b2,b3``. Texts that are NULL
    or empty, or that b's tokens don't give back byte by byte, have no tokens: zeros and an empty digest. Long texts
    count whole; a NULL id is kept; repeated rows count each time; other columns are ignored; an empty table gives
    no rows.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        tools, first = tokenizers(tokenizer_a, tokenizer_b), TaskContext.get().partitionId() << SHIFT
        chapter = Chapter(first, tools)

        def rows(ids: pa.Array, columns: list[pa.Array]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([ids, *columns], ["id", *ARROW.names])

        for batch in batches:
            for row, texts in text_slices(batch.column(1)):
                ids = batch.column(0)[row:row + len(texts)]
                yield rows(ids, chapter.rows(texts.to_pylist()))
                if chapter.full(chapter_windows):
                    yield from (rows(pa.nulls(1, ids.type), columns) for columns in chapter.summary())
                    chapter = Chapter(chapter.number + 1, tools)
        if len(chapter):
            yield from (rows(pa.nulls(1, ids.type), columns) for columns in chapter.summary())

    found = stored(docs.select(id_column, text_column).mapInArrow(run, f"id {kind}, {SCHEMA}"), "aligned")
    met = found.where("pairs is not null").select("chapter", F.explode(F.arrays_zip("pairs", "uses")).alias("met"))
    met = met.select("chapter", F.col("met.pairs").alias("pair"), F.col("met.uses").alias("uses"))
    of_b = Window.partitionBy(F.col("pair").bitwiseAND((1 << SHIFT) - 1))
    counted = met.groupBy("pair").agg(F.sum("uses").alias("count"))
    counted = counted.withColumn("best", F.col("count") == F.max("count").over(of_b))
    tables = met.join(counted, "pair").select("chapter", "pair", "count", "best").unionByName(
        found.where("links is not null").select("chapter", "windows", "links"), allowMissingColumns=True
    )
    texts = found.where("groups_sha256 is not null").select(
        "id", F.col("chapter").alias("own_chapter"), *COUNTS, "groups_sha256", "windows"
    )

    def add_up(texts: pa.Table, tables: pa.Table) -> pa.Table:
        known = tables.filter(pc.is_valid(tables["pair"])).sort_by("pair")
        summary = tables.filter(pc.is_valid(tables["links"]))
        columns = {"n_best": np.zeros(len(texts), np.int64), "count_sum": np.zeros(len(texts), np.int64)}
        if len(summary) and len(known):
            links, sizes = (np.frombuffer(summary[name][0].as_buffer(), np.int64) for name in ("links", "windows"))
            pairs = known["pair"].to_numpy()
            at = np.minimum(np.searchsorted(pairs, links), len(pairs) - 1)  # unused windows may have unknown pairs
            windows = pc.binary_length(texts["windows"]).to_numpy() // 4
            flat = np.frombuffer(b"".join(texts["windows"].to_pylist()), np.int32)
            for name, values in (("n_best", known["best"]), ("count_sum", known["count"])):
                values = values.to_numpy().astype(np.int64)
                columns[name] = sums(sums(values[at], sizes)[flat], windows)
        return pa.table({
            id_column: texts["id"], **{name: texts[name] for name in COUNTS},
            **{name: pa.array(values) for name, values in columns.items()}, "groups_sha256": texts["groups_sha256"],
        })

    return texts.groupBy("own_chapter").cogroup(tables.groupBy("chapter")).applyInArrow(
        add_up, f"`{id_column}` {kind}, {', '.join(f'{name} long' for name in [*COUNTS, 'n_best', 'count_sum'])}, "
        "groups_sha256 string",
    )


def sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The sum of each run of ``values``; an empty run has 0."""
    before = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=before[1:])
    ends = np.cumsum(sizes)
    return before[ends] - before[ends - sizes]
