"""BPE encoding and decoding of whole texts, by one walk over the trie of the words not met before."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from feedsmith.llm.batches import map_rows
from feedsmith.llm.word_bpe import word_bpe
from feedsmith.llm.words import text_slices

DECODED_ROWS = 500


@lru_cache(maxsize=2)
def token_names(path: str) -> pa.Array:
    """The text of each id of a tokenizer file and a space, in order of the ids."""
    from tokenizers import Tokenizer

    vocab = Tokenizer.from_file(path).get_vocab(with_added_tokens=True)
    names = [""] * (max(vocab.values()) + 1)
    for name, i in vocab.items():
        names[i] = f"{name} "
    return pa.array(names, pa.large_string())


def decoded_texts(ids: np.ndarray, bounds: np.ndarray, names: pa.Array) -> pa.Array:
    """The texts of the ids between each two ``bounds``."""
    tokens = names.take(pa.array(ids))
    ends = np.frombuffer(tokens.buffers()[1], np.int64)[bounds].tolist()
    data = memoryview(tokens.buffers()[2] or b"")
    texts = [bytes(data[a:max(a, b - 1)]) for a, b in zip(ends, ends[1:], strict=False)]  # no space after the last
    return pa.array(texts, pa.binary()).cast(pa.string())


def encode(
    docs: DataFrame, tokenizer: str, decoded: bool = False, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """The token ids of each whole text, without added special tokens: the id column and ``ids`` (binary).

    ``ids`` holds unsigned little-endian 32-bit numbers. With ``decoded``, a column of that name has the text
    that they decode to, as :func:`decode` gives it, made in the same pass. A NULL text counts as empty; a
    NULL id is kept; repeated rows give repeated results; other columns are ignored.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        bpe = word_bpe(tokenizer)
        for row, texts in text_slices(batch.column(1)):
            encoded = bpe.encode_texts(texts)
            flat = encoded.ids()
            data = flat.tobytes()
            ends = (encoded.first * 4).tolist()
            ids = [data[a:b] for a, b in zip(ends, ends[1:], strict=False)]
            columns = {id_column: batch.column(0)[row:row + len(texts)], "ids": pa.array(ids, pa.binary())}
            if decoded:
                columns["decoded"] = decoded_texts(flat, encoded.first, token_names(tokenizer))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = f"`{id_column}` {kind}, ids binary" + ", decoded string" * decoded
    return map_rows(docs.select(id_column, text_column), convert, schema)


def decode(encoded: DataFrame, tokenizer: str, id_column: str = "doc_id") -> DataFrame:
    """Adds ``decoded``, the tokens' own texts with a space between them, to rows of ids.

    The vocabulary has no decoder, so word ends stay marked. NULL ``ids`` decode to an empty text.
    """
    kind = encoded.schema[id_column].dataType.simpleString()

    def convert(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        ids = pc.fill_null(batch.column(1), b"")
        for row in range(0, len(ids), DECODED_ROWS):
            part = ids[row:row + DECODED_ROWS]
            bounds = np.zeros(len(part) + 1, np.int64)
            np.cumsum(pc.binary_length(part).to_numpy(zero_copy_only=False) // 4, out=bounds[1:])
            flat = np.frombuffer(b"".join(part.to_pylist()), "<u4")
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[row:row + len(part)], part, decoded_texts(flat, bounds, token_names(tokenizer))],
                [id_column, "ids", "decoded"],
            )

    return map_rows(encoded.select(id_column, "ids"), convert, f"`{id_column}` {kind}, ids binary, decoded string")
