"""Token counts of whole texts, without keeping any token.

A tokenizer whose pieces never span white space can count a text in parts.  Each Arrow
batch is cut into slices of equal bytes and long texts fall apart at white space; words
that are common in a slice are encoded once, and the rest of every text in strings of
about ``PART_BYTES``.

Odd rows: null and empty texts have no tokens; repeated rows are counted each.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from linkwright.llm.textops import map_arrow, slices

#: Words that a worker remembers, and how often a slice must hold a word for that.
REMEMBERED = 300_000
OFTEN = 3
#: Bytes of text that are encoded in one call; a longer word stays whole.
PART_BYTES = 100_000


class WordCounter:
    """Counts the tokens of texts by the counts of their words."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        self.known: dict[str, int] = {}

    def lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def texts(self, column: pa.Array) -> np.ndarray:
        """Tokens of every text: those of its common words, and of the others in strings."""
        lists = pc.ascii_split_whitespace(pc.fill_null(column, ""))
        ends = np.concatenate(([0], np.cumsum(pc.list_value_length(lists).to_numpy())))
        words = lists.flatten().dictionary_encode()
        at, names = words.indices.to_numpy(), words.dictionary.to_pylist()
        each = np.fromiter((self.known.get(w, -1) for w in names), np.int64, len(names))
        new = np.flatnonzero((each < 0) & (np.bincount(at, minlength=len(names)) >= OFTEN))
        each[new] = self.lengths([names[i] for i in new])
        if len(self.known) + len(new) > REMEMBERED:
            self.known.clear()
        self.known.update((names[i], int(each[i])) for i in new)
        counts = each[at]
        rare = counts < 0
        rest = np.concatenate(([0], np.cumsum(rare)))[ends]
        others = words.dictionary.take(pa.array(at[rare]))
        part = np.cumsum(pc.binary_length(others).to_numpy() + 1, dtype=np.int64) // PART_BYTES
        cuts = np.union1d(rest, np.flatnonzero(np.diff(part)) + 1)
        joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(cuts.astype(np.int32)), others), " ")
        counted = np.cumsum([0] + self.lengths(joined.to_pylist()), dtype=np.int64)
        common = np.concatenate(([0], np.cumsum(np.where(rare, 0, counts))))[ends]
        return np.diff(common) + np.diff(counted[np.searchsorted(cuts, rest)])


def add_token_counts(docs: DataFrame, tokenizer_path: str, text: str = "text",
                     tokens: str = "n_tokens", size: str = "n_bytes") -> DataFrame:
    """Replace the text of every row by its number of UTF-8 bytes and of tokens.

    ``tokenizer_path`` names a tokenizer file in JSON form on the driver; its pre-tokenizer
    must split at white space.  No special tokens are added.  Columns that already have the
    new names are replaced.
    """
    docs = docs.drop(*{tokens, size} - {text})
    with open(tokenizer_path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = WordCounter(shared.value)
        for part in slices(batches, text):
            column = part.column(text)
            keep = [i for i, n in enumerate(part.schema.names) if n != text]
            bytes_ = pc.fill_null(pc.binary_length(column), 0).cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part.column(i) for i in keep] + [bytes_, pa.array(counter.texts(column))],
                [part.schema.names[i] for i in keep] + [size, tokens])

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields if f.name != text]
    return map_arrow(docs, run, ", ".join(fields + [f"`{size}` long", f"`{tokens}` long"]))
