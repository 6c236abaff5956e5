"""SentencePiece encoding and decoding, with giant texts encoded in parallel.

Texts up to ``CHUNK`` characters are encoded by their space-led units, each of which the
library encodes once per worker.  Longer texts are cut into chunks at fixed positions,
wherever these fall, even inside a text without any space:

1. Every chunk yields a transfer matrix.  Its states are the pieces that may lie across
   a cut; an entry is the best score (minus the number of pieces) of a way through the
   chunk from one state to another, or absent (minus infinity).
2. The matrices of a text are multiplied in the (max, +) semiring, which is associative,
   and the best states at all cuts are read back.
3. Every chunk encodes the stretch between its two states on its own.

A byte-pair encoding is a way of this kind: it is the only sequence of pieces in which
every two neighbours stay apart when encoded together, so these pairs decide which steps
a lattice has.  Ids equal those of the library for the whole text.

Odd rows: null texts have null tokens, empty texts none; the model's own space mark in a
text decodes as a space, as it does in the library; repeated rows are encoded each.
"""

from __future__ import annotations

import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkwright.llm.textops import map_arrow, materialize, shielded, slices

CHUNK = 50_000
#: Units that a worker remembers, and the bytes of text that it encodes at a time.
REMEMBERED = 250_000
ENCODED_BYTES = 4_000_000
_UNIT = re.compile(r" +[^ ]*")
State = tuple[str, int]
#: A cut that no piece can lie across: before a space that follows another character.
OPEN: State = ("", 0)
Matrix = dict[State, dict[State, int]]


#: Characters before a chunk that are kept with it; no piece may be longer.
REACH = 64


class Pieces:
    """A byte-pair SentencePiece model without white space rules."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        ids = range(self.library.vocab_size())
        special = [self.library.is_control(i) or self.library.is_unknown(i) for i in ids]
        pieces = [self.library.id_to_piece(i) for i in ids]
        self.text_of = [b"" if s else bytes([int(p[3:5], 16)]) if self.library.is_byte(i)
                        else p.replace("▁", " ").encode()
                        for i, p, s in zip(ids, pieces, special)]
        self.vocabulary = {p.replace("▁", " ") for i, p, s in zip(ids, pieces, special)
                           if not s and not self.library.is_byte(i)}
        self.longest = max(map(len, self.vocabulary))
        if self.longest > REACH:
            raise ValueError(f"the model has pieces of more than {REACH} characters")
        if any("\n" in p or " " in p.lstrip(" ") for p in self.vocabulary):
            raise ValueError("the model has pieces that hold a line end or an inner space")
        self.fence = self.library.encode("\n")
        self.known: dict[str, bytes] = {}
        self.apart = lru_cache(1 << 20)(self._apart)

    def raw(self, texts: list[str]) -> list[list[int]]:
        """Ids of stretches as they stand, without the space that the library puts first.

        A line end is in no piece, so what follows it is encoded on its own.
        """
        return [ids[len(self.fence):]
                for ids in self.library.encode(["\n" + t for t in texts], num_threads=1)]

    def units(self, texts: list[list[str]]) -> list[np.ndarray]:
        """Ids of texts given as lists of units, each a stretch that no piece leaves."""
        used = set().union(*texts)
        new = list(used - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED:
            self.known = {u: self.known[u] for u in used & self.known.keys()}
        self.known.update((u, array("i", ids).tobytes()) for u, ids in zip(new, self.raw(new)))
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), np.int32)
                for units in texts]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return self.units([split_units(" " + t.replace("▁", " ")) if t else [] for t in texts])

    def decode(self, ids: np.ndarray) -> str:
        text = b"".join(map(self.text_of.__getitem__, ids.tolist())).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text

    def _apart(self, left: str, right: str) -> bool:
        """Whether two neighbouring pieces stay as they are when encoded together."""
        both, one, two = (self.library.encode("\n" + t)[len(self.fence):]
                          for t in (left + right, left, right))
        return both == one + two and self._whole(left, one) and self._whole(right, two)

    def _whole(self, piece: str, ids: list[int]) -> bool:
        return len(ids) == 1 or piece not in self.vocabulary

    def is_piece(self, text: str) -> bool:
        return text in self.vocabulary or len(text) == 1

    def transfer(self, text: str, low: int, high: int) -> Matrix:
        """The transfer matrix of ``text[low:high]``; text around it serves as context."""
        ways: dict[int, dict[str, dict[State, int]]] = defaultdict(dict)
        for state in self.states(text, low):
            ways[low + state[1]][state[0]] = {state: 0}
        place = low
        while place < high:
            before = ways.pop(place, None)
            if before is None:
                place += 1
                continue
            if is_open(text, place):
                best: dict[State, int] = {}
                for scores in before.values():
                    _raise(best, scores, 0)
                end = place + 1
                for gap in range(high, place, -1):
                    if is_open(text, gap):
                        end = gap
                        break
                else:
                    end = place
                if end > place:
                    steps = len(self.units([split_units(text[place:end])])[0])
                    _raise(ways[end].setdefault("", {}), best, -steps)
                    place = end
                    continue
                before = {"": best}
            for end in range(place + 1, min(place + self.longest, len(text)) + 1):
                piece = text[place:end]
                if not self.is_piece(piece):
                    continue
                for last, scores in before.items():
                    if not last or self.apart(last, piece):
                        _raise(ways[end].setdefault(piece, {}), scores, -1)
            place += 1
        out: Matrix = defaultdict(dict)
        for end, pieces in ways.items():
            for piece, scores in pieces.items():
                state = OPEN if is_open(text, high) else (piece, end - high)
                for entry, score in scores.items():
                    out[entry][state] = max(score, out[entry].get(state, score))
        return dict(out)

    def states(self, text: str, cut: int) -> list[State]:
        """The pieces that may end at or lie across ``cut``, and how far they reach beyond."""
        if is_open(text, cut):
            return [OPEN]
        return [(text[a:b], b - cut) for a in range(max(0, cut - self.longest), cut)
                for b in range(cut, min(a + self.longest, len(text)) + 1) if self.is_piece(text[a:b])]


def _raise(best: dict[State, int], scores: dict[State, int], step: int) -> None:
    for entry, score in scores.items():
        if best.get(entry, score + step - 1) < score + step:
            best[entry] = score + step


def is_open(text: str, cut: int) -> bool:
    return cut <= 0 or cut >= len(text) or text[cut] == " " != text[cut - 1]


def split_units(text: str) -> list[str]:
    """Cut a text before every run of spaces."""
    if text.startswith(" ") and "  " not in text and not text.endswith(" "):
        return [" " + w for w in text[1:].split(" ")]
    head = text[:text.find(" ")] if " " in text else text
    return [head] * bool(head) + _UNIT.findall(text)


def multiply(left: Matrix, right: Matrix) -> Matrix:
    """The (max, +) product of two transfer matrices."""
    out: Matrix = {}
    for entry, row in left.items():
        best: dict[State, int] = {}
        for middle, score in row.items():
            _raise(best, right.get(middle, {}), score)
        if best:
            out[entry] = best
    return out


def best_states(matrices: list[Matrix]) -> list[State]:
    """The states at all cuts of the best way through a text, both ends included."""
    so_far: list[Matrix] = [{OPEN: {OPEN: 0}}]
    for matrix in matrices:
        so_far.append(multiply(so_far[-1], matrix))
    states = [OPEN]
    for matrix, before in zip(reversed(matrices), reversed(so_far[:-1])):
        reach = {s: score + matrix[s][states[-1]] for s, score in before[OPEN].items()
                 if states[-1] in matrix.get(s, {})}
        states.append(max(reach, key=reach.get))
    return states[::-1]


def _encode_short(docs: DataFrame, model, text: str, tokens: str, verify: bool) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for part in slices(batches, text, ENCODED_BYTES):
            texts = part.column(text).to_pylist()
            ids = pieces.encode([t or "" for t in texts])
            ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)),
                                             mask=pa.array([t is None for t in texts]))
            same = [pa.array([t is None or pieces.decode(i) == t for t, i in zip(texts, ids)])] * verify
            yield pa.RecordBatch.from_arrays([*part.columns, lists, *same],
                                             [*part.schema.names, tokens, *["same"] * verify])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_arrow(docs, run, f"{fields}, `{tokens}` array<int>" + ", same boolean" * verify)


def _encode_giant(docs: DataFrame, model, text: str, tokens: str, chunk: int) -> DataFrame:
    """Encode texts of more than ``chunk`` characters by the scan over chunks."""
    row, reach = "row", REACH
    docs = materialize(docs).withColumn(row, F.monotonically_increasing_id())
    # The library puts a space before every text.
    whole = F.concat(F.lit(" "), F.translate(F.col(text), "▁", " "))
    low = F.col("chunk") * chunk
    chunks = (docs.select(F.col(row).alias("row"), whole.alias("text"),
                          F.explode(F.sequence(F.lit(0), F.floor(F.length(text) / chunk).cast("int")))
                          .alias("chunk"))
              .select("row", "chunk", F.least(low, F.lit(reach)).alias("low"),
                      F.substring("text", F.greatest(low - reach, F.lit(0)) + 1,
                                  F.lit(chunk + reach) + F.least(low, F.lit(reach))).alias("text")))
    chunks = materialize(chunks.repartition("row", "chunk"))

    def transfer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            found = []
            for low, t in zip(batch.column("low").to_pylist(), batch.column("text").to_pylist()):
                matrix = pieces.transfer(t, low, min(low + chunk, len(t)))
                found.append([(a, i, b, j, s) for (a, i), r in matrix.items() for (b, j), s in r.items()])
            columns = [[x[k] for f in found for x in f] for k in range(5)]
            each = np.repeat(np.arange(len(found)), [len(f) for f in found])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row").take(pa.array(each)), batch.column("chunk").take(pa.array(each))]
                + [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int32()) * 2 + (pa.int64(),))],
                ["row", "chunk", "piece", "over", "next_piece", "next_over", "score"])

    def scan(table: pa.Table) -> pa.Table:
        matrices: dict[int, Matrix] = defaultdict(lambda: defaultdict(dict))
        for _, k, a, i, b, j, s in zip(*(c.to_pylist() for c in table.columns)):
            matrices[k][a, i][b, j] = s
        order = sorted(matrices)
        over = [state[1] for state in best_states([matrices[k] for k in order])]
        return pa.table([pa.array([table["row"][0].as_py()] * len(order), pa.int64()),
                         pa.array(order, pa.int32()), pa.array(over[:-1], pa.int32()),
                         pa.array(over[1:], pa.int32())], ["row", "chunk", "from", "to"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            ids = []
            for low, a, b, t in zip(*(batch.column(c).to_pylist() for c in ("low", "from", "to", "text"))):
                ids.append(pieces.units([split_units(t[low + a:min(low + chunk, len(t)) + b])])[0])
            yield pa.RecordBatch.from_arrays([batch.column("row"), batch.column("chunk"),
                                              pa.array(ids, pa.list_(pa.int32()))], ["row", "chunk", "ids"])

    matrices = map_arrow(chunks, transfer, "row long, chunk int, piece string, over int, "
                                           "next_piece string, next_over int, score long")
    cuts = matrices.groupBy("row").applyInArrow(scan, "row long, chunk int, from int, to int")
    encoded = map_arrow(chunks.join(cuts, ["row", "chunk"]), encode, "row long, chunk int, ids array<int>")
    joined = (encoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("chunk", "ids"))).alias("all"))
              .select(F.col("row").alias(row), F.flatten("all.ids").alias(tokens)))
    return docs.join(joined, row).drop(row)


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", tokens: str = "token_ids",
                 chunk: int = CHUNK, verify: str | None = None) -> DataFrame:
    """Add the ids of every text, as the library gives them, in the column ``tokens``.

    ``verify`` names a further column that tells whether the ids decode to the same text.
    Columns that already have these names are replaced.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())
    added = [tokens, verify] if verify else [tokens]
    docs = docs.drop(*added)
    plain = shielded(docs, text=text)
    giant = F.coalesce(F.length("text") > chunk, F.lit(False))
    long = _encode_giant(plain.where(giant), model, "text", "tokens", chunk)
    if verify:
        long = (decode_tokens(long, model_path, "tokens", "decoded")
                .withColumn("same", F.col("text") == F.col("decoded")).drop("decoded"))
    short = _encode_short(plain.where(~giant), model, "text", "tokens", verify is not None)
    return short.unionByName(long).toDF(*docs.columns, *added)


def decode_tokens(docs: DataFrame, model_path: str, tokens: str = "token_ids",
                  decoded: str = "decoded") -> DataFrame:
    """Add the text that the ids in ``tokens`` stand for; null for null."""
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model.value)
        for batch in batches:
            texts = [None if ids is None else pieces.decode(ids.values.to_numpy())
                     for ids in map(_list_value, batch.column(tokens))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())],
                                             [*batch.schema.names, decoded])

    docs = docs.drop(decoded)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return map_arrow(docs, run, f"{fields}, `{decoded}` string")


def _list_value(item: pa.ListScalar) -> pa.ListScalar | None:
    return item if item.is_valid else None
