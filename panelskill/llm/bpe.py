"""Byte-level BPE by prefix tables: exact encoding, appending, re-encoding after edits, and decoding.

Byte-pair encoding joins neighbours in the order of their ranks.  Its result
for a text is known from its prefixes: a token ends the encoding of a prefix
just when it follows the last token of what precedes it, that is, when the two
tokens' bytes on their own are encoded as these two.  For each prefix exactly
one token does.  A piece of text thus needs one table of last tokens; appending
bytes extends the table, and the ids are read off from its end.  Ranks must be in
the order in which tokens were made, each from two earlier ones.

Texts are cut into pieces by the vocabulary's pattern first.  A piece never
reaches from a visible character over white space, so after an edit only the
text between two such places is encoded anew.

Defined results: null counts as an empty text, which has no ids; every row has
its own result, repeated ones too; a text has any length.  Ids are stored as
little-endian unsigned 32-bit integers, 4 bytes each.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelskill.llm.tokenizer import SPLIT, default_folder
from panelskill.sources.tables import read_table
from panelskill.storage import ship_package

RANKS_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED_PIECES = 150_000
REMEMBERED_PAIRS = 500_000
REMEMBERED_LETTERS = 50
VISIBLE = np.zeros(256, bool)
VISIBLE[0x21:0x7F] = True
BLANK = np.isin(np.arange(256), list(b" \t\n\r"))


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from a file with a base64 token and a rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PrefixCoder:
    """Encodes and decodes by the ranks of a vocabulary that has every single byte."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self._ranks = ranks
        self._pieces_of = regex.compile(pattern).findall
        self._token = dict(zip(ranks.values(), ranks))
        # Lengths of the tokens of three bytes and more, by their last three bytes.
        self._lengths: dict[bytes, tuple[int, ...]] = {}
        for ending, length in sorted({(token[-3:], len(token)) for token in ranks if len(token) > 2}):
            self._lengths[ending] = (*self._lengths.get(ending, (1, 2)), length)
        self._follows: dict[tuple[int, int], bool] = {}
        self._edges: dict[int, tuple[list, list]] = {}
        self._known: dict[str, list[int]] = {}
        self._known_before: dict[str, list[int]] = {}

    def _joined(self, raw: bytes, below: float = math.inf) -> list[int]:
        """The definition: join the neighbours of lowest joint rank, the first of equals, while one is ``below``."""
        parts = [raw[k:k + 1] for k in range(len(raw))]
        while True:
            ranks = [self._ranks.get(a + b, math.inf) for a, b in zip(parts, parts[1:])]
            lowest = min(ranks, default=math.inf)
            if lowest >= below:
                return [self._ranks[part] for part in parts]
            at = ranks.index(lowest)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _edge_parts(self, token: int) -> tuple[list, list]:
        """What stands at a token's start and at its end while it is joined, each with the rank that joins it to more.

        Both are empty for a token that joining never makes.
        """
        edges = self._edges.get(token)
        if edges is None:
            raw = self._token[token]
            parts = self._joined(raw, below=token)
            if len(parts) > 2 or len(parts) == 1 < len(raw):
                edges = [], []
            else:
                edges = [(raw, math.inf)], [(raw, math.inf)]
                for side, part in zip((0, 1), parts if len(parts) == 2 else []):
                    (_, _), *earlier = self._edge_parts(part)[side]
                    edges[side].extend([(self._token[part], token), *earlier])
            self._edges[token] = edges
        return edges

    def _may_follow(self, last: int, token: int) -> bool:
        """Whether ``token`` can come after ``last`` in an encoding; -1 stands for the start."""
        answer = self._follows.get((last, token))
        if answer is None:
            if len(self._follows) >= REMEMBERED_PAIRS:
                self._follows.clear()
            starts = self._edge_parts(token)[0]
            ends = self._edge_parts(last)[1] if last >= 0 else []
            # They stay apart unless two parts at the edge are joined before either is joined to its own side.
            answer = self._follows[last, token] = bool(starts) and not any(
                self._ranks.get(end + start, math.inf) < end_until and self._ranks[end + start] <= start_until
                for end, end_until in ends for start, start_until in starts)
        return answer

    def extend(self, table: list[int], piece: bytes) -> None:
        """Complete a table of last tokens, one for each prefix of ``piece``, from those it has."""
        ranks, follows, lengths = self._ranks, self._follows, self._lengths
        # The start counts as a last token, so that a token as long as its prefix needs no case of its own.
        lasts = [-1, *table]
        for end in range(len(lasts), len(piece) + 1):
            for length in lengths.get(piece[max(end - 3, 0):end], (1, 2)):
                if length <= end:
                    token = ranks.get(piece[end - length:end])
                    if token is not None:
                        last = lasts[end - length]
                        allowed = follows.get((last, token))
                        if allowed is None:
                            allowed = self._may_follow(last, token)
                        if allowed:
                            lasts.append(token)
                            break
        table[:] = lasts[1:]

    def read_off(self, table: list[int]) -> list[int]:
        """The ids of a piece, from its table."""
        ids, end = [], len(table)
        while end:
            ids.append(table[end - 1])
            end -= len(self._token[ids[-1]])
        return ids[::-1]

    def piece_ids(self, piece: str) -> list[int]:
        """The ids of one piece; a piece that is a token is encoded as that token."""
        ids = self._known.get(piece)
        if ids is None:
            ids = self._known_before.get(piece) or self._new_piece_ids(piece.encode())
            if len(piece) <= REMEMBERED_LETTERS:
                if len(self._known) >= REMEMBERED_PIECES:
                    # Pieces that come again soon are taken over.
                    self._known, self._known_before = {}, self._known
                self._known[piece] = ids
        return ids

    def _new_piece_ids(self, raw: bytes) -> list[int]:
        if raw in self._ranks:
            return [self._ranks[raw]]
        table: list[int] = []
        self.extend(table, raw)
        return self.read_off(table)

    def encode(self, text: str) -> np.ndarray:
        ids: list[int] = []
        for piece in self._pieces_of(text):
            ids += self.piece_ids(piece)
        return np.array(ids, "<u4")

    def decode(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self._token.__getitem__, ids))

    def encode_edited(self, text: str, ids: np.ndarray, edited: str) -> np.ndarray:
        """``encode(edited)``, given the ids of ``text``: only the surroundings of the edits are encoded."""
        old, new = text.encode(), edited.encode()
        a, b = np.frombuffer(old, np.uint8), np.frombuffer(new, np.uint8)
        shared = min(len(a), len(b))
        head = _agreement(a[:shared], b[:shared])
        tail = _agreement(a[len(a) - shared + head:][::-1], b[len(b) - shared + head:][::-1])
        start = np.flatnonzero(VISIBLE[a[:max(head - 1, 0)]] & BLANK[a[1:max(head, 1)]])
        first = int(start[-1]) + 1 if len(start) else 0
        after = a[len(a) - tail:]
        stop = np.flatnonzero(VISIBLE[after[:-1]] & BLANK[after[1:]])
        last = tail - int(stop[0]) - 1 if len(stop) else 0
        ends = np.cumsum([0, *(len(self._token[k]) for k in ids.tolist())])
        kept_head, kept_tail = ids[:np.searchsorted(ends, first)], ids[np.searchsorted(ends, len(old) - last):]
        return np.concatenate([kept_head, self.encode(new[first:len(new) - last].decode()), kept_tail]).astype("<u4")


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading bytes two texts of one length share."""
    differing = np.flatnonzero(a != b)
    return int(differing[0]) if len(differing) else len(a)


@lru_cache(maxsize=2)
def coder(folder: str) -> PrefixCoder:
    return PrefixCoder(read_ranks(os.path.join(folder, RANKS_FILE)))


def _with_column(rows: DataFrame, inputs: list[str], name: str, work: Callable[..., bytes]) -> DataFrame:
    """``rows`` with a binary column that ``work`` derives from the named columns of each row."""
    ship_package(rows.sparkSession)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [work(*(value.as_py() for value in values)) for values in zip(*(batch.column(column) for column in inputs))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.binary())], [*batch.schema.names, name])

    return rows.mapInArrow(run, T.StructType([*rows.schema, T.StructField(name, T.BinaryType())]))


def encode_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ``ids`` of each whole text."""
    folder = tokenizer_dir or default_folder()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return _with_column(texts, ["text"], "ids", lambda text: coder(folder).encode(text or "").tobytes()).drop("text")


def encode_edited_texts(edits: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id and ``ids`` of each ``edited`` text, given the ``text`` before and its ``ids``."""
    folder = tokenizer_dir or default_folder()

    def encode(text: str | None, ids: bytes | None, edited: str | None) -> bytes:
        return coder(folder).encode_edited(text or "", np.frombuffer(ids or b"", "<u4"), edited or "").tobytes()

    rows = edits.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.col("ids").alias("_ids"), "edited")
    return _with_column(rows, ["text", "_ids", "edited"], "ids", encode).select("doc_id", "ids")


def decode_ids(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, ``ids`` and the bytes ``decoded`` from them."""
    folder = tokenizer_dir or default_folder()
    rows = encoded.select("doc_id", "ids")
    return _with_column(rows, ["ids"], "decoded", lambda ids: coder(folder).decode(np.frombuffer(ids or b"", "<u4").tolist()))


def document_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    decoded = decode_ids(encode_texts(read_table(spark, tables_dir, "documents")))
    return decoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
