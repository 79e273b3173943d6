"""Token counts per section of a document.

A document is encoded once and whole, so its tokens are those a model sees.
Each token's characters are then laid over the document's sections.  A token
that crosses a boundary counts for the section that holds most of its bytes;
of equal shares the earlier section gets it.  Counts of all sections add up to
the document's.

Defined results: a null or empty text has one empty section with no token;
repeated rows are counted each.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from panelskill.llm.text import text_columns
from panelskill.llm.tokenizer import default_folder, token_bytes, token_ids
from panelskill.sources.tables import read_table
from panelskill.storage import ship_package

COUNTS = "doc_id long, section int, start long, length long, n_tokens long, n_shared long"


def section_ends(text: bytes) -> np.ndarray:
    """Where each section of a text ends: its lines, every one with the line break that closes it."""
    breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return breaks if len(breaks) and breaks[-1] == len(text) else np.append(breaks, len(text))


def tokens_by_section(token_ends: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens each section gets, and how many of these reach into another section.

    Both arguments are sorted ends of intervals that follow one another from 0.
    """
    starts = np.concatenate(([0], token_ends))[:-1].astype(np.int64)
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, token_ends, side="left")
    owner = first.copy()
    for token in np.flatnonzero(last > first):
        edges = np.concatenate(([starts[token]], ends[first[token]:last[token]], [token_ends[token]]))
        owner[token] += int(np.diff(edges).argmax())
    return np.bincount(owner, minlength=len(ends)), np.bincount(owner[last > first], minlength=len(ends))


def section_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per section: its place in characters, its tokens and how many of these cross its edges."""
    ship_package(docs.sparkSession)
    folder = tokenizer_dir or default_folder()

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = token_bytes(folder)
        names = ["doc_id", "section", "start", "length", "n_tokens", "n_shared"]
        kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
        for batch in batches:
            parts: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in names[1:]]
            number = []
            for text in batch.column(1):
                value = text.as_py() or ""
                raw = value.encode()
                ends = section_ends(raw)
                tokens, shared = tokens_by_section(np.cumsum(sizes[token_ids(value, folder)]), ends)
                # Bytes that continue a character don't count as one.
                chars = np.cumsum(np.concatenate(([0], (np.frombuffer(raw, np.uint8) & 0xC0) != 0x80)))[ends]
                starts = np.concatenate(([0], chars[:-1]))
                for part, column in zip(parts, (np.arange(len(ends)), starts, chars - starts, tokens, shared)):
                    part.append(column)
                number.append(len(ends))
            doc_ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(number)), number)))
            columns = [pa.array(np.concatenate(part).astype(np.int64)).cast(kind) for part, kind in zip(parts, kinds[1:])]
            yield pa.RecordBatch.from_arrays([doc_ids, *columns], names)

    return text_columns(docs).mapInArrow(count, COUNTS)


def document_section_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every section of every document."""
    return section_tokens(read_table(spark, tables_dir, "documents"))
