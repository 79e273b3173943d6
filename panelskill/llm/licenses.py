"""Find licence statements by conditional compression.

Around each word that speaks of rights a window of words is cut for every
known wording, wide enough for any statement of it that holds the word.  The
window is compressed alone and with the wording as a raw dictionary, and the
licences are ranked by the most bytes that one of their wordings saves.  Down
that ranking, the first licence confirmed word by word is reported, with the
differences from the wording that has most of its words there.  A wording is
confirmed when the window has its words in order, but for one in twenty, with at
most half as many words added; words that name a licence or its version must
stand unchanged and unbroken.  What stands before and after a statement is
searched again.

Defined results: a null or empty text has no statement and gives no row;
repeated rows are each reported; a text of any length is searched whole,
however its lines are cut.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelskill.llm.license_texts import NAMING, templates
from panelskill.llm.text import text_columns
from panelskill.sources.tables import read_table
from panelskill.storage import ship_package

RIGHTS = r"(?i)licen[cs]e|copyright|permission|redistribut|warrant|free software|CC BY"
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# What can't be part of a word.
EDGE = re.compile(r"[^\w.-]")
MISSING_SHARE = 0.05
ADDED_SHARE = 0.5
FOUND = "doc_id long, start long, length long, license string, bytes_saved int, missing array<string>, added array<string>"


NEVER = 1 << 20


class _Wording:
    """A known wording, ready to be compared and to serve as a dictionary."""

    def __init__(self, licence: str, wording: str) -> None:
        self.licence = licence
        self.words = WORD.findall(wording.lower())
        self.distinct = frozenset(self.words)
        self.may_miss = int(MISSING_SHARE * len(self.words))
        self.may_add = int(ADDED_SHARE * len(self.words))
        # Words that a statement can have on either side of one of its words.
        self.reach = len(self.words) + self.may_add
        # Positions of naming words, and of those that the next one must follow at once.
        self.naming: set[int] = set()
        self.unbroken: set[int] = set()
        for name in (WORD.findall(name.lower()) for name in NAMING):
            for k in range(len(self.words) - len(name) + 1):
                if self.words[k:k + len(name)] == name:
                    self.naming.update(range(k, k + len(name)))
                    self.unbroken.update(range(k, k + len(name) - 1))
        dictionary = zstandard.ZstdCompressionDict(" ".join(self.words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        self.packer = zstandard.ZstdCompressor(dict_data=dictionary)

    def align(self, present: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """The place in ``present`` with the fewest differences: first word, end, words missing and added."""
        if len(self.distinct.difference(present)) > self.may_miss:
            return None
        spots: dict[str, list[int]] = {}
        for k, word in enumerate(present):
            spots.setdefault(word, []).append(k)
        # Fewest words added by words missing (row) and words of ``present`` passed (column), after each word.
        steps = np.arange(len(present) + 1)
        added = np.full((self.may_miss + 1, len(present) + 1), NEVER)
        added[0] = 0
        after = [added]
        for k, word in enumerate(self.words):
            before, added = added, np.full_like(added, NEVER)
            if k not in self.naming:
                added[1:] = before[:-1]
            at = np.array(spots.get(word, []), np.int64)
            added[:, at + 1] = np.minimum(added[:, at + 1], before[:, at])
            if k + 1 < len(self.words) and k not in self.unbroken:
                added = np.minimum.accumulate(added - steps, axis=1) + steps
            after.append(added)
        differences = np.where(added <= self.may_add, added + np.arange(self.may_miss + 1)[:, None], NEVER)
        missed, end = (int(k) for k in np.unravel_index(differences.argmin(), differences.shape))
        if differences[missed, end] >= NEVER:
            return None
        missing, extra, at, k = [], [], end, len(self.words)
        while k:
            count, before = after[k][missed, at], after[k - 1]
            if at and present[at - 1] == self.words[k - 1] and before[missed, at - 1] == count:
                at, k = at - 1, k - 1
            elif missed and k - 1 not in self.naming and before[missed - 1, at] == count:
                missed, k = missed - 1, k - 1
                missing.append(self.words[k])
            else:
                at -= 1
                extra.append(present[at])
        return at, end, missing[::-1], extra[::-1]


@lru_cache(maxsize=1)
def _known() -> tuple[zstandard.ZstdCompressor, list[_Wording], int]:
    """A compressor without dictionary, the wordings, and the widest reach of one."""
    known = [_Wording(*template) for template in templates()]
    return zstandard.ZstdCompressor(), known, max(wording.reach for wording in known)


def _window(text: str, at: int, low: int, high: int, reach: int) -> tuple[list[re.Match], int]:
    """The word at ``at`` with up to ``reach`` words on either side between ``low`` and ``high``; its position."""
    width = 8 * reach
    while True:
        edge = EDGE.search(text, at - width, at) if at - width > low else None
        start = edge.end() if edge else low
        if edge or at - width <= low:
            spots, before = [], 0
            for spot in WORD.finditer(text, start, high):
                spots.append(spot)
                before += spot.end() <= at
                if len(spots) - before > reach:
                    break
            if before >= reach or start == low:
                return spots[max(0, before - reach):], min(before, reach)
        width *= 2


def ranked_wordings(present: list[str], middle: int) -> list[tuple[int, _Wording, int]]:
    """Bytes saved, wording and first word of its window around ``present[middle]``; the most saved come first."""
    plain, known, _ = _known()
    ranked, alone = [], {}
    for wording in known:
        left = max(0, middle - wording.reach)
        raw = " ".join(present[left:middle + wording.reach + 1]).encode()
        if wording.reach not in alone:
            alone[wording.reach] = len(plain.compress(raw))
        ranked.append((alone[wording.reach] - len(wording.packer.compress(raw)), wording, left))
    return sorted(ranked, key=lambda row: -row[0])


def _best(text: str, at: int, low: int, high: int) -> tuple | None:
    """A statement near ``at``: start, length, licence, bytes saved, words missing and added."""
    spots, middle = _window(text, at, low, high, _known()[2])
    present = [spot[0].lower() for spot in spots]
    ranked = ranked_wordings(present, middle)
    for licence in dict.fromkeys(wording.licence for _, wording, _ in ranked):
        fits = []
        for saved, wording, left in ranked:
            if wording.licence == licence and (place := wording.align(present[left:middle + wording.reach + 1])):
                first, end, missing, added = place
                start = spots[left + first].start()
                found = start, spots[left + end - 1].end() - start, licence, saved, missing, added
                fits.append((len(wording.words) - len(missing), -len(added), found))
        if fits:
            return max(fits)[2]
    return None


def license_statements(text: str) -> Iterator[tuple]:
    """Every statement in a text: start, length, licence, bytes saved, words missing and added."""
    ahead: list[tuple[int, int]] = []  # statements found behind the current word, the nearest last
    low = 0
    for right in re.finditer(RIGHTS, text):
        at = right.start()
        while ahead and ahead[-1][0] <= at:
            low = max(low, ahead.pop()[1])
        while at >= low and (found := _best(text, at, low, ahead[-1][0] if ahead else len(text))):
            yield found
            start, end = found[0], found[0] + found[1]
            if start > at:
                ahead.append((start, end))
            else:
                low = end


def scan_licenses(docs: DataFrame) -> DataFrame:
    """One row for each licence statement in ``docs``."""
    ship_package(docs.sparkSession)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.string())]
        names = ["doc_id", "start", "length", "license", "bytes_saved", "missing", "added"]
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
                    for found in sorted(license_statements(text))]
            columns = list(zip(*rows)) or [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, kinds)], names)

    return text_columns(docs).where(F.col("text").rlike(RIGHTS)).mapInArrow(scan, FOUND)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence statements in all documents."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
