"""Small document tables built for the tests, odd rows included."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def sentences(seed: int, words: int, vocabulary: int = 400) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def odd_documents() -> list[tuple]:
    """Copies, near copies, shared passages, empty and null texts, null labels and one long text."""
    shared = sentences(1, 40)
    texts = [sentences(k, 60) for k in range(10, 22)]
    texts += [texts[0], texts[0].replace(" ", "  \t"), texts[1] + "\n", texts[2].upper()]
    texts += [f"{texts[3]} {shared} {texts[4]}", f"{sentences(40, 5)} {shared}", shared, f"{shared} {shared}"]
    texts += [" ".join(["zz", *texts[5].split()[1:]]), "", None, None, " \n\t", "a", "a b", "é ü ß", sentences(50, 9000)]
    rows = [(3 * k - 5, text, ("en", "fr", None)[k % 3], ("a", "b", None, "c")[k % 4], 0) for k, text in enumerate(texts)]
    random.Random(3).shuffle(rows)
    return rows


def documents(spark, rows=None, clashing: bool = False):
    """The rows as a table; ``clashing`` adds columns named like the operators' own."""
    table = spark.createDataFrame(odd_documents() if rows is None else rows, SCHEMA)
    if clashing:
        for name in ("key", "rank", "digest", "bucket", "fingerprint", "windows", "copies", "target", "size", "length", "row"):
            table = table.selectExpr("*", f"'x' AS {name}")
    return table
