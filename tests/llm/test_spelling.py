import random
import re
import zlib
from collections import Counter

import pytest

from panelskill.llm import spelling
from panelskill.llm.acceptor import EditPairs
from tests.llm.documents import documents


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def near_pairs(words):
    words = sorted(words)
    return {(a, b) for a in words for b in words if one_edit(a, b)}


@pytest.mark.parametrize("seed", range(8))
def test_acceptor_enumerates_each_pair_once(seed):
    rng = random.Random(seed)
    acceptor = EditPairs()
    for _ in range(5):
        words = {"".join(rng.choice("abé"[:1 + seed % 3]) for _ in range(rng.randrange(7))) for _ in range(60)}
        found = acceptor.pairs(acceptor.initial_state(words))
        assert {frozenset(pair) for pair in found} == {frozenset(pair) for pair in near_pairs(words)}
        assert len(found) == len({frozenset(pair) for pair in found})


def brute_force(rows):
    counts = Counter()
    for doc_id, text in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in run)
            h = zlib.crc32(f"{doc_id}:{run}".encode())
            counts[run[:h % len(run)] + run[h % len(run) + 1:] if h % 31 == 0 else run] += 1
    counts = {word: n for word, n in counts.items() if len(word) >= 7 and n >= 2}
    near = {word: [] for word in counts}
    for a, b in near_pairs(counts):
        near[a].append(b)
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda other: (-counts[other], other), default=None)
        form[word] = best if best and counts[best] >= 10 * counts[word] else None
    result = {}
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        result[word] = (form[word], root, n, len(near[word]), counts.get(form[word]))
    return result


def spelled_documents():
    """Texts made up for the test: frequent words with rarer misspellings, which have rarer ones themselves."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcé") for _ in range(rng.randrange(6, 11))) for _ in range(60)]
    texts = []
    for word in words:
        twice = word[:3] + "x" + word[3:]
        texts.append(" ".join([word] * 250 + [twice.upper().replace("É", "é")] * 22 + [twice[:-1] + "zz"] * 2 + [twice + "y"] * 2))
    texts += [None, "", "short words only", "Ünïcödé×÷ Ünïcödé×÷", f"{'longest' * 3000} {'longest' * 3000}", "longest" * 2000 + "X" + "longest" * 1000 + " " + "longest" * 3000, texts[0], texts[0]]
    return [(k - 4, text) for k, text in enumerate(texts)]


@pytest.mark.parametrize("largest_group", [50_000, 3])
def test_forms_equal_brute_force_however_groups_are_dealt_out(spark, largest_group):
    rows = spelled_documents()
    table = documents(spark, [(doc_id, text, None, None, 0) for doc_id, text in rows], clashing=True)
    found = spelling.usual_forms(spelling.word_counts(table), largest_group=largest_group).collect()
    expected = brute_force(rows)
    assert any(form and root != form for form, root, *_ in expected.values())
    assert {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in found} == expected
    assert len(found) == len(expected)


def test_no_document_gives_no_word(spark):
    assert spelling.usual_forms(spelling.word_counts(documents(spark, []))).count() == 0
