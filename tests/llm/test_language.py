import random
import tracemalloc

import pyarrow as pa
import pytest

from panelskill.llm import language
from tests.llm.documents import documents

# Invented languages: words drawn from syllables of their own.
SYLLABLES = {"aa": ["ka", "lo", "mi", "ren"], "bb": ["sch", "ung", "ei", "lo"], "cc": ["ço", "qué", "ren", "ux"]}


def text(lang, seed, words=60):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


def test_held_out_labels_are_predicted(spark):
    rows = [(k, text(lang := ("aa", "bb", "cc")[k % 3], k), lang, None, 0) for k in range(300)]
    rows += [(1000, None, "aa", None, 0), (1001, " 12 !", "bb", None, 0), (1002, text("cc", 7, 4000), None, None, 0), (None, text("aa", 1), "aa", None, 0)]
    found = {row["doc_id"]: row for row in language.identify_languages(documents(spark, rows, clashing=True)).collect()}
    assert len(found) == len(rows)
    assert all(found[doc_id]["lang_pred"] == lang for doc_id, _, lang, *_ in rows[:300])
    assert 50 < sum(row["held_out"] for row in found.values()) < 110
    assert (found[1000]["lang_pred"], found[1000]["score"]) == ("und", 0.0) == (found[1001]["lang_pred"], found[1001]["score"])
    assert found[1002]["lang_pred"] == "cc"
    assert all(0 <= row["score"] <= 1 for row in found.values())
    kept = language.keep_identified(documents(spark, rows))
    assert kept.columns == documents(spark, []).columns
    langs = {row["doc_id"]: row["lang"] for row in kept.collect()}
    assert langs == {doc_id: lang or "cc" for doc_id, _, lang, *_ in rows if doc_id not in (1000, 1001)}


def plain_answer(value, labelled, size=language.PROFILE_SIZE):
    """The out-of-place distance written out, over dictionaries."""
    def ranked(texts):
        counts = {}
        for one in texts:
            for word in "".join(c if c.isalpha() else " " for c in one.lower()).split():
                padded = f" {word} "
                for n in (1, 2, 3):
                    for k in range(len(padded) - n + 1):
                        gram = padded[k:k + n]
                        if gram.strip() and (n > 1 or gram != " "):
                            # Equal counts go by the n-gram's number: later letters weigh more, an edge is 0.
                            key = tuple(0 if c == " " else ord(c) for c in reversed(gram.ljust(3, " ")))
                            counts[key] = counts.get(key, 0) + 1
        return sorted(counts, key=lambda key: (-counts[key], key))[:size]

    profiles = {lang: ranked(texts) for lang, texts in labelled.items()}
    longest, top = max(map(len, profiles.values())), ranked([value])[:max(map(len, profiles.values()))]
    apart = {lang: sum(abs(grams.index(g) - k) if g in grams else longest for k, g in enumerate(top)) for lang, grams in profiles.items()}
    best = min(sorted(apart), key=apart.get)
    return best, 1 - apart[best] / (longest * len(top))


def test_answers_equal_plain_python_for_any_number_of_labels(spark):
    rows = [(k, text(("aa", "bb", "cc")[k % 3], k, 25), f"{('aa', 'bb', 'cc')[k % 3]}{k % 4}", None, 0) for k in range(60)]
    docs = documents(spark, rows)
    learned = {row["doc_id"] for row in docs.where(~language.held_out("doc_id")).collect()}
    labelled = {}
    for doc_id, value, lang, *_ in rows:
        if doc_id in learned:
            labelled.setdefault(lang, []).append(value)
    expected = {doc_id: plain_answer(value, labelled) for doc_id, value, *_ in rows}
    for block_labels in (200, 5, 1):
        found = {r["doc_id"]: (r["lang_pred"], r["score"]) for r in language.identify_languages(docs, block_labels).collect()}
        assert found == {doc_id: (lang, pytest.approx(score)) for doc_id, (lang, score) in expected.items()}, block_labels


def test_held_out_labels_are_never_learned(spark):
    docs = documents(spark, [(k, text("aa", k), "aa", None, 0) for k in range(40)])
    unseen = docs.where(language.held_out("doc_id")).selectExpr("doc_id", "text", "'bb' AS lang", "source", "n_chars")
    mixed = docs.where(~language.held_out("doc_id")).unionByName(unseen)
    assert {row["lang_pred"] for row in language.identify_languages(mixed).collect()} == {"aa"}


def test_nothing_to_learn_from_and_an_empty_table(spark):
    unlabelled = documents(spark, [(1, "abc", None, None, 0)])
    assert [row["lang_pred"] for row in language.identify_languages(unlabelled).collect()] == ["und"]
    assert [row["lang"] for row in language.keep_identified(unlabelled).collect()] == [None]
    assert language.identify_languages(documents(spark, [])).count() == 0


def test_ngrams_stop_at_word_edges():
    def spelled(gram):
        return "".join(chr(gram >> shift & 0x1FFFFF or 95) for shift in (0, 21, 42)).rstrip("_") if gram >> 21 else chr(gram)

    assert sorted(map(spelled, language.ngrams("Ab, c").tolist())) == sorted(
        ["a", "b", "c", "_a", "ab", "b", "_c", "c", "_ab", "ab", "_c"])


def test_counting_a_long_text_takes_little_memory():
    values = [text("aa", k, 400) for k in range(50)] * 30
    batch = pa.RecordBatch.from_arrays([pa.array(["aa"] * len(values)), pa.array(values)], ["lang", "text"])
    language.ngrams("a")
    tracemalloc.start()
    counts = [part.num_rows for part in language._count_parts([batch])]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(counts) > 1 and peak < 50_000_000
