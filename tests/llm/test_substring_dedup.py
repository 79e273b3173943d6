import pytest

from panelskill.llm import substring_dedup
from tests.llm.documents import documents, odd_documents, sentences


def brute_force(rows, window):
    first, want = {}, {}
    texts = {doc_id: (text or "").encode().split() for doc_id, text, *_ in rows}
    for doc_id in sorted(texts):
        words = texts[doc_id]
        covered = [False] * len(words)
        for start in range(len(words) - window + 1):
            if first.setdefault(tuple(words[start:start + window]), doc_id) < doc_id:
                covered[start:start + window] = [True] * window
        want[doc_id] = b" ".join(word for word, gone in zip(words, covered) if not gone).decode(), len(words), sum(covered)
    return want


@pytest.mark.parametrize("window, partitions", [(13, 8), (5, 3), (30, 1)])
def test_kept_words_equal_brute_force(spark, window, partitions):
    rows = odd_documents() + [(500 + k, f"{sentences(80 + k, 20)} {sentences(2, 35)}", None, None, 0) for k in range(30)]
    docs = documents(spark, rows, clashing=True).repartition(partitions)
    found = substring_dedup.remove_repeats(docs, window).collect()
    assert {row["doc_id"]: (row["kept_text"], row["n_words"], row["n_removed"]) for row in found} == brute_force(rows, window)


def test_levels_double_up_to_the_window():
    assert substring_dedup.levels(13) == [7, 13]
    assert substring_dedup.levels(50) == [7, 13, 25, 50]
    assert substring_dedup.levels(3) == [3]


def test_null_ids_repeated_ids_and_an_empty_table(spark):
    text = sentences(9, 30)
    rows = [(None, text, None, None, 0), (4, text, None, None, 0), (4, text, None, None, 0), (6, text, None, None, 0)]
    found = substring_dedup.remove_repeats(documents(spark, rows)).collect()
    assert sorted((row["doc_id"] or 0, row["n_removed"]) for row in found) == [(0, 0), (4, 0), (4, 0), (6, 30)]
    assert substring_dedup.remove_repeats(documents(spark, [])).count() == 0
