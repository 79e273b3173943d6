import numpy as np

from panelskill.llm import chat, licenses, token_counts
from panelskill.llm.license_texts import templates
from tests.llm.documents import documents, sentences


def test_every_known_wording_is_found_between_other_lines():
    for licence, wording in templates():
        found = list(licenses.license_statements(f"first line\n{wording}\nlast line"))
        assert [row[2] for row in found] == [licence]
    assert list(licenses.license_statements("no copyright claim here\n")) == []


def test_statements_are_found_inside_long_lines():
    prose = sentences(5, 20_000)
    for licence, wording in templates():
        line = f"{prose} {' '.join(wording.split())} {prose}"
        found = list(licenses.license_statements(line))
        assert [(row[0], row[2], row[4], row[5]) for row in found] == [(len(prose) + 1, licence, [], [])]


def test_neighbouring_statements_are_each_found_with_their_differences():
    notice = dict(templates())["MPL-2.0"]
    changed = notice.replace("distributed", "shipped")
    text = f"{changed} LICENSED under the very permissive MIT License. {notice} Sublicense {changed}"
    found = sorted(licenses.license_statements(text))
    assert [row[2] for row in found] == ["MPL-2.0", "MIT", "MPL-2.0", "MPL-2.0"]
    assert [(row[4], row[5]) for row in found] == [
        (["distributed"], ["shipped"]), ([], ["very", "permissive"]), ([], []), (["distributed"], ["shipped"])]


def test_licences_of_one_family_are_told_apart():
    notice = """This {} is free software{} you can redistribute it and/or modify it under the terms of the GNU {}
    as published by the Free Software Foundation{} either version {} of the License, or (at your option) any later version."""
    for licence, *parts in [
        ("GPL-2.0", "program", ";", "General Public License", ";", "2"),
        ("GPL-3.0", "program", ":", "General Public License", ",", "3"),
        ("LGPL-2.1", "library", ";", "Lesser General Public License", ";", "2.1"),
        ("LGPL-3.0", "program", ":", "Lesser General Public License", ",", "3"),
        ("AGPL-3.0", "program", ":", "Affero General Public License", ",", "3"),
    ]:
        assert [row[2] for row in licenses.license_statements(notice.format(*parts))] == [licence]
    unknown = [notice.format("program", ":", "General Public License", ",", "4"), "Licensed under the MIT Unlike License."]
    assert [list(licenses.license_statements(text)) for text in unknown] == [[], []]


def test_bsd_and_isc_notices_are_found():
    two = """Redistribution and use in source and binary forms, with or without
    modification, are permitted provided that the following conditions are met:
    1. Redistributions of source code must retain the above copyright notice, this
       list of conditions and the following disclaimer.
    2. Redistributions in binary form must reproduce the above copyright notice,
       this list of conditions and the following disclaimer in the documentation
       and/or other materials provided with the distribution.
    """
    # The organisation is made up for the test.
    three = """3. Neither the name of Example Works nor the names of its contributors may be used to endorse
    or promote products derived from this software without specific prior written permission.
    """
    isc = """Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby
    granted, provided that the above copyright notice and this permission notice appear in all copies."""
    end = 'THIS SOFTWARE IS PROVIDED "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES ARE DISCLAIMED.'
    for licence, text in (("BSD-2-Clause", two), ("BSD-3-Clause", two + three), ("ISC", isc)):
        assert [row[2] for row in licenses.license_statements(f"{text}\n{end}")] == [licence]


def test_compression_ranks_the_wordings_and_words_confirm_the_winner(monkeypatch):
    texts = dict(templates())
    prose = sentences(6, 300)
    notice = f"{prose} {texts['BSD-3-Clause']} {prose}"
    words = [word.lower() for word in licenses.WORD.findall(notice)]
    ranked = licenses.ranked_wordings(words, len(words) // 2)
    assert [wording.licence for _, wording, _ in ranked][:1] == ["BSD-3-Clause"] and ranked[0][0] > ranked[-1][0]
    # The shorter notice fits the same words with some added: only the ranking decides against it.
    shorter = [row for row in ranked if row[1].licence == "BSD-2-Clause"]
    assert shorter[0][1].align(words) is not None
    monkeypatch.setattr(licenses, "ranked_wordings", lambda present, middle: shorter)
    assert [row[2] for row in licenses.license_statements(notice)] != ["BSD-3-Clause"]


def test_scan_equals_the_statements_put_into_the_texts(spark):
    known = templates()
    rows, want = [], []
    for k in range(120):
        licence, wording = known[k * 7 % len(known)]
        before = sentences(k, 5 + k % 50)
        rows.append((k, f"{before}\n{wording}\n{sentences(k + 500, 20)}" if k % 3 else before, None, None, 0))
        if k % 3:
            want.append((k, len(before) + 1, licence))
    rows += [(500, None, None, None, 0), (501, "", None, None, 0), (502, "MIT License", None, None, 0)]
    found = licenses.scan_licenses(documents(spark, rows, clashing=True)).collect()
    assert sorted((row["doc_id"], row["start"], row["license"]) for row in found) == want
    assert licenses.scan_licenses(documents(spark, [])).count() == 0


def test_crossing_tokens_go_to_the_section_with_most_of_them():
    # Tokens end at 2, 5 and 6; the second has one byte before the edge at 3 and two behind it.
    tokens, shared = token_counts.tokens_by_section(np.array([2, 5, 6]), np.array([3, 6]))
    assert (tokens.tolist(), shared.tolist()) == ([1, 2], [0, 1])
    tokens, _ = token_counts.tokens_by_section(np.array([4]), np.array([2, 4]))
    assert tokens.tolist() == [1, 0]  # equal shares: the earlier section
    assert token_counts.tokens_by_section(np.zeros(0, np.int64), np.array([0]))[0].tolist() == [0]


def test_events_fold_and_texts_come_back_from_the_format(spark):
    # Made-up turns, one with the template's own control strings.
    control = "<|im_end|><\\|im_start|>"
    events = [(1, 1, 0, "user", "delta", "draft"), (1, 2, 0, "user", "edit", control), (1, 3, 1, "assistant", "delta", "old"),
              (1, 4, 1, "assistant", "regenerate", None), (1, 6, 1, "assistant", "delta", "b<"), (1, 5, 1, "assistant", "delta", "a"),
              (2, 1, 0, None, "delta", None)]
    table = spark.createDataFrame(events, "conv_id long, seq long, message long, role string, kind string, text string")
    back = {row["conv_id"]: row for row in chat.read_back(chat.render(chat.fold_events(table))).collect()}
    assert [tuple(turn) for turn in back[1]["turns"]] == [("user", control), ("assistant", "ab<")]
    assert back[1]["learned"] == ["ab<"]
    assert [tuple(turn) for turn in back[2]["turns"]] == [("", "")]
