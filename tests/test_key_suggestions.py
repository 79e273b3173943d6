"""Suggested district keys against SQL over all pairs, plain Python, and the rewrites written by hand."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from panelskill.plans import key_suggestions
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_stored_names_match_sql(spark, folder, request):
    data_dir = request.getfixturevalue(folder)
    found = key_suggestions.district_key_suggestions(spark, data_dir)
    assert_same(found, key_suggestions.DISTRICT_KEY_SUGGESTIONS_SQL, data_dir)


def pieces(name):
    edged = f"_{name}_"
    return {edged[k:k + 3] for k in range(len(edged) - 2)}


def test_names_that_share_pieces_with_many_keys_give_one_row_each():
    names = pd.DataFrame({"source": "s", "name": [f"AN_GIANG_{k}" for k in range(5)] + ["ZZZ"]})
    found = key_suggestions.best_of_block(names, pd.DataFrame({"key": [f"AN_GIANG_{k}" for k in range(900, 2, -1)]}))
    assert found["name"].tolist() == [f"AN_GIANG_{k}" for k in range(5)]
    assert found["suggestion"].tolist()[3:] == ["AN_GIANG_3", "AN_GIANG_4"] and (found["minus"][3:] == -1).all()


@pytest.mark.parametrize("at_once", [(8192, 2048), (20, 7)])
def test_no_better_candidate_is_missed(spark, monkeypatch, at_once):
    monkeypatch.setattr(key_suggestions, "NAMES_AT_ONCE", at_once[0])
    monkeypatch.setattr(key_suggestions, "KEYS_AT_ONCE", at_once[1])
    rng = random.Random(4)
    words = ["AN", "GIANG", "CHAU", "THANH", "PHU", "TAN", "LONG", "XUYEN", "HOA"]
    invented = ["_".join(rng.choices(words, k=rng.randint(1, 4))) + rng.choice(["", "X", "_Q"]) for _ in range(260)]
    names, keys = sorted(set(invented[:130])) + ["", "ZZZ"], sorted(set(invented[130:]))
    found = key_suggestions.most_alike(
        spark.createDataFrame([("s", name) for name in names], "source string, name string"),
        spark.createDataFrame([("s", key) for key in keys] + [("other", "ZZZ")], "source string, key string")).collect()
    assert len(found) == len(names)
    for row in found:
        own = pieces(row["name"])
        scores = {key: len(own & pieces(key)) / len(own | pieces(key)) for key in keys}
        best = max(scores.values())
        expected = min(key for key, score in scores.items() if score == best) if best else None
        assert (row["suggestion"], row["similarity"]) == (expected, pytest.approx(best)), row["name"]


def test_names_that_repeat_their_province_find_their_district(spark):
    keys = ["TIEN_GIANG_CHAU_THANH", "HAU_GIANG_CHAU_THANH", "AN_GIANG_PHU_TAN", "TRA_VINH_CHAU_THANH", "CAM_MAU_PHU_TAN"]
    names = [f"{key}_{'_'.join(key.split('_')[:2])}" for key in keys]
    found = key_suggestions.most_alike(
        spark.createDataFrame([("clusters", name) for name in names], "source string, name string"),
        spark.createDataFrame([("clusters", key) for key in keys], "source string, key string")).collect()
    assert {row["name"]: row["suggestion"] for row in found} == dict(zip(names, keys))
