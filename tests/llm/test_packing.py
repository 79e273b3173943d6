import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from panelskill.llm import packing, packing_plan, tokenizer
from tests.llm.documents import documents, odd_documents


def reference_ids(text):
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return plain.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["", " ", "It's 12 o'clock,\n\n  naïve 漢字 \t x", "a" * 3000, " " * 500 + "b", "é \U0001f600 don't"])
def test_fast_ids_are_the_vocabulary_s_own(text):
    assert tokenizer.token_ids(text, tokenizer.default_folder()).tolist() == reference_ids(text)


def test_white_space_too_long_for_the_fast_splitter():
    text = " " * 3_000_000 + "x"
    assert len(tokenizer.token_ids(text, tokenizer.default_folder())) > 1


@pytest.mark.parametrize("low, high, number", [(1, 100, 3000), (30, 55, 2000), (34, 50, 999), (100, 100, 5), (1, 2, 1)])
def test_plan_holds_every_piece_and_needs_few_sequences(low, high, number):
    lengths = np.random.default_rng(number).integers(low, high + 1, number)
    counts = np.bincount(lengths, minlength=101)
    plan = packing_plan.plan_sequences(counts)
    used = np.zeros(101, int)
    for config, amount in plan:
        assert sum(config) <= 100 and amount > 0
        np.add.at(used, list(config), amount)
    assert (used == counts).all()
    simple = sum(amount for _, amount in packing_plan._best_fit(counts.copy(), 100))
    assert sum(amount for _, amount in plan) <= simple * 1.01


@pytest.mark.parametrize("longest", [64, 2048])
def test_pieces_fill_sequences_without_gaps_and_hold_all_ids(spark, longest):
    rows = odd_documents() + odd_documents()[:3]
    pieces = packing.token_pieces(documents(spark, rows, clashing=True), longest=longest)
    found = packing.pack_pieces(pieces, longest).collect()
    sequences, by_doc = {}, {}
    for row in found:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        by_doc.setdefault(row["doc_id"], set()).add((row["piece"], row["start"], row["length"], row["ids_crc32"]))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= longest
    for doc_id, text, *_ in rows:
        ids = np.array([*reference_ids(text or ""), 0], "<u4")
        first = len(ids) % longest or longest
        edges = [0, *range(first, len(ids) + 1, longest)]
        assert by_doc[doc_id] == {(k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))}


def test_no_document_gives_no_piece(spark):
    assert packing.packed_documents(documents(spark, [])).count() == 0
