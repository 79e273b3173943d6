import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from panelskill.llm import bpe, tokenizer
from tests.llm.documents import documents, odd_documents

ALPHABETS = ["ab", "aeinrst ", " \n\t x", "'slvetdm re", "0123 ½²", "-=*_#. ", "éèñ漢字\U0001f600a ", "the and of "]


@pytest.fixture(scope="module")
def coder():
    return bpe.coder(tokenizer.default_folder())


@pytest.fixture(scope="module")
def expected():
    ranks = bpe.read_ranks(os.path.join(tokenizer.default_folder(), bpe.RANKS_FILE))
    encoding = tiktoken.Encoding("plain", pat_str=tokenizer.SPLIT, mergeable_ranks=ranks, special_tokens={})
    return lambda text: encoding.encode_ordinary(text)


def invented(seed, length=60):
    rng = random.Random(seed)
    letters = rng.choice(ALPHABETS) + rng.choice(ALPHABETS)
    return "".join(rng.choice(letters) for _ in range(rng.randrange(length)))


def test_ids_are_those_of_the_plain_encoder_and_decode_to_the_text(coder, expected):
    texts = [invented(seed) for seed in range(3000)] + ["", " " * 700 + "b", "a" * 5000, "<|endoftext|>", "ab" * 900, "=" * 999]
    for text in texts:
        ids = coder.encode(text).tolist()
        assert ids == expected(text), text
        assert coder.decode(ids) == text.encode()


def test_every_prefix_has_one_last_token_and_appending_keeps_it(coder):
    for seed in range(300):
        piece = invented(seed, 30).encode()
        whole, grown = [], []
        coder.extend(whole, piece)
        for end in range(len(piece) + 1):
            coder.extend(grown, piece[:end])
            assert coder.read_off(grown) == coder._joined(piece[:end])
            if end:
                ends = [n for n in range(1, end + 1) if piece[end - n:end] in coder._ranks]
                fitting = [n for n in ends if coder._may_follow(whole[end - n - 1] if n < end else -1, coder._ranks[piece[end - n:end]])]
                assert len(fitting) == 1
        assert grown == whole


def test_edited_texts_get_the_ids_of_a_new_encoding(coder):
    for seed in range(3000):
        rng = random.Random(seed)
        text = " ".join(invented(seed + k, 12) for k in range(rng.randrange(6)))
        a, b = sorted(rng.randrange(len(text) + 1) for _ in range(2))
        edited = text[:a] + rng.choice(["", invented(seed + 9, 8), text[a:b]]) + text[rng.choice([a, b]):]
        assert coder.encode_edited(text, coder.encode(text), edited).tolist() == coder.encode(edited).tolist(), (text, edited)


def test_an_edit_leaves_distant_text_alone(coder, monkeypatch):
    text = " ".join(f"word{k}," for k in range(5000))
    edited, ids = text.replace("word2500,", "another"), coder.encode(text)
    seen, plain = [], coder.encode
    monkeypatch.setattr(coder, "encode", lambda part: seen.append(len(part)) or plain(part))
    assert coder.encode_edited(text, ids, edited).tolist() == plain(edited).tolist() and sum(seen) < 50


def test_tables_of_texts(spark, tmp_path, coder, expected):
    rows = odd_documents() + odd_documents()[:3]
    documents(spark, rows, clashing=True).write.parquet(str(tmp_path / "documents.parquet"))
    found = sorted(tuple(row) for row in bpe.document_token_ids(spark, str(tmp_path)).collect())
    assert found == sorted(
        (doc_id, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())
        for doc_id, text, *_ in rows for ids in [expected(text or "")])
    edits = [(doc_id, text, coder.encode(text or "").tobytes(), f"{text or ''} more") for doc_id, text, *_ in rows] + [(None, "a", coder.encode("a").tobytes(), None)]
    again = bpe.encode_edited_texts(spark.createDataFrame(edits, "doc_id long, text string, ids binary, edited string")).collect()
    assert sorted((r["doc_id"] or 0, bytes(r["ids"])) for r in again) == sorted((d or 0, coder.encode(e or "").tobytes()) for d, _, _, e in edits)


def test_no_document_gives_no_row(spark):
    assert bpe.decode_ids(bpe.encode_texts(documents(spark, []))).count() == 0
