import corpus_pipeline
from tests.llm.documents import documents, odd_documents


def packed_ids(spark, folder, rows):
    documents(spark, rows).write.parquet(str(folder / "documents.parquet"))
    return {row["doc_id"] for row in corpus_pipeline.run(spark, str(folder)).collect()}


def test_odd_rows_pass_every_stage(spark, tmp_path):
    rows = odd_documents() + odd_documents()
    ids = packed_ids(spark, tmp_path, rows)
    assert ids <= {doc_id for doc_id, text, *_ in rows if any(c.isalpha() for c in text or "")} and len(ids) > 5


def test_an_unlabelled_corpus_keeps_all_its_texts(spark, tmp_path):
    vowels = ["ou", "ia", "eo", "au", "ei", "oa", "ue", "io"]
    texts = [" ".join(f"{chr(97 + (k * 7 + w * w) % 26)}{vowels[(k + w) % 8]}{k}" for w in range(80)) for k in range(30)]
    ids = packed_ids(spark, tmp_path, [(k, text, None, "a", 0) for k, text in enumerate(texts)])
    assert ids == set(range(30))


def test_an_empty_table_gives_no_sequence(spark, tmp_path):
    assert packed_ids(spark, tmp_path, []) == set()
