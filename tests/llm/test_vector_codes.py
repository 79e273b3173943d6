import numpy as np
import pytest

from panelskill.llm import gnat, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_nearest(queries, points):
    squares = [[sum((int(a) - int(b)) ** 2 for a, b in zip(q, p)) for p in points] for q in queries]
    return [row.index(min(row)) for row in squares], [min(row) for row in squares]


@pytest.mark.parametrize("count, width, spread", [(64, 4, 3), (64, 4, 90), (200, 2, 2), (9, 1, 4), (1, 3, 5), (40, 6, 2**26)])
def test_tree_finds_the_nearest_point_and_the_first_of_equals(count, width, spread):
    rng = np.random.default_rng(count + spread)
    points, queries = (rng.integers(-spread, spread + 1, (n, width)) for n in (count, 150))
    number, square = gnat.NearestPoints(points).nearest(np.concatenate([queries, points]))
    assert (number.tolist(), square.tolist()) == brute_nearest([*queries, *points], points)


def test_far_subtrees_are_left_out(monkeypatch):
    measured = []
    plain = gnat.squared_distances
    points = np.random.default_rng(1).integers(0, 10_000, (500, 2))
    tree = gnat.NearestPoints(points)
    monkeypatch.setattr(gnat, "squared_distances", lambda a, b: measured.append(len(a) * len(b)) or plain(a, b))
    tree.nearest(points)
    assert sum(measured) < 500 * 500 / 4


def plain_codes(vectors, parts, entries, rounds):
    """The same compression in plain Python: integer vectors by ascending vec_id."""
    width = len(vectors[0]) // parts
    cut = [[tuple(v[p * width:(p + 1) * width]) for v in vectors] for p in range(parts)]
    books = [column[:entries] for column in cut]
    for _ in range(rounds):
        for part, column in enumerate(cut):
            number, _ = brute_nearest(column, books[part])
            for entry in set(number):
                own = [row for row, n in zip(column, number) if n == entry]
                books[part] = [*books[part][:entry], tuple(sum(x) // len(own) for x in zip(*own)), *books[part][entry + 1:]]
    found = [brute_nearest(column, book) for column, book in zip(cut, books)]
    return books, [bytes(n) for n in zip(*(f[0] for f in found))], [sum(e) for e in zip(*(f[1] for f in found))]


def rows(number, dims=8):
    rng = np.random.default_rng(number)
    made = [(7 * k - 30, [float(np.float32(x)) for x in rng.normal(size=dims) / 9], (None, 1, 2)[k % 3]) for k in range(number)]
    made += [(k + 10_000, made[0][1], 1) for k in range(20)]
    odd = [(5, None, 1), (6, [None] * dims, 1), (8, [float("nan")] * dims, 2), (9, [float("inf")] * dims, None), (11, [0.5], 1)]
    return made, odd


def test_codes_equal_plain_python(spark):
    made, odd = rows(150)
    table = spark.createDataFrame(made + odd, SCHEMA).repartition(5).selectExpr("*", "'x' AS code", "'y' AS vector")
    vectors = vector_codes.integer_vectors(table)
    books = vector_codes.learn_codebooks(vectors, parts=4, entries=10)
    found = {r["vec_id"]: (bytes(r["code"]), r["error"]) for r in vector_codes.encode_vectors(vectors, books).collect()}
    whole = [np.floor(np.array(v) * 256).astype(int).tolist() for _, v, _ in made]
    expected_books, codes, errors = plain_codes(whole, 4, 10, 2)
    assert [[tuple(e) for e in book.tolist()] for book in books] == expected_books
    assert found == {vec_id: pair for (vec_id, _, _), pair in zip(made, zip(codes, errors))}
    decoded = vector_codes.decode_vectors([found[vec_id][0] for vec_id, _, _ in made], books)
    assert np.square(decoded - whole).sum(axis=1).tolist() == errors


def test_stored_table_gives_sums_by_label(spark, tmp_path):
    made, odd = rows(90, dims=16)
    spark.createDataFrame(made + odd, SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = vector_codes.vector_codes(spark, str(tmp_path)).collect()
    label = {vec_id: label for vec_id, _, label in made}
    sums = {}
    for row in found:
        sums[label[row["vec_id"]]] = sums.get(label[row["vec_id"]], 0) + row["error"]
    assert len(found) == len(made) and {(label[r["vec_id"]], r["label_error"]) for r in found} == set(sums.items())
    assert all(len(row["code"]) == 32 for row in found) and len({row["codebooks_sha256"] for row in found}) == 1


def test_no_usable_vector_gives_no_row(spark, tmp_path):
    spark.createDataFrame(rows(1)[1][:4], SCHEMA).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert vector_codes.vector_codes(spark, str(tmp_path)).count() == 0
