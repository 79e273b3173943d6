import pytest

from panelskill.llm import mixing
from tests.llm.documents import documents, sentences


def shares(sizes, weights=(5, 2, 1), most=3):
    """Share out step by step: full sources stop, their excess goes to the others by weight."""
    order = sorted(sizes, key=lambda source: (source is None, source))
    weight = {source: weights[k % len(weights)] for k, source in enumerate(order)}
    target, total = {}, sum(sizes.values())
    while len(target) < len(sizes):
        left = total - sum(target.values())
        level = left / sum(weight[source] for source in sizes if source not in target)
        full = [source for source in sizes if source not in target and level * weight[source] > most * sizes[source]]
        if not full:
            return target | {source: level * weight[source] for source in sizes if source not in target}
        target |= {source: most * sizes[source] for source in full}
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 10, "b": 500, "c": 400, "d": 3, None: 90}, {"x": 7}, {"a": 0, "b": 10}, {chr(97 + k): k * k for k in range(20)}])
def test_targets_equal_step_by_step_sharing(spark, sizes):
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {row["source"]: row["target"] for row in mixing.source_targets(table).collect()}
    assert found == pytest.approx(shares(sizes))


def rows():
    made = [(k, sentences(k, 5 + k % 40), "en", ("a", "b", "c", None)[min(3, k % 9)], 0) for k in range(1500)]
    return made + [(9000, None, None, "a", 0), (9001, "", None, "empty", 0), (None, "x y", None, "b", 0)]


def test_sources_come_near_their_targets_and_reruns_agree(spark):
    docs = documents(spark, rows(), clashing=True)
    runs = []
    for partitions in (3, 8):
        sizes = mixing.document_sizes(docs.repartition(partitions))
        mix = mixing.mix_copies(sizes, mixing.sampling_plan(sizes)).collect()
        runs.append(sorted((row["doc_id"] or -1, row["copies"]) for row in mix))
    assert runs[0] == runs[1] and len(runs[0]) == len(rows())
    taken, target, copies = {}, {}, {}
    for row in mix:
        taken[row["source"]] = taken.get(row["source"], 0) + row["size"] * row["copies"]
        target[row["source"]] = row["target"]
        copies.setdefault(row["source"], set()).add(row["copies"])
    for source in target:
        assert abs(taken[source] - target[source]) <= 45
        assert max(copies[source]) <= 3 and max(copies[source]) - min(copies[source]) <= 1


def test_rare_inclusion_is_as_frequent_as_its_odds(spark):
    sizes = spark.createDataFrame([(k, "a" if k % 2 else "b", 1) for k in range(4000)], "doc_id long, source string, size long")
    mix = mixing.mix_copies(sizes, mixing.sampling_plan(sizes, weights=(3.0, 1.0)))
    assert {row["source"]: row["sum(copies)"] for row in mix.groupBy("source").sum("copies").collect()} == {"a": 3000, "b": 1000}


def test_mixed_documents_repeat_whole_rows(spark):
    docs = documents(spark, rows(), clashing=True)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    sizes = mixing.document_sizes(docs)
    want = mixing.mix_copies(sizes, mixing.sampling_plan(sizes)).selectExpr("sum(copies)").first()[0]
    assert mixed.count() == want
    assert mixing.mixed_documents(documents(spark, [])).count() == 0


@pytest.mark.parametrize("doc_id", [None, 7])
def test_rows_without_an_id_of_their_own_meet_the_target(spark, doc_id):
    made = [(doc_id, sentences(k, 10), "en", "ab"[k % 2], 0) for k in range(2000)]
    sizes = mixing.document_sizes(documents(spark, made))
    mix = mixing.mix_copies(sizes, mixing.sampling_plan(sizes, weights=(3.0, 1.0)))
    taken = mix.groupBy("source").agg({"copies": "sum"}).collect()
    assert {row["source"]: row["sum(copies)"] for row in taken} == {"a": 1500, "b": 500}


def test_documents_of_a_source_are_taken_by_their_weight(spark):
    weight = [0.5, 1.0, 2.0, 64.0]
    made = [(k, "a" if k % 10 else "b", 1 + k % 3, weight[k // 10 % 4]) for k in range(40_000)]
    sizes = spark.createDataFrame(made, "doc_id long, source string, size long, weight double")
    mix = mixing.mix_copies(sizes, mixing.sampling_plan(sizes, weights=(1.0, 1.0))).where("source = 'a'")
    words, copies = {}, {}
    for row in mix.collect():
        words[row["weight"]] = words.get(row["weight"], 0) + row["size"]
        copies.setdefault(row["weight"], []).append(row["copies"])
        target = row["target"]
    # Share out by bisection on the level, documents of the largest weight being full.
    low, high = 0.0, 100.0
    for _ in range(100):
        level = (low + high) / 2
        low, high = (level, high) if sum(n * min(3, level * w) for w, n in words.items()) < target else (low, level)
    assert set(copies[64.0]) <= {min(3, int(64 * level)), min(3, int(64 * level) + 1)}
    for w, taken in copies.items():
        assert sum(taken) / len(taken) == pytest.approx(min(3, level * w), abs=0.03)
    assert abs(mix.selectExpr("sum(size * copies)").first()[0] - target) <= 3


def test_odd_weights_count_as_one(spark):
    rows = [(k, "a" if k % 2 else "b", 1, (None, 0.0, -3.0, float("nan"), 1.0)[k % 5]) for k in range(3000)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long, weight double")
    plain = sizes.drop("weight")
    found = [mixing.mix_copies(table, mixing.sampling_plan(table, weights=(3.0, 1.0))).select("doc_id", "copies").collect()
             for table in (sizes, plain)]
    assert sorted(found[0]) == sorted(found[1])
