import numpy as np
import pytest

from panelskill.llm import components, golay, simhash
from tests.llm.documents import documents, odd_documents, sentences


def test_every_word_is_within_three_bits_of_its_code_word():
    words = np.random.default_rng(0).integers(0, 1 << 23, 2000, dtype=np.uint32)
    remainders, errors = golay._tables()
    assert len(np.unique(errors)) == 2048
    assert np.bitwise_count(errors[remainders[words]]).max() <= 3
    assert not remainders[words ^ errors[remainders[words]]].any()


def test_values_within_four_bits_share_a_key():
    rng = np.random.default_rng(1)
    values = rng.integers(-(2**63), 2**63 - 1, 3000)
    changed = values.view(np.uint64).copy()
    for k in range(len(changed)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            changed[k] ^= np.uint64(1) << np.uint64(bit)
    keys = [set() for _ in values]
    for at, key in zip(*simhash.candidate_keys(values)):
        keys[at].add(int(key))
    met = np.zeros(len(values), bool)
    for at, key in zip(*simhash.candidate_keys(changed.view(np.int64))):
        met[at] |= int(key) in keys[at]
    assert met.all()


def brute_force_components(values: dict[int, int]) -> dict[int, int]:
    root = {node: node for node in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if root[b] < root[a] and ((values[a] ^ values[b]) & (2**64 - 1)).bit_count() <= 4:
                    root[a], changed = root[b], True
    return root


@pytest.mark.parametrize("clashing", [False, True])
def test_groups_equal_brute_force(spark, clashing):
    rows = odd_documents()
    base = sentences(70, 900)
    for k in range(12):  # a chain of near copies
        base = base.replace(base.split()[30 * k], "changed", 1)
        rows.append((1000 + k, base, "en", "a", 0))
    values = {doc_id: simhash.fingerprint((text or "").encode()) for doc_id, text, *_ in rows}
    want = brute_force_components(values)
    found = simhash.near_duplicate_groups(documents(spark, rows, clashing)).collect()
    assert {row["doc_id"]: row["component_id"] for row in found} == want
    assert all(row["fingerprint"] == f"{values[row['doc_id']] & (2**64 - 1):016x}" for row in found)
    kept = simhash.drop_near_duplicates(documents(spark, rows, clashing))
    assert {row["doc_id"] for row in kept.collect()} == set(want.values())


def test_links_hold_a_hot_key_together_without_all_its_pairs(spark):
    # 300 values within four bits of one another: one key holds them all.
    values = [int(a | b << 7) for a in (0, 1, 2, 4, 8, 16, 32, 64) for b in (0, *(1 << k for k in range(40)))]
    distinct = spark.createDataFrame([(value,) for value in values], "fingerprint long").repartition(4)
    links = simhash.fingerprint_links(distinct)
    roots = {row["node"]: row["root"] for row in components.connected_components(links).collect()}
    assert roots == dict.fromkeys(values, 0)
    assert links.count() < 9 * len(values)


def test_components_of_chains_stars_and_nothing(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 160)] + [(7, 7), (200, 201), (201, 200)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    want = dict.fromkeys(range(41), 0) | dict.fromkeys(range(100, 160), 100) | {200: 200, 201: 200}
    assert {row["node"]: row["root"] for row in found} == want and len(found) == len(want)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
    assert simhash.near_duplicate_groups(documents(spark, [])).count() == 0


def test_groups_without_an_id_or_with_a_shared_one_are_all_kept(spark):
    texts = [sentences(k, 60) for k in range(200, 206)]
    ids = [None, None, 7, 7, 0, 5]
    rows = [(doc_id, text, None, None, 0) for doc_id, text in zip(ids, texts)]
    rows += [(None, texts[0], None, None, 0), (None, texts[4], None, None, 0), (3, texts[5].upper(), None, None, 0)]
    kept = simhash.drop_near_duplicates(documents(spark, rows, clashing=True)).collect()
    want = [*zip(texts[:5], ids), (texts[5].upper(), 3)]
    assert sorted((row["text"], row["doc_id"] or -1) for row in kept) == sorted((text, doc_id or -1) for text, doc_id in want)


def test_fingerprints_of_a_large_key_are_compared_in_slices_with_the_same_groups(spark):
    rng = np.random.default_rng(5)
    # All share the low 23 bits, and so a key; every third differs from the one before in few bits.
    values = rng.integers(0, 2**40, 1500, dtype=np.int64) << 23 | 77
    for k in range(2, 1500, 3):
        values[k] = values[k - 1] ^ (1 << int(rng.integers(23, 43))) ^ (1 << int(rng.integers(43, 63)))
    values = np.unique(values)
    distinct = spark.createDataFrame([(int(value),) for value in values], "fingerprint long").repartition(5)
    want = {frozenset(pair) for pair in zip(*(values[at].tolist() for at in np.nonzero(
        np.triu(np.bitwise_count((values[:, None] ^ values[None]).view(np.uint64)) <= 4, 1))))}
    pairs = simhash._slice_pairs(distinct.selectExpr("1L as key", "fingerprint"), 200)
    assert pairs.groupBy("key").count().count() == 8 * 7 // 2
    groups = []
    for largest in (200, 10_000):
        links = simhash.fingerprint_links(distinct, largest=largest)
        assert {frozenset(row) for row in links.collect()} <= want
        groups.append({row["node"]: row["root"] for row in components.connected_components(links).collect()})
    assert groups[0] == groups[1]
    assert len(want) >= 499 and all(groups[0][a] == groups[0][b] for a, b in want)
