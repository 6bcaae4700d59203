"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
from collections import defaultdict
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from rowtide.llm.components import connected_components
from rowtide.llm.hamming import find_near_pairs, variant_masks
from rowtide.llm.queries import near_duplicate_report
from rowtide.llm.scratch import scratch_tables
from rowtide.llm.simhash import drop_near_duplicates, fingerprint, near_copies
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    cluster_fingerprints,
    collect_ids_and_texts,
    generate_text,
    find_connected_components,
    simhash,
)
from tests.support.compare import assert_same_rows

UINT64_MASK = 2**64 - 1

ROWS = [
    *EDGE_CASE_DOCUMENTS,
    (8, "two shingles that tie"),
    (9, "TWO\tShingles  that\r\ntie"),
    *[(100 + i, f"{generate_text(1, 150)} ending{i}") for i in range(40)],
    *[(200 + i, generate_text(2)) for i in range(100)],
    *[(300 + i, generate_text(300 + i)) for i in range(10)],
]


@pytest.fixture(scope="module")
def components():
    """Return the ``(doc_id, fingerprint)`` rows and minimum ID of each expected component."""
    fingerprints = [simhash(text) for _, text in ROWS]
    roots = cluster_fingerprints(fingerprints)
    members = defaultdict(list)
    for (doc_id, _), value in zip(ROWS, fingerprints):
        members[roots[value]].append((doc_id, value))
    assert any(len({value for _, value in rows}) > 3 for rows in members.values())
    return [
        (rows, min({i for i, _ in rows} - {None}, default=None))
        for rows in members.values()
    ]


def test_reports_component_for_each_row(docs, components):
    report = [
        (a, b & UINT64_MASK, c, d) for a, b, c, d in near_copies(docs(ROWS)).collect()
    ]
    expected = [
        (*row, min_id, len(rows)) for rows, min_id in components for row in rows
    ]
    assert_same_rows(report, expected)


def test_keeps_one_complete_row_per_component(docs, components, as_if_large):
    deduplicated = collect_ids_and_texts(drop_near_duplicates(docs(ROWS)), docs(ROWS))
    assert set(deduplicated) <= set(ROWS)
    assert_same_rows(
        [(doc_id,) for doc_id, _ in deduplicated],
        [(min_id,) for _, min_id in components],
    )


@pytest.mark.parametrize("shingle_words", [1, 5])
def test_fingerprint_supports_custom_shingle_size(docs, shingle_words):
    texts = ["", "a b", "a b c d e", generate_text(3)]
    rows = (
        docs(enumerate(texts))
        .select("text", fingerprint("text", shingle_words))
        .collect()
    )
    assert all(
        value & UINT64_MASK == simhash(text, shingle_words) for text, value in rows
    )


@pytest.mark.parametrize("distance", range(4))
def test_variant_masks_cover_all_bit_flips_within_distance(frame, distance):
    masks_df = frame([(0,), (0x0F0F_0F0F_F0F0_F0F0,), (~0b101111,)], "mask long")
    for mask, variants in masks_df.select(
        "mask", variant_masks(F.col("mask"), distance)
    ).collect():
        assert all(variant & mask == mask != variant for variant in variants)
        unmasked_bits = [1 << bit for bit in range(64) if not mask >> bit & 1]
        for flipped_bits in combinations(unmasked_bits, distance):
            assert not all(variant & sum(flipped_bits) for variant in variants)


@pytest.mark.parametrize("distance, max_bucket", [(0, 256), (1, 256), (2, 16), (3, 64)])
def test_finds_all_pairs_in_dense_cluster(spark, frame, distance, max_bucket):
    rng = random.Random(distance)
    varying_bits = [-(2**63), *(1 << bit for bit in (0, 1, 3, 5, 7, 9, 22, 31, 45, 62))]
    values = {
        0x1234_5678_9ABC ^ sum(rng.sample(varying_bits, rng.randint(0, 6)))
        for _ in range(500)
    }
    values |= {rng.getrandbits(63) for _ in range(50)}
    pairs = combinations(sorted(values), 2)
    expected = {
        (a, b) for a, b in pairs if ((a ^ b) & UINT64_MASK).bit_count() <= distance
    }
    with scratch_tables(spark, "pairs") as store:
        fingerprints_df = frame([(value,) for value in values], "fingerprint long")
        actual = find_near_pairs(fingerprints_df, distance, store, max_bucket).collect()
    assert set(map(tuple, actual)) == expected


def test_connected_components_of_chain_star_and_cycle(spark, frame):
    chain = random.Random(0).sample(range(-20, 20), 40)
    edges = [*pairwise(chain), *[(500, 100 + i) for i in range(200)]]
    edges += [(50, 51), (51, 52), (52, 50), (51, 50)]
    with scratch_tables(spark, "components") as store:
        actual_df = connected_components(
            frame([*edges, (77, 77)], "a long, b long"), store
        )
        assert_same_rows(
            actual_df,
            find_connected_components(
                {node for edge in edges for node in edge}, edges
            ).items(),
        )


@pytest.mark.parametrize(
    "ids, survivor", [((5, 5, 9), 5), ((None, 7, 3), 3), ((None,) * 3, None)]
)
def test_keeps_one_row_when_near_duplicates_have_tied_or_null_ids(docs, ids, survivor):
    original = " ".join(f"word{n}" for n in range(100))
    variants = {
        simhash(text): text for text in (f"{original} end{n}" for n in range(100))
    }
    near_duplicates = [
        t
        for value, t in variants.items()
        if 0 < (value ^ simhash(original)).bit_count() <= 2
    ]
    input_df = docs(zip(ids, [original, *near_duplicates[:2]], strict=True))
    assert [row.doc_id for row in drop_near_duplicates(input_df).collect()] == [
        survivor
    ]


def test_empty_input_returns_no_rows(docs):
    assert (
        near_copies(docs([])).collect()
        == drop_near_duplicates(docs([])).collect()
        == []
    )


def test_rejects_unsupported_distance(frame):
    with pytest.raises(ValueError, match="distance"):
        find_near_pairs(frame([], "fingerprint long"), 9, store=None)


def test_near_duplicate_report_matches_brute_force(spark, sample_dir, sample):
    fingerprints = {
        doc_id: simhash(text) for doc_id, text in sample("documents", "doc_id", "text")
    }
    roots = cluster_fingerprints(list(fingerprints.values()))
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(i for i in fingerprints if roots[fingerprints[i]] == roots[value]),
        )
        for doc_id, value in fingerprints.items()
    ]
    assert_same_rows(
        near_duplicate_report(spark, sample_dir).drop("component_size"), expected
    )
