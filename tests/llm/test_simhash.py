import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql import functions as F

from tests.llm.corpus import documents, random_text, replace_random_words
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tables import create_df, read_table_rows
from tillworks.llm.popcount_grid import embed, grid_masks, find_spanning_edges
from tillworks.llm.queries import near_duplicates
from tillworks.llm.simhash import drop_near_duplicates, near_duplicate_groups


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def reference_component_ids(vertices, edges):
    components = {vertex: {vertex} for vertex in vertices}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {vertex: min(members) for vertex, members in components.items()}


def reference_groups(fingerprints, max_distance=3):
    is_near_duplicate = (
        lambda a, b: ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count()
        <= max_distance
    )
    return reference_component_ids(
        fingerprints,
        (pair for pair in combinations(fingerprints, 2) if is_near_duplicate(*pair)),
    )


def clustered_fingerprints():
    rng = random.Random(1)
    fingerprints = {0, 2**64 - 1}
    for _ in range(15):
        cluster = [rng.getrandbits(64)]
        for _ in range(25):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(cluster)
    return [value - 2**63 for value in fingerprints]


def test_groups_match_all_pairs_reference_on_sample_data(spark, sample_dir):
    rows = read_table_rows(sample_dir("sf0.01"), "documents")
    fingerprints = {row["doc_id"]: plain_fingerprint(row["text"]) for row in rows}
    groups = reference_groups(fingerprints)
    assert len(set(groups.values())) < len(fingerprints)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(near_duplicates(spark, sample_dir("sf0.01")), expected)


def test_chain_of_small_edits_is_grouped_transitively(spark):
    rng = random.Random(4)
    texts = [random_text(rng, 600)]
    for _ in range(80):
        texts.append(replace_random_words(rng, texts[-1], 1))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_groups(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[group_id]).bit_count() > 3
        for doc_id, group_id in groups.items()
    )
    result_df = near_duplicate_groups(documents(spark, list(enumerate(texts))))
    assert_same_rows(result_df.drop("fingerprint"), list(groups.items()))


@pytest.mark.parametrize(
    "distance, segment_bits, block_points",
    [(3, 2, 1024), (3, 2, 3), (4, 8, 5), (1, 4, 1024)],
)
def test_spanning_edges_preserve_connected_components(
    spark, tiny_batches, distance, segment_bits, block_points
):
    fingerprints = clustered_fingerprints()
    df = create_df(spark, "fingerprint BIGINT", [(value,) for value in fingerprints])
    edges = collect_rows(find_spanning_edges(df, distance, segment_bits, block_points))
    assert reference_component_ids(fingerprints, edges) == reference_groups(
        dict(zip(fingerprints, fingerprints)), distance
    )


def test_embed_encodes_segment_popcounts(spark):
    df = create_df(
        spark, "value BIGINT", [(value,) for value in clustered_fingerprints()]
    )
    for value, point in collect_rows(df.select("value", embed(F.col("value"), 4))):
        for shift in range(0, 64, 4):
            assert point >> shift & 15 == 2 ** (value >> shift & 15).bit_count() - 1


@pytest.mark.parametrize("n_points", [0, 10**7, 10**11])
def test_any_three_axes_are_excluded_by_some_grid_mask(n_points):
    masks = grid_masks(n_points, 3)
    assert len(masks) < 100
    for axes in combinations(range(0, 64, 2), 3):
        assert any(not mask & sum(3 << shift for shift in axes) for mask in masks)


def test_edge_case_fingerprints_match_reference(spark, no_broadcasts):
    rng = random.Random(2)
    long_text = random_text(rng, 60_000)
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one",
        "É a",
        "é\va",
        "a b",
        long_text,
        replace_random_words(rng, long_text, 5),
    ]
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    groups = reference_groups(fingerprints)
    actual = collect_rows(
        near_duplicate_groups(documents(spark, list(enumerate(texts))))
    )
    assert groups[2] == 0 and groups[9] == 8
    assert {
        (doc_id, value % 2**64, group_id) for doc_id, value, group_id in actual
    } == {(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in fingerprints}


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rng = random.Random(3)
    a, b, c, d = (random_text(rng, 3000) for _ in range(4))
    expected = [(1, a, "x", 1), (5, b, "x", 1), (None, c, "y", 2), (9, d, None, None)]
    duplicates = [
        (2, replace_random_words(rng, a, 1), "x", 1),
        (5, b, "x", 1),
        (None, b, "z", 3),
        (9, a, "z", 3),
    ]
    docs_df = documents(spark, expected + duplicates, ", verdict STRING, row INT")
    assert_same_rows(drop_near_duplicates(docs_df), expected)
