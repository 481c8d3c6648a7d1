import random

import pyarrow.parquet as pq
import pytest
from xxhash import xxh64_intdigest

from flagfall.llm import queries, simhash, tiles
from tests.llm.tables import sort_rows, table, collect_sorted_tuples


def fingerprint(text):
    words = (text or "").encode().lower().split()
    hashes = [
        xxh64_intdigest(b" ".join(words[i : i + 3]), 42)
        for i in range(max(len(words) - 2, bool(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_clusters(fingerprints, max_distance):
    """Return connected components, comparing all pairs and linking those within Hamming distance ``max_distance``."""
    clusters = []
    for value in set(fingerprints):
        linked_clusters = [
            cluster
            for cluster in clusters
            if any((value ^ member).bit_count() <= max_distance for member in cluster)
        ]
        clusters = [
            cluster for cluster in clusters if cluster not in linked_clusters
        ] + [{value}.union(*linked_clusters)]
    return clusters


def expected_rows(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    for cluster in brute_force_clusters([value for _, value in fingerprints], 3):
        members = [row for row in fingerprints if row[1] in cluster]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from ((doc_id, f"{value:016x}", min_doc_id) for doc_id, value in members)


@pytest.mark.parametrize(
    ("max_distance", "tile_rows"), [(3, 1024), (3, 2), (1, 1024), (4, 1024)]
)
def test_clusters_match_brute_force_regardless_of_tiling(
    spark, monkeypatch, max_distance, tile_rows
):
    monkeypatch.setattr(tiles, "TILE_ROWS", tile_rows)
    rng = random.Random(max_distance)
    fingerprints = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    for base_fingerprint in [
        *fingerprints,
        *[fingerprints[0]] * 60,
        *[fingerprints[2]] * 60,
    ]:
        bits = rng.choice([range(64), [0, 1, 2, 31, 32, 33, 63]])
        fingerprints.append(
            base_fingerprint
            ^ sum(1 << bit for bit in rng.sample(bits, max_distance + rng.randrange(2)))
        )
    signed_df = table(
        spark,
        [(value - (value >> 63 << 64),) for value in set(fingerprints)],
        "fingerprint long",
    )
    actual = {}
    for value, label in simhash.fingerprint_classes(signed_df, max_distance).collect():
        actual.setdefault(label, []).append(value % 2**64)
    expected = [
        cluster
        for cluster in brute_force_clusters(fingerprints, max_distance)
        if len(cluster) > 1
    ]
    assert sorted(map(sorted, actual.values())) == sorted(map(sorted, expected))


def test_handles_edge_case_rows(spark, either_join):
    long_text = " ".join(f"w{n}" for n in range(20_000))
    rows = [
        (None, "no id at all"),
        (None, "Two\x0bWORDS"),
        (1, None),
        (2, " \n"),
        (3, "two words"),
        (3, "two words"),
    ]
    rows += [
        (3, "É\xa0is not lowered"),
        (4, "é\xa0is not lowered"),
        (9, long_text),
        (8, f"{long_text} more"),
    ]
    docs_df = table(
        spark,
        [(*row, 5, 6) for row in rows],
        "doc_id long, text string, fingerprint int, doc_key int",
    )
    assert collect_sorted_tuples(simhash.near_duplicates(docs_df)) == sort_rows(
        expected_rows(rows)
    )
    assert collect_sorted_tuples(simhash.drop_near_duplicates(docs_df)) == [
        (*rows[n], 5, 6) for n in (0, 2, 4, 6, 7, 9)
    ]


def test_empty_input_returns_no_rows(spark):
    assert simhash.near_duplicates(table(spark, [])).count() == 0


def test_query_matches_brute_force(spark, small_tables):
    rows = [
        (doc["doc_id"], doc["text"])
        for doc in pq.read_table(f"{small_tables}/documents.parquet").to_pylist()
    ]
    assert collect_sorted_tuples(
        queries.simhash_classes(spark, small_tables)
    ) == sort_rows(expected_rows(rows))
