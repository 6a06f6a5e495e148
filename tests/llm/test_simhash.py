import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from matchform.llm import jobs
from matchform.llm.simhash import (
    drop_near_duplicates,
    near_duplicate_groups,
    find_near_duplicate_edges,
)
from tests.llm.corpus import (
    collect_multiset,
    documents,
    lowercase_ascii,
    odd_documents,
    generate_text,
    read_sample_table,
    spaced_words,
    windows,
)


def reference_fingerprint(text):
    words = spaced_words(lowercase_ascii(text))
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
        for shingle in windows(words, min(3, len(words)))
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (np.array(hashes, np.uint64) >> bit & 1).sum() > len(hashes)
    )


def reference_connected_components(nodes, has_edge):
    components = []
    for node in set(nodes):
        adjacent = [
            component
            for component in components
            if any(has_edge(node, other) for other in component)
        ]
        components = [
            component for component in components if component not in adjacent
        ] + [frozenset([node]).union(*adjacent)]
    return {node: component for component in components for node in component}


def reference_simhash_clusters(pairs):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in pairs]
    components = reference_connected_components(
        [fp for _, fp in fingerprints], lambda a, b: (a ^ b).bit_count() <= 2
    )

    def get_min_doc_id(component):
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in component and doc_id is not None
            ),
            default=None,
        )

    return [(doc_id, fp, get_min_doc_id(components[fp])) for doc_id, fp in fingerprints]


@pytest.fixture(scope="module")
def with_copies():
    rng = random.Random(0)
    words = generate_text(1_500, 0).split()
    near_duplicates = []
    for doc_id in rng.sample(range(60), 60):
        words[rng.randrange(len(words))] = "edit"
        near_duplicates.append((doc_id, " ".join(words)))
    return [
        *odd_documents(),
        *near_duplicates,
        *(
            (doc_id, "Two  WORDS" if doc_id % 2 else "two words")
            for doc_id in range(100, 150)
        ),
    ]


def test_groups_match_all_pairs_reference(spark, with_copies):
    groups = near_duplicate_groups(
        documents(spark, with_copies, clashing=True)
    ).collect()
    expected = reference_simhash_clusters(with_copies)
    assert (
        len({fp for _, fp, _ in expected})
        > len({component_id for *_, component_id in expected}) + 10
    )
    assert Counter(
        (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in groups
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark, with_copies):
    docs_df = documents(spark, with_copies, clashing=True)
    deduped_df = drop_near_duplicates(docs_df)
    expected = {
        pair
        for pair, (doc_id, _, component_id) in zip(
            with_copies, reference_simhash_clusters(with_copies)
        )
        if doc_id == component_id
    }
    assert deduped_df.columns == docs_df.columns and collect_multiset(
        deduped_df, "doc_id", "text"
    ) == Counter(expected)


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_edges_yield_same_connected_components_as_all_pairs(spark, distance):
    rng = random.Random(distance)
    fingerprints = [
        sum(1 << bit for bit in (*range(11), 63) if rng.random() < 0.5)
        for _ in range(200 >> distance)
    ]
    signed_df = spark.createDataFrame(
        [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )
    edges = {
        frozenset(fp % 2**64 for fp in row)
        for row in find_near_duplicate_edges(signed_df, distance).collect()
    }
    expected = reference_connected_components(
        fingerprints, lambda a, b: (a ^ b).bit_count() <= distance
    )
    assert (
        reference_connected_components(
            fingerprints, lambda *pair: frozenset(pair) in edges
        )
        == expected
    )


def test_near_duplicate_report_matches_reference(spark, small_dir):
    expected = reference_simhash_clusters(
        read_sample_table(small_dir, "documents", "doc_id", "text")
    )
    report_df = jobs.near_duplicate_report(spark, small_dir)
    assert collect_multiset(report_df) == Counter(
        (doc_id, f"{fp:016x}", component_id) for doc_id, fp, component_id in expected
    )


def test_handles_empty_input(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
