"""Test SimHash connected components against an all-pairs fingerprint comparison."""

from itertools import combinations

import numpy as np
import pytest

from tallygate.llm.simhash import (
    covering_masks,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import assert_adds_columns, simhash_components, compute_simhash
from tests.support import rows


def min_id_per_component(documents, components):
    ids_by_component = {component: [] for _, component in components}
    for document, (_, component) in zip(documents, components):
        ids_by_component[component] += (
            [] if document.doc_id is None else [document.doc_id]
        )
    return {
        component: min(ids, default=None) for component, ids in ids_by_component.items()
    }


@pytest.mark.parametrize("distance", [0, 1, 3, 4])
def test_masks_cover_all_differences_within_hamming_distance(distance):
    bits = [1 << bit for bit in range(64)]
    differences = np.fromiter(map(sum, combinations(bits, distance)), np.uint64)
    for mask in covering_masks(distance):
        assert mask.bit_count() >= 32
        differences = differences[differences & np.uint64(mask) != 0]
    assert len(differences) == 0


@pytest.mark.parametrize("block_size", [1024, 2])
def test_components_match_all_pairs_comparison(docs, documents, block_size):
    components = simhash_components(documents)
    assert max(len(component) for _, component in components) > 5
    min_ids = min_id_per_component(documents, components)
    expected = [
        ((fingerprint + 2**63) % 2**64 - 2**63, min_ids[component])
        for fingerprint, component in components
    ]
    result_df = find_near_duplicates(docs, block_size=block_size)
    assert_adds_columns(result_df, documents, ["fingerprint", "component_id"], expected)


def test_drop_near_duplicates_keeps_one_row_per_component(docs, documents):
    components = simhash_components(documents)
    component_by_fingerprint = dict(components)
    deduped_df = drop_near_duplicates(docs)
    actual = [
        (component_by_fingerprint[compute_simhash(row.text)], row.doc_id)
        for row in rows(deduped_df)
    ]
    assert deduped_df.columns == docs.columns
    assert dict(actual) == min_id_per_component(documents, components)
    assert len(actual) == len(dict(actual))
