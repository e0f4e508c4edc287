"""Feature jobs against their reference SQL, on two scales and the odd-rows copy."""

from __future__ import annotations

import os

import pytest

from fraglens.plans import features, sql_features
from tests.compare import assert_same_rows, rows_of_duck, rows_of_spark
from tests.conftest import data_dir, duck

CASES = {
    "proper_pairs": features.proper_pairs,
    "insert_size_extraction": features.insert_size_extraction,
    "insert_size_stats": features.insert_size_stats,
    "fragment_coordinates": features.fragment_coordinates,
    "methylation_tags": features.methylation_tags,
    "read_methylation_calls": features.read_methylation_calls,
    "methylation_summary": features.methylation_summary,
    "end_motif_counts": features.end_motif_counts,
    "ranked_motifs": features.ranked_motifs,
    "fragment_length_histogram": features.fragment_length_histogram,
    "position_bins": features.position_bins,
    "position_summary": features.position_summary,
    "motif_totals": features.motif_totals,
    "distinct_motifs": features.distinct_motifs,
    "top_motifs": features.top_motifs,
    "motif_feature_matrix": features.motif_feature_matrix,
    "fragment_feature_matrix": features.fragment_feature_matrix,
    "sample_sheet_load": features.sample_sheet_load,
    "sample_sheet_conflicts": features.sample_sheet_conflicts,
    "sample_id_from_path": features.sample_id_from_path,
    "sample_labels": features.sample_labels,
    "dataset_profile": features.dataset_profile,
    "feature_family": features.feature_family,
    "feature_set_projection": features.feature_set_projection,
    "standardize_features": features.standardize_features,
    "bam_ingest": features.bam_ingest,
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    path = data_dir(folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    actual = rows_of_spark(CASES[name](spark, path))
    expected = rows_of_duck(duck(path), sql_features.ORACLES[name])
    assert_same_rows(actual, expected)
