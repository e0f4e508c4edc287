"""The bucketed code paths meant for very large groups, forced on small input
and compared with direct computations."""

from __future__ import annotations

import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fraglens.functions.learners import fit_forest
from fraglens.operators.folds import stratified_folds
from fraglens.operators.quality import downsample_templates
from fraglens.operators.quantiles import interpolated_quantiles
from fraglens.plans import publish
from fraglens.sources import reads
from tests.rows import reads_df, record


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b"]), st.integers(-5, 30)), min_size=1, max_size=60))
def test_bucketed_quantiles_equal_numpy(spark, rows):
    df = spark.createDataFrame([(g, float(v)) for g, v in rows], "g string, v double")
    for per_bucket in (4, 1_000_000):
        got = {r["g"]: r for r in interpolated_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.75},
                                                         rows_per_bucket=per_bucket).collect()}
        for g in {g for g, _ in rows}:
            values = np.array([v for k, v in rows if k == g], dtype=float)
            for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.75)):
                assert got[g][name] == pytest.approx(np.quantile(values, p), rel=1e-12, abs=1e-12)
            assert got[g]["n"] == len(values)


def test_bucketed_folds_keep_the_laws(spark):
    samples = spark.createDataFrame([(f"case{i}", 1) for i in range(37)] + [(f"ctrl{i}", 0) for i in range(23)],
                                    "sample_id string, label int")
    folds = stratified_folds(samples, 5, 4, 42, rows_per_bucket=5).collect()
    for rep in range(4):
        rows = [r for r in folds if r["replicate"] == rep]
        assert sorted(r["sample_id"] for r in rows) == sorted(r["sample_id"] for r in samples.collect())
        sizes = [sum(1 for r in rows if r["fold"] == f) for f in range(5)]
        assert max(sizes) - min(sizes) <= 1
        for label in (0, 1):
            per = [sum(1 for r in rows if r["fold"] == f and r["label"] == label) for f in range(5)]
            assert max(per) - min(per) <= 1


@pytest.mark.parametrize("bits", [1, 3, 16])
def test_downsample_cut_bucket_ranking(spark, bits):
    # made-up templates: sample A has 40, sample B has 7, each with two mates
    rows = [record(sample=s, qname=f"{s}{i}", flag=f, tlen=t) for s, n in (("A", 40), ("B", 7))
            for i in range(n) for f, t in ((99, 150), (147, -150))]
    reads = reads_df(spark, rows)
    kept = downsample_templates(reads, max_templates=13, seed=5, bucket_bits=bits).collect()
    per = {}
    for r in kept:
        per.setdefault(r["sample_id"], set()).add(r["qname"])
    assert len(per["A"]) == 13 and len(per["B"]) == 7
    assert len(kept) == 2 * (13 + 7)
    # the choice is the 13 smallest seeded hashes: independent of the bucket width
    reference = {r["qname"] for r in downsample_templates(reads, 13, 5, 16).collect() if r["sample_id"] == "A"}
    assert per["A"] == reference


def test_approx_top_motifs_are_exact(spark):
    from fraglens.operators.motifs import approx_top_motifs
    rng = np.random.default_rng(11)
    alphabet = [a + b + c + "T" for a in "ACGT" for b in "ACGT" for c in "ACGT"]
    weights = rng.pareto(1.2, len(alphabet)) + 0.05
    picks = rng.choice(len(alphabet), size=3000, p=weights / weights.sum())
    # made-up reads whose first four bases follow a skewed motif distribution
    rows = [record(qname=f"q{i}", seq=alphabet[k] + "AAAA") for i, k in enumerate(picks)]
    reads = reads_df(spark, rows).repartition(6)
    eps = 0.0
    got = approx_top_motifs(reads, top_n=10).collect()
    totals = {m: int((picks == i).sum()) for i, m in enumerate(alphabet)}
    n = len(picks)
    exact = sorted(totals.values(), reverse=True)
    tenth = exact[9]
    assert len(got) == 10
    for r in got:
        t = totals[r["motif"]]
        assert t <= r["est_total"] <= t + eps * n
        assert t >= tenth - 2 * eps * n
    listed = {r["motif"] for r in got}
    assert all(m in listed for m, t in totals.items() if t >= tenth + 2 * eps * n)


def test_sample_without_fragments_is_summarised_but_not_in_the_matrix(spark):
    from fraglens.operators import matrix, methylation, positions
    rows = [record(sample="S1", qname="a", tags=["XM:Z:Zz"]), record(sample="S1", qname="b", tlen=-150),
            record(sample="S2", qname="c", flag=97, tags=["XM:Z:ZZ"])]
    reads = reads_df(spark, rows)
    sheet = spark.createDataFrame([("S1", "als", None, None, "x", 1), ("S2", "ctrl", None, None, "x", 2)],
                                  "Run string, disease_status string, age int, sex string, collection_site string, "
                                  "sheet_line bigint")
    meth = {r["sample_id"]: r for r in methylation.methylation_summary(reads).collect()}
    assert meth["S2"]["total_cpg"] == 0 and meth["S1"]["total_cpg"] == 2
    pos = {r["sample_id"]: r["total_fragments"] for r in positions.position_summary(reads).collect()}
    assert pos == {"S1": 1, "S2": 0}
    fm = matrix.build_feature_matrix(reads, sheet)
    assert {r["sample_id"] for r in fm.long.select("sample_id").distinct().collect()} == {"S1"}
    assert fm.features[:8] == matrix.INSERT_FEATURES and fm.features[-4:] == matrix.POSITION_FEATURES


def test_forest_needs_no_table_of_nodes_by_rows():
    random = np.random.default_rng(3)
    X = random.normal(size=(5000, 40))
    tracemalloc.start()
    fit_forest(X, X[:, 0] + X[:, 1] > 0, n_trees=2)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 20_000_000


def test_forest_orders_each_feature_once(monkeypatch):
    """The values of a feature are put in order once for all trees, however few of them are grown together."""
    X, sorted_columns, argsort = np.random.default_rng(3).normal(size=(300, 6)), [], np.argsort
    unique = np.unique
    monkeypatch.setattr(np, "argsort", lambda a, *args, **kw: (sorted_columns.append(np.shape(a)), argsort(a, *args, **kw))[1])
    monkeypatch.setattr(np, "unique", lambda a, *args, **kw: (sorted_columns.append(np.shape(a)), unique(a, *args, **kw))[1])
    fit_forest(X, X[:, 0] > 0, n_trees=5, max_cells=1)
    assert sorted_columns.count((300,)) == 6


def test_many_samples_are_listed_by_few_tasks(spark, tmp_path):
    """Records made up for the test, one for each of 40 alignment files."""
    line = "q\t99\tchr21\t5\t60\t4M\t=\t9\t8\tACGT\t*\tXM:Z:Z..."
    lines = spark.createDataFrame([(f"/bam/S{k}.bam", line) for k in range(40)], "file_path string, line string")
    context = spark.sparkContext
    context.setJobGroup("landing", "landing")
    landed = reads.land_sam_lines(lines, str(tmp_path / "reads"))
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("landing") for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(stage.numTasks for stage in stages) <= 4 * context.defaultParallelism
    assert landed.count() == 40 and landed.first().tags == ["XM:Z:Z..."]


def test_small_files_are_written_by_many_tasks(spark, tmp_path):
    """Each sample has one file of each kind, and no task is left with all of them."""
    reads = reads_df(spark, [record(sample=f"S{k}", qname=f"q{k}") for k in range(40)])
    publish.publish_samples(spark, reads, str(tmp_path))
    for kind in publish.KINDS:
        files = [f.name for f in (tmp_path / kind).glob("*/part-*")]
        assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 4
