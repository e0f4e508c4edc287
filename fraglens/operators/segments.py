"""Copy-number profiles: stretches of a chromosome where a sample has more or fewer fragments than the controls."""

from __future__ import annotations

from math import log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import BIN_SIZE, bin_of, is_fragment
from fraglens.session import persist_table, ship_package

TIE = 1e-9


def contig_bins(reads: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """(sample_id, rname, bin, share): fragment starts per contig and bin over all fragments of the sample."""
    counts = persist_table(reads.filter(is_fragment()).groupBy("sample_id", "rname", bin_of(F.col("pos"), bin_size).alias("bin"))
                           .agg(F.count(F.lit(1)).alias("n")), "contig_bins")
    totals = counts.groupBy("sample_id").agg(F.sum("n").alias("total"))
    return counts.join(totals, "sample_id").select("sample_id", "rname", "bin", (F.col("n") / F.col("total")).alias("share"))


def cut_points(ratios: np.ndarray) -> list[int]:
    """Where the segments of a row of ratios start, so that squared deviations and the penalty are smallest together.

    Each segment costs 2 v ln(n), v being half the mean squared difference of neighbours. Of equal costs the
    fewest segments win, then earlier cuts.
    """
    n = len(ratios)
    penalty = 2 * log(n) * (np.mean(np.diff(ratios) ** 2) / 2 if n > 1 else 0.0)
    # sums from the middle of the values keep differences of large sums exact enough
    centred = ratios - ratios.mean()
    total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred ** 2))
    slack = TIE * (squares[-1] + penalty) + 1e-300
    best: list[tuple[float, list[int]]] = [(0.0, [])]
    for end in range(1, n + 1):
        start = np.arange(end)
        spread = np.maximum(squares[end] - squares[:end] - (total[end] - total[:end]) ** 2 / (end - start), 0)
        cost = np.array([b[0] for b in best]) + spread + penalty
        equal = np.flatnonzero(cost <= cost.min() + slack)
        cuts = min(([*best[k][1], int(k)] for k in equal), key=lambda c: (len(c), c))
        best.append((float(cost[cuts[-1]]), cuts))
    return best[n][1]


def copy_number_segments(reads: DataFrame, cohorts: DataFrame, bin_size: int = BIN_SIZE) -> DataFrame:
    """(sample_id, rname, start_bin, end_bin, n_bins, ratio) of every sample with a fragment.

    ``cohorts`` has ``sample_id`` and ``cohort``. A sample's share in each bin is divided by the mean share of the
    controls ('ctrl'); bins where no control has a fragment are left out. Each contig's ratios are then cut into segments of
    like neighbours. The reference holds one row per bin of the genome and is all that reaches the driver; each
    group holds one sample's bins.
    """
    ship_package(reads.sparkSession)
    shares = persist_table(contig_bins(reads, bin_size), "bin_shares")
    controls = cohorts.where("cohort = 'ctrl'").select("sample_id").distinct()
    held = shares.join(controls, "sample_id", "left_semi")
    number = held.select("sample_id").distinct().count()
    reference = held.groupBy("rname", "bin").agg((F.sum("share") / F.lit(max(number, 1))).alias("usual")).orderBy("rname", "bin").toPandas()

    def cut(bins: pd.DataFrame) -> pd.DataFrame:
        found = reference.merge(bins, "left", ["rname", "bin"])
        found["ratio"] = found["share"].fillna(0.0) / found["usual"]
        out = []
        for rname, part in found.groupby("rname", sort=False):
            ratio, place = part["ratio"].to_numpy(), part["bin"].to_numpy()
            starts = cut_points(ratio)
            for start, end in zip(starts, [*starts[1:], len(ratio)]):
                out.append((bins["sample_id"].iloc[0], rname, place[start], place[end - 1], end - start, ratio[start:end].mean()))
        return pd.DataFrame(out, columns=["sample_id", "rname", "start_bin", "end_bin", "n_bins", "ratio"])
    return shares.groupBy("sample_id").applyInPandas(cut, "sample_id string, rname string, start_bin long, end_bin long, n_bins long, ratio double")
