"""Permutation test of many features at once: how often shuffled labels set the cohorts apart as much as the real ones."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.cohort import two_sample_ttest
from fraglens.session import persist_table, ship_package

SHUFFLES = 10_000
SHUFFLES_AT_ONCE = 500
SAMPLES_AT_ONCE = 1 << 13
ROUNDING = 1e-9


def absolute_t(count: np.ndarray, total: np.ndarray, squares: np.ndarray, all_count: np.ndarray, all_total: np.ndarray, all_squares: np.ndarray) -> np.ndarray:
    """Size of Student's t with pooled variance, from the sums of one group and of both; 0 where it is undefined."""
    others = all_count - count
    with np.errstate(divide="ignore", invalid="ignore"):
        within = squares - total ** 2 / count + all_squares - squares - (all_total - total) ** 2 / others
        variance = within / (all_count - 2)
        t = np.abs((all_total - total) / others - total / count) / np.sqrt(variance * (1 / count + 1 / others))
    return np.where((count >= 2) & (others >= 2) & (variance > 1e-12 * all_squares / all_count), t, 0.0)


def permutation_test(values: DataFrame, shuffles: int = SHUFFLES, seed: int = 42, samples_at_once: int = SAMPLES_AT_ONCE) -> DataFrame:
    """(feature, t, p, p_adjusted) for every feature of ``values`` (sample_id, feature, cohort 'als' or 'ctrl', value).

    The cohorts keep their sizes in each shuffle, and one shuffle serves all features. ``p`` is the share of shuffles in which
    the feature's t is at least as large as the real one, ``p_adjusted`` the share in which any feature's is. Both are null
    where t is.

    Samples are dealt to chunks. How many cases a chunk gets in a shuffle is drawn for all chunks together, and who they
    are inside the chunk, so every relabelling is equally likely and no task holds more than a chunk. Tasks send sums, not samples.
    """
    spark = values.sparkSession
    ship_package(spark)
    known = values.where("value is not null and not isnan(value)")
    scale = known.groupBy("feature").agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("sd"))
    names = [r["feature"] for r in values.select("feature").distinct().orderBy("feature").collect()]
    order = spark.createDataFrame(list(enumerate(names)), "place int, feature string")
    scaled = (values.join(F.broadcast(scale), "feature", "left").join(F.broadcast(order), "feature")
              .withColumn("z", F.when(~F.isnan("value") & (F.col("sd") > 0), (F.col("value") - F.col("mean")) / F.col("sd"))))
    # one row per sample, with its features in a fixed order
    rows = scaled.groupBy("sample_id").agg(F.max(F.expr("cohort = 'als'")).alias("case"), F.map_from_entries(F.collect_list(F.struct("place", "z"))).alias("z"))
    chunks = -(-max(rows.count(), 1) // samples_at_once)
    rows = persist_table(rows.withColumn("chunk", F.expr(f"cast(pmod(xxhash64(sample_id), {chunks}) as int)")), "permuted_samples")
    sizes = {r["chunk"]: (r["n"], r["cases"]) for r in rows.groupBy("chunk").agg(F.count("*").alias("n"), F.count_if("case").alias("cases")).collect()}
    places, width = sorted(sizes), len(names)
    number, cases = np.array([sizes[c][0] for c in places], np.int64), sum(sizes[c][1] for c in places)

    def add_up(samples: pd.DataFrame) -> pd.DataFrame:
        """Counts, sums and squares over the cases of one chunk, for the shuffles of one block; shuffle -1 is the real labelling, -2 all samples."""
        samples = samples.sort_values("sample_id")
        block, chunk = int(samples["block"].iloc[0]), places.index(samples["chunk"].iloc[0])
        z = np.array([[np.nan if (v := row.get(k)) is None else v for k in range(width)] for row in map(dict, samples["z"])])
        sums = np.hstack([~np.isnan(z), np.nan_to_num(z), np.nan_to_num(z) ** 2]).astype(float)
        chosen, turns = [], list(range(block * SHUFFLES_AT_ONCE, min((block + 1) * SHUFFLES_AT_ONCE, shuffles)))
        for turn in turns:
            share = np.random.default_rng([seed, turn]).multivariate_hypergeometric(number, cases, method="marginals")[chunk]
            picked = np.zeros(len(sums), bool)
            picked[np.random.default_rng([seed, turn, chunk]).permutation(len(sums))[:share]] = True
            chosen.append(picked)
        if not block:
            turns, chosen = [-2, -1, *turns], [np.ones(len(sums), bool), samples["case"].to_numpy(bool), *chosen]
        return pd.DataFrame({"turn": turns, "sums": list(np.array(chosen, float) @ sums)})
    blocks = F.explode(F.sequence(F.lit(0), F.lit(-(-shuffles // SHUFFLES_AT_ONCE) - 1)))
    parts = rows.withColumn("block", blocks).groupBy("block", "chunk").applyInPandas(add_up, "turn int, sums array<double>")
    if chunks > 1:
        parts = parts.select("turn", F.posexplode("sums").alias("at", "x")).groupBy("turn", "at").agg(F.sum("x").alias("x")).groupBy("turn").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("at", "x"))), lambda s: s["x"]).alias("sums"))
    parts = persist_table(parts, "shuffle_sums")
    real = {r["turn"]: np.array(r["sums"]) for r in parts.where("turn < 0").collect()}
    if not real:
        return spark.createDataFrame([], "feature string, t double, p double, p_adjusted double")
    everything = real[-2].reshape(3, -1)
    seen = absolute_t(*real[-1].reshape(3, -1), *everything)

    def reached(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            t = absolute_t(*np.stack(batch["sums"].to_numpy()).reshape(len(batch), 3, -1).transpose(1, 0, 2), *everything)
            least = seen * (1 - ROUNDING) - ROUNDING * (seen > 0)
            yield pd.DataFrame({"place": range(width), "alone": (t >= least).sum(axis=0), "any": (t.max(axis=1)[:, None] >= least).sum(axis=0)})
    counts = parts.where("turn >= 0").mapInPandas(reached, "place int, alone long, any long").groupBy("place").agg(F.sum("alone").alias("alone"), F.sum("any").alias("any"))
    share = lambda c: F.when(F.col("t").isNotNull(), F.col(c) / shuffles)
    return (order.join(two_sample_ttest(known).select("feature", "t"), "feature", "left").join(counts, "place")
            .select("feature", "t", share("alone").alias("p"), share("any").alias("p_adjusted")))
