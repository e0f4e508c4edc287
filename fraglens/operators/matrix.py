"""The labelled per-sample feature matrix and its derived views.

The matrix is kept in long form, (sample_id, feature, value, disease_status),
so that every per-feature statistic is a plain grouped aggregation. The wide
form (one column per feature) is produced last, with an explicit, bounded
column list, for publishing and for model fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import (
    CALL_LETTERS, MOTIF_K, bin_of, count_char, end_side, feature_family, is_fragment, is_proper, label_of,
    region_of, strict_cohort, xm_values,
)
from fraglens.operators import insert_sizes, methylation, motifs, positions
from fraglens.session import fresh_subdir, persist_table
from fraglens.sources.sheet import latest_sheet

# Feature columns of each block, in matrix order (the motif block is data-driven).
INSERT_FEATURES = ["mean", "median", "stddev", "min", "max", "q25", "q75", "n_fragments"]
METHYLATION_FEATURES = ["cpg_meth_rate", "chg_meth_rate", "chh_meth_rate", "overall_meth_rate",
                        "total_cpg", "total_chg", "total_chh", "n_reads"]
POSITION_FEATURES = ["region1_count", "region2_count", "region3_count", "total_fragments"]
REGION_FEATURES = ["region1_count", "region2_count", "region3_count"]

# The eleven feature sets compared by the study, in order, as unions of groups:
# I insert statistics, Mo end motifs, Me methylation, P region counts.
FEATURE_SETS = [
    (1, "Insert Size Only", ["I"]),
    (2, "Motifs Only", ["Mo"]),
    (3, "Methylation Only", ["Me"]),
    (4, "Positions Only", ["P"]),
    (5, "Insert + Motifs", ["I", "Mo"]),
    (6, "Insert + Methylation", ["I", "Me"]),
    (7, "Insert + Positions", ["I", "P"]),
    (8, "Motifs + Methylation", ["Mo", "Me"]),
    (9, "Insert + Motifs + Methylation", ["I", "Mo", "Me"]),
    (10, "All Features (No Positions)", ["I", "Mo", "Me"]),
    (11, "All Features (With Positions)", ["I", "Mo", "Me", "P"]),
]


@dataclass
class FeatureMatrix:
    """The matrix in long form plus what is needed to lay it out wide."""
    long: DataFrame          # sample_id, feature, value, disease_status
    features: list[str]      # all feature names in matrix order
    motif_features: list[str]
    blocks: dict             # block name -> per-sample DataFrame

    def wide(self) -> DataFrame:
        """sample_id, every feature in matrix order, disease_status."""
        return wide_matrix(self.long, self.features)


def sample_labels(reads: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """Per sequenced sample: status as typed, sheet presence, model label, cohort."""
    samples = reads.select("sample_id").distinct()
    sheet = latest_sheet(sheet_lines).select(F.col("Run").alias("sample_id"), "disease_status",
                                             F.lit(True).alias("_in_sheet"))
    joined = samples.join(sheet, "sample_id", "left")
    status = F.col("disease_status")
    return joined.select("sample_id", status,
                         F.coalesce(F.col("_in_sheet"), F.lit(False)).alias("in_sheet"),
                         label_of(status).alias("label"),
                         strict_cohort(status).alias("cohort"))


def sample_status(sheet_lines: DataFrame) -> DataFrame:
    """(sample_id, disease_status) from the latest sheet line of each Run."""
    return latest_sheet(sheet_lines).select(F.col("Run").alias("sample_id"), "disease_status")


@dataclass
class SampleAggregates:
    """Additive per-sample aggregates of the reads, enough to rebuild every feature.

    Two sets of reads are merged by adding their aggregates, so new records
    can be folded into stored aggregates without reading old records again.
    """
    lengths: DataFrame   # sample_id, insert_size, n
    calls: DataFrame     # sample_id, six call sums, n_tags (every sample of the reads)
    motifs: DataFrame    # sample_id, side, motif, n
    regions: DataFrame   # sample_id, region1_count..total_fragments (every sample of the reads)
    bins: DataFrame      # sample_id, bin, n (fragment starts per 1 Mb bin)

    def merge(self, other: "SampleAggregates") -> "SampleAggregates":
        def add(a, b, keys):
            values = [c for c in a.columns if c not in keys]
            return a.unionByName(b).groupBy(*keys).agg(*[F.sum(c).alias(c) for c in values])
        return SampleAggregates(
            lengths=add(self.lengths, other.lengths, ["sample_id", "insert_size"]),
            calls=add(self.calls, other.calls, ["sample_id"]),
            motifs=add(self.motifs, other.motifs, ["sample_id", "side", "motif"]),
            regions=add(self.regions, other.regions, ["sample_id"]),
            bins=add(self.bins, other.bins, ["sample_id", "bin"]),
        )

    def tables(self) -> dict:
        return {"lengths": self.lengths, "calls": self.calls, "motifs": self.motifs, "regions": self.regions,
                "bins": self.bins}


def scan_aggregates(reads: DataFrame, path: str) -> SampleAggregates:
    """All aggregate tables from a single scan and a single shuffle.

    Each record is keyed four ways with GROUPING SETS: by sample (call sums,
    region counts), by (sample, fragment length), by (sample, side, motif)
    and by (sample, 1 Mb bin). Spark expands each record into four rows inside the scan stage
    and combines them map-side before the shuffle, so the shuffle carries
    one row per group and task. The combined result is written once under
    ``path`` and split by grouping id.
    """
    spark = reads.sparkSession
    proper, frag = is_proper(), is_fragment()
    # the joined call string gets its own projection, so it is built once per record
    staged = reads.select("sample_id", "flag", "tlen", "pos", "seq", xm_values().alias("_xm")).select(
        "sample_id", "flag", "tlen", "pos", "seq", F.array_join("_xm", "").alias("_calls"), F.size("_xm").alias("_n"))
    calls = F.col("_calls")
    side = F.when(proper & (F.col("tlen") != 0) & (F.length("seq") >= MOTIF_K), end_side())
    keyed = staged.select(
        "sample_id",
        F.when(frag, F.col("tlen")).alias("insert_size"),
        side.alias("side"),
        F.when(side.isNotNull(), F.substring("seq", 1, MOTIF_K)).alias("motif"),
        *[F.when(proper, count_char(calls, ch)).otherwise(0).cast("bigint").alias(name)
          for name, ch in CALL_LETTERS.items()],
        F.when(proper, F.col("_n")).otherwise(0).cast("bigint").alias("n_tags"),
        F.when(frag, region_of(F.col("pos"))).alias("region"),
        F.when(frag, bin_of(F.col("pos"))).alias("bin"),
    )
    value_cols = list(CALL_LETTERS) + ["n_tags"]
    combined = keyed.groupingSets(
        [["sample_id"], ["sample_id", "insert_size"], ["sample_id", "side", "motif"], ["sample_id", "bin"]],
        "sample_id", "insert_size", "side", "motif", "bin",
    ).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(c) for c in value_cols],
        *[F.count_if(F.col("region") == k).alias(f"region{k}_count") for k in (1, 2, 3)],
        F.count_if(F.col("region").isNotNull()).alias("total_fragments"),
    )
    combined.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    # grouping ids: a bit is set for each column not grouped, in the order
    # (sample_id, insert_size, side, motif, bin), first column highest
    per_sample, per_length, per_motif, per_bin = 15, 7, 9, 14
    return SampleAggregates(
        lengths=stored.filter((F.col("gid") == per_length) & F.col("insert_size").isNotNull())
        .select("sample_id", "insert_size", "n"),
        calls=stored.filter(F.col("gid") == per_sample).select("sample_id", *value_cols),
        motifs=stored.filter((F.col("gid") == per_motif) & F.col("side").isNotNull())
        .select("sample_id", "side", "motif", "n"),
        regions=stored.filter(F.col("gid") == per_sample)
        .select("sample_id", "region1_count", "region2_count", "region3_count", "total_fragments"),
        bins=stored.filter((F.col("gid") == per_bin) & F.col("bin").isNotNull()).select("sample_id", "bin", "n"),
    )


def feature_blocks(agg: SampleAggregates, top_n: int = 20) -> dict:
    """The four per-sample feature blocks and the motif vocabulary."""
    return {
        "insert": insert_sizes.summarize_histogram(agg.lengths),
        "methylation": methylation.summarize_calls(agg.calls),
        "motif_counts": agg.motifs,
        "vocab": motifs.top_motifs(motifs.motif_totals(agg.motifs), top_n),
        "samples": agg.regions.select("sample_id"),
        "position": agg.regions,
    }


def _unpivot(block: DataFrame, columns: list[str]) -> DataFrame:
    return block.select("sample_id", *[F.col(c).cast("double").alias(c) for c in columns]) \
        .unpivot("sample_id", columns, "feature", "value")


def build_feature_matrix(reads: DataFrame, sheet_lines: DataFrame, top_n: int = 20) -> FeatureMatrix:
    """Labelled matrix: insert, methylation, motif and position features."""
    path = fresh_subdir(reads.sparkSession, "sample_aggregates")
    fm = matrix_from_aggregates(scan_aggregates(reads, path), sheet_lines, top_n)
    fm.long = persist_table(fm.long, "feature_matrix")
    return fm


def matrix_from_aggregates(agg: SampleAggregates, sheet_lines: DataFrame, top_n: int = 20) -> FeatureMatrix:
    """Labelled matrix from per-sample aggregates.

    Samples are those present in all four blocks (at least one fragment);
    the status comes from the latest sheet line, null when the sample has
    none. Blocks are per-sample tables, so the joins are small shuffles on
    sample_id. Only the motif vocabulary (at most 2 * top_n names) is
    collected, to name the motif columns.
    """
    blocks = feature_blocks(agg, top_n)
    vocab_rows = motifs.vocabulary_features(blocks["vocab"]).orderBy("ordinal").collect()
    motif_names = [r["feature"] for r in vocab_rows]
    motif_long = motifs.motif_frequencies(blocks["motif_counts"], blocks["vocab"], blocks["samples"])
    blocks["motif_long"] = motif_long
    members = (blocks["insert"].select("sample_id")
               .join(blocks["methylation"].select("sample_id"), "sample_id")
               .join(blocks["position"].select("sample_id"), "sample_id")
               .join(blocks["samples"], "sample_id"))
    parts = [
        _unpivot(blocks["insert"], INSERT_FEATURES),
        _unpivot(blocks["methylation"], METHYLATION_FEATURES),
        motif_long if motif_names else None,
        _unpivot(blocks["position"], POSITION_FEATURES),
    ]
    long = None
    for part in parts:
        if part is not None:
            long = part if long is None else long.unionByName(part)
    long = (long.join(members, "sample_id", "left_semi")
            .join(sample_status(sheet_lines), "sample_id", "left")
            .select("sample_id", "feature", "value", "disease_status"))
    features = INSERT_FEATURES + METHYLATION_FEATURES + motif_names + POSITION_FEATURES
    return FeatureMatrix(long=long, features=features, motif_features=motif_names, blocks=blocks)


def matrix_from_wide(wide: DataFrame) -> FeatureMatrix:
    """A stored wide matrix (sample_id, features..., disease_status) back in long form."""
    features = [c for c in wide.columns if c not in ("sample_id", "disease_status")]
    long = (wide.select("sample_id", "disease_status", *[F.col(f"`{c}`").cast("double").alias(c) for c in features])
            .unpivot(["sample_id", "disease_status"], features, "feature", "value")
            .select("sample_id", "feature", "value", "disease_status"))
    motif_names = [f for f in features if f.startswith("start_") or f.startswith("end_")]
    return FeatureMatrix(long=long, features=features, motif_features=motif_names, blocks={})


def wide_matrix(long: DataFrame, features: list[str]) -> DataFrame:
    """Pivot the long matrix with an explicit feature list (one column each)."""
    pivoted = (long.groupBy("sample_id", "disease_status")
               .pivot("feature", features).agg(F.first("value")))
    return pivoted.select("sample_id", *[F.col(f"`{f}`") for f in features], "disease_status")


def dataset_profile(long: DataFrame) -> DataFrame:
    """Samples, cases, controls and feature columns of the matrix."""
    per_sample = long.groupBy("sample_id").agg(F.first("disease_status").alias("s"),
                                                F.count_distinct("feature").alias("k"))
    return per_sample.agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.count_if(F.col("s").eqNullSafe("als")).alias("n_case"),
        F.max("k").cast("int").alias("n_features"),
    ).select("n_samples", "n_case", (F.col("n_samples") - F.col("n_case")).alias("n_control"), "n_features")


def feature_families(features: DataFrame) -> DataFrame:
    """(feature, family) for each distinct feature name."""
    return features.select("feature").distinct().select("feature", feature_family(F.col("feature")).alias("family"))


def feature_order(spark: SparkSession, features: list[str]) -> DataFrame:
    """(ordinal, feature) for the matrix columns, 1-based."""
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "ordinal int, feature string")


def feature_set_members(spark: SparkSession, features: list[str]) -> DataFrame:
    """(ordinal, combination, position, feature, n_features) for the eleven sets.

    Groups follow the matrix: I and Me by name, Mo every name containing
    'start_' or 'end_' in matrix order, P the three region counts
    (total_fragments is in no set).
    """
    rows = [(ordinal, name, i + 1, f, len(members)) for ordinal, name, members in feature_set_lists(features) for i, f in enumerate(members)]
    schema = "ordinal int, combination string, position int, feature string, n_features int"
    return spark.createDataFrame(rows, schema)


def feature_set_lists(features: list[str]) -> list[tuple[int, str, list[str]]]:
    """(ordinal, combination, members) for the eleven sets, on the driver (bounded)."""
    groups = {
        "I": [f for f in INSERT_FEATURES if f in features],
        "Me": [f for f in METHYLATION_FEATURES if f in features],
        "Mo": [f for f in features if "start_" in f or "end_" in f],
        "P": [f for f in REGION_FEATURES if f in features],
    }
    return [(o, n, [f for g in parts for f in groups[g]]) for o, n, parts in FEATURE_SETS]


def standardize(long: DataFrame, training: Column | None = None) -> DataFrame:
    """(sample_id, feature, z): z-scores by mean and population SD of the samples that ``training`` marks (default: all).

    A feature with SD 0 gives 0; a null value stays null, as does a feature without training values. The
    per-feature statistics have one row per feature, a bounded table that is broadcast.
    """
    fitted = long if training is None else long.where(training)
    stats = fitted.groupBy("feature").agg(F.avg("value").alias("mu"), F.stddev_pop("value").alias("sd"))
    z = (F.when(F.col("value").isNull(), F.lit(None).cast("double"))
         .when(F.col("sd") == 0, F.lit(0.0))
         .otherwise((F.col("value") - F.col("mu")) / F.col("sd")))
    return long.join(F.broadcast(stats), "feature", "left").select("sample_id", "feature", z.alias("z"))
