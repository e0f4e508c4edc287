"""Nucleosome protection along the contig: the window protection score as runs of equal values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fraglens.functions.columns import is_proper, strict_cohort
from fraglens.operators.joins import join_per_sample
from fraglens.session import persist_table
from fraglens.sources.sheet import latest_sheet

WINDOW = 120
SHORTEST, LONGEST = 120, 180
TILE = 1 << 20


def protection_track(reads: DataFrame, sheet_lines: DataFrame) -> DataFrame:
    """(cohort, rname, start, end, score): runs of positions with the same score other than 0.

    The score of a position is the number of fragments that cover the whole window around it, less the
    number that cover a part of it only. Fragments are those of nucleosome length, from samples whose
    status is exactly 'als' or 'ctrl'.

    A fragment takes 1 from every position whose window it touches and gives 2 back where it covers the
    window whole. Only the four places where that changes are kept, summed per place before the shuffle,
    and added up along the contig in tiles, so no task holds a whole contig.
    """
    half = WINDOW // 2
    cohorts = latest_sheet(sheet_lines).select(F.col("Run").alias("sample_id"), strict_cohort(F.col("disease_status")).alias("cohort"))
    fragments = reads.where(is_proper() & F.col("tlen").between(SHORTEST, LONGEST)).select("sample_id", "rname", "pos", "tlen")
    after = F.col("pos") + F.col("tlen")
    change = lambda place, by: F.struct(place.cast("long").alias("place"), F.lit(by).cast("long").alias("change"))
    changes = F.array(change(F.col("pos") - half + 1, -1), change(F.col("pos") + half, 2),
                      change(after - half + 1, -2), change(after + half, 1))
    steps = persist_table(
        join_per_sample(fragments, cohorts.where("cohort is not null")).select("cohort", "rname", F.inline(changes))
        .groupBy("cohort", "rname", "place").agg(F.sum("change").alias("change")).where("change != 0")
        .withColumn("tile", F.floor(F.col("place") / TILE)), "protection_steps")

    contig = Window.partitionBy("cohort", "rname").orderBy("tile")
    tiles = steps.groupBy("cohort", "rname", "tile").agg(F.sum("change").alias("sum"), F.min("place").alias("first")).select(
        "cohort", "rname", "tile", (F.sum("sum").over(contig) - F.col("sum")).alias("before"), F.lead("first").over(contig).alias("next"))
    tile = Window.partitionBy("cohort", "rname", "tile").orderBy("place")
    runs = steps.join(tiles, ["cohort", "rname", "tile"]).select(
        "cohort", "rname", F.greatest("place", F.lit(1)).alias("start"),
        (F.coalesce(F.lead("place").over(tile), "next") - 1).alias("end"), (F.col("before") + F.sum("change").over(tile)).alias("score"))
    return runs.where("score != 0 and end >= 1")
