"""Which samples come from the same person, by the bases they carry at shared variable sites."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fraglens.operators.alignment import aligned_stretches, proper_records
from fraglens.session import persist_table, ship_package

SITES_AT_ONCE = 1 << 14
SAMPLES_AT_ONCE = 1 << 12
PAIRS_AT_ONCE = 1 << 20
STRANDS = ("XG:Z:CT", "XG:Z:GA")
TILE = ["rname", "strand", "tile"]
CODES = np.full(256, 4, np.uint8)
CODES[list(b"ACGT")] = range(4)


def numbered_samples(reads: DataFrame) -> DataFrame:
    """(sample, sample_id): the sample ids in order, numbered from 0."""
    ids = reads.select("sample_id").distinct().orderBy("sample_id").rdd.map(lambda r: r[0]).zipWithIndex()
    return persist_table(reads.sparkSession.createDataFrame(ids, "sample_id string, sample int"), "samples")


def tiled_bases(reads: DataFrame, samples: DataFrame) -> DataFrame:
    """(rname, strand, tile, sample, at, text): aligned bases, cut where a tile of ``SITES_AT_ONCE`` places ends; ``at`` counts from its start.

    Bisulfite turns unmethylated C into T, so on the strand read as CT the two count as one; on the other G and A do.
    """
    strand = F.when(F.array_contains("tags", STRANDS[0]), STRANDS[0]).when(F.array_contains("tags", STRANDS[1]), STRANDS[1])
    bases = F.when(strand == STRANDS[0], F.translate(F.upper("seq"), "C", "T")).otherwise(F.translate(F.upper("seq"), "G", "A"))
    records = proper_records(reads, strand.alias("strand"), bases.alias("bases")).where("strand is not null")
    begin = lambda place: place - F.pmod(place, F.lit(SITES_AT_ONCE))
    tiles = F.sequence(begin(F.col("place")), begin(F.col("place") + F.col("length") - 1), F.lit(SITES_AT_ONCE).cast("long"))
    cut = aligned_stretches(records, "bases").withColumn("tile", F.explode(tiles)).withColumn("start", F.greatest("place", "tile"))
    end = F.least(F.col("place") + F.col("length"), F.col("tile") + SITES_AT_ONCE)
    text = F.col("bases").substr((F.col("read") + F.col("start") - F.col("place")).cast("int"), (end - F.col("start")).cast("int"))
    return cut.join(F.broadcast(samples), "sample_id").select(*TILE, "sample", (F.col("start") - F.col("tile")).cast("int").alias("at"), text.alias("text"))


def _variable_letters(rows: pd.DataFrame, sites: int) -> pd.DataFrame:
    """Each sample's most frequent base (none on a tie) at the variable sites of one tile.

    A row has up to 64 neighbouring places, one bit each: in ``held`` whether there is a letter, in ``first`` and ``second`` which.
    """
    code = CODES[np.frombuffer("".join(rows["text"]).encode("ascii", "replace"), np.uint8)]
    length = rows["text"].str.len().to_numpy()
    place = np.arange(len(code)) + np.repeat(rows["at"].to_numpy() - np.cumsum(length) + length, length)
    letters = ((np.repeat(rows["sample"].to_numpy(np.int64), length) * sites + place) * 4 + code)[code < 4]
    found, n = np.unique(letters, return_counts=True)
    if len(found):
        starts = np.flatnonzero(np.diff(found // 4, prepend=-1))
        sizes = np.diff(starts, append=len(found))
        most = n == np.repeat(np.maximum.reduceat(n, starts), sizes)
        found = found[most & np.repeat(np.add.reduceat(most, starts, dtype=np.int64) == 1, sizes)]
    holders = np.bincount(found % (4 * sites), minlength=4 * sites).reshape(-1, 4)
    found = found[((holders >= 2).sum(axis=1) >= 2)[found // 4 % sites]]
    if not len(found):
        return pd.DataFrame(columns=[*TILE, "sample", "word", "held", "first", "second"])
    sample, place = np.divmod(found // 4, sites)
    starts = np.flatnonzero((np.diff(sample, prepend=-1) != 0) | (np.diff(place // 64, prepend=-1) != 0))
    bit = np.uint64(1) << (place % 64).astype(np.uint64)
    bits = lambda chosen: np.bitwise_or.reduceat(np.where(chosen, bit, np.uint64(0)), starts).view(np.int64)
    return pd.DataFrame({**{c: rows[c].iloc[0] for c in TILE}, "sample": sample[starts], "word": place[starts] // 64,
                         "held": bits(True), "first": bits(found & 1 > 0), "second": bits(found & 2 > 0)})


def _whole_groups(frames: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[tuple[tuple, pd.DataFrame]]:
    """Groups of equal keys from sorted rows that come in frames; one group is held at a time."""
    held, parts = None, []
    for frame in frames:
        for key, rows in frame.groupby(keys, sort=False, dropna=False):
            if key != held and parts:
                yield held, pd.concat(parts)
                parts = []
            held = key
            parts.append(rows)
    if parts:
        yield held, pd.concat(parts)


def _add_pairs(counts: np.ndarray, rows: pd.DataFrame, low: int, high: int, size: int) -> None:
    """Add the common sites of one tile to ``counts``: one for each, and 2^32 more where the letters are equal."""
    rows = rows.sort_values(["word", "sample"])
    sample, word, held, first, second = (rows[c].to_numpy(np.int64) for c in ("sample", "word", "held", "first", "second"))
    block = sample // size
    row, column = (sample - low * size) * size, sample - high * size
    last = np.searchsorted(word, word, "right")
    left = np.flatnonzero(block == low)
    # from the next sample of the same block, or the first one of the other block, to the last one with these places
    right = left + 1 if low == high else np.searchsorted(word * 2 + (block == high), word[left] * 2 + 1)
    while True:
        more = right < last[left]
        left, right = left[more], right[more]
        if not len(left):
            return
        both = held[left] & held[right]
        same = both & ~((first[left] ^ first[right]) | (second[left] ^ second[right]))
        ones = lambda bits: np.bitwise_count(bits.view(np.uint64)).astype(np.int64)
        np.add.at(counts, row[left] + column[right], ones(both) + (ones(same) << 32))
        right = right + 1


def _common_sites(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Common sites and equal letters of all pairs between two blocks of samples, over the tiles of one task."""
    def pairs(low, high):
        for start in range(0, len(counts), PAIRS_AT_ONCE):
            part = counts[start:start + PAIRS_AT_ONCE]
            at = np.flatnonzero(part)
            a, b = np.divmod(at + start, size)
            yield pd.DataFrame({"a": a + low * size, "b": b + high * size, "n_sites": part[at] & 0xFFFFFFFF, "n_same": part[at] >> 32})

    counts, blocks = np.zeros(size ** 2, np.int64), None
    for (low, high, *_), rows in _whole_groups(frames, ["low", "high", *TILE]):
        if blocks not in (None, (low, high)):
            yield from pairs(*blocks)
            counts[:] = 0
        blocks = low, high
        _add_pairs(counts, rows, low, high, size)
    if blocks:
        yield from pairs(*blocks)


def concordance(reads: DataFrame) -> DataFrame:
    """(sample_a, sample_b, n_sites, n_same, concordance) of every pair of samples with a common variable site.

    A site is variable when at least two letters are each held by two or more samples. Neighbouring bases stay together, by
    tiles of the contig, so no row is made for a single base. Pairs are counted in tables of two blocks of samples;
    each task adds up many tiles before it gives a row for a pair.
    """
    spark = reads.sparkSession
    ship_package(spark)
    samples = numbered_samples(reads)
    sites, size = SITES_AT_ONCE, SAMPLES_AT_ONCE
    # an explicit number of partitions, as adaptive execution would join these busy but small ones
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)
    schema = "rname string, strand string, tile long, sample int, word int, held long, first long, second long"
    letters = persist_table(tiled_bases(reads, samples).repartition(tasks, *TILE).groupBy(*TILE).applyInPandas(lambda rows: _variable_letters(rows, sites), schema), "variable_letters")
    blocks = max(1, -(-samples.count() // size))
    meetings = blocks * (blocks + 1) // 2
    parts = -(-2 * spark.sparkContext.defaultParallelism // meetings)
    block = F.expr(f"sample div {size}").cast("int")
    dealt = letters.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).withColumns({"low": F.least(block, "other"), "high": F.greatest(block, "other")})
    task = F.expr(f"cast((high * (high + 1) div 2 + low) * {parts} + pmod(xxhash64(rname, strand, tile), {parts}) as int)")
    pairs = (dealt.drop("other").repartitionById(meetings * parts, task).sortWithinPartitions("low", "high", *TILE)
             .mapInPandas(lambda frames: _common_sites(frames, size), "a int, b int, n_sites long, n_same long")
             .groupBy("a", "b").agg(F.sum("n_sites").alias("n_sites"), F.sum("n_same").alias("n_same")))
    for side in "ab":
        pairs = pairs.join(F.broadcast(samples.select(F.col("sample").alias(side), F.col("sample_id").alias(f"sample_{side}"))), side)
    return pairs.select("sample_a", "sample_b", "n_sites", "n_same", (F.col("n_same") / F.col("n_sites")).alias("concordance"))
