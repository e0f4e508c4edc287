"""Where the CIGAR of a record places its bases on the contig."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fraglens.functions.columns import is_proper


def aligned_stretches(records: DataFrame, text: str) -> DataFrame:
    """Stretches of ``text``, which has one sign for each read base, that lie on the contig without a gap.

    ``records`` has ``pos``, ``cigar`` and ``text``. Gives all other columns, and for each stretch ``read``
    (its first sign, from 1), ``place`` (where that lies) and ``length``. Inserted and clipped bases have no
    place. Records without a CIGAR, or whose text has another length than the CIGAR's number of read bases, give none.
    """
    start = F.expr("named_struct('read', 1L, 'place', pos, 'found', cast(array() as array<struct<read:bigint,place:bigint,length:bigint>>))")

    def step(s: Column, part: Column) -> Column:
        length, kind = F.regexp_extract(part, "^[0-9]+", 0).cast("long"), F.right(part, F.lit(1))
        stretch = F.struct(s["read"].alias("read"), s["place"].alias("place"), length.alias("length"))
        return F.struct((s["read"] + F.when(kind.isin(*"MIS=X"), length).otherwise(0)).alias("read"),
                        (s["place"] + F.when(kind.isin(*"MDN=X"), length).otherwise(0)).alias("place"),
                        F.when(kind.isin(*"M=X"), F.concat(s["found"], F.array(stretch))).otherwise(s["found"]).alias("found"))
    rows = records.where(F.col("cigar").rlike(r"^([0-9]{1,9}[MIDNSHP=X])+$")).withColumn(
        "aligned", F.aggregate(F.regexp_extract_all("cigar", F.lit("[0-9]+[A-Z=]"), F.lit(0)), start, step))
    others = [c for c in records.columns if c not in ("pos", "cigar")]
    return rows.where(F.length(text) == F.col("aligned.read") - 1).select(*others, F.inline("aligned.found")).where("length > 0")


def placed_signs(records: DataFrame, text: str, wanted: str) -> DataFrame:
    """(..., place, sign) for every sign of ``text`` that is one of ``wanted`` and has a place; see ``aligned_stretches``."""
    part = F.col(text).substr(F.col("read").cast("int"), F.col("length").cast("int"))
    signs = F.filter(F.transform(F.split(part, ""), lambda c, k: F.struct(k.alias("at"), c.alias("sign"))), lambda s: s["sign"].isin(*wanted))
    others = [c for c in records.columns if c not in ("pos", "cigar", text)]
    found = aligned_stretches(records, text).select(*others, "place", signs.alias("signs"))
    return found.select(*others, "place", F.explode_outer("signs").alias("s")).where("s is not null").select(
        *others, (F.col("place") + F.col("s.at")).alias("place"), F.col("s.sign").alias("sign"))


def proper_records(reads: DataFrame, *columns: str | Column) -> DataFrame:
    """The chosen columns of properly paired records, with what places their bases."""
    return reads.where(is_proper()).select("sample_id", "rname", "pos", "cigar", *columns)
