"""Reference SQL (DuckDB dialect) for the feature jobs, used as test oracles.

Each statement reads the study tables as views named ``aligned_reads``,
``sample_sheet``, ``bam_headers`` and ``result_lines`` and states what the
job of the same name returns, computed the direct way (raw ranks instead of
histograms, cross joins instead of pivots).
"""

from __future__ import annotations

# sample id of an alignment file: base name, no final '.bam', study suffix removed
SAMPLE_ID = (r"replace(regexp_replace(regexp_extract(file_path, '[^/]*$'), '\.bam$', ''), "
             r"'.deduplicated.sorted_ds10mill_chr21', '')")

READS = f"r AS (SELECT *, {SAMPLE_ID} AS sample_id FROM aligned_reads)"

INSERT_COLUMNS = ["mean", "median", "stddev", "min", "max", "q25", "q75", "n_fragments"]
METH_COLUMNS = ["cpg_meth_rate", "chg_meth_rate", "chh_meth_rate", "overall_meth_rate",
                "total_cpg", "total_chg", "total_chh", "n_reads"]
POSITION_COLUMNS = ["region1_count", "region2_count", "region3_count", "total_fragments"]

INSERT_CTE = """
frag AS (SELECT sample_id, tlen AS x FROM r WHERE flag & 2 = 2 AND tlen > 0),
ranked AS (SELECT sample_id, x, row_number() OVER (PARTITION BY sample_id ORDER BY x) AS i,
                  count(*) OVER (PARTITION BY sample_id) AS n FROM frag),
ins AS (SELECT sample_id, avg(x) AS mean,
               (max(CASE WHEN i = (n + 1) // 2 THEN x END) + max(CASE WHEN i = n // 2 + 1 THEN x END)) / 2.0 AS median,
               stddev_pop(x) AS stddev, min(x) AS min, max(x) AS max,
               max(CASE WHEN i = n // 4 THEN x END) AS q25, max(CASE WHEN i = (3 * n) // 4 THEN x END) AS q75,
               count(*) AS n_fragments
        FROM ranked GROUP BY sample_id)"""

METH_CTE = """
samples AS (SELECT DISTINCT sample_id FROM r),
xm AS (SELECT sample_id, substr(unnest(list_filter(tags, lambda t: starts_with(t, 'XM:Z:'))), 6) AS v
       FROM r WHERE flag & 2 = 2),
calls AS (SELECT sample_id,
                 sum(length(v) - length(replace(v, 'Z', '')))::BIGINT AS zm,
                 sum(length(v) - length(replace(v, 'z', '')))::BIGINT AS zu,
                 sum(length(v) - length(replace(v, 'X', '')))::BIGINT AS xm,
                 sum(length(v) - length(replace(v, 'x', '')))::BIGINT AS xu,
                 sum(length(v) - length(replace(v, 'H', '')))::BIGINT AS hm,
                 sum(length(v) - length(replace(v, 'h', '')))::BIGINT AS hu,
                 count(*)::BIGINT AS nt
          FROM xm GROUP BY sample_id),
c0 AS (SELECT s.sample_id, coalesce(zm, 0) AS zm, coalesce(zu, 0) AS zu, coalesce(xm, 0) AS xm,
              coalesce(xu, 0) AS xu, coalesce(hm, 0) AS hm, coalesce(hu, 0) AS hu, coalesce(nt, 0) AS nt
       FROM samples s LEFT JOIN calls c USING (sample_id)),
meth AS (SELECT sample_id,
                CASE WHEN zm + zu = 0 THEN 0.0 ELSE zm / (zm + zu) END AS cpg_meth_rate,
                CASE WHEN xm + xu = 0 THEN 0.0 ELSE xm / (xm + xu) END AS chg_meth_rate,
                CASE WHEN hm + hu = 0 THEN 0.0 ELSE hm / (hm + hu) END AS chh_meth_rate,
                CASE WHEN zm + zu + xm + xu + hm + hu = 0 THEN 0.0
                     ELSE (zm + xm + hm) / (zm + zu + xm + xu + hm + hu) END AS overall_meth_rate,
                (zm + zu)::BIGINT AS total_cpg, (xm + xu)::BIGINT AS total_chg, (hm + hu)::BIGINT AS total_chh,
                nt::BIGINT AS n_reads
         FROM c0)"""

MOTIF_CTE = """
mc AS (SELECT sample_id, CASE WHEN tlen > 0 THEN 'START' ELSE 'END' END AS side, substr(seq, 1, 4) AS motif,
              count(*) AS n
       FROM r WHERE flag & 2 = 2 AND tlen <> 0 AND length(seq) >= 4 GROUP BY ALL),
totals AS (SELECT side, motif, sum(n)::BIGINT AS total FROM mc GROUP BY side, motif),
vocab AS (SELECT side, motif, total, row_number() OVER (PARTITION BY side ORDER BY total DESC, motif) AS rk
          FROM totals QUALIFY rk <= 20),
mfeat AS (SELECT side, motif, rk, CASE WHEN side = 'START' THEN 'start_' ELSE 'end_' END || motif AS feature,
                 16 + row_number() OVER (ORDER BY CASE WHEN side = 'START' THEN 0 ELSE 1 END, rk) AS ordinal
          FROM vocab),
sidetot AS (SELECT sample_id, side, sum(n) AS tot FROM mc GROUP BY ALL),
mot AS (SELECT s.sample_id, m.feature, m.ordinal, coalesce(mc.n / st.tot, 0.0) AS value
        FROM (SELECT DISTINCT sample_id FROM r) s CROSS JOIN mfeat m
        LEFT JOIN mc ON mc.sample_id = s.sample_id AND mc.side = m.side AND mc.motif = m.motif
        LEFT JOIN sidetot st ON st.sample_id = s.sample_id AND st.side = m.side)"""

POSITION_CTE = """
pos AS (SELECT sample_id,
               count(*) FILTER (WHERE flag & 2 = 2 AND tlen > 0 AND pos < 46709983 / 3.0) AS region1_count,
               count(*) FILTER (WHERE flag & 2 = 2 AND tlen > 0 AND pos >= 46709983 / 3.0
                                AND pos < 2 * 46709983 / 3.0) AS region2_count,
               count(*) FILTER (WHERE flag & 2 = 2 AND tlen > 0 AND pos >= 2 * 46709983 / 3.0) AS region3_count,
               count(*) FILTER (WHERE flag & 2 = 2 AND tlen > 0) AS total_fragments
        FROM r GROUP BY sample_id)"""

SHEET_CTE = """
sheet AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY Run ORDER BY sheet_line DESC) AS rn FROM sample_sheet) WHERE rn = 1)"""


def _unpivot(table: str, columns: list[str], first_ordinal: str) -> str:
    return "\n    UNION ALL ".join(
        f"SELECT sample_id, '{c}' AS feature, {c}::DOUBLE AS value, {first_ordinal} + {i} AS ordinal FROM {table}"
        for i, c in enumerate(columns))


MATRIX_CTE = f"""{READS},{INSERT_CTE},{METH_CTE},{MOTIF_CTE},{POSITION_CTE},{SHEET_CTE},
nmot AS (SELECT count(*) AS k FROM mfeat),
longm AS (SELECT * FROM (
    {_unpivot('ins', INSERT_COLUMNS, '1')}
    UNION ALL {_unpivot('meth', METH_COLUMNS, '9')}
    UNION ALL SELECT sample_id, feature, value, ordinal FROM mot
    UNION ALL {_unpivot('pos', POSITION_COLUMNS, '17 + (SELECT k FROM nmot)')}
  ) WHERE sample_id IN (SELECT sample_id FROM ins)),
matrix AS (SELECT l.sample_id, l.feature, l.value, sh.disease_status, l.ordinal
           FROM longm l LEFT JOIN sheet sh ON sh.Run = l.sample_id)"""

PROPER_PAIRS = f"""WITH {READS}
SELECT sample_id, qname, flag, pos, tlen, seq, tags FROM r WHERE flag & 2 = 2"""

INSERT_SIZE_EXTRACTION = f"""WITH {READS}
SELECT sample_id, tlen AS insert_size FROM r WHERE flag & 2 = 2 AND tlen > 0"""

INSERT_SIZE_STATS = f"""WITH {READS},{INSERT_CTE}
SELECT sample_id, mean, median, stddev, min, max, q25, q75, n_fragments FROM ins"""

FRAGMENT_COORDINATES = f"""WITH {READS}
SELECT sample_id, qname, pos AS start, pos + tlen AS "end",
       floor(pos / 1000000)::BIGINT AS start_bin, floor((pos + tlen) / 1000000)::BIGINT AS end_bin,
       CASE WHEN pos < 46709983 / 3.0 THEN 1 WHEN pos < 2 * 46709983 / 3.0 THEN 2 ELSE 3 END AS region
FROM r WHERE flag & 2 = 2 AND tlen > 0"""

METHYLATION_TAGS = f"""WITH {READS},
t AS (SELECT sample_id, qname, flag, list_transform(list_filter(tags, lambda x: starts_with(x, 'XM:Z:')), lambda x: substr(x, 6)) AS xs
      FROM r WHERE flag & 2 = 2)
SELECT sample_id, qname, flag, unnest(CASE WHEN len(xs) = 0 THEN [NULL::VARCHAR] ELSE xs END) AS xm FROM t"""

READ_METHYLATION_CALLS = f"""WITH {READS},
t AS (SELECT sample_id, qname, flag, substr(unnest(list_filter(tags, lambda x: starts_with(x, 'XM:Z:'))), 6) AS v
      FROM r WHERE flag & 2 = 2)
SELECT sample_id, qname, flag,
       (length(v) - length(replace(v, 'Z', '')))::INT AS cpg_meth, (length(v) - length(replace(v, 'z', '')))::INT AS cpg_unmeth,
       (length(v) - length(replace(v, 'X', '')))::INT AS chg_meth, (length(v) - length(replace(v, 'x', '')))::INT AS chg_unmeth,
       (length(v) - length(replace(v, 'H', '')))::INT AS chh_meth, (length(v) - length(replace(v, 'h', '')))::INT AS chh_unmeth
FROM t"""

METHYLATION_SUMMARY = f"""WITH {READS},{METH_CTE}
SELECT * FROM meth"""

END_MOTIF_COUNTS = f"""WITH {READS},{MOTIF_CTE}
SELECT sample_id, side, motif, n FROM mc"""

RANKED_MOTIFS = f"""WITH {READS},{MOTIF_CTE}
SELECT sample_id, side, motif, n,
       row_number() OVER (PARTITION BY sample_id, side ORDER BY n DESC, motif DESC)::INT AS rank FROM mc"""

FRAGMENT_LENGTH_HISTOGRAM = f"""WITH {READS},
h AS (SELECT sample_id, tlen AS insert_size, count(*) AS n FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY ALL)
SELECT sample_id, insert_size, n, n / sum(n) OVER (PARTITION BY sample_id) AS share FROM h"""

POSITION_BINS = f"""WITH {READS}
SELECT sample_id, floor(pos / 1000000)::BIGINT AS bin, count(*) AS n
FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY ALL"""

POSITION_SUMMARY = f"""WITH {READS},{POSITION_CTE}
SELECT * FROM pos"""

MOTIF_TOTALS = f"""WITH {READS},{MOTIF_CTE}
SELECT side, motif, total FROM totals"""

DISTINCT_MOTIFS = f"""WITH {READS},{MOTIF_CTE}
SELECT side, count(DISTINCT motif) AS n_motifs, count(DISTINCT sample_id) AS n_samples FROM mc GROUP BY side"""

TOP_MOTIFS = f"""WITH {READS},{MOTIF_CTE}
SELECT side, rk::INT AS rank, motif, total FROM vocab"""

MOTIF_FEATURE_MATRIX = f"""WITH {READS},{MOTIF_CTE}
SELECT sample_id, feature, value FROM mot"""

FRAGMENT_FEATURE_MATRIX = f"""WITH {MATRIX_CTE}
SELECT sample_id, feature, value, disease_status FROM matrix"""

SAMPLE_SHEET_LOAD = f"""WITH {SHEET_CTE[1:]}
SELECT Run, disease_status, age, sex, collection_site, sheet_line FROM sheet"""

SAMPLE_SHEET_CONFLICTS = f"""WITH {SHEET_CTE[1:]},
first AS (SELECT Run, disease_status FROM (
    SELECT *, row_number() OVER (PARTITION BY Run ORDER BY sheet_line) AS rn FROM sample_sheet) WHERE rn = 1),
agg AS (SELECT Run, count(*) AS n_lines,
               (count(DISTINCT disease_status) + max(CASE WHEN disease_status IS NULL THEN 1 ELSE 0 END))::BIGINT AS n_statuses
        FROM sample_sheet GROUP BY Run HAVING count(*) > 1)
SELECT a.Run, a.n_lines, a.n_statuses, f.disease_status AS first_status, s.disease_status AS final_status,
       f.disease_status IS DISTINCT FROM s.disease_status AS changed
FROM agg a JOIN first f USING (Run) JOIN sheet s USING (Run)"""

SAMPLE_ID_FROM_PATH = f"""
SELECT file_path, {SAMPLE_ID} AS sample_id, count(*) AS n_records FROM aligned_reads GROUP BY file_path"""

SAMPLE_LABELS = f"""WITH {READS},{SHEET_CTE}
SELECT s.sample_id, sh.disease_status, sh.Run IS NOT NULL AS in_sheet,
       CASE WHEN sh.disease_status = 'als' THEN 1 ELSE 0 END AS label,
       CASE WHEN sh.disease_status IN ('als', 'ctrl') THEN sh.disease_status END AS cohort
FROM (SELECT DISTINCT sample_id FROM r) s LEFT JOIN sheet sh ON sh.Run = s.sample_id"""

DATASET_PROFILE = f"""WITH {MATRIX_CTE},
ps AS (SELECT sample_id, any_value(disease_status) AS s, count(DISTINCT feature) AS k FROM matrix GROUP BY sample_id)
SELECT count(*) AS n_samples, count(*) FILTER (WHERE s = 'als') AS n_case,
       count(*) - count(*) FILTER (WHERE s = 'als') AS n_control, max(k)::INT AS n_features FROM ps"""

FEATURE_FAMILY = f"""WITH {MATRIX_CTE}
SELECT DISTINCT feature,
       CASE WHEN contains(feature, 'cpg') OR contains(feature, 'chg') OR contains(feature, 'chh')
                 OR contains(feature, 'meth') THEN 'Methylation'
            WHEN contains(feature, 'start_') OR contains(feature, 'end_') THEN 'End Motifs'
            ELSE 'Insert Size' END AS family
FROM matrix"""

FEATURE_SETS_CTE = """
feats AS (SELECT DISTINCT feature, ordinal FROM matrix),
grp AS (SELECT feature, ordinal,
               CASE WHEN feature IN ('mean','median','stddev','min','max','q25','q75','n_fragments') THEN 'I'
                    WHEN feature IN ('cpg_meth_rate','chg_meth_rate','chh_meth_rate','overall_meth_rate',
                                     'total_cpg','total_chg','total_chh','n_reads') THEN 'Me'
                    WHEN contains(feature, 'start_') OR contains(feature, 'end_') THEN 'Mo'
                    WHEN feature IN ('region1_count','region2_count','region3_count') THEN 'P' END AS g
        FROM feats),
sets(ordinal, combination, g, gpos) AS (VALUES
    (1, 'Insert Size Only', 'I', 1), (2, 'Motifs Only', 'Mo', 1), (3, 'Methylation Only', 'Me', 1),
    (4, 'Positions Only', 'P', 1), (5, 'Insert + Motifs', 'I', 1), (5, 'Insert + Motifs', 'Mo', 2),
    (6, 'Insert + Methylation', 'I', 1), (6, 'Insert + Methylation', 'Me', 2),
    (7, 'Insert + Positions', 'I', 1), (7, 'Insert + Positions', 'P', 2),
    (8, 'Motifs + Methylation', 'Mo', 1), (8, 'Motifs + Methylation', 'Me', 2),
    (9, 'Insert + Motifs + Methylation', 'I', 1), (9, 'Insert + Motifs + Methylation', 'Mo', 2),
    (9, 'Insert + Motifs + Methylation', 'Me', 3),
    (10, 'All Features (No Positions)', 'I', 1), (10, 'All Features (No Positions)', 'Mo', 2),
    (10, 'All Features (No Positions)', 'Me', 3),
    (11, 'All Features (With Positions)', 'I', 1), (11, 'All Features (With Positions)', 'Mo', 2),
    (11, 'All Features (With Positions)', 'Me', 3), (11, 'All Features (With Positions)', 'P', 4)),
members AS (SELECT s.ordinal, s.combination,
                   row_number() OVER (PARTITION BY s.ordinal ORDER BY s.gpos, g.ordinal)::INT AS position,
                   g.feature, count(*) OVER (PARTITION BY s.ordinal)::INT AS n_features
            FROM sets s JOIN grp g ON g.g = s.g)"""

FEATURE_SET_PROJECTION = f"""WITH {MATRIX_CTE},{FEATURE_SETS_CTE}
SELECT ordinal::INT AS ordinal, combination, position, feature, n_features FROM members"""

STANDARDIZE_FEATURES = f"""WITH {MATRIX_CTE},
st AS (SELECT feature, avg(value) AS mu, stddev_pop(value) AS sd FROM matrix GROUP BY feature)
SELECT m.sample_id, m.feature,
       CASE WHEN m.value IS NULL THEN NULL WHEN st.sd = 0 THEN 0.0 ELSE (m.value - st.mu) / st.sd END AS z
FROM matrix m JOIN st USING (feature)"""

BAM_INGEST = f"""
SELECT {SAMPLE_ID} AS sample_id, qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual, tags, landed_at
FROM aligned_reads"""

READ_SAM_TEXT = f"""
SELECT {SAMPLE_ID} AS sample_id, qname, flag, rname, pos, mapq, cigar, rnext, pnext, tlen, seq, qual, tags
FROM aligned_reads"""

APPROX_FRAGMENT_COUNT_EXACT = f"""WITH {READS}
SELECT sample_id, count(*) AS n_records, count(DISTINCT qname) AS approx_templates FROM r GROUP BY sample_id"""

ORACLES = {
    "proper_pairs": PROPER_PAIRS,
    "insert_size_extraction": INSERT_SIZE_EXTRACTION,
    "insert_size_stats": INSERT_SIZE_STATS,
    "streaming_insert_stats": INSERT_SIZE_STATS,
    "fragment_coordinates": FRAGMENT_COORDINATES,
    "methylation_tags": METHYLATION_TAGS,
    "read_methylation_calls": READ_METHYLATION_CALLS,
    "methylation_summary": METHYLATION_SUMMARY,
    "streaming_methylation": METHYLATION_SUMMARY,
    "end_motif_counts": END_MOTIF_COUNTS,
    "streaming_motif_counts": END_MOTIF_COUNTS,
    "ranked_motifs": RANKED_MOTIFS,
    "fragment_length_histogram": FRAGMENT_LENGTH_HISTOGRAM,
    "position_bins": POSITION_BINS,
    "position_summary": POSITION_SUMMARY,
    "motif_totals": MOTIF_TOTALS,
    "distinct_motifs": DISTINCT_MOTIFS,
    "top_motifs": TOP_MOTIFS,
    "motif_feature_matrix": MOTIF_FEATURE_MATRIX,
    "fragment_feature_matrix": FRAGMENT_FEATURE_MATRIX,
    "sample_sheet_load": SAMPLE_SHEET_LOAD,
    "sample_sheet_conflicts": SAMPLE_SHEET_CONFLICTS,
    "sample_id_from_path": SAMPLE_ID_FROM_PATH,
    "sample_labels": SAMPLE_LABELS,
    "dataset_profile": DATASET_PROFILE,
    "feature_family": FEATURE_FAMILY,
    "feature_set_projection": FEATURE_SET_PROJECTION,
    "standardize_features": STANDARDIZE_FEATURES,
    "bam_ingest": BAM_INGEST,
    "read_sam_text": READ_SAM_TEXT,
}
