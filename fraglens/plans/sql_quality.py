"""Reference SQL (DuckDB dialect) for the intake and legacy re-ingest jobs, used as test oracles."""

from __future__ import annotations

from fraglens.plans.sql_features import READS, SAMPLE_ID

MOTIF_FILE = r"regexp_replace(regexp_extract(file_path, '[^/]*$'), '_end_motifs\.txt$', '')"
TRIMMED_TOKENS = r"string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+')"

LEGACY_MOTIF_CTE = f"""
lm AS (SELECT file_path, line_no, line,
              CASE WHEN contains(line, '=== START MOTIFS ===') THEN 'START'
                   WHEN contains(line, '=== END MOTIFS ===') THEN 'END' END AS marker
       FROM result_lines WHERE ends_with(file_path, '_end_motifs.txt')),
ls AS (SELECT *, last_value(marker IGNORE NULLS) OVER (PARTITION BY file_path ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS side FROM lm),
lt AS (SELECT {MOTIF_FILE} AS sample_id, side, line_no, {TRIMMED_TOKENS} AS tok
       FROM ls WHERE marker IS NULL AND side IS NOT NULL),
lc AS (SELECT sample_id, side, tok[2] AS motif, arg_max(tok[1]::BIGINT, line_no) AS n
       FROM lt WHERE len(tok) = 2 AND tok[1] <> '' GROUP BY ALL)"""

LEGACY_MOTIF_INGEST = f"""WITH {LEGACY_MOTIF_CTE}
SELECT sample_id, side, motif, n FROM lc"""

LEGACY_POSITION_INGEST = r"""WITH
lp AS (SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '_position_bins\.txt$', '') AS sample_id,
              string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
       FROM result_lines WHERE ends_with(file_path, '_position_bins.txt') AND NOT starts_with(line, '#'))
SELECT sample_id, tok[1]::BIGINT AS bin, sum(tok[2]::BIGINT)::BIGINT AS n
FROM lp WHERE len(tok) = 2 AND tok[1] <> '' GROUP BY ALL"""

LEGACY_MOTIF_FEATURES = f"""WITH {LEGACY_MOTIF_CTE},
tot AS (SELECT side, motif, sum(n) AS total FROM lc GROUP BY ALL),
vocab AS (SELECT side, motif, row_number() OVER (PARTITION BY side ORDER BY total DESC, motif) AS rk FROM tot QUALIFY rk <= 20),
samples AS (SELECT DISTINCT {MOTIF_FILE} AS sample_id FROM result_lines WHERE ends_with(file_path, '_end_motifs.txt')),
st AS (SELECT sample_id, side, sum(n) AS s FROM lc GROUP BY ALL)
SELECT sm.sample_id, CASE WHEN v.side = 'START' THEN 'start_' ELSE 'end_' END || v.motif AS feature,
       coalesce(lc.n / st.s, 0.0) AS value
FROM samples sm CROSS JOIN vocab v
LEFT JOIN lc ON lc.sample_id = sm.sample_id AND lc.side = v.side AND lc.motif = v.motif
LEFT JOIN st ON st.sample_id = sm.sample_id AND st.side = v.side"""

BAM_HEADER_CHECK = f"""WITH
h AS (SELECT file_path, line_no, string_split(line, chr(9)) AS f FROM bam_headers),
p AS (SELECT file_path, line_no, f[1] AS rtype, f[2:] AS kv FROM h),
kv AS (SELECT file_path, line_no, rtype,
              substr(list_filter(kv, lambda x: starts_with(x, 'SO:'))[1], 4) AS so,
              substr(list_filter(kv, lambda x: starts_with(x, 'SN:'))[1], 4) AS sn,
              substr(list_filter(kv, lambda x: starts_with(x, 'LN:'))[1], 4) AS ln,
              substr(list_filter(kv, lambda x: starts_with(x, 'SM:'))[1], 4) AS sm
       FROM p),
hd AS (SELECT file_path, so FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
                                  FROM kv WHERE rtype = '@HD') WHERE rn = 1),
sq AS (SELECT file_path, TRY_CAST(ln AS BIGINT) AS contig_length FROM (
          SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
          FROM kv WHERE rtype = '@SQ' AND sn = 'chr21') WHERE rn = 1),
nsq AS (SELECT file_path, count(*) FILTER (WHERE rtype = '@SQ') AS n_sq_lines FROM kv GROUP BY file_path),
rg AS (SELECT file_path, sm AS rg_sample FROM (SELECT *, row_number() OVER (PARTITION BY file_path ORDER BY line_no) AS rn
                                               FROM kv WHERE rtype = '@RG') WHERE rn = 1),
files AS (SELECT DISTINCT file_path FROM bam_headers),
j AS (SELECT files.file_path, {SAMPLE_ID} AS sample_id, hd.so AS sort_order, sq.contig_length, nsq.n_sq_lines,
             rg.rg_sample, files.file_path IN (SELECT DISTINCT file_path FROM aligned_reads) AS has_records
      FROM files LEFT JOIN hd USING (file_path) LEFT JOIN sq USING (file_path) LEFT JOIN nsq USING (file_path)
      LEFT JOIN rg USING (file_path))
SELECT file_path, sample_id, sort_order, contig_length, n_sq_lines, rg_sample,
       CASE WHEN rg_sample IS NULL THEN NULL ELSE rg_sample = sample_id END AS sample_matches, has_records,
       coalesce(sort_order = 'coordinate' AND contig_length = 46709983 AND n_sq_lines = 1
                AND (CASE WHEN rg_sample IS NULL THEN NULL ELSE rg_sample = sample_id END) AND has_records, false) AS ok
FROM j"""

READ_VALIDATION_QUARANTINE = f"""WITH {READS},
c AS (SELECT sample_id, qname, flag, pos, [
        CASE WHEN seq <> '*' AND qual IS NOT NULL AND length(qual) <> length(seq) THEN 'qual_length' END,
        CASE WHEN seq <> '*' AND len(list_filter(tags, lambda t: starts_with(t, 'XM:Z:')
                                                  AND length(t) - 5 <> length(seq))) > 0 THEN 'xm_length' END,
        CASE WHEN seq <> '*' AND NOT regexp_full_match(seq, '[A-Za-z=.]*') THEN 'bad_bases' END,
        CASE WHEN flag & 4 = 4 AND flag & 2 = 2 THEN 'unmapped_proper' END,
        CASE WHEN pos < 0 OR pnext < 0 THEN 'negative_position' END] AS rs
      FROM r),
u AS (SELECT sample_id, qname, flag, pos, unnest(rs) AS reason FROM c)
SELECT * FROM u WHERE reason IS NOT NULL"""

MATE_PAIR_CHECK = f"""WITH {READS},
d AS (SELECT DISTINCT * FROM r WHERE flag & 2 = 2),
g AS (SELECT sample_id, qname, count(*) AS n_records, sum(tlen) AS ts,
             list({{'pos': pos, 'pnext': pnext}} ORDER BY pos, pnext, tlen, flag) AS m
      FROM d GROUP BY sample_id, qname),
p AS (SELECT sample_id, qname, n_records,
             CASE WHEN n_records <> 2 THEN 'count' WHEN ts <> 0 THEN 'tlen'
                  WHEN NOT (m[1].pnext = m[2].pos AND m[2].pnext = m[1].pos) THEN 'position' END AS problem
      FROM g)
SELECT * FROM p WHERE problem IS NOT NULL"""

DUPLICATE_READ_AUDIT = f"""WITH {READS},
c AS (SELECT *, count(*) AS copies FROM r GROUP BY ALL),
a AS (SELECT sample_id, sum(copies)::BIGINT AS n_records, (sum(copies) - count(*))::BIGINT AS n_exact_repeats,
             coalesce(sum(copies) FILTER (WHERE flag & 1024 = 1024), 0)::BIGINT AS n_marked_duplicates,
             count(DISTINCT qname) AS n_templates
      FROM c GROUP BY sample_id)
SELECT *, n_exact_repeats / n_records AS repeat_fraction FROM a"""

LATE_READ_RECONCILIATION = f"""WITH {READS},
f AS (SELECT sample_id, min(landed_at) AS first_landed FROM r GROUP BY sample_id),
a AS (SELECT r.sample_id, any_value(f.first_landed) AS first_landed, max(r.landed_at) AS last_landed,
             count(*) FILTER (WHERE r.landed_at > f.first_landed + INTERVAL 24 HOURS) AS n_late,
             count(*) FILTER (WHERE r.landed_at > f.first_landed + INTERVAL 24 HOURS
                              AND r.flag & 2 = 2 AND r.tlen > 0) AS n_late_fragments,
             count(*) AS n_all
      FROM r JOIN f USING (sample_id) GROUP BY r.sample_id)
SELECT sample_id, first_landed, last_landed, n_late, n_late_fragments, n_late / n_all AS late_share
FROM a WHERE n_late > 0"""

UNMATCHED_SAMPLES = f"""WITH {READS},
s AS (SELECT sample_id, count(*) AS n_records FROM r GROUP BY sample_id),
runs AS (SELECT DISTINCT Run FROM sample_sheet)
SELECT sample_id, 'no_sheet_row' AS problem, n_records FROM s WHERE sample_id NOT IN (SELECT Run FROM runs)
UNION ALL
SELECT Run, 'no_alignments', 0::BIGINT FROM runs WHERE Run NOT IN (SELECT sample_id FROM s)"""

PER_SAMPLE_PUBLISH = f"""WITH {READS}
SELECT sample_id, 'insert_sizes' AS kind, count(*) AS n_rows FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY sample_id
UNION ALL
SELECT sample_id, 'end_motifs', count(DISTINCT (CASE WHEN tlen > 0 THEN 'S' ELSE 'E' END) || substr(seq, 1, 4))
FROM r WHERE flag & 2 = 2 AND tlen <> 0 AND length(seq) >= 4 GROUP BY sample_id
UNION ALL
SELECT DISTINCT sample_id, 'methylation', 1::BIGINT FROM r
UNION ALL
SELECT sample_id, 'position_bins', count(DISTINCT floor(pos / 1000000)) FROM r WHERE flag & 2 = 2 AND tlen > 0
GROUP BY sample_id"""

DEPTH_DOWNSAMPLE_UNCAPPED = f"""WITH {READS}
SELECT sample_id, qname, flag, pos, tlen, seq, tags FROM r"""

STREAMING_LANDING_QC = f"""WITH {READS}
SELECT sample_id, CAST(landed_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_records,
       count(*) FILTER (WHERE flag & 2 = 2) AS n_proper,
       count(*) FILTER (WHERE len(list_filter(tags, lambda t: starts_with(t, 'XM:Z:'))) > 0) AS n_with_calls,
       count(*) FILTER (WHERE flag & 2 = 2 AND tlen > 0) AS n_fragments
FROM r GROUP BY ALL"""

DEDUPLICATE_READS = f"""WITH {READS}
SELECT sample_id, rname, pos AS start, tlen AS length, CASE WHEN flag & 64 = 64 THEN '+' ELSE '-' END AS strand,
       count(DISTINCT qname) AS n_templates, count(*) AS n_records, min(qname) AS kept_qname
FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY ALL"""

ORACLES = {
    "per_sample_publish": PER_SAMPLE_PUBLISH,
    "streaming_landing_qc": STREAMING_LANDING_QC,
}
