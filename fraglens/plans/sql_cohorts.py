"""Reference SQL (DuckDB dialect) for the cohort comparison jobs, used as test oracles.

DuckDB has no Student t distribution; the t-test statements use the finite
series for integer degrees of freedom (Abramowitz and Stegun 26.7.3 for odd
df, 26.7.4 for even df), an independent route to the same p-values.
"""

from __future__ import annotations

from fraglens.plans.sql_features import MATRIX_CTE, POSITION_CTE, READS, SHEET_CTE

BINS_CTE = """
b AS (SELECT sample_id, floor(pos / 1000000)::BIGINT AS bin, count(*) AS n
      FROM r WHERE flag & 2 = 2 AND tlen > 0 GROUP BY ALL)"""

LEGACY_BINS_CTE = r"""
lp AS (SELECT regexp_replace(regexp_extract(file_path, '[^/]*$'), '_position_bins\.txt$', '') AS sample_id,
              string_split_regex(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS tok
       FROM result_lines WHERE ends_with(file_path, '_position_bins.txt') AND NOT starts_with(line, '#')),
b AS (SELECT sample_id, tok[1]::BIGINT AS bin, sum(tok[2]::BIGINT) AS n
      FROM lp WHERE len(tok) = 2 AND tok[1] <> '' GROUP BY ALL)"""

POOLED = """
cb AS (SELECT CASE WHEN sh.disease_status = 'als' THEN 'als' ELSE 'ctrl' END AS cohort, b.bin, sum(b.n)::BIGINT AS n
       FROM b JOIN sheet sh ON sh.Run = b.sample_id GROUP BY ALL)"""

DENSITY = """
mx AS (SELECT max(bin) AS hi FROM cb),
grid AS (SELECT c.cohort, unnest(range(0, mx.hi + 1)) AS bin FROM (SELECT DISTINCT cohort FROM cb) c, mx),
filled AS (SELECT g.cohort, g.bin, coalesce(cb.n, 0)::BIGINT AS n FROM grid g LEFT JOIN cb USING (cohort, bin))
SELECT cohort, bin, n, 100.0 * n / sum(n) OVER (PARTITION BY cohort) AS pct FROM filled"""

COHORT_BIN_COUNTS = f"""WITH {READS},{SHEET_CTE},{BINS_CTE},{POOLED}
SELECT cohort, bin, n FROM cb"""

COHORT_BIN_DENSITY = f"""WITH {READS},{SHEET_CTE},{BINS_CTE},{POOLED},{DENSITY}"""

LEGACY_COHORT_BIN_COUNTS = f"""WITH {SHEET_CTE[1:]},{LEGACY_BINS_CTE},{POOLED},{DENSITY}"""

REGION_PROPORTIONS = f"""WITH {READS},{POSITION_CTE},{SHEET_CTE},
s AS (SELECT p.*, sh.disease_status AS cohort FROM pos p JOIN sheet sh ON sh.Run = p.sample_id
      WHERE sh.disease_status IN ('als', 'ctrl') AND p.total_fragments > 0)
SELECT cohort, 1 AS region, avg(region1_count / total_fragments) AS mean_proportion, count(*) AS n_samples FROM s GROUP BY cohort
UNION ALL SELECT cohort, 2, avg(region2_count / total_fragments), count(*) FROM s GROUP BY cohort
UNION ALL SELECT cohort, 3, avg(region3_count / total_fragments), count(*) FROM s GROUP BY cohort"""

COHORT_VALUES = """
cv AS (SELECT sample_id, feature, disease_status AS cohort, value, ordinal FROM matrix
       WHERE disease_status IN ('als', 'ctrl'))"""

COHORT_MEANS = f"""WITH {MATRIX_CTE},{COHORT_VALUES}
SELECT feature, cohort, avg(value) AS mean, count(value) AS n FROM cv GROUP BY feature, cohort"""

COHORT_HISTOGRAMS = f"""WITH {MATRIX_CTE},{COHORT_VALUES},
v AS (SELECT * FROM cv WHERE value IS NOT NULL),
rg AS (SELECT feature, cohort,
              CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo0,
              CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi0
       FROM v GROUP BY feature, cohort),
w AS (SELECT *, (hi0 - lo0) / 15 AS w FROM rg),
cnt AS (SELECT v.feature, v.cohort, least(floor((v.value - w.lo0) / w.w) + 1, 15)::INT AS bucket, count(*) AS n
        FROM v JOIN w USING (feature, cohort) GROUP BY ALL),
grid AS (SELECT feature, cohort, lo0, w, unnest(range(1, 16))::INT AS bucket FROM w)
SELECT g.feature, g.cohort, g.bucket, g.lo0 + (g.bucket - 1) * g.w AS lo, g.lo0 + g.bucket * g.w AS hi,
       coalesce(c.n, 0)::BIGINT AS n
FROM grid g LEFT JOIN cnt c USING (feature, cohort, bucket)"""

BOX_FEATURES = "('cpg_meth_rate', 'chg_meth_rate', 'chh_meth_rate', 'overall_meth_rate', 'mean', 'median', 'stddev')"

COHORT_BOX_STATS = f"""WITH {MATRIX_CTE},{COHORT_VALUES},
v AS (SELECT * FROM cv WHERE value IS NOT NULL AND feature IN {BOX_FEATURES}),
q AS (SELECT feature, cohort, count(*) AS n, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2,
             quantile_cont(value, 0.75) AS q3 FROM v GROUP BY feature, cohort),
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lf, q3 + 1.5 * (q3 - q1) AS hf FROM q),
wk AS (SELECT f.feature, f.cohort, min(v.value) FILTER (WHERE v.value >= f.lf) AS whisker_low,
              max(v.value) FILTER (WHERE v.value <= f.hf) AS whisker_high
       FROM f JOIN v USING (feature, cohort) GROUP BY ALL)
SELECT f.feature, f.cohort, f.n, f.q1, f.q2, f.q3, wk.whisker_low, wk.whisker_high,
       (SELECT count(*) FROM v WHERE v.feature = f.feature AND v.cohort = f.cohort
          AND (v.value < wk.whisker_low OR v.value > wk.whisker_high)) AS n_outliers
FROM f JOIN wk USING (feature, cohort)"""

DISCRIMINATIVE_MOTIFS = f"""WITH {MATRIX_CTE},{COHORT_VALUES},
m AS (SELECT feature, ordinal, avg(value) FILTER (WHERE cohort = 'als') AS als_mean,
             avg(value) FILTER (WHERE cohort = 'ctrl') AS ctrl_mean
      FROM cv WHERE starts_with(feature, 'start_') OR starts_with(feature, 'end_') GROUP BY feature, ordinal),
dm AS (SELECT *, abs(als_mean - ctrl_mean) AS abs_diff,
                  row_number() OVER (ORDER BY abs(als_mean - ctrl_mean) DESC NULLS LAST, ordinal) AS rank FROM m)
SELECT rank::INT AS rank, feature,
       CASE WHEN starts_with(feature, 'start_') THEN 'S:' || substr(feature, 7) ELSE 'E:' || substr(feature, 5) END AS label,
       als_mean, ctrl_mean, abs_diff
FROM dm WHERE rank <= 10"""

# Two-sample pooled-variance t-test from per-feature cohort statistics in ``tv``
# (feature, n_ctrl, n_als, mean_ctrl, mean_als, var_ctrl, var_als).
TTEST_TAIL = """
tt AS (SELECT *, n_ctrl + n_als - 2 AS dof,
              CASE WHEN n_ctrl >= 2 AND n_als >= 2
                   THEN ((n_ctrl - 1) * var_ctrl + (n_als - 1) * var_als) / (n_ctrl + n_als - 2) END AS s2
       FROM tv),
tt2 AS (SELECT *, CASE WHEN s2 > 0 THEN (mean_ctrl - mean_als) / sqrt(s2 * (1.0 / n_ctrl + 1.0 / n_als)) END AS t
        FROM tt),
tt3 AS (SELECT *, atan(abs(t) / sqrt(dof)) AS th FROM tt2)
SELECT feature, n_ctrl, n_als, mean_ctrl, mean_als, t, dof::INT AS df,
       CASE WHEN t IS NULL THEN NULL
            WHEN dof % 2 = 1 THEN 1 - (2 / pi()) * (th + sin(th) * coalesce(list_sum(list_transform(
                range(0, (dof - 1) // 2),
                lambda k: exp(2 * (k * ln(2) + lgamma(k + 1)) - lgamma(2 * k + 2)) * pow(cos(th), 2 * k + 1))), 0))
            ELSE 1 - sin(th) * coalesce(list_sum(list_transform(
                range(0, dof // 2),
                lambda k: exp(lgamma(2 * k + 1) - 2 * (k * ln(2) + lgamma(k + 1))) * pow(cos(th), 2 * k))), 0)
       END AS p
FROM tt3"""

COHORT_STATS = """
tv AS (SELECT feature, count(*) FILTER (WHERE cohort = 'ctrl') AS n_ctrl, count(*) FILTER (WHERE cohort = 'als') AS n_als,
              avg(value) FILTER (WHERE cohort = 'ctrl') AS mean_ctrl, avg(value) FILTER (WHERE cohort = 'als') AS mean_als,
              var_samp(value) FILTER (WHERE cohort = 'ctrl') AS var_ctrl,
              var_samp(value) FILTER (WHERE cohort = 'als') AS var_als
       FROM tvals GROUP BY feature),"""

REGION_TTEST = f"""WITH {READS},{POSITION_CTE},{SHEET_CTE},
s AS (SELECT p.*, sh.disease_status AS cohort FROM pos p JOIN sheet sh ON sh.Run = p.sample_id
      WHERE sh.disease_status IN ('als', 'ctrl') AND p.total_fragments > 0),
tvals AS (SELECT 'region1_prop' AS feature, cohort, region1_count / total_fragments AS value FROM s
          UNION ALL SELECT 'region2_prop', cohort, region2_count / total_fragments FROM s
          UNION ALL SELECT 'region3_prop', cohort, region3_count / total_fragments FROM s),
{COHORT_STATS}{TTEST_TAIL}"""

COHORT_TTEST = f"""WITH {MATRIX_CTE},{COHORT_VALUES},
tvals AS (SELECT feature, cohort, value FROM cv WHERE value IS NOT NULL AND feature IN {BOX_FEATURES}),
{COHORT_STATS}{TTEST_TAIL}"""

# every base of every call string on its own row, placed by the CIGAR part it belongs to
DIFFERENTIAL_METHYLATION = f"""WITH {READS},{SHEET_CTE},
tag AS (SELECT row_number() OVER () AS id, * FROM (
    SELECT sample_id, rname, pos, regexp_extract_all(cigar, '[0-9]+[A-Z=]') AS ops, unnest(list_filter(tags, lambda t: starts_with(t, 'XM:Z:')))[6:] AS xm
    FROM r WHERE flag & 2 = 2 AND regexp_full_match(cigar, '([0-9]+[MIDNSHP=X])+'))),
part AS (SELECT id, unnest(ops) AS op, unnest(range(1, len(ops) + 1)) AS k FROM tag),
sized AS (SELECT id, k, op[-1] AS kind, op[:-2]::BIGINT AS n FROM part),
placed AS (SELECT *, sum(CASE WHEN kind IN ('M', 'I', 'S', '=', 'X') THEN n ELSE 0 END) OVER w AS read_end,
                  sum(CASE WHEN kind IN ('M', 'D', 'N', '=', 'X') THEN n ELSE 0 END) OVER w AS place_end
           FROM sized WINDOW w AS (PARTITION BY id ORDER BY k)),
fitting AS (SELECT id FROM placed JOIN tag USING (id) GROUP BY id, xm HAVING max(read_end) = length(xm)),
base AS (SELECT id, unnest(range((read_end - n)::BIGINT, read_end::BIGINT)) AS i, place_end - read_end AS shift
         FROM placed SEMI JOIN fitting USING (id) WHERE kind IN ('M', '=', 'X')),
call AS (SELECT sample_id, rname, floor((pos + i + shift) / 1000000)::BIGINT AS bin, xm[i + 1] AS letter FROM base JOIN tag USING (id)),
rate AS (SELECT sample_id, rname, bin, count(*) FILTER (letter = 'Z') / count(*) AS value FROM call WHERE letter IN ('Z', 'z') GROUP BY ALL),
tvals AS (SELECT rname || ' ' || bin AS feature, disease_status AS cohort, value FROM rate JOIN sheet ON Run = sample_id
          WHERE disease_status IN ('als', 'ctrl')),
{COHORT_STATS}
test AS (WITH {TTEST_TAIL}),
ranked AS (SELECT feature, p * count(*) OVER () / row_number() OVER (ORDER BY p, feature) AS scaled, row_number() OVER (ORDER BY p, feature) AS k
           FROM test WHERE p IS NOT NULL),
adjusted AS (SELECT feature, min(scaled) OVER (ORDER BY k DESC) AS q FROM ranked)
SELECT split_part(feature, ' ', 1) AS rname, split_part(feature, ' ', 2)::BIGINT AS bin, n_ctrl, n_als, mean_ctrl, mean_als, t, p, q
FROM test LEFT JOIN adjusted USING (feature)"""

# every position near every fragment on its own row, then neighbours with equal scores joined
NUCLEOSOME_TRACK = f"""WITH {READS},{SHEET_CTE},
fragment AS (SELECT disease_status AS cohort, rname, pos, pos + tlen - 1 AS last FROM r JOIN sheet ON Run = sample_id
             WHERE flag & 2 = 2 AND tlen BETWEEN 120 AND 180 AND disease_status IN ('als', 'ctrl')),
near AS (SELECT *, unnest(range(pos - 59, last + 61)) AS x FROM fragment),
scored AS (SELECT cohort, rname, x, sum(CASE WHEN x - 60 >= pos AND x + 59 <= last THEN 1 ELSE -1 END)::BIGINT AS score
           FROM near WHERE x >= 1 GROUP BY ALL HAVING score <> 0)
SELECT cohort, rname, min(x) AS start, max(x) AS "end", score
FROM (SELECT *, x - row_number() OVER (PARTITION BY cohort, rname, score ORDER BY x) AS run FROM scored)
GROUP BY cohort, rname, score, run"""

ORACLES = {
    "differential_methylation": DIFFERENTIAL_METHYLATION,
    "nucleosome_track": NUCLEOSOME_TRACK,
    "region_ttest": REGION_TTEST,
    "cohort_ttest": COHORT_TTEST,
    "cohort_bin_counts": COHORT_BIN_COUNTS,
    "cohort_bin_density": COHORT_BIN_DENSITY,
    "legacy_cohort_bin_counts": LEGACY_COHORT_BIN_COUNTS,
    "region_proportions": REGION_PROPORTIONS,
    "cohort_means": COHORT_MEANS,
    "cohort_histograms": COHORT_HISTOGRAMS,
    "cohort_box_stats": COHORT_BOX_STATS,
    "discriminative_motifs": DISCRIMINATIVE_MOTIFS,
}
