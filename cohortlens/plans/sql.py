"""DuckDB SQL stating what some preparation jobs return, used by the tests.

Views are named after the tables (``shoppers``, ``signups``, ...). Cleaned
shoppers are the distinct rows with NaN income read as missing.
"""

CLEANED = """
WITH c AS (
  SELECT shopper_id, genre, age,
         CASE WHEN isnan(annual_income_k) THEN NULL ELSE annual_income_k END AS annual_income_k,
         spending_score, mall_code, registered_at
  FROM (SELECT DISTINCT * FROM shoppers)
)"""

DEDUPLICATE_SQL = "SELECT DISTINCT * FROM shoppers"

IMPUTE_MEDIAN_SQL = CLEANED + """
SELECT shopper_id,
       coalesce(CAST(age AS DOUBLE), (SELECT quantile_cont(age, 0.5) FROM c)) AS age,
       coalesce(annual_income_k, (SELECT quantile_cont(annual_income_k, 0.5) FROM c)) AS annual_income_k,
       coalesce(CAST(spending_score AS DOUBLE), (SELECT quantile_cont(spending_score, 0.5) FROM c)) AS spending_score
FROM c"""

IMPUTE_MODE_SQL = CLEANED + """,
m AS (SELECT genre AS mode_value FROM c WHERE genre IS NOT NULL GROUP BY genre
      ORDER BY count(*) DESC, genre COLLATE "C" ASC LIMIT 1)
SELECT shopper_id, coalesce(genre, mode_value) AS genre, mode_value FROM c, m"""

STANDARDIZE_SQL = CLEANED + """,
med AS (SELECT quantile_cont(annual_income_k, 0.5) AS mi, quantile_cont(spending_score, 0.5) AS ms FROM c),
imp AS (SELECT shopper_id, coalesce(annual_income_k, mi) AS xi, coalesce(CAST(spending_score AS DOUBLE), ms) AS xs FROM c, med),
mom AS (SELECT avg(xi) AS ai, CASE WHEN stddev_pop(xi) = 0 THEN 1 ELSE stddev_pop(xi) END AS si,
               avg(xs) AS a_s, CASE WHEN stddev_pop(xs) = 0 THEN 1 ELSE stddev_pop(xs) END AS s_s FROM imp)
SELECT shopper_id, (xi - ai) / si AS income_z, (xs - a_s) / s_s AS spending_z FROM imp, mom"""

CATEGORY_COUNTS_SQL = CLEANED + """
SELECT genre, count(*) AS customers FROM c WHERE genre IS NOT NULL GROUP BY genre"""

QUARTILE_BREAKPOINTS_SQL = CLEANED + """
SELECT 'annual_income_k' AS feature, quantile_cont(annual_income_k, 0.25) AS low, quantile_cont(annual_income_k, 0.75) AS high FROM c
UNION ALL
SELECT 'spending_score', quantile_cont(spending_score, 0.25), quantile_cont(spending_score, 0.75) FROM c"""

SELECT_FEATURES_SQL = """
SELECT DISTINCT shopper_id, age, annual_income_k, spending_score FROM shoppers"""

HISTOGRAM_SQL = CLEANED + """,
long AS (
  SELECT 'age' AS feature, CAST(age AS DOUBLE) AS v FROM c WHERE age IS NOT NULL
  UNION ALL SELECT 'annual_income_k', annual_income_k FROM c WHERE annual_income_k IS NOT NULL
  UNION ALL SELECT 'spending_score', CAST(spending_score AS DOUBLE) FROM c WHERE spending_score IS NOT NULL
),
r AS (SELECT feature, min(v) AS lo, max(v) AS hi, (max(v) - min(v)) / 20.0 AS w FROM long GROUP BY feature),
b AS (
  SELECT long.feature, CASE WHEN w = 0 THEN 1 ELSE least(20, CAST(floor((v - lo) / w) AS INTEGER) + 1) END AS bin
  FROM long JOIN r USING (feature)
),
cnt AS (SELECT feature, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT feature, lo, w, unnest(range(1, 21)) AS bin FROM r)
SELECT grid.feature, CAST(grid.bin AS INTEGER) AS bin, lo + (grid.bin - 1) * w AS lower, lo + grid.bin * w AS upper,
       coalesce(n, 0) AS count
FROM grid LEFT JOIN cnt ON grid.feature = cnt.feature AND grid.bin = cnt.bin"""

VALIDATE_RANGES_SQL = """
WITH s AS (SELECT DISTINCT * FROM signups),
p AS (
  SELECT request_id,
         list_filter([
           CASE WHEN age IS NOT NULL AND NOT (age BETWEEN 10 AND 100) THEN 'age' END,
           CASE WHEN annual_income_k IS NOT NULL AND NOT isnan(annual_income_k)
                     AND NOT (annual_income_k BETWEEN 1 AND 200) THEN 'annual_income_k' END,
           CASE WHEN spending_score IS NOT NULL AND NOT (spending_score BETWEEN 1 AND 100) THEN 'spending_score' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM s
)
SELECT request_id, problems, len(problems) = 0 AS accepted FROM p"""

VALIDATE_SAVED_MODELS_SQL = """
SELECT model_id, reason IS NULL AS valid, reason FROM (
  SELECT model_id,
    CASE
      WHEN model_version IS NULL OR algorithm IS NULL OR config IS NULL OR preprocessor IS NULL
           OR scaled_centers IS NULL OR centers_orig IS NULL OR personas IS NULL THEN 'missing_keys'
      WHEN model_version <> '0.2.0' THEN 'version_mismatch'
      WHEN NOT coalesce(preprocessor.fitted, false) THEN 'not_fitted'
      WHEN preprocessor.feature_names IS NULL
           OR NOT coalesce(preprocessor.feature_names = ['annual_income_k', 'spending_score'], false) THEN 'feature_mismatch'
      WHEN algorithm NOT IN ('kmeans', 'agglomerative', 'dbscan', 'gmm') THEN 'unknown_algorithm'
      WHEN len(scaled_centers) = 0 THEN 'no_centers'
      WHEN len(scaled_centers) <> len(list_distinct(list_transform(personas, lambda p: p.cluster))) THEN 'persona_count_mismatch'
    END AS reason
  FROM saved_models
)"""

LIBRARY_SQL = {
    "deduplicate": DEDUPLICATE_SQL,
    "impute_median": IMPUTE_MEDIAN_SQL,
    "impute_mode": IMPUTE_MODE_SQL,
    "standardize": STANDARDIZE_SQL,
    "category_counts": CATEGORY_COUNTS_SQL,
    "quartile_breakpoints": QUARTILE_BREAKPOINTS_SQL,
    "select_features": SELECT_FEATURES_SQL,
    "histogram": HISTOGRAM_SQL,
    "validate_ranges": VALIDATE_RANGES_SQL,
    "validate_saved_models": VALIDATE_SAVED_MODELS_SQL,
}

COLUMN_PROFILE_SQL = """
WITH s AS (SELECT * FROM shoppers), n AS (SELECT count(*) AS rows_ FROM s)
SELECT 'shopper_id' AS "column", 1 AS position, 'bigint' AS type, count(shopper_id) AS non_missing,
       (SELECT rows_ FROM n) - count(shopper_id) AS missing, count(DISTINCT shopper_id) AS "distinct" FROM s
UNION ALL SELECT 'genre', 2, 'string', count(genre), (SELECT rows_ FROM n) - count(genre), count(DISTINCT genre) FROM s
UNION ALL SELECT 'age', 3, 'int', count(age), (SELECT rows_ FROM n) - count(age), count(DISTINCT age) FROM s
UNION ALL SELECT 'annual_income_k', 4, 'double', count(annual_income_k) FILTER (WHERE NOT isnan(annual_income_k)),
       (SELECT rows_ FROM n) - count(annual_income_k) FILTER (WHERE NOT isnan(annual_income_k)),
       count(DISTINCT annual_income_k) FILTER (WHERE NOT isnan(annual_income_k)) FROM s
UNION ALL SELECT 'spending_score', 5, 'int', count(spending_score), (SELECT rows_ FROM n) - count(spending_score), count(DISTINCT spending_score) FROM s
UNION ALL SELECT 'mall_code', 6, 'string', count(mall_code), (SELECT rows_ FROM n) - count(mall_code), count(DISTINCT mall_code) FROM s
UNION ALL SELECT 'registered_at', 7, 'timestamp', count(registered_at), (SELECT rows_ FROM n) - count(registered_at), count(DISTINCT registered_at) FROM s"""

CORRELATION_MATRIX_SQL = CLEANED + """,
v AS (SELECT CAST(age AS DOUBLE) AS age, annual_income_k, CAST(spending_score AS DOUBLE) AS spending_score FROM c),
pairs AS (
  SELECT * FROM (VALUES ('age'), ('annual_income_k'), ('spending_score')) a(x),
                (VALUES ('age'), ('annual_income_k'), ('spending_score')) b(y)
),
long AS (
  SELECT p.x, p.y,
         CASE p.x WHEN 'age' THEN v.age WHEN 'annual_income_k' THEN v.annual_income_k ELSE v.spending_score END AS xv,
         CASE p.y WHEN 'age' THEN v.age WHEN 'annual_income_k' THEN v.annual_income_k ELSE v.spending_score END AS yv
  FROM pairs p, v
)
SELECT x, y,
       CASE WHEN count(*) >= 2 AND stddev_pop(xv) * stddev_pop(yv) > 0
            THEN round_even(covar_pop(xv, yv) / (stddev_pop(xv) * stddev_pop(yv)), 2) END AS r
FROM long WHERE xv IS NOT NULL AND yv IS NOT NULL GROUP BY x, y"""

CLASSIFY_PERSONA_SQL = CLEANED + """,
q AS (SELECT quantile_cont(annual_income_k, 0.25) AS il, quantile_cont(annual_income_k, 0.75) AS ih,
             quantile_cont(spending_score, 0.25) AS sl, quantile_cont(spending_score, 0.75) AS sh FROM c),
b AS (
  SELECT shopper_id,
         CASE WHEN annual_income_k < il THEN 'low' WHEN annual_income_k > ih THEN 'high' ELSE 'mid' END AS income_band,
         CASE WHEN spending_score < sl THEN 'low' WHEN spending_score > sh THEN 'high' ELSE 'mid' END AS spending_band
  FROM c, q
)
SELECT *, CASE
    WHEN income_band = 'high' AND spending_band = 'high' THEN 'vip'
    WHEN income_band = 'high' THEN 'saver'
    WHEN spending_band = 'high' THEN 'impulsive'
    WHEN income_band = 'low' THEN 'budget'
    ELSE 'mainstream' END AS persona
FROM b"""

CLUSTER_BY_NAME_SQL = """
WITH n AS (SELECT count(*) AS rows_ FROM (SELECT DISTINCT * FROM shoppers)),
m AS (
  SELECT config_id, n_clusters, linkage, eps, min_samples, covariance_type,
         CASE WHEN regexp_replace(lower(algorithm), '[-_ ]', '', 'g') IN ('kmeans', 'agglomerative', 'dbscan', 'gmm')
              THEN regexp_replace(lower(algorithm), '[-_ ]', '', 'g') END AS method
  FROM model_configs
)
SELECT config_id, method,
  CASE
    WHEN method IS NULL THEN 'unknown_algorithm'
    WHEN method IN ('kmeans', 'agglomerative', 'gmm') AND NOT coalesce(n_clusters >= 2 AND n_clusters < (SELECT rows_ FROM n), false) THEN 'bad_k'
    WHEN method = 'agglomerative' AND coalesce(linkage, 'ward') NOT IN ('ward', 'complete', 'average', 'single') THEN 'bad_linkage'
    WHEN method = 'gmm' AND coalesce(covariance_type, 'full') NOT IN ('full', 'tied', 'diag', 'spherical') THEN 'bad_covariance'
    WHEN method = 'dbscan' AND NOT coalesce(eps, 0.5) > 0 THEN 'bad_eps'
    WHEN method = 'dbscan' AND NOT coalesce(min_samples, 4) >= 1 THEN 'bad_min_samples'
  END AS error
FROM m"""

LIBRARY_SQL.update({
    "column_profile": COLUMN_PROFILE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "classify_persona": CLASSIFY_PERSONA_SQL,
    "cluster_by_name": CLUSTER_BY_NAME_SQL,
})

INTAKE_CELLS = """
WITH t0 AS (
  SELECT file_name, line_no,
         CASE WHEN line_no = 1 AND starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS l0
  FROM intake_lines
),
t AS (
  SELECT file_name, line_no,
         CASE WHEN suffix(l0, chr(13)) THEN substr(l0, 1, length(l0) - 1) ELSE l0 END AS text
  FROM t0
),
f AS (
  SELECT file_name, line_no, text,
         list_transform(string_split(text, ','), lambda x: regexp_replace(x, '^"(.*)"$', '\\1')) AS cells
  FROM t
),
hdr AS (SELECT file_name, cells AS header FROM f WHERE line_no = 1),
dat AS (SELECT f.file_name, f.line_no, f.cells, hdr.header FROM f JOIN hdr USING (file_name) WHERE f.line_no > 1 AND f.text <> ''),
cells AS (
  SELECT file_name, line_no, len(cells) > len(header) AS too_long,
         trim(CASE WHEN list_position(header, 'CustomerID') BETWEEN 1 AND len(cells) THEN cells[list_position(header, 'CustomerID')] END) AS cid,
         CASE WHEN list_position(header, 'Genre') BETWEEN 1 AND len(cells) THEN cells[list_position(header, 'Genre')] END AS genre,
         trim(CASE WHEN list_position(header, 'Age') BETWEEN 1 AND len(cells) THEN cells[list_position(header, 'Age')] END) AS age,
         trim(CASE WHEN list_position(header, 'Annual Income (k$)') BETWEEN 1 AND len(cells) THEN cells[list_position(header, 'Annual Income (k$)')] END) AS inc,
         trim(CASE WHEN list_position(header, 'Spending Score (1-100)') BETWEEN 1 AND len(cells) THEN cells[list_position(header, 'Spending Score (1-100)')] END) AS sp
  FROM dat
),
typed AS (
  SELECT file_name, line_no, too_long,
         CASE WHEN cid IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE cid END AS cid,
         CASE WHEN genre IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE genre END AS genre,
         CASE WHEN age IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE age END AS age,
         CASE WHEN inc IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE inc END AS inc,
         CASE WHEN sp IN ('', 'NA', 'N/A', 'NaN', 'null') THEN NULL ELSE sp END AS sp
  FROM cells
),
verdict AS (
  SELECT files.file_name, coalesce(agg.n, 0) AS data_rows,
    CASE
      WHEN coalesce(agg.too_long, false) THEN 'parse_error'
      WHEN coalesce(agg.n, 0) = 0 THEN 'empty'
      WHEN NOT list_has_all(coalesce(hdr.header, []), ['CustomerID', 'Genre', 'Age', 'Annual Income (k$)', 'Spending Score (1-100)']) THEN 'missing_columns'
      WHEN coalesce(agg.bad, false) THEN 'bad_kind'
    END AS reason
  FROM (SELECT DISTINCT file_name FROM intake_lines) files
  LEFT JOIN hdr USING (file_name)
  LEFT JOIN (
    SELECT file_name, count(*) AS n, bool_or(too_long) AS too_long,
           bool_or(   (cid IS NOT NULL AND NOT regexp_full_match(cid, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
                   OR (age IS NOT NULL AND NOT regexp_full_match(age, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
                   OR (inc IS NOT NULL AND NOT regexp_full_match(inc, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))
                   OR (sp IS NOT NULL AND NOT regexp_full_match(sp, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)'))) AS bad
    FROM typed GROUP BY file_name
  ) agg USING (file_name)
)"""

INGEST_CUSTOMER_FILES_SQL = INTAKE_CELLS + """
SELECT file_name, CASE WHEN reason IS NULL THEN 'accepted' ELSE 'rejected' END AS status, reason, data_rows FROM verdict"""

PARSE_CUSTOMER_CSV_SQL = INTAKE_CELLS + """
SELECT typed.file_name, typed.line_no, CAST(CAST(cid AS DECIMAL(38, 10)) AS BIGINT) AS customer_id, genre,
       CAST(age AS DOUBLE) AS age, CAST(inc AS DOUBLE) AS annual_income_k, CAST(sp AS DOUBLE) AS spending_score
FROM typed JOIN verdict USING (file_name) WHERE verdict.reason IS NULL"""

MODEL_SCORING = """
m AS (SELECT * FROM saved_models WHERE model_id = 7001),
cen AS (
  SELECT CAST(generate_subscripts(scaled_centers, 1) - 1 AS INTEGER) AS cluster, unnest(scaled_centers) AS c FROM m
),
usable AS (SELECT cluster, c FROM cen WHERE NOT isnan(c[1]) AND NOT isnan(c[2])),
per AS (SELECT p.cluster, p.persona FROM (SELECT unnest(personas) AS p FROM m)),
zed AS (
  SELECT v.*, (coalesce(inc, m.preprocessor.medians[1]) - m.preprocessor.means[1]) / m.preprocessor.sds[1] AS z0,
              (coalesce(sp, m.preprocessor.medians[2]) - m.preprocessor.means[2]) / m.preprocessor.sds[2] AS z1
  FROM v, m
),
dist AS (
  SELECT zed.*, usable.cluster, sqrt((z0 - c[1]) * (z0 - c[1]) + (z1 - c[2]) * (z1 - c[2])) AS d FROM zed, usable
),
best AS (SELECT key, arg_min(cluster, (d, cluster)) AS cluster, min(d) AS distance FROM dist GROUP BY key)"""

SCORE_SIGNUPS_SQL = """
WITH s AS (SELECT DISTINCT * FROM signups),
v AS (
  SELECT request_id AS key, shopper_id, age,
         CASE WHEN isnan(annual_income_k) THEN NULL ELSE annual_income_k END AS inc, CAST(spending_score AS DOUBLE) AS sp
  FROM s
  WHERE (age IS NULL OR age BETWEEN 10 AND 100)
    AND (annual_income_k IS NULL OR isnan(annual_income_k) OR annual_income_k BETWEEN 1 AND 200)
    AND (spending_score IS NULL OR spending_score BETWEEN 1 AND 100)
),""" + MODEL_SCORING + """
SELECT best.key AS request_id, v.shopper_id, best.cluster, best.distance, per.persona, pc.strategy
FROM best JOIN v USING (key) LEFT JOIN per USING (cluster) LEFT JOIN persona_catalog pc ON pc.persona = per.persona"""

RESCORE_ALL_SHOPPERS_SQL = CLEANED + """,
v AS (SELECT shopper_id AS key, annual_income_k AS inc, CAST(spending_score AS DOUBLE) AS sp FROM c),""" + MODEL_SCORING + """
SELECT best.key AS shopper_id, best.cluster, best.distance, per.persona
FROM best LEFT JOIN per USING (cluster)"""

LIBRARY_SQL.update({
    "ingest_customer_files": INGEST_CUSTOMER_FILES_SQL,
    "parse_customer_csv": PARSE_CUSTOMER_CSV_SQL,
    "score_signups": SCORE_SIGNUPS_SQL,
    "score_signup_stream": SCORE_SIGNUPS_SQL,
    "rescore_all_shoppers": RESCORE_ALL_SHOPPERS_SQL,
})


def _lloyd_sql(k: int = 5) -> str:
    """Recursive CTE replaying fixed-start Lloyd rounds over the standardized features."""
    anchors = "[[70.0, 40.0], [110.0, 60.0], [30.0, 60.0], [110.0, 20.0], [30.0, 20.0]]"
    dist = "list_transform({cs}, lambda q: sqrt((x - q[1]) * (x - q[1]) + (y - q[2]) * (y - q[2])))"
    lab = f"list_position({dist}, list_min({dist})) - 1"
    new_cs = ", ".join(
        f"CASE WHEN count(*) FILTER (WHERE lab = {j}) > 0 THEN [avg(x) FILTER (WHERE lab = {j}), avg(y) FILTER (WHERE lab = {j})] ELSE cs[{j + 1}] END"
        for j in range(k)
    )
    return STANDARDIZE_SQL.replace(
        "SELECT shopper_id, (xi - ai) / si AS income_z, (xs - a_s) / s_s AS spending_z FROM imp, mom",
        "",
    ).replace("WITH c AS", "WITH RECURSIVE c AS", 1) + f""",
z AS (SELECT shopper_id, (xi - ai) / si AS x, (xs - a_s) / s_s AS y FROM imp, mom),
starts AS (SELECT list_transform(list_slice({anchors}, 1, {k}), lambda p: [(p[1] - ai) / si, (p[2] - a_s) / s_s]) AS cs FROM mom),
lloyd(it, cs, prev, go) AS (
  SELECT 0, cs, CAST(NULL AS DOUBLE[][]), true FROM starts
  UNION ALL
  SELECT it + 1, [{new_cs}], cs,
         prev IS NULL OR count(*) FILTER (WHERE lab <> plab) > 0
  FROM (
    SELECT l.it, l.cs, l.prev, z.x, z.y,
           {lab.format(cs="l.cs")} AS lab,
           CASE WHEN l.prev IS NULL THEN -1 ELSE {lab.format(cs="l.prev")} END AS plab
    FROM lloyd l, z WHERE l.go AND l.it < 300
  )
  GROUP BY it, cs, prev
),
fin AS (SELECT cs, prev FROM lloyd WHERE NOT go OR it = 300 ORDER BY it LIMIT 1),
labelled AS (SELECT z.shopper_id, {lab.format(cs="coalesce(fin.prev, fin.cs)")} AS lab, fin.cs FROM z, fin)"""


KMEANS_FIXED_START_SQL = _lloyd_sql(5) + """
SELECT shopper_id, CAST(lab AS INTEGER) AS cluster, cs[lab + 1][1] AS center_income_z, cs[lab + 1][2] AS center_spending_z
FROM labelled"""

LIBRARY_SQL["kmeans_fixed_start"] = KMEANS_FIXED_START_SQL

_FIT_PERSONAS = """,
members AS (SELECT lab, count(*) AS n FROM labelled GROUP BY lab),
q AS (SELECT quantile_cont(annual_income_k, 0.25) AS il, quantile_cont(annual_income_k, 0.75) AS ih,
             quantile_cont(spending_score, 0.25) AS sl, quantile_cont(spending_score, 0.75) AS sh FROM c),
cent AS (
  SELECT CAST(m.lab AS INTEGER) AS cluster, fin.cs[m.lab + 1] AS center_z,
         [fin.cs[m.lab + 1][1] * si + ai, fin.cs[m.lab + 1][2] * s_s + a_s] AS center_orig
  FROM members m, fin, mom
),
named AS (
  SELECT cent.*, CASE
      WHEN center_orig[1] > ih AND center_orig[2] > sh THEN 'vip'
      WHEN center_orig[1] > ih THEN 'saver'
      WHEN center_orig[2] > sh THEN 'impulsive'
      WHEN center_orig[1] < il THEN 'budget'
      ELSE 'mainstream' END AS persona
  FROM cent, q
)"""

TRAIN_SEGMENT_MODEL_SQL = _lloyd_sql(5) + _FIT_PERSONAS + """
SELECT cluster, center_z, center_orig, persona, '0.2.0' AS model_version, 'kmeans' AS algorithm,
       ['annual_income_k', 'spending_score'] AS feature_names, [mi, ms] AS medians, [ai, a_s] AS means, [si, s_s] AS sds
FROM named, med, mom"""

SEGMENT_CUSTOMERS_FIXED_START_SQL = _lloyd_sql(5) + _FIT_PERSONAS + """
SELECT labelled.shopper_id, CAST(labelled.lab AS INTEGER) AS cluster, named.persona
FROM labelled JOIN named ON named.cluster = labelled.lab"""

LIBRARY_SQL["train_segment_model"] = TRAIN_SEGMENT_MODEL_SQL
LIBRARY_SQL["segment_customers_fixed_start"] = SEGMENT_CUSTOMERS_FIXED_START_SQL

ONE_HOT_SQL = CLEANED + """,
m AS (SELECT genre AS mode_value FROM c WHERE genre IS NOT NULL GROUP BY genre
      ORDER BY count(*) DESC, genre COLLATE "C" ASC LIMIT 1),
vocab AS (SELECT list(g ORDER BY g COLLATE "C") AS v FROM (SELECT DISTINCT coalesce(genre, mode_value) AS g FROM c, m)),
s AS (SELECT DISTINCT * FROM signups)
SELECT request_id, v AS vocabulary,
       list_transform(v, lambda w: CASE WHEN coalesce(s.genre, m.mode_value) = w THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS encoding
FROM s, vocab, m"""

PREPROCESS_SQL = CLEANED + """,
m AS (SELECT genre AS mode_value FROM c WHERE genre IS NOT NULL GROUP BY genre
      ORDER BY count(*) DESC, genre COLLATE "C" ASC LIMIT 1),
vocab AS (SELECT list(g ORDER BY g COLLATE "C") AS v FROM (SELECT DISTINCT coalesce(genre, mode_value) AS g FROM c, m)),
med AS (SELECT quantile_cont(age, 0.5) AS ma, quantile_cont(annual_income_k, 0.5) AS mi, quantile_cont(spending_score, 0.5) AS ms FROM c),
imp AS (SELECT c.shopper_id, coalesce(genre, mode_value) AS g, coalesce(CAST(age AS DOUBLE), ma) AS xa,
               coalesce(annual_income_k, mi) AS xi, coalesce(CAST(spending_score AS DOUBLE), ms) AS xs FROM c, med, m),
mom AS (SELECT avg(xa) AS aa, CASE WHEN stddev_pop(xa) = 0 THEN 1 ELSE stddev_pop(xa) END AS sa,
               avg(xi) AS ai, CASE WHEN stddev_pop(xi) = 0 THEN 1 ELSE stddev_pop(xi) END AS si,
               avg(xs) AS a_s, CASE WHEN stddev_pop(xs) = 0 THEN 1 ELSE stddev_pop(xs) END AS s_s FROM imp)
SELECT shopper_id,
       list_concat([(xa - aa) / sa, (xi - ai) / si, (xs - a_s) / s_s],
                   list_transform(v, lambda w: CASE WHEN g = w THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END)) AS features,
       list_concat(['age', 'annual_income_k', 'spending_score'], list_transform(v, lambda w: 'genre_' || w)) AS feature_names
FROM imp, mom, vocab"""

LIBRARY_SQL["one_hot"] = ONE_HOT_SQL
LIBRARY_SQL["preprocess"] = PREPROCESS_SQL
