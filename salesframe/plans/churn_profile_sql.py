"""Independent SQL statements of the churn-table profile queries and score metrics.

DuckDB dialect over a view named subscriber_accounts. ``SELECT DISTINCT *``
keeps exact duplicate rows once (nulls compare equal). White space at the edges
is ASCII white space or a Unicode separator.
"""

from salesframe.sources.store import SUBSCRIBER_SCHEMA

_STRIP = r"regexp_replace({c}, '^[\s\pZ]+|[\s\pZ]+$', '', 'g')"
_DISTINCT = "(SELECT DISTINCT * FROM subscriber_accounts)"
_LABEL = "CASE WHEN {s} = 'Yes' THEN 1 WHEN {s} = 'No' THEN 0 END".format(s=_STRIP.format(c="churn_label"))

TEXT_COLUMNS = [f.name for f in SUBSCRIBER_SCHEMA.fields if f.dataType.simpleString() == "string"]
NUMERIC_COLUMNS = [f.name for f in SUBSCRIBER_SCHEMA.fields if f.dataType.simpleString() in ("int", "double")]


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


CHURN_LABEL_COUNTS_SQL = f"""
SELECT churn_label, CAST(COUNT(*) AS BIGINT) AS accounts FROM {_DISTINCT} GROUP BY churn_label
"""

CHURN_RATE_SQL = f"""
SELECT CAST(COUNT(*) AS BIGINT) AS accounts, CAST(COUNT(l) AS BIGINT) AS labelled,
       CAST(COUNT(*) FILTER (WHERE l = 1) AS BIGINT) AS churned, CAST(AVG(l) AS DOUBLE) AS churn_rate
FROM (SELECT {_LABEL} AS l FROM {_DISTINCT})
"""

CHURN_RATE_BY_CONTRACT_SQL = f"""
SELECT contract, CAST(COUNT(*) AS BIGINT) AS accounts, CAST(AVG(l) AS DOUBLE) AS churn_rate
FROM (SELECT contract, {_LABEL} AS l FROM {_DISTINCT})
WHERE contract IS NOT NULL AND l IS NOT NULL
GROUP BY contract
"""

CONTRACT_CHURN_CROSSTAB_SQL = f"""
SELECT contract, churn, CAST(COUNT(*) AS BIGINT) AS accounts
FROM (SELECT contract, {_STRIP.format(c="churn_label")} AS churn FROM {_DISTINCT})
WHERE contract IS NOT NULL AND churn IS NOT NULL
GROUP BY contract, churn
"""

TOP_CHURN_REASONS_SQL = f"""
SELECT churn_reason AS reason, CAST(COUNT(*) AS BIGINT) AS accounts,
       CAST(ROW_NUMBER() OVER (ORDER BY COUNT(*) DESC, churn_reason) AS INTEGER) AS rank
FROM {_DISTINCT} WHERE churn_reason IS NOT NULL
GROUP BY churn_reason
ORDER BY accounts DESC, reason
LIMIT 3
"""

COLUMN_CARDINALITY_SQL = _union([
    f"SELECT '{c}' AS column_name, CAST(COUNT(DISTINCT {c}) AS BIGINT) AS distinct_values FROM subscriber_accounts"
    for c in TEXT_COLUMNS])

DESCRIBE_CATEGORICAL_SQL = _union([f"""
SELECT '{c}' AS column_name, CAST(COALESCE(SUM(cnt), 0) AS BIGINT) AS n, CAST(COUNT(v) AS BIGINT) AS distinct_values,
       first(v ORDER BY cnt DESC, v) AS top, CAST(MAX(cnt) AS BIGINT) AS freq
FROM (SELECT {c} AS v, COUNT(*) AS cnt FROM {_DISTINCT} WHERE {c} IS NOT NULL GROUP BY {c})"""
                                   for c in TEXT_COLUMNS])

DESCRIBE_NUMERIC_SQL = _union([f"""
SELECT '{c}' AS column_name, CAST(COUNT({c}) AS BIGINT) AS n, AVG({c}::DOUBLE) AS mean,
       stddev_samp({c}::DOUBLE) AS stddev, MIN({c})::DOUBLE AS min,
       quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, MAX({c})::DOUBLE AS max
FROM {_DISTINCT}""" for c in NUMERIC_COLUMNS])

TABLE_OVERVIEW_SQL = _union([
    f"SELECT '{f.name}' AS column_name, {i + 1} AS position, '{f.dataType.simpleString()}' AS data_type, "
    f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT({f.name}) AS BIGINT) AS non_null FROM subscriber_accounts"
    for i, f in enumerate(SUBSCRIBER_SCHEMA.fields)])

CATEGORICAL_LEVELS_SQL = _union([f"""
SELECT '{c}' AS column_name, level, CAST(ROW_NUMBER() OVER (ORDER BY level) - 1 AS INTEGER) AS code
FROM (SELECT DISTINCT {c} AS level FROM subscriber_accounts WHERE {c} IS NOT NULL)"""
                                  for c in TEXT_COLUMNS if c not in ("customer_id", "total_charges")])


def _histogram(col: str, bins: int = 30) -> str:
    return f"""
WITH v AS (SELECT {col}::DOUBLE AS v FROM {_DISTINCT} WHERE {col} IS NOT NULL),
b AS (SELECT CASE WHEN MIN(v) = MAX(v) THEN MIN(v) - 0.5 ELSE MIN(v) END AS lo,
             CASE WHEN MIN(v) = MAX(v) THEN MAX(v) + 0.5 ELSE MAX(v) END AS hi FROM v),
w AS (SELECT lo, hi, (hi - lo) / {bins} AS w FROM b),
k AS (SELECT v.v, w.lo, w.w, FLOOR((v.v - w.lo) / w.w) AS k FROM v, w),
binned AS (
  SELECT LEAST(GREATEST(CASE WHEN v < lo + k * w THEN k - 1 WHEN v >= lo + (k + 1) * w THEN k + 1 ELSE k END, 0),
               {bins - 1})::INTEGER AS bin, COUNT(*) AS n
  FROM k GROUP BY 1
)
SELECT s.bin::INTEGER AS bin, w.lo + s.bin * w.w AS lower, w.lo + (s.bin + 1) * w.w AS upper,
       CAST(COALESCE(binned.n, 0) AS BIGINT) AS accounts
FROM range({bins}) s(bin) CROSS JOIN w LEFT JOIN binned ON binned.bin = s.bin
"""


TENURE_HISTOGRAM_SQL = _histogram("tenure_months")
MONTHLY_CHARGES_HISTOGRAM_SQL = _histogram("monthly_charges")

MONTHLY_CHARGES_DENSITY_SQL = f"""
WITH v AS (
  SELECT {_STRIP.format(c="churn_label")} AS churn, monthly_charges AS x
  FROM {_DISTINCT} WHERE churn_label IS NOT NULL AND monthly_charges IS NOT NULL
), g AS (
  SELECT churn, COUNT(*) AS n, stddev_samp(x) AS s, MIN(x) AS lo, MAX(x) AS hi FROM v GROUP BY churn
  HAVING COUNT(*) >= 2 AND stddev_samp(x) > 0
), h AS (SELECT *, s * pow(n::DOUBLE, -0.2) AS h FROM g),
grid AS (
  SELECT churn, n, h, p.point::INTEGER AS point,
         (lo - 3 * h) + p.point * ((hi + 3 * h) - (lo - 3 * h)) / 199 AS gx
  FROM h CROSS JOIN range(200) p(point)
)
SELECT grid.churn, point, gx AS x,
       SUM(exp(-pow(gx - v.x, 2) / (2 * h * h))) / (n * h * sqrt(2 * pi())) AS density
FROM grid JOIN v ON v.churn = grid.churn
GROUP BY grid.churn, point, gx, n, h
"""

_CORR_COLUMNS = [c for c in NUMERIC_COLUMNS if c != "count"]

CORRELATION_MATRIX_SQL = _union([f"""
SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN regr_count({a}::DOUBLE, {b}::DOUBLE) >= 2 AND regr_sxx({a}::DOUBLE, {b}::DOUBLE) > 0
                 AND regr_syy({a}::DOUBLE, {b}::DOUBLE) > 0
            THEN {"1.0" if a == b else f"regr_sxy({a}::DOUBLE, {b}::DOUBLE) / sqrt(regr_sxx({a}::DOUBLE, {b}::DOUBLE) * regr_syy({a}::DOUBLE, {b}::DOUBLE))"}
       END AS correlation
FROM {_DISTINCT}""" for a in _CORR_COLUMNS for b in _CORR_COLUMNS])

SCORE_CLASSIFICATION_METRICS_SQL = f"""
WITH c AS (
  SELECT COUNT(*) FILTER (WHERE churn_score > 50 AND churn_value = 1) AS tp,
         COUNT(*) FILTER (WHERE churn_score > 50 AND churn_value = 0) AS fp,
         COUNT(*) FILTER (WHERE churn_score <= 50 AND churn_value = 0) AS tn,
         COUNT(*) FILTER (WHERE churn_score <= 50 AND churn_value = 1) AS fn
  FROM {_DISTINCT}
)
SELECT CAST(tp AS BIGINT) AS true_positives, CAST(fp AS BIGINT) AS false_positives,
       CAST(tn AS BIGINT) AS true_negatives, CAST(fn AS BIGINT) AS false_negatives,
       COALESCE((tp + tn)::DOUBLE / NULLIF(tp + fp + tn + fn, 0), 0) AS accuracy,
       COALESCE(tp::DOUBLE / NULLIF(tp + fp, 0), 0) AS precision,
       COALESCE(tp::DOUBLE / NULLIF(tp + fn, 0), 0) AS recall
FROM c
"""

_SCORE_GROUPS = f"""
WITH g AS (
  SELECT churn_score AS s, COUNT(*) FILTER (WHERE churn_value = 1) AS pos,
         COUNT(*) FILTER (WHERE churn_value = 0) AS neg
  FROM {_DISTINCT} GROUP BY churn_score
), c AS (
  SELECT s, pos, neg,
         SUM(pos) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_pos,
         SUM(neg) OVER (ORDER BY s DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_neg,
         ROW_NUMBER() OVER (ORDER BY s DESC) AS point,
         SUM(pos) OVER () AS p_total, SUM(neg) OVER () AS n_total
  FROM g
)
"""

SCORE_ROC_CURVE_SQL = _SCORE_GROUPS + """
SELECT 0 AS point, CAST(NULL AS INTEGER) AS threshold, 0.0::DOUBLE AS fpr, 0.0::DOUBLE AS tpr
UNION ALL
SELECT point::INTEGER, s::INTEGER, cum_neg::DOUBLE / n_total, cum_pos::DOUBLE / p_total FROM c
"""

SCORE_ROC_AUC_SQL = _SCORE_GROUPS + """
SELECT SUM(neg * (cum_pos - pos + pos / 2.0)) / (MAX(p_total)::DOUBLE * MAX(n_total)) AS auc FROM c
"""

STRATIFIED_SPLIT_SQL = f"""
WITH a AS (
  SELECT customer_id, {_LABEL} AS label FROM {_DISTINCT}
), l AS (SELECT * FROM a WHERE label IS NOT NULL),
sizes AS (SELECT label, COUNT(*) AS n_c FROM l GROUP BY label),
tot AS (SELECT SUM(n_c) AS n, CAST(ceil(0.2 * SUM(n_c)) AS BIGINT) AS t FROM sizes),
base AS (
  SELECT s.label, (s.n_c * t.t) // t.n AS q, (s.n_c * t.t) % t.n AS r, t.t FROM sizes s, tot t
), extra AS (
  SELECT label, q + CASE WHEN ROW_NUMBER() OVER (ORDER BY r DESC, CAST(label AS VARCHAR))
                               <= t - SUM(q) OVER () THEN 1 ELSE 0 END AS quota
  FROM base
), ranked AS (
  SELECT customer_id, label,
         ROW_NUMBER() OVER (PARTITION BY label ORDER BY md5('42:' || customer_id), customer_id) AS rk
  FROM l
)
SELECT r.customer_id, r.label, CASE WHEN r.rk <= e.quota THEN 'test' ELSE 'train' END AS split
FROM ranked r JOIN extra e ON e.label = r.label
"""

_TOTAL = (f"CASE WHEN regexp_full_match(trim(total_charges), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
          f"THEN TRY_CAST(trim(total_charges) AS DOUBLE) END")

_CLEAN_COLUMNS = ", ".join(
    f"COALESCE({_TOTAL}, round_even(monthly_charges * tenure_months, 2)) AS total_charges"
    if f.name == "total_charges" else f.name for f in SUBSCRIBER_SCHEMA.fields)

CHURN_CLEAN_SQL = f"""
SELECT {_CLEAN_COLUMNS},
       {_STRIP.format(c="churn_label")} AS Churn, {_LABEL} AS ChurnBinary
FROM {_DISTINCT}
"""

_FEATURE_EXCLUDE = ("customer_id", "lat_long", "city", "total_charges")
_FEATURE_NUMERIC = [c for c in NUMERIC_COLUMNS if "churn" not in c.lower()] + ["total_charges"]
_FEATURE_TEXT = [c for c in TEXT_COLUMNS if "churn" not in c.lower() and c not in _FEATURE_EXCLUDE]

_LABELLED = f"""
WITH l AS (
  SELECT *, COALESCE({_TOTAL}, round_even(monthly_charges * tenure_months, 2)) AS total_num
  FROM {_DISTINCT} WHERE ({_LABEL}) IS NOT NULL
)
"""

CHURN_FEATURE_MATRIX_SQL = _LABELLED + _union(
    [f"SELECT customer_id, '{c}' AS feature, COALESCE({'total_num' if c == 'total_charges' else c}::DOUBLE, 0.0) AS value "
     f"FROM l" for c in _FEATURE_NUMERIC]
    + [f"""SELECT l.customer_id, '{c}_' || k.level AS feature,
       CASE WHEN COALESCE(l.{c}, 'NA') = k.level THEN 1.0 ELSE 0.0 END AS value
FROM l CROSS JOIN (
  SELECT level FROM (SELECT DISTINCT COALESCE({c}, 'NA') AS level FROM l)
  WHERE level > (SELECT MIN(COALESCE({c}, 'NA')) FROM l)
) k""" for c in _FEATURE_TEXT])

CHURN_CLEAN_SUMMARY_SQL = f"""
WITH c AS ({CHURN_CLEAN_SQL})
SELECT 'rows' AS measure, CAST(NULL AS VARCHAR) AS value, CAST(COUNT(*) AS DOUBLE) AS amount FROM c
UNION ALL
SELECT 'columns', NULL, {float(len(SUBSCRIBER_SCHEMA.fields) + 2)}
UNION ALL
SELECT 'churn_rate', NULL, CAST(AVG(ChurnBinary) AS DOUBLE) FROM c
UNION ALL
SELECT 'churn_count', Churn, CAST(COUNT(*) AS DOUBLE) FROM c GROUP BY Churn
"""
