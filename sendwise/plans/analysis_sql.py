"""DuckDB SQL stating what the analysis jobs return, used as test oracles."""

from __future__ import annotations

from sendwise.plans.preparation_sql import MESSAGES_CTE

_FEATURES = "client_id, x1, x2, x3, open_min, open_hour, delay_min, open_block, is_fast, n_messages, slot"
_PLOT_COLUMNS = ("x1", "x2", "x3", "open_min", "open_hour", "delay_min", "open_block", "is_fast", "n_messages")


def _bins_sql(source: str, col: str, k: int, label: str) -> str:
    """Equal-width bins of ``col`` over ``source``: bin, lo, hi, n, every bin emitted."""
    return f"""
SELECT * FROM (
  WITH r AS (SELECT min({col}) AS a, max({col}) AS b, count({col}) AS cnt FROM {source}),
  f AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi0
        FROM r WHERE cnt > 0),
  w AS (SELECT lo0, (hi0 - lo0) / {k} AS width FROM f),
  c AS (SELECT CAST(least(floor(({col} - lo0) / width) + 1, {k}) AS INTEGER) AS bin, count(*) AS n
        FROM {source}, w WHERE {col} IS NOT NULL GROUP BY 1),
  g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, {k + 1}))
  SELECT '{label}' AS "column", g.bin, lo0 + (g.bin - 1) * width AS lo, lo0 + g.bin * width AS hi,
         coalesce(c.n, 0) AS n
  FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
)"""


def _density_sql(source: str, col: str, k: int | None) -> str:
    """Unit-area histogram; ``k=None`` applies the Freedman-Diaconis rule capped at 50."""
    if k is None:
        k_expr = (
            "CAST(greatest(1, CASE WHEN iqr = 0 THEN least(50, floor(sqrt(n))) "
            "ELSE least(50, ceil((b - a) / (2 * iqr * pow(n, -1.0 / 3)))) END) AS INTEGER)"
        )
    else:
        k_expr = str(k)
    return f"""
WITH v AS (SELECT {col} AS x FROM {source} WHERE {col} IS NOT NULL),
s AS (SELECT count(*) AS n, min(x) AS a, max(x) AS b,
             quantile_cont(x, 0.75) - quantile_cont(x, 0.25) AS iqr FROM v),
f AS (SELECT n, {k_expr} AS k,
             CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0, CASE WHEN a = b THEN b + 0.5 ELSE b END AS hi0 FROM s),
w AS (SELECT n, k, lo0, (hi0 - lo0) / k AS width FROM f),
c AS (SELECT CAST(least(floor((x - lo0) / width) + 1, k) AS INTEGER) AS bin, count(*) AS cnt FROM v, w GROUP BY 1),
g AS (SELECT CAST(unnest(generate_series(1, k)) AS INTEGER) AS bin FROM w)
SELECT g.bin, lo0 + (g.bin - 1) * width AS lo, lo0 + g.bin * width AS hi, coalesce(cnt, 0) AS n,
       coalesce(cnt, 0) / (n * width) AS density
FROM g CROSS JOIN w LEFT JOIN c ON c.bin = g.bin
"""


def _box_sql(source: str, value: str, group: str) -> str:
    return f"""
WITH src AS (SELECT {group} AS g, {value} AS v FROM {source} WHERE {value} IS NOT NULL),
q AS (SELECT g, count(*) AS n, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median,
             quantile_cont(v, 0.75) AS q3 FROM src GROUP BY g)
SELECT g AS {group}, n, q1, median, q3,
       CAST(min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_lo,
       CAST(max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS DOUBLE) AS whisker_hi,
       count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1)) AS n_outliers
FROM src JOIN q USING (g) GROUP BY g, n, q1, median, q3
"""


OPEN_HOUR_COUNTS_SQL = """
SELECT open_hour, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, open_hour) AS INTEGER) AS rank
FROM features_train GROUP BY open_hour
"""

BLOCK_COUNTS_SQL = """
SELECT 'train' AS split, open_block, count(*) AS n, count(*) / (SELECT count(*) FROM features_train) AS share
FROM features_train GROUP BY open_block
UNION ALL
SELECT 'test', open_block, count(*), count(*) / (SELECT count(*) FROM features_test)
FROM features_test GROUP BY open_block
"""

DELAY_QUANTILES_SQL = "\nUNION ALL\n".join(
    f"SELECT CAST({q} AS DOUBLE) AS q, CAST(quantile_cont(delay_min, {q}) AS DOUBLE) AS value FROM features_train"
    for q in (0.2, 0.25, 0.5, 0.75, 0.8)
)

CLIENT_FAST_SHARE_SQL = """
SELECT client_id, count(*) FILTER (WHERE delay_min < 60) AS n_fast, count(*) AS n_total,
       count(*) FILTER (WHERE delay_min < 60) / count(*) AS fast_share
FROM features_train GROUP BY client_id
"""

FAST_BLOCK_CROSSTAB_SQL = """
SELECT client_id,
       nullif(count(*) FILTER (WHERE open_block = 0), 0) AS block0,
       nullif(count(*) FILTER (WHERE open_block = 1), 0) AS block1,
       nullif(count(*) FILTER (WHERE open_block = 2), 0) AS block2
FROM features_train WHERE delay_min < 60 GROUP BY client_id
"""

FAST_BLOCK_SPREAD_SQL = """
SELECT client_id, CAST(count(DISTINCT open_block) FILTER (WHERE delay_min < 60) AS INTEGER) AS n_blocks
FROM features_train GROUP BY client_id
"""

COUNT_CLIENTS_SQL = """
SELECT 'train' AS split, count(DISTINCT client_id) AS clients,
       count(DISTINCT client_id) FILTER (WHERE is_fast = 1) AS fast_clients, count(*) AS rows FROM features_train
UNION ALL
SELECT 'test', count(DISTINCT client_id), count(DISTINCT client_id) FILTER (WHERE is_fast = 1), count(*)
FROM features_test
"""

CLIENT_ROWS_SQL = """
SELECT DISTINCT client_id, x1, CASE WHEN x3 IN (0, 3) THEN 1 ELSE 0 END AS x3_flag, is_fast FROM features_train
"""

MORNING_SHARE_SQL = """
SELECT count(*) FILTER (WHERE open_block = 1) / nullif(count(*) FILTER (WHERE open_block IN (1, 2)), 0)
       AS morning_share
FROM features_train
"""

DAYTIME_MESSAGES_SQL = f"SELECT {_FEATURES} FROM features_train WHERE open_hour >= 7 AND open_hour <= 23"

SEASONAL_COHORT_SQL = (
    f"SELECT {_FEATURES} FROM features_train WHERE open_hour >= 7 AND open_hour <= 23 AND is_fast = 0"
)

BELOW_DELAY_QUANTILE_SQL = f"""
SELECT {_FEATURES} FROM features_train
WHERE delay_min < (SELECT quantile_cont(delay_min, 0.2) FROM features_train)
"""

X3_FLAG_SQL = "SELECT client_id, CASE WHEN x3 IN (0, 3) THEN 1 ELSE 0 END AS x3_flag FROM new_clients"

_SEGMENT = (
    "CAST(2 * CASE WHEN x2 > (SELECT quantile_cont(x2, 0.5) FROM features_train) THEN 1 ELSE 0 END + is_fast"
    " AS INTEGER)"
)

X2_FAST_SEGMENT_SQL = f"SELECT DISTINCT client_id, {_SEGMENT} AS segment FROM features_train"

FEATURE_HISTOGRAMS_SQL = "\nUNION ALL\n".join(
    _bins_sql("contact_log", c, k, c) for c, k in (("x1", 10), ("x2", 10), ("x3", 10), ("m", 15))
)

DELAY_DENSITY_SQL = _density_sql("features_train", "delay_min", None)

OPEN_HOUR_DENSITY_SQL = _density_sql("features_train", "open_hour", 24)

SENT_TIME_DENSITY_SQL = MESSAGES_CTE + ", sends AS (SELECT sent_min FROM features)" + _density_sql(
    "sends", "sent_min", None
).replace("WITH v AS", ", v AS", 1)

DELAY_GAPS_SQL = """
WITH s AS (SELECT min(delay_min) AS a, max(delay_min) AS b FROM features_train),
g AS (SELECT unnest(generate_series(a, b)) AS d FROM s)
SELECT CAST(d AS INTEGER) AS delay_min FROM g
WHERE NOT EXISTS (SELECT 1 FROM features_train t WHERE t.delay_min = g.d)
"""

HOUR_BY_MESSAGES_BOX_SQL = _box_sql("features_train", "open_hour", "n_messages")

DELAY_BY_BLOCK_BOX_SQL = _box_sql("features_train", "delay_min", "open_block")

SAME_DAY_DELAY_BY_BLOCK_BOX_SQL = (
    MESSAGES_CTE
    + ", same_day AS (SELECT open_block, open_min - sent_min AS same_day_delay FROM features"
    " WHERE open_min - sent_min >= 0)"
    + _box_sql("same_day", "same_day_delay", "open_block").replace("WITH src AS", ", src AS", 1)
)

_X2_EDGES = """x2_edges AS (
  SELECT DISTINCT unnest([quantile_cont(x2, 0.25), quantile_cont(x2, 0.5), quantile_cont(x2, 0.75)]) AS e
  FROM features_train
)"""

X2_QUANTILE_BINS_SQL = f"""
WITH {_X2_EDGES}, v AS (SELECT DISTINCT x2 FROM features_train)
SELECT x2, CAST((SELECT count(*) FROM x2_edges WHERE e < v.x2) AS INTEGER) AS x2_bin FROM v
"""

HOUR_BY_X2_QUARTILE_BOX_SQL = (
    f"WITH {_X2_EDGES}, binned AS (SELECT open_hour, CAST((SELECT count(*) FROM x2_edges WHERE e < t.x2) AS INTEGER)"
    " AS x2_bin FROM features_train t)"
    + _box_sql("binned", "open_hour", "x2_bin").replace("WITH src AS", ", src AS", 1)
)

OPEN_HOUR_KDE_BY_SEGMENT_SQL = f"""
WITH seg AS (SELECT open_hour AS v, {_SEGMENT} AS segment FROM features_train),
r AS (SELECT min(v) AS a, max(v) AS b FROM seg),
g AS (SELECT segment, count(*) AS n, stddev_samp(v) * pow(count(*), -0.2) AS h FROM seg GROUP BY segment),
pts AS (SELECT CAST(range AS INTEGER) AS point, a + range * ((b - a) / 99) AS x FROM r, range(0, 100))
SELECT seg.segment, point, x,
       CASE WHEN h > 0 THEN sum(exp(-0.5 * ((x - v) / h) * ((x - v) / h))) / (n * h * sqrt(2 * pi())) END AS density
FROM seg JOIN g USING (segment) CROSS JOIN pts
GROUP BY seg.segment, point, x, n, h
"""


def _pair_sql() -> str:
    cols = ("x1", "x2", "open_hour")
    frames = ", ".join(
        f"CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END AS lo_{c}, "
        f"(CASE WHEN min({c}) = max({c}) THEN max({c}) + 0.5 ELSE max({c}) END"
        f" - CASE WHEN min({c}) = max({c}) THEN min({c}) - 0.5 ELSE min({c}) END) / 20 AS w_{c}"
        for c in cols
    )
    binned = ", ".join(f"CAST(least(floor(({c} - lo_{c}) / w_{c}) + 1, 20) AS INTEGER) AS b_{c}" for c in cols)
    parts = []
    for i, a in enumerate(cols):
        for b in cols[i + 1 :]:
            parts.append(
                f"SELECT is_fast, '{a}' AS col_a, '{b}' AS col_b, b_{a} AS bin_a, b_{b} AS bin_b, count(*) AS n"
                f" FROM binned GROUP BY is_fast, b_{a}, b_{b}"
            )
    return (
        f"WITH f AS (SELECT {frames} FROM features_train),\n"
        f"binned AS (SELECT is_fast, {binned} FROM features_train, f)\n" + "\nUNION ALL\n".join(parts)
    )


FEATURE_PAIR_DENSITY_SQL = _pair_sql()


def _compare_sql() -> str:
    parts = []
    both = "(SELECT 'train' AS split, * FROM features_train UNION ALL SELECT 'test', * FROM features_test)"
    for c in _PLOT_COLUMNS:
        parts.append(
            f"""
SELECT * FROM (
  WITH t AS {both},
  r AS (SELECT min({c}) AS a, max({c}) AS b FROM t),
  w AS (SELECT CASE WHEN a = b THEN a - 0.5 ELSE a END AS lo0,
               ((CASE WHEN a = b THEN b + 0.5 ELSE b END) - (CASE WHEN a = b THEN a - 0.5 ELSE a END)) / 10 AS width
        FROM r),
  c AS (SELECT split, CAST(least(floor(({c} - lo0) / width) + 1, 10) AS INTEGER) AS bin, count(*) AS n
        FROM t, w GROUP BY 1, 2),
  s AS (SELECT split, count(*) AS rows FROM t GROUP BY split),
  g AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 11))
  SELECT s.split, '{c}' AS "column", g.bin, lo0 + (g.bin - 1) * width AS lo, lo0 + g.bin * width AS hi,
         coalesce(c.n, 0) AS n, coalesce(c.n, 0) / s.rows AS share
  FROM s CROSS JOIN g CROSS JOIN w LEFT JOIN c ON c.split = s.split AND c.bin = g.bin
)"""
        )
    return "\nUNION ALL\n".join(parts)


COMPARE_SPLIT_HISTOGRAMS_SQL = _compare_sql()

HOLDOUT_ROWS_SQL = f"""
SELECT {_FEATURES} FROM features_test WHERE client_id NOT IN (SELECT client_id FROM features_train)
"""

SPLIT_LEAKAGE_CHECK_SQL = """
SELECT count(DISTINCT client_id) AS shared_clients, count(*) AS shared_test_rows
FROM features_test WHERE client_id IN (SELECT client_id FROM features_train)
"""

SORT_BY_OPEN_HOUR_SQL = f"""
SELECT row_number() OVER (ORDER BY open_hour, client_id, x1, x2, x3, open_min, delay_min, open_block, is_fast,
                          n_messages, slot) AS rank, {_FEATURES}
FROM features_train
"""

STANDARDIZE_FEATURES_SQL = """
WITH s AS (SELECT avg(x1) AS m1, stddev_pop(x1) AS s1, avg(x2) AS m2, stddev_pop(x2) AS s2,
                  avg(x3) AS m3, stddev_pop(x3) AS s3 FROM new_clients)
SELECT client_id,
       CASE WHEN s1 = 0 THEN CASE WHEN x1 IS NOT NULL THEN 0.0 END ELSE (x1 - m1) / s1 END AS z_x1,
       CASE WHEN s2 = 0 THEN CASE WHEN x2 IS NOT NULL THEN 0.0 END ELSE (x2 - m2) / s2 END AS z_x2,
       CASE WHEN s3 = 0 THEN CASE WHEN x3 IS NOT NULL THEN 0.0 END ELSE (x3 - m3) / s3 END AS z_x3
FROM new_clients, s
"""

FEATURE_SPLITS_ROUND_TRIP_SQL = f"""
SELECT 'train' AS split, {_FEATURES} FROM features_train
UNION ALL
SELECT 'test' AS split, {_FEATURES} FROM features_test
"""

ASYMMETRIC_GRADIENTS_SQL = """
SELECT client_id, slot, open_min, CAST(open_min - 540 AS DOUBLE) AS residual,
       -2.0 * CASE WHEN open_min - 540 < 0 THEN 100.0 ELSE 1.0 END * (open_min - 540) AS grad,
       2.0 * CASE WHEN open_min - 540 < 0 THEN 100.0 ELSE 1.0 END AS hess
FROM features_train
"""

CLIENT_WAIT_SQL = """
SELECT client_id,
       CAST(min(CASE WHEN open_min - 540 < 0 THEN open_min - 540 + 1440 ELSE open_min - 540 END) AS DOUBLE) AS wait_min
FROM features_test GROUP BY client_id
"""

WAIT_METRICS_SQL = f"""
WITH w AS ({CLIENT_WAIT_SQL})
SELECT sqrt(avg(wait_min * wait_min)) AS rmse, avg(wait_min) AS mae,
       100.0 * avg(CASE WHEN wait_min < 60 THEN 1.0 ELSE 0.0 END) AS pct_lt_60,
       100.0 * avg(CASE WHEN wait_min < 120 THEN 1.0 ELSE 0.0 END) AS pct_lt_120,
       100.0 * avg(CASE WHEN wait_min > 480 THEN 1.0 ELSE 0.0 END) AS pct_gt_480
FROM w
"""

X1_AUC_SQL = """
WITH c AS (
  SELECT DISTINCT 'train' AS split, client_id, x1, is_fast FROM features_train
  UNION ALL
  SELECT DISTINCT 'test', client_id, x1, is_fast FROM features_test
), pos AS (SELECT split, x1 FROM c WHERE is_fast = 1), neg AS (SELECT split, x1 FROM c WHERE is_fast <> 1),
sizes AS (SELECT split, count(*) FILTER (WHERE is_fast = 1) AS p, count(*) FILTER (WHERE is_fast <> 1) AS n
          FROM c GROUP BY split),
wins AS (SELECT pos.split, sum(CASE WHEN pos.x1 > neg.x1 THEN 1.0 WHEN pos.x1 = neg.x1 THEN 0.5 ELSE 0.0 END) AS w
         FROM pos JOIN neg ON pos.split = neg.split GROUP BY pos.split)
SELECT sizes.split, CASE WHEN p > 0 AND n > 0 THEN w / (p * n) END AS auc
FROM sizes LEFT JOIN wins USING (split)
"""

X3_FLAG_ACCURACY_SQL = """
WITH c AS (
  SELECT DISTINCT 'train' AS split, client_id, x3, is_fast FROM features_train
  UNION ALL
  SELECT DISTINCT 'test', client_id, x3, is_fast FROM features_test
)
SELECT split, avg(CASE WHEN (CASE WHEN x3 IN (0, 3) THEN 1 ELSE 0 END) = is_fast THEN 1.0 ELSE 0.0 END) AS accuracy
FROM c GROUP BY split
"""

WAIT_BY_SEND_HOUR_SQL = """
WITH h AS (SELECT CAST(range AS INTEGER) AS send_hour FROM range(0, 24)),
w AS (
  SELECT send_hour, client_id,
         CAST(min(CASE WHEN open_min - 60 * send_hour < 0 THEN open_min - 60 * send_hour + 1440
                       ELSE open_min - 60 * send_hour END) AS DOUBLE) AS wait_min
  FROM features_test CROSS JOIN h GROUP BY send_hour, client_id
)
SELECT send_hour, sqrt(avg(wait_min * wait_min)) AS rmse, avg(wait_min) AS mae,
       100.0 * avg(CASE WHEN wait_min < 60 THEN 1.0 ELSE 0.0 END) AS pct_lt_60,
       100.0 * avg(CASE WHEN wait_min < 120 THEN 1.0 ELSE 0.0 END) AS pct_lt_120,
       100.0 * avg(CASE WHEN wait_min > 480 THEN 1.0 ELSE 0.0 END) AS pct_gt_480
FROM w GROUP BY send_hour
"""
