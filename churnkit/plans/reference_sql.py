"""DuckDB SQL that states what each report returns, for checking the Spark jobs.

The statements read the tables registered as views under their own names
(`shop_events`, `event_uploads`, `scenario_grid`) and use the same defaults as
`churnkit.plans.jobs`. They are written straight from the definitions of the
features and the score, independently of the Spark code. Double literals are
written in exponent form so that DuckDB does not read them as decimals.
"""

from __future__ import annotations

VALID_EVENTS_SQL = """
SELECT "timestamp", visitorid, event, itemid, transactionid
FROM shop_events WHERE "timestamp" IS NOT NULL
"""

# Visitor features at min_events 2 and CLV settings 100 / 120 / 20.
USER_FEATURES_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}),
as_of AS (SELECT max("timestamp") AS as_of FROM ev),
kept AS (
  SELECT visitorid FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid HAVING count(*) >= 2
),
e AS (SELECT * FROM ev WHERE visitorid IN (SELECT visitorid FROM kept)),
per_day AS (
  SELECT visitorid, CAST("timestamp" AS DATE) AS d, count(*) AS c FROM e GROUP BY visitorid, d
),
day_stats AS (
  SELECT visitorid, avg(c) AS avg_events_per_day,
         coalesce(stddev_samp(c), 0e0) AS std_events_per_day,
         CAST(max(c) AS BIGINT) AS max_events_per_day
  FROM per_day GROUP BY visitorid
),
base AS (
  SELECT visitorid, count(*) AS n,
         min("timestamp") AS first_activity, max("timestamp") AS last_activity,
         CAST(count(DISTINCT "timestamp") AS BIGINT) AS unique_sessions,
         CAST(count(DISTINCT event) AS BIGINT) AS event_types,
         CAST(count(DISTINCT itemid) AS BIGINT) AS unique_items,
         CAST(count(transactionid) AS BIGINT) AS total_transactions,
         CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS addtocart,
         CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS "transaction",
         CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS "view"
  FROM e GROUP BY visitorid
),
f0 AS (
  SELECT b.*, d.avg_events_per_day, d.std_events_per_day, d.max_events_per_day,
         date_sub('day', b.first_activity, b.last_activity) AS activity_span,
         date_sub('day', b.last_activity, (SELECT as_of FROM as_of)) AS recency
  FROM base b JOIN day_stats d USING (visitorid)
),
f1 AS (
  SELECT *,
    CAST(n AS DOUBLE) / (activity_span + 1) AS raw_frequency,
    CAST("transaction" AS DOUBLE) / n AS conversion_rate,
    CASE WHEN addtocart > 0 THEN CAST(addtocart - "transaction" AS DOUBLE) / addtocart ELSE 0e0 END
      AS cart_abandonment_rate,
    CASE WHEN "view" > 0 THEN CAST(addtocart AS DOUBLE) / "view" ELSE 0e0 END AS view_to_cart_rate,
    greatest(CASE WHEN "transaction" = 0 THEN n * 20e0
                  ELSE "transaction" * 100e0 * exp(-recency / 120e0) END, 10e0) AS clv_estimate,
    CAST(n = 2 AS BIGINT) AS bounce_rate,
    CAST(unique_sessions > 1 AS BIGINT) AS return_visitor,
    CAST(n AS DOUBLE) / unique_sessions AS events_per_session
  FROM f0
),
caps AS (
  SELECT quantile_cont(n, 0.99) AS cap_n, quantile_cont(raw_frequency, 0.99) AS cap_f FROM f1
)
SELECT visitorid,
  CAST(least(CAST(n AS DOUBLE), cap_n) AS DOUBLE) AS total_events,
  first_activity, last_activity, unique_sessions, event_types, unique_items, total_transactions,
  activity_span, recency, least(raw_frequency, cap_f) AS frequency,
  addtocart, "transaction", "view", conversion_rate, cart_abandonment_rate, view_to_cart_rate,
  avg_events_per_day, std_events_per_day, max_events_per_day, clv_estimate,
  bounce_rate, return_visitor, events_per_session
FROM f1, caps
"""

CHURN_RAW_SCORE_SQL = f"""
WITH feat AS ({USER_FEATURES_SQL}),
fmax AS (SELECT max(frequency) AS fmax FROM feat),
s0 AS (
  SELECT visitorid, recency, total_transactions,
    least(CAST(recency AS DOUBLE) / 90e0, 1e0) * 2e-1
      + (1e0 - frequency / (fmax + 1e0)) * 4e-1
      + (1e0 - conversion_rate) * 25e-2
      + cart_abandonment_rate * 15e-2 AS s
  FROM feat, fmax
)
SELECT visitorid,
  CASE WHEN recency > 90 AND total_transactions = 0 THEN s * 13e-1 ELSE s END AS raw_score
FROM s0
"""

CHURN_SCORES_SQL = f"""
WITH feat AS ({USER_FEATURES_SQL}),
raw AS ({CHURN_RAW_SCORE_SQL}),
rng AS (SELECT min(raw_score) AS lo, max(raw_score) AS hi FROM raw)
SELECT feat.*,
  CASE WHEN hi > lo THEN (raw_score - lo) / (hi - lo) ELSE 0e0 END AS churn_probability
FROM feat JOIN raw USING (visitorid), rng
"""

POPULATION_QUANTILES_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
ev AS ({VALID_EVENTS_SQL}),
n AS (SELECT visitorid, count(*) AS n FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid HAVING count(*) >= 2),
raw AS (
  SELECT sc.*, n.n, CAST(n.n AS DOUBLE) / (sc.activity_span + 1) AS raw_frequency
  FROM sc JOIN n USING (visitorid)
)
SELECT quantile_cont(n, 0.99) AS p99_events,
       quantile_cont(raw_frequency, 0.99) AS p99_frequency,
       quantile_cont(churn_probability, 0.6) AS q60_churn,
       quantile_cont(churn_probability, 0.85) AS q85_churn,
       quantile_cont(clv_estimate, 0.75) AS p75_clv,
       quantile_cont(frequency, 0.5) AS median_frequency
FROM raw
"""

SCORED_USERS_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
cuts AS (
  SELECT quantile_cont(churn_probability, 0.6) AS q60, quantile_cont(churn_probability, 0.85) AS q85,
         quantile_cont(frequency, 0.5) AS medf
  FROM sc
)
SELECT sc.*,
  CASE WHEN recency > 90 THEN 'High Recency (Long Inactivity)'
       WHEN frequency < medf THEN 'Low Activity Frequency'
       WHEN cart_abandonment_rate > 5e-1 THEN 'High Cart Abandonment'
       ELSE 'Multiple Factors' END AS churn_cause,
  CASE WHEN recency > 90 THEN 'Send re-engagement email with personalized offer'
       WHEN frequency < medf THEN 'Increase engagement with regular promotions'
       WHEN cart_abandonment_rate > 5e-1 THEN 'Offer cart recovery incentives (e.g., discount, free shipping)'
       ELSE 'Review user behavior for targeted interventions' END AS recommendation,
  CASE WHEN churn_probability <= q60 THEN 'Low Risk'
       WHEN churn_probability <= q85 THEN 'Medium Risk'
       ELSE 'High Risk' END AS risk_segment
FROM sc, cuts
"""

CHURN_OVERVIEW_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
a AS (
  SELECT CAST(count(*) AS BIGINT) AS total_users,
         CAST(count(*) FILTER (WHERE churn_probability > 7e-1) AS BIGINT) AS at_risk_users,
         coalesce(sum(clv_estimate * churn_probability) FILTER (WHERE churn_probability > 7e-1), 0e0)
           AS revenue_at_risk,
         avg(clv_estimate) AS avg_clv, avg(CAST(recency AS DOUBLE)) AS avg_recency
  FROM sc
)
SELECT total_users, at_risk_users,
  CASE WHEN total_users > 0 THEN CAST(at_risk_users AS DOUBLE) / total_users ELSE 0e0 END AS churn_rate,
  revenue_at_risk,
  CASE WHEN at_risk_users > 0 THEN revenue_at_risk / at_risk_users ELSE 0e0 END AS revenue_per_at_risk_user,
  avg_clv, avg_recency
FROM a
"""

USER_ACTIVITY_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT visitorid, CAST(count(*) AS BIGINT) AS event_count,
  min("timestamp") AS first_activity, max("timestamp") AS last_activity,
  CAST(count(DISTINCT "timestamp") AS BIGINT) AS unique_sessions,
  CAST(count(DISTINCT event) AS BIGINT) AS event_types,
  CAST(count(DISTINCT itemid) AS BIGINT) AS unique_items,
  CAST(count(transactionid) AS BIGINT) AS total_transactions
FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid
"""

EVENT_TYPE_COUNTS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT visitorid,
  CAST(count(*) FILTER (WHERE event = 'view') AS BIGINT) AS "view",
  CAST(count(*) FILTER (WHERE event = 'addtocart') AS BIGINT) AS addtocart,
  CAST(count(*) FILTER (WHERE event = 'transaction') AS BIGINT) AS "transaction"
FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid
"""

EVENT_VALUE_COUNTS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT visitorid, event, CAST(count(*) AS BIGINT) AS events
FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid, event
"""

DAILY_ACTIVITY_STATS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}),
per_day AS (
  SELECT visitorid, CAST("timestamp" AS DATE) AS d, count(*) AS c
  FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid, d
)
SELECT visitorid, avg(c) AS avg_events_per_day, coalesce(stddev_samp(c), 0e0) AS std_events_per_day,
       CAST(max(c) AS BIGINT) AS max_events_per_day
FROM per_day GROUP BY visitorid
"""

TIMESTAMP_QUALITY_SQL = """
SELECT CAST(count(*) AS BIGINT) AS total_rows,
  CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS invalid_timestamps,
  count(*) FILTER (WHERE "timestamp" IS NULL) > 0 AS any_invalid,
  count(*) > 0 AND count(*) FILTER (WHERE "timestamp" IS NULL) = count(*) AS all_invalid
FROM shop_events
"""

DATASET_PROFILE_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT CAST(count(*) AS BIGINT) AS total_events, CAST(count(DISTINCT visitorid) AS BIGINT) AS distinct_users,
  CAST(min("timestamp") AS DATE) AS first_date, CAST(max("timestamp") AS DATE) AS last_date
FROM ev
"""

FILTER_DATE_RANGE_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT * FROM ev
WHERE "timestamp" BETWEEN TIMESTAMP '2022-06-01 00:00:00' AND TIMESTAMP '2022-06-07 23:59:59'
"""

ACTIVE_USERS_SQL = f"""
SELECT CAST(count(DISTINCT visitorid) AS BIGINT) AS active_users FROM ({FILTER_DATE_RANGE_SQL})
"""

FILTER_MIN_EVENTS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT * FROM ev WHERE visitorid IN (
  SELECT visitorid FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid HAVING count(*) >= 2
)
"""

EVENT_PREVIEW_SQL = f"""
SELECT * FROM ({FILTER_DATE_RANGE_SQL})
ORDER BY "timestamp" NULLS FIRST, visitorid NULLS FIRST, event NULLS FIRST, itemid NULLS FIRST,
         transactionid NULLS FIRST
LIMIT 10
"""

ATTACH_SCORES_TO_EVENTS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), sc AS ({CHURN_SCORES_SQL})
SELECT ev.*, sc.churn_probability FROM ev LEFT JOIN sc USING (visitorid)
"""

WEEKLY_CHURN_TREND_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL}), sc AS ({CHURN_SCORES_SQL})
SELECT CAST(date_trunc('week', ev."timestamp") AS DATE) AS week_start,
  avg(sc.churn_probability) AS avg_churn_probability,
  CAST(count(DISTINCT ev.visitorid) AS BIGINT) AS active_users
FROM ev LEFT JOIN sc USING (visitorid)
GROUP BY week_start
"""

RISK_SEGMENTS_SQL = f"SELECT visitorid, churn_probability, risk_segment FROM ({SCORED_USERS_SQL})"

CHURN_CAUSES_SQL = f"SELECT visitorid, churn_cause, recommendation FROM ({SCORED_USERS_SQL})"

AT_RISK_USERS_SQL = f"SELECT * FROM ({SCORED_USERS_SQL}) WHERE churn_probability > 7e-1"

TRANSACTION_STATS_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE "transaction" > 0) AS BIGINT) AS buyers,
  CAST(coalesce(sum("transaction"), 0) AS BIGINT) AS transaction_events,
  avg(clv_estimate) AS avg_clv,
  CAST(count(*) FILTER (WHERE churn_probability > 7e-1) AS BIGINT) AS at_risk_users,
  coalesce(sum(clv_estimate * churn_probability) FILTER (WHERE churn_probability > 7e-1), 0e0)
    AS revenue_at_risk
FROM ({SCORED_USERS_SQL})
"""

CHURN_HISTOGRAM_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
b AS (SELECT least(CAST(floor(churn_probability * 20) AS INTEGER) + 1, 20) AS bin FROM sc),
bins AS (SELECT CAST(range AS INTEGER) AS bin FROM range(1, 21))
SELECT bins.bin, (bins.bin - 1) / 20e0 AS bin_start, bins.bin / 20e0 AS bin_end,
  CAST(count(b.bin) AS BIGINT) AS users
FROM bins LEFT JOIN b USING (bin) GROUP BY bins.bin
"""

RISK_SEGMENT_COUNTS_SQL = f"""
WITH sc AS ({SCORED_USERS_SQL}),
labels AS (SELECT * FROM (VALUES ('Low Risk'), ('Medium Risk'), ('High Risk')) t(risk_segment)),
c AS (SELECT risk_segment, count(*) AS users FROM sc GROUP BY risk_segment)
SELECT labels.risk_segment, CAST(coalesce(c.users, 0) AS BIGINT) AS users,
  CASE WHEN (SELECT count(*) FROM sc) > 0
       THEN CAST(coalesce(c.users, 0) AS DOUBLE) / (SELECT count(*) FROM sc) ELSE 0e0 END AS share
FROM labels LEFT JOIN c USING (risk_segment)
"""

SEGMENT_ACTION_REPORT_SQL = f"""
SELECT visitorid, clv_estimate, churn_probability, recency, total_events, churn_cause, recommendation,
       risk_segment
FROM ({SCORED_USERS_SQL}) WHERE risk_segment IN ('High Risk', 'Medium Risk')
"""

SEGMENT_CAUSE_MATRIX_SQL = f"""
SELECT risk_segment, churn_cause, CAST(count(*) AS BIGINT) AS users,
  CAST(count(*) FILTER (WHERE churn_probability > 7e-1) AS BIGINT) AS at_risk_users,
  coalesce(sum(clv_estimate * churn_probability) FILTER (WHERE churn_probability > 7e-1), 0e0)
    AS revenue_at_risk,
  avg(clv_estimate) AS avg_clv
FROM ({SCORED_USERS_SQL}) GROUP BY risk_segment, churn_cause
"""

HIGH_VALUE_AT_RISK_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}), p AS (SELECT quantile_cont(clv_estimate, 0.75) AS p75 FROM sc)
SELECT visitorid, clv_estimate, churn_probability, recency, total_events, conversion_rate
FROM sc, p WHERE churn_probability > 7e-1 AND clv_estimate > p75
ORDER BY clv_estimate DESC, visitorid LIMIT 10
"""

RECENT_HIGH_RISK_SQL = f"""
SELECT visitorid, clv_estimate, churn_probability, recency, total_events, churn_cause, recommendation
FROM ({SCORED_USERS_SQL}) WHERE churn_probability > 7e-1
ORDER BY recency, visitorid LIMIT 100
"""

FEATURE_PREVIEW_SQL = f"SELECT * FROM ({CHURN_SCORES_SQL}) ORDER BY visitorid LIMIT 10"

FEATURE_SUMMARY_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
long AS (
  UNPIVOT (SELECT CAST(recency AS DOUBLE) AS recency, frequency, conversion_rate, cart_abandonment_rate,
                  clv_estimate, churn_probability FROM sc)
  ON recency, frequency, conversion_rate, cart_abandonment_rate, clv_estimate, churn_probability
  INTO NAME feature VALUE x
)
SELECT feature, CAST(count(x) AS BIGINT) AS count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
  quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
FROM long GROUP BY feature
"""

FEATURE_CORRELATIONS_SQL = f"""
WITH sc AS ({CHURN_SCORES_SQL}),
long AS (
  UNPIVOT (SELECT churn_probability AS p, CAST(recency AS DOUBLE) AS recency, frequency, total_events,
                  conversion_rate, CAST("view" AS DOUBLE) AS "view", CAST(addtocart AS DOUBLE) AS addtocart,
                  CAST("transaction" AS DOUBLE) AS "transaction", CAST(unique_items AS DOUBLE) AS unique_items,
                  view_to_cart_rate, cart_abandonment_rate, events_per_session FROM sc)
  ON recency, frequency, total_events, conversion_rate, "view", addtocart, "transaction", unique_items,
     view_to_cart_rate, cart_abandonment_rate, events_per_session
  INTO NAME feature VALUE x
),
agg AS (
  SELECT feature, covar_samp(x, p) AS c, stddev_samp(x) AS sx, stddev_samp(p) AS sp FROM long GROUP BY feature
)
SELECT feature, CASE WHEN sx > 0 AND sp > 0 THEN greatest(-1e0, least(1e0, c / (sx * sp))) END AS correlation
FROM agg
"""

FEATURE_IMPORTANCE_SQL = f"""
SELECT feature, correlation, abs(correlation) AS abs_correlation,
  CAST(row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM ({FEATURE_CORRELATIONS_SQL})
"""

_SCENARIO_SCORES = """
WITH sc AS ({scores}),
fmax AS (SELECT max(frequency) AS fmax FROM sc),
x AS (
  SELECT visitorid, total_events, frequency, conversion_rate, cart_abandonment_rate, total_transactions,
         recency * (1e0 - {rr} / 100e0) AS recency, "transaction" * (1e0 + {ti} / 100e0) AS "transaction"
  FROM sc
),
y AS (
  SELECT x.*,
    greatest(CASE WHEN "transaction" = 0 THEN total_events * {bev}
                  ELSE "transaction" * {atv} * exp(-recency / {df}) END, 10e0) AS clv_estimate,
    least(recency / 90e0, 1e0) * 2e-1 + (1e0 - frequency / (fmax + 1e0)) * 4e-1
      + (1e0 - conversion_rate) * 25e-2 + cart_abandonment_rate * 15e-2 AS s0
  FROM x, fmax
),
z AS (SELECT *, CASE WHEN recency > 90 AND total_transactions = 0 THEN s0 * 13e-1 ELSE s0 END AS s FROM y),
r AS (SELECT min(s) AS lo, max(s) AS hi FROM z)
SELECT visitorid, recency, "transaction", clv_estimate,
  CASE WHEN hi > lo THEN (s - lo) / (hi - lo) ELSE 0e0 END AS churn_probability
FROM z, r
"""

SCENARIO_SCORES_SQL = _SCENARIO_SCORES.format(
    scores=CHURN_SCORES_SQL, rr="50e0", ti="0e0", atv="100e0", df="120e0", bev="20e0"
)

SCENARIO_REVENUE_AT_RISK_SQL = f"""
WITH s AS ({SCENARIO_SCORES_SQL}), base AS (SELECT avg(clv_estimate) AS b FROM ({CHURN_SCORES_SQL})),
a AS (
  SELECT count(*) AS users, CAST(count(*) FILTER (WHERE churn_probability > 7e-1) AS BIGINT) AS at_risk_users,
    coalesce(sum(clv_estimate * churn_probability) FILTER (WHERE churn_probability > 7e-1), 0e0)
      AS revenue_at_risk,
    avg(clv_estimate) AS avg_clv
  FROM s
)
SELECT at_risk_users,
  CASE WHEN users > 0 THEN CAST(at_risk_users AS DOUBLE) / users ELSE 0e0 END AS churn_rate,
  revenue_at_risk,
  CASE WHEN at_risk_users > 0 THEN revenue_at_risk / at_risk_users ELSE 0e0 END AS revenue_per_at_risk_user,
  avg_clv, (SELECT b FROM base) AS base_avg_clv
FROM a
"""

THRESHOLD_SWEEP_SQL = f"""
WITH s AS ({SCENARIO_SCORES_SQL}),
t AS (SELECT 1e-1 + i * 1e-1 AS threshold FROM range(0, 9) r(i))
SELECT t.threshold,
  CAST(count(s.visitorid) AS BIGINT) AS users_at_risk,
  coalesce(sum(s.clv_estimate * s.churn_probability), 0e0) AS revenue_at_risk
FROM t LEFT JOIN s ON s.churn_probability > t.threshold
GROUP BY t.threshold
"""

WHOLE_VISITOR = """CASE WHEN regexp_matches(trim(visitorid), '^[+-]?[0-9]+(\\.0*)?$')
       THEN TRY_CAST(regexp_extract(trim(visitorid), '^([+-]?[0-9]+)', 1) AS BIGINT) END"""

READ_EVENTS_CSV_SQL = f"""
WITH u AS (
  SELECT *, regexp_replace("timestamp", '^\\s+|\\s+$', '', 'g') AS ts_text FROM event_uploads
),
p AS (
  SELECT *,
    CASE WHEN regexp_matches(ts_text, '^([0-9]+\\.?[0-9]*|\\.[0-9]+)$')
              AND length(regexp_extract(ts_text, '^0*([0-9]*)', 1)) <= 13
         THEN TRY_CAST(coalesce(nullif(regexp_extract(ts_text, '^0*([0-9]*)', 1), ''), '0') AS BIGINT) END AS ms
  FROM u
)
SELECT
  CASE WHEN ms <= 9223372036854 THEN CAST(make_timestamp(ms * 1000) AS TIMESTAMP) END AS "timestamp",
  {WHOLE_VISITOR} AS visitorid,
  event,
  CASE WHEN regexp_matches(trim(itemid), '^[+-]?[0-9]+(\\.0*)?$')
       THEN TRY_CAST(regexp_extract(trim(itemid), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS itemid,
  CASE WHEN regexp_matches(trim(transactionid), '^[+-]?[0-9]+(\\.0*)?$')
       THEN TRY_CAST(regexp_extract(trim(transactionid), '^([+-]?[0-9]+)', 1) AS BIGINT) END AS transactionid,
  source_file
FROM p
"""

UPLOAD_VALIDATION_REPORT_SQL = f"""
SELECT source_file, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE "timestamp" IS NULL) AS BIGINT) AS invalid_timestamps,
  CAST(count("timestamp") AS BIGINT) AS valid_rows,
  count("timestamp") > 0 AS accepted_drop,
  count(*) FILTER (WHERE "timestamp" IS NULL) = 0 AS accepted_strict
FROM ({READ_EVENTS_CSV_SQL}) GROUP BY source_file
"""

INGEST_CSV_UPLOADS_SQL = f"""
WITH p AS ({READ_EVENTS_CSV_SQL})
SELECT * FROM p WHERE "timestamp" IS NOT NULL
  AND source_file IN (SELECT source_file FROM p GROUP BY source_file HAVING count("timestamp") > 0)
"""

INCREMENTAL_UPLOAD_APPEND_SQL = f"""
SELECT * FROM ({VALID_EVENTS_SQL})
UNION ALL
SELECT "timestamp", visitorid, event, itemid, transactionid FROM ({INGEST_CSV_UPLOADS_SQL})
"""

FEATURE_DISTRIBUTION_BY_SEGMENT_SQL = f"""
WITH sc AS ({SCORED_USERS_SQL}),
x AS (SELECT risk_segment, CAST(recency AS DOUBLE) AS x FROM sc),
q AS (
  SELECT risk_segment, count(*) AS users, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med,
         quantile_cont(x, 0.75) AS q3
  FROM x GROUP BY risk_segment
),
w AS (
  SELECT x.risk_segment,
         min(x.x) FILTER (WHERE x.x >= q.q1 - 15e-1 * (q.q3 - q.q1)) AS lw,
         max(x.x) FILTER (WHERE x.x <= q.q3 + 15e-1 * (q.q3 - q.q1)) AS uw
  FROM x JOIN q USING (risk_segment) GROUP BY x.risk_segment
),
o AS (
  SELECT x.risk_segment, count(*) FILTER (WHERE x.x < w.lw OR x.x > w.uw) AS outliers
  FROM x JOIN w USING (risk_segment) GROUP BY x.risk_segment
)
SELECT q.risk_segment, 'recency' AS feature, CAST(q.users AS BIGINT) AS users, q.q1, q.med AS median, q.q3,
  q.q3 - q.q1 AS iqr, w.lw AS lower_whisker, w.uw AS upper_whisker, CAST(o.outliers AS BIGINT) AS outliers
FROM q JOIN w USING (risk_segment) JOIN o USING (risk_segment)
"""

CLV_RISK_MAP_SQL = f"""
WITH sc AS ({SCORED_USERS_SQL}), r AS (SELECT min(clv_estimate) AS lo, max(clv_estimate) AS hi FROM sc),
b AS (
  SELECT risk_segment, least(CAST(floor(churn_probability * 20) AS INTEGER) + 1, 20) AS p_bin,
    CASE WHEN hi > lo
         THEN least(greatest(CAST(floor(20 * (clv_estimate - lo) / (hi - lo)) AS INTEGER) + 1, 1), 20)
         ELSE 1 END AS clv_bin,
    total_events
  FROM sc, r
)
SELECT risk_segment, p_bin, clv_bin, CAST(count(*) AS BIGINT) AS users, CAST(sum(total_events) AS DOUBLE) AS weight
FROM b GROUP BY risk_segment, p_bin, clv_bin
"""

RFM_MAP_SQL = f"""
WITH sc AS ({SCORED_USERS_SQL}),
r AS (SELECT CAST(min(recency) AS DOUBLE) AS rl, CAST(max(recency) AS DOUBLE) AS rh,
             min(frequency) AS fl, max(frequency) AS fh FROM sc),
b AS (
  SELECT
    CASE WHEN rh > rl
         THEN least(greatest(CAST(floor(20 * (CAST(recency AS DOUBLE) - rl) / (rh - rl)) AS INTEGER) + 1, 1), 20)
         ELSE 1 END AS recency_bin,
    CASE WHEN fh > fl
         THEN least(greatest(CAST(floor(20 * (frequency - fl) / (fh - fl)) AS INTEGER) + 1, 1), 20)
         ELSE 1 END AS frequency_bin,
    churn_probability, clv_estimate
  FROM sc, r
)
SELECT recency_bin, frequency_bin, CAST(count(*) AS BIGINT) AS users, avg(churn_probability) AS avg_churn_probability,
  sum(clv_estimate) AS total_clv
FROM b GROUP BY recency_bin, frequency_bin
"""

# Every stored scenario scored against every visitor, with the scenario's own range.
_GRID_SCORES = f"""
sc AS ({CHURN_SCORES_SQL}),
fmax AS (SELECT max(frequency) AS fmax FROM sc),
x AS (
  SELECT g.scenario_id, g.scenario_name, g.churn_threshold AS thr, sc.total_events, sc.frequency,
    sc.conversion_rate, sc.cart_abandonment_rate, sc.total_transactions,
    sc.recency * (1e0 - g.recency_reduction / 100e0) AS rec,
    sc."transaction" * (1e0 + g.transaction_increase / 100e0) AS tx,
    g.avg_transaction_value AS atv, g.decay_factor AS df, g.base_event_value AS bev
  FROM sc CROSS JOIN scenario_grid g
),
y AS (
  SELECT x.*,
    greatest(CASE WHEN tx = 0 THEN total_events * bev ELSE tx * atv * exp(-rec / df) END, 10e0) AS clv,
    least(rec / 90e0, 1e0) * 2e-1 + (1e0 - frequency / (fmax + 1e0)) * 4e-1
      + (1e0 - conversion_rate) * 25e-2 + cart_abandonment_rate * 15e-2 AS s0
  FROM x, fmax
),
z AS (SELECT *, CASE WHEN rec > 90 AND total_transactions = 0 THEN s0 * 13e-1 ELSE s0 END AS s FROM y),
rng AS (SELECT scenario_id, min(s) AS lo, max(s) AS hi FROM z GROUP BY scenario_id),
p AS (
  SELECT z.*, CASE WHEN rng.hi > rng.lo THEN (z.s - rng.lo) / (rng.hi - rng.lo) ELSE 0e0 END AS prob
  FROM z JOIN rng USING (scenario_id)
)
"""

SCENARIO_GRID_COMPARISON_SQL = f"""
WITH {_GRID_SCORES},
base AS (SELECT avg(clv_estimate) AS b FROM sc),
a AS (
  SELECT scenario_id, any_value(scenario_name) AS scenario_name, count(*) AS users,
    count(*) FILTER (WHERE prob > thr) AS n,
    coalesce(sum(clv * prob) FILTER (WHERE prob > thr), 0e0) AS rev, avg(clv) AS avg_clv
  FROM p GROUP BY scenario_id
)
SELECT scenario_id, scenario_name, CAST(n AS BIGINT) AS at_risk_users,
  CASE WHEN users > 0 THEN CAST(n AS DOUBLE) / users ELSE 0e0 END AS churn_rate,
  rev AS revenue_at_risk,
  CASE WHEN n > 0 THEN rev / n ELSE 0e0 END AS revenue_per_at_risk_user,
  avg_clv, (SELECT b FROM base) AS base_avg_clv
FROM a
"""

SCENARIO_THRESHOLD_SURFACE_SQL = f"""
WITH {_GRID_SCORES},
t AS (SELECT 1e-1 + i * 1e-1 AS threshold FROM range(0, 9) r(i)),
ids AS (SELECT scenario_id FROM scenario_grid)
SELECT ids.scenario_id, t.threshold,
  CAST((SELECT count(*) FROM p WHERE p.scenario_id = ids.scenario_id AND p.prob > t.threshold) AS BIGINT)
    AS users_at_risk,
  coalesce((SELECT sum(clv * prob) FROM p WHERE p.scenario_id = ids.scenario_id AND p.prob > t.threshold), 0e0)
    AS revenue_at_risk
FROM ids CROSS JOIN t
"""

STREAMING_USER_DAY_COUNTS_SQL = f"""
WITH ev AS ({VALID_EVENTS_SQL})
SELECT visitorid, CAST("timestamp" AS DATE) AS activity_date, CAST(count(*) AS BIGINT) AS events
FROM ev WHERE visitorid IS NOT NULL GROUP BY visitorid, activity_date
"""

CART_RECOVERY_LIST_SQL = f"""
WITH moves AS (
  SELECT visitorid, itemid, max("timestamp") FILTER (WHERE event = 'addtocart') AS last_added,
         max("timestamp") FILTER (WHERE event = 'transaction') AS last_bought
  FROM ({VALID_EVENTS_SQL}) WHERE itemid IS NOT NULL GROUP BY visitorid, itemid
)
SELECT visitorid, itemid, last_added, churn_probability, clv_estimate
FROM moves JOIN ({CHURN_SCORES_SQL}) USING (visitorid)
WHERE churn_probability > 7e-1 AND last_added > coalesce(last_bought, TIMESTAMP '0001-01-01')
"""

# Scores come from the events up to 90 days before the latest one.
CUTOFF_SQL = """(SELECT max("timestamp") - INTERVAL 90 DAY FROM shop_events)"""
CHURN_SCORE_BACKTEST_SQL = f"""
WITH scores AS ({CHURN_SCORES_SQL.replace(VALID_EVENTS_SQL, f'{VALID_EVENTS_SQL} AND "timestamp" <= {CUTOFF_SQL}')}),
judged AS (
  SELECT least(CAST(floor(churn_probability * 20) AS INT) + 1, 20) AS bin, churn_probability,
         visitorid NOT IN (SELECT visitorid FROM shop_events WHERE visitorid IS NOT NULL AND "timestamp" > {CUTOFF_SQL}) AS lost
  FROM scores
)
SELECT CAST(b.bin AS INT) AS bin, count(lost) AS users, count(*) FILTER (WHERE lost) AS lost_users,
  CASE WHEN count(lost) > 0 THEN CAST(count(*) FILTER (WHERE lost) AS DOUBLE) / count(lost) END AS lost_rate,
  avg(churn_probability) AS avg_churn_probability
FROM range(1, 21) b(bin) LEFT JOIN judged USING (bin) GROUP BY b.bin
"""

# One snapshot for each month, each with every event up to its end. A month without events would repeat the one before.
MONTHS = ("2022-03-01", "2022-04-01", "2022-05-01", "2022-06-01", "2022-07-01", "2022-08-01")
SNAPSHOTS_SQL = " UNION ALL ".join(
    f"""SELECT DATE '{month}' AS month, visitorid, risk_segment, clv_estimate FROM ({
        SCORED_USERS_SQL.replace(VALID_EVENTS_SQL, f"""{VALID_EVENTS_SQL} AND "timestamp" < DATE '{month}' + INTERVAL 1 MONTH""")})"""
    for month in MONTHS
)
RISK_SEGMENT_MIGRATION_SQL = f"""
WITH snapshots AS ({SNAPSHOTS_SQL})
SELECT s.month, coalesce(b.risk_segment, 'Not scored') AS from_segment, s.risk_segment AS to_segment,
  count(*) AS users, sum(s.clv_estimate) AS total_clv
FROM snapshots s LEFT JOIN snapshots b ON b.visitorid = s.visitorid AND b.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
GROUP BY ALL
"""

NEWLY_AT_RISK_USERS_SQL = f"""
WITH after AS ({SCORED_USERS_SQL.replace(VALID_EVENTS_SQL, INCREMENTAL_UPLOAD_APPEND_SQL)})
SELECT visitorid, b.churn_probability AS previous_churn_probability, a.churn_probability, a.clv_estimate,
  a.recency, a.churn_cause, a.recommendation, a.risk_segment
FROM after a LEFT JOIN ({CHURN_SCORES_SQL}) b USING (visitorid)
WHERE a.churn_probability > 7e-1 AND coalesce(b.churn_probability, 0) <= 7e-1
"""

SCORE_UPLOADED_VISITORS_SQL = SCORED_USERS_SQL.replace(VALID_EVENTS_SQL, INGEST_CSV_UPLOADS_SQL.replace(WHOLE_VISITOR, "nullif(visitorid, '')"))

MIGRATE_STORED_UPLOADS_SQL = f"SELECT * EXCLUDE (source_file) FROM ({INGEST_CSV_UPLOADS_SQL})"

VISITOR_SESSIONS_SQL = f"""
WITH gaps AS (
  SELECT *, "timestamp" - lag("timestamp") OVER w > INTERVAL 30 MINUTE AS new
  FROM ({VALID_EVENTS_SQL}) WHERE visitorid IS NOT NULL WINDOW w AS (PARTITION BY visitorid ORDER BY "timestamp")
), numbered AS (
  SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY visitorid ORDER BY "timestamp") AS visit FROM gaps
)
SELECT visitorid, min("timestamp") AS session_start, max("timestamp") AS session_end, count(*) AS events,
  count(DISTINCT itemid) AS unique_items, count(*) FILTER (WHERE event = 'view') AS view,
  count(*) FILTER (WHERE event = 'addtocart') AS addtocart, count(*) FILTER (WHERE event = 'transaction') AS transaction
FROM numbered GROUP BY visitorid, visit
"""

COHORT_RETENTION_SQL = f"""
WITH ev AS (SELECT *, CAST(date_trunc('month', "timestamp") AS DATE) AS month FROM ({VALID_EVENTS_SQL}) WHERE visitorid IS NOT NULL),
cohorts AS (SELECT visitorid, min(month) AS cohort_month FROM ev GROUP BY visitorid),
sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month),
months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM ev),
active AS (
  SELECT cohort_month, month, count(DISTINCT visitorid) AS active_users,
         count(DISTINCT visitorid) FILTER (WHERE event = 'transaction') AS buyers
  FROM ev JOIN cohorts USING (visitorid) GROUP BY ALL
)
SELECT cohort_month, month, cohort_users, coalesce(active_users, 0) AS active_users, coalesce(buyers, 0) AS buyers,
  coalesce(active_users, 0) / CAST(cohort_users AS DOUBLE) AS retention_rate
FROM sizes JOIN months ON month >= cohort_month LEFT JOIN active USING (cohort_month, month)
"""

# Every customer beside every bought item: a plain statement of the rule, for small tables only.
REENGAGEMENT_OFFERS_SQL = f"""
WITH seen AS (
  SELECT visitorid, itemid, coalesce(bool_or(event = 'transaction'), false) AS bought
  FROM ({VALID_EVENTS_SQL}) WHERE visitorid IS NOT NULL AND itemid IS NOT NULL GROUP BY ALL
),
customers AS (
  SELECT visitorid, churn_probability, clv_estimate FROM ({SCORED_USERS_SQL})
  WHERE churn_probability > 7e-1 AND recommendation = 'Send re-engagement email with personalized offer'
),
visitors AS (SELECT itemid, count(*) AS visitors FROM seen GROUP BY itemid),
buyers AS (SELECT itemid, count(*) AS buyers FROM seen WHERE bought GROUP BY itemid),
pairs AS (SELECT a.itemid AS near, b.itemid, count(*) AS n FROM seen a JOIN seen b USING (visitorid) WHERE b.bought GROUP BY ALL),
matches AS (
  SELECT near, itemid, n / CAST(visitors + buyers - n AS DOUBLE) AS match
  FROM pairs JOIN buyers USING (itemid) JOIN visitors v ON v.itemid = near
),
best AS (SELECT visitorid, m.itemid, max(match) AS match FROM customers JOIN seen s USING (visitorid) JOIN matches m ON m.near = s.itemid GROUP BY ALL),
offers AS (
  SELECT c.visitorid, b.itemid, coalesce(match, 0) AS match, buyers
  FROM customers c CROSS JOIN buyers b LEFT JOIN best USING (visitorid, itemid) ANTI JOIN seen USING (visitorid, itemid)
  QUALIFY row_number() OVER (PARTITION BY c.visitorid ORDER BY coalesce(match, 0) DESC, buyers DESC, b.itemid) = 1
)
SELECT visitorid, itemid, match, buyers, churn_probability, clv_estimate FROM customers LEFT JOIN offers USING (visitorid)
"""

QUERIES = {
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "cohort_retention": COHORT_RETENTION_SQL,
    "reengagement_offers": REENGAGEMENT_OFFERS_SQL,
    "cart_recovery_list": CART_RECOVERY_LIST_SQL,
    "churn_score_backtest": CHURN_SCORE_BACKTEST_SQL,
    "risk_segment_migration": RISK_SEGMENT_MIGRATION_SQL,
    "newly_at_risk_users": NEWLY_AT_RISK_USERS_SQL,
    "score_uploaded_visitors": SCORE_UPLOADED_VISITORS_SQL,
    "migrate_stored_uploads": MIGRATE_STORED_UPLOADS_SQL,
    "ingest_event_parquet": VALID_EVENTS_SQL,
    "timestamp_quality": TIMESTAMP_QUALITY_SQL,
    "dataset_profile": DATASET_PROFILE_SQL,
    "filter_min_events": FILTER_MIN_EVENTS_SQL,
    "filter_date_range": FILTER_DATE_RANGE_SQL,
    "active_users": ACTIVE_USERS_SQL,
    "event_preview": EVENT_PREVIEW_SQL,
    "user_activity": USER_ACTIVITY_SQL,
    "event_type_counts": EVENT_TYPE_COUNTS_SQL,
    "event_value_counts": EVENT_VALUE_COUNTS_SQL,
    "daily_activity_stats": DAILY_ACTIVITY_STATS_SQL,
    "user_features": USER_FEATURES_SQL,
    "population_quantiles": POPULATION_QUANTILES_SQL,
    "churn_raw_score": CHURN_RAW_SCORE_SQL,
    "churn_scores": CHURN_SCORES_SQL,
    "risk_segments": RISK_SEGMENTS_SQL,
    "churn_causes": CHURN_CAUSES_SQL,
    "build_scored_users": SCORED_USERS_SQL,
    "churn_overview": CHURN_OVERVIEW_SQL,
    "at_risk_users": AT_RISK_USERS_SQL,
    "transaction_stats": TRANSACTION_STATS_SQL,
    "churn_histogram": CHURN_HISTOGRAM_SQL,
    "risk_segment_counts": RISK_SEGMENT_COUNTS_SQL,
    "weekly_churn_trend": WEEKLY_CHURN_TREND_SQL,
    "attach_scores_to_events": ATTACH_SCORES_TO_EVENTS_SQL,
    "feature_correlations": FEATURE_CORRELATIONS_SQL,
    "feature_importance": FEATURE_IMPORTANCE_SQL,
    "feature_summary": FEATURE_SUMMARY_SQL,
    "segment_action_report": SEGMENT_ACTION_REPORT_SQL,
    "segment_cause_matrix": SEGMENT_CAUSE_MATRIX_SQL,
    "high_value_at_risk": HIGH_VALUE_AT_RISK_SQL,
    "recent_high_risk": RECENT_HIGH_RISK_SQL,
    "feature_preview": FEATURE_PREVIEW_SQL,
    "scenario_scores": SCENARIO_SCORES_SQL,
    "scenario_revenue_at_risk": SCENARIO_REVENUE_AT_RISK_SQL,
    "threshold_sweep": THRESHOLD_SWEEP_SQL,
    "export_high_risk_users": AT_RISK_USERS_SQL,
    "export_user_features": SCORED_USERS_SQL,
    "export_segment_users": SEGMENT_ACTION_REPORT_SQL,
    "read_events_csv": READ_EVENTS_CSV_SQL,
    "upload_validation_report": UPLOAD_VALIDATION_REPORT_SQL,
    "ingest_csv_uploads": INGEST_CSV_UPLOADS_SQL,
    "incremental_upload_append": INCREMENTAL_UPLOAD_APPEND_SQL,
    "feature_distribution_by_segment": FEATURE_DISTRIBUTION_BY_SEGMENT_SQL,
    "clv_risk_map": CLV_RISK_MAP_SQL,
    "rfm_map": RFM_MAP_SQL,
    "scenario_grid_comparison": SCENARIO_GRID_COMPARISON_SQL,
    "scenario_threshold_surface": SCENARIO_THRESHOLD_SURFACE_SQL,
    # A stream drained to its end holds what the batch job computes.
    "streaming_event_ingest": VALID_EVENTS_SQL,
    "streaming_user_activity": USER_ACTIVITY_SQL,
    "streaming_user_day_counts": STREAMING_USER_DAY_COUNTS_SQL,
    "streaming_churn_overview": CHURN_OVERVIEW_SQL,
    "streaming_upload_ingest": INGEST_CSV_UPLOADS_SQL,
}
