"""Independent DuckDB SQL reference implementations of the visitor queries, used by the tests."""

_RETURN_PURCHASE = "(totals.new_visits IS NULL AND totals.transactions > 0)"
_CHECKOUT_STEP = "try_cast(nullif(regexp_extract(hit.ecommerce_action.action_type, '^[+-]?[0-9]+$'), '') AS BIGINT)"

_FIRST_VISITS = f"""
purchases AS (
    SELECT full_visitor_id, min(visit_date) AS first_purchase FROM web_sessions WHERE {_RETURN_PURCHASE} GROUP BY 1
),
splits(split, first_day, last_day) AS (
    VALUES ('train', '20160801', '20170430'), ('evaluate', '20170501', '20170630'), ('predict', '20170701', '20170801')
),
first_visits AS (
    SELECT
        *, (first_purchase IS NOT NULL)::BIGINT AS will_buy_on_return_visit,
        coalesce(totals.bounces, 0) AS bounces, coalesce(totals.time_on_site, 0) AS time_on_site,
        traffic_source.source AS source, traffic_source.medium AS medium, device.device_category AS device_category,
        coalesce(geo_network.country, '') AS country
    FROM web_sessions
    LEFT JOIN purchases USING (full_visitor_id)
    LEFT JOIN splits ON visit_date BETWEEN first_day AND last_day
    WHERE totals.new_visits = 1
)"""

# ROC AUC via the rank-sum (Mann-Whitney U) formula. Each input row needs a label and its mean rank by score.
_AUC_FROM_RANKS = """
    count(*) FILTER (label = 1) AS positives,
    count(*) FILTER (label = 0) AS negatives,
    (sum(mean_rank) FILTER (label = 1) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0)
        AS roc_auc"""

VISITOR_FEATURES = f"""
WITH {_FIRST_VISITS}
SELECT full_visitor_id, visit_id, split, bounces, time_on_site, will_buy_on_return_visit
FROM first_visits WHERE split IS NOT NULL"""

SESSION_FEATURES = f"""
WITH {_FIRST_VISITS},
merged AS (
    SELECT
        full_visitor_id || '-' || visit_id AS unique_session_id, split, will_buy_on_return_visit,
        max({_CHECKOUT_STEP}) AS latest_ecommerce_progress, bounces, time_on_site, totals.pageviews AS pageviews,
        source, medium, channel_grouping, device_category, country
    FROM (SELECT *, unnest(hits) AS hit FROM first_visits WHERE split IS NOT NULL)
    GROUP BY ALL
)
SELECT * REPLACE (CASE WHEN split = 'train' THEN coalesce(pageviews, 0) ELSE pageviews END AS pageviews) FROM merged"""

HOLDOUT_SPLIT_SUMMARY = f"""
WITH {_FIRST_VISITS},
shared AS (SELECT full_visitor_id FROM first_visits GROUP BY 1 HAVING count(DISTINCT split) > 1)
SELECT
    split, count(*) AS first_visits, count(DISTINCT full_visitor_id) AS visitors, count(first_purchase) AS positives,
    count(first_purchase) / count(*) AS positive_rate, count(*) FILTER (first_purchase > last_day) AS future_positives,
    count(DISTINCT full_visitor_id) FILTER (full_visitor_id IN (FROM shared)) AS shared_visitors
FROM first_visits WHERE split IS NOT NULL GROUP BY split"""

FEATURE_ENCODING = f"""
WITH {_FIRST_VISITS},
training AS (SELECT *, coalesce(totals.pageviews, 0) AS pageviews FROM first_visits WHERE split = 'train'),
texts AS (
    UNPIVOT (SELECT source, medium, channel_grouping, device_category, country FROM training)
    ON source, medium, channel_grouping, device_category, country INTO NAME feature VALUE category
)
SELECT
    feature, category, (2 + row_number() OVER (ORDER BY feature, category))::INTEGER AS slot,
    count(*) AS value_count, NULL::DOUBLE AS fill_value, NULL::DOUBLE AS spread
FROM texts GROUP BY feature, category
UNION ALL SELECT 'bounces', NULL, 0, count(*), avg(bounces), stddev_samp(bounces) FROM training
UNION ALL SELECT 'time_on_site', NULL, 1, count(*), avg(time_on_site), stddev_samp(time_on_site) FROM training
UNION ALL SELECT 'pageviews', NULL, 2, count(*), avg(pageviews), stddev_samp(pageviews) FROM training"""

FEATURE_ROC_AUC = f"""
WITH {_FIRST_VISITS},
scores AS (
    SELECT
        will_buy_on_return_visit AS label, unnest(['time_on_site', 'pageviews', 'hit_count']) AS score_name,
        unnest([time_on_site, coalesce(totals.pageviews, 0), coalesce(len(hits), 0)]) AS score
    FROM first_visits WHERE split = 'evaluate'
),
ranked AS (
    SELECT
        *, rank() OVER (PARTITION BY score_name ORDER BY score)
            + (count(*) OVER (PARTITION BY score_name, score) - 1) / 2 AS mean_rank
    FROM scores
),
areas AS (
    SELECT score_name, {_AUC_FROM_RANKS}
    FROM (VALUES ('time_on_site'), ('pageviews'), ('hit_count')) names(score_name) LEFT JOIN ranked USING (score_name)
    GROUP BY score_name
),
grades(grade, bound) AS (VALUES ('good', 0.9), ('fair', 0.8), ('decent', 0.7), ('not great', 0.6))
SELECT *, coalesce((SELECT arg_max(grade, bound) FROM grades WHERE roc_auc > bound), 'poor') AS model_quality
FROM areas"""

DWELL_TIME_ROC_AUC = f"""
WITH {_FIRST_VISITS},
ranked AS (
    SELECT
        channel_grouping, visit_date[:6] AS visit_month, will_buy_on_return_visit AS label,
        rank() OVER (PARTITION BY channel_grouping, visit_date[:6] ORDER BY time_on_site)
            + (count(*) OVER (PARTITION BY channel_grouping, visit_date[:6], time_on_site) - 1) / 2 AS mean_rank
    FROM first_visits
)
SELECT channel_grouping, visit_month, {_AUC_FROM_RANKS} FROM ranked GROUP BY 1, 2"""

SCORECARD_PREDICTIONS = f"""
WITH {_FIRST_VISITS},
scored AS (
    SELECT
        *, time_on_site / 512 + coalesce(totals.pageviews, 4) / 8 - bounces - 2.5
            + CASE device_category WHEN 'desktop' THEN 0.5 WHEN 'mobile' THEN -0.25 ELSE 0 END AS z
    FROM first_visits
)
SELECT
    full_visitor_id, visit_id, visit_date, (z > 0)::BIGINT AS predicted_will_buy_on_return_visit,
    1 / (1 + exp(-z)) AS buy_probability, 1 / (1 + exp(z)) AS no_buy_probability
FROM scored"""

CHECKOUT_FUNNEL = f"""
WITH visits AS (
    SELECT
        full_visitor_id, visit_id, channel_grouping, device.device_category AS device_category,
        max({_CHECKOUT_STEP}) AS furthest_step, count(*) AS hits
    FROM (SELECT * EXCLUDE (hits), unnest(hits) AS hit FROM web_sessions)
    GROUP BY ALL
)
SELECT
    channel_grouping, device_category, furthest_step, count(*) AS visit_count, sum(hits)::BIGINT AS hit_count,
    count(*) / sum(count(*)) OVER (PARTITION BY channel_grouping, device_category) AS visit_share
FROM visits GROUP BY 1, 2, 3"""

EXACT_AUDIENCE = f"""
SELECT
    channel_grouping, visit_month, count(*) AS session_rows, count(DISTINCT full_visitor_id) AS visitors,
    count(DISTINCT full_visitor_id) FILTER {_RETURN_PURCHASE} AS return_buyers
FROM (SELECT *, visit_date[:6] AS visit_month FROM web_sessions)
GROUP BY GROUPING SETS ((channel_grouping, visit_month), (channel_grouping))"""

VISITOR_LABELS = f"""
SELECT
    full_visitor_id, (count(*) FILTER {_RETURN_PURCHASE} > 0)::BIGINT AS will_buy_on_return_visit,
    min(visit_date) FILTER (totals.new_visits = 1) AS first_visit_date,
    min(visit_date) FILTER {_RETURN_PURCHASE} AS first_return_purchase_date, count(*) AS session_rows
FROM web_sessions GROUP BY 1"""
