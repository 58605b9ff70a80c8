"""DuckDB reference queries that tests compare with the output of the feed streaming jobs."""

from tallyvane.plans.recommender_sql import RESPONSE_HITS

FIRST_LIKES = """
SELECT user_id, post_id, min(ts) AS first_liked_ts
FROM feed_events
WHERE action = 'like'
GROUP BY ALL
"""

HOURLY_ENGAGEMENT = """
SELECT date_trunc('hour', ts) AS hour_start, topic,
       count(*) FILTER (action = 'view') AS view_count,
       count(*) FILTER (action = 'like') AS like_count,
       like_count / nullif(view_count, 0) AS like_rate
FROM feed_events LEFT JOIN posts USING (post_id)
WHERE action IN ('view', 'like')
GROUP BY 1, 2
"""

DAILY_HIT_RATES = f"""
SELECT served_ts::DATE AS day, arm, count(*) AS response_count,
       count(*) FILTER (hit_posts > 0) AS hit_count, hit_count / response_count AS hit_rate
FROM ({RESPONSE_HITS})
GROUP BY 1, 2
"""
