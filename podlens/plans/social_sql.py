"""Reference SQL (DuckDB dialect) for the social-mention reports."""

from podlens.plans.warehouse_sql import with_warehouse

_AS_OF = "TIMESTAMPTZ '2024-04-01 00:00:00+00'"
_BANDS = """count(*) FILTER (WHERE sentiment_score >= 0.8) AS very_positive,
       count(*) FILTER (WHERE sentiment_score >= 0.6 AND sentiment_score < 0.8) AS positive,
       count(*) FILTER (WHERE sentiment_score >= 0.4 AND sentiment_score < 0.6) AS neutral,
       count(*) FILTER (WHERE sentiment_score < 0.4) AS negative"""
_BAND = """CASE WHEN sentiment_score >= 0.8 THEN 'very positive'
     WHEN sentiment_score >= 0.6 THEN 'positive'
     WHEN sentiment_score >= 0.4 THEN 'neutral' ELSE 'negative' END"""
_UNIQUE = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY mention_id) AS rn
   FROM social_mentions) WHERE rn = 1)"""
_FEEDS = """(SELECT *, replace(lower(podcast_title), ' ', '_') AS slug FROM (
   SELECT *, row_number() OVER (PARTITION BY feed_url ORDER BY ingestion_timestamp DESC) AS rn
   FROM rss_feeds) WHERE rn = 1)"""

SENTIMENT_OVERVIEW_SQL = f"""
SELECT count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       stddev_samp(sentiment_score) AS stddev_sentiment, {_BANDS}
FROM social_mentions"""

SENTIMENT_BANDS_SQL = f"""
SELECT {_BAND} AS band, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment
FROM social_mentions GROUP BY 1"""

SENTIMENT_BY_PLATFORM_SQL = """
SELECT platform, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       count(*) FILTER (WHERE sentiment_score >= 0.7) AS positive_mentions,
       avg(follower_count) AS avg_followers, sum(follower_count) AS total_followers
FROM social_mentions GROUP BY platform"""

SENTIMENT_BY_PODCAST_SQL = """
SELECT podcast_id, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       stddev_samp(sentiment_score) AS sentiment_variance,
       count(*) FILTER (WHERE sentiment_score >= 0.8) AS high_count,
       count(*) FILTER (WHERE sentiment_score < 0.5) AS low_count
FROM social_mentions GROUP BY podcast_id"""

EXTREME_MENTIONS_SQL = f"""
SELECT * FROM (SELECT 'Most Positive' AS label, mention_id, podcast_id, platform, sentiment_score,
       follower_count FROM {_UNIQUE} WHERE sentiment_score IS NOT NULL
       ORDER BY sentiment_score DESC, mention_id LIMIT 3)
UNION ALL
SELECT * FROM (SELECT 'Most Negative' AS label, mention_id, podcast_id, platform, sentiment_score,
       follower_count FROM {_UNIQUE} WHERE sentiment_score IS NOT NULL
       ORDER BY sentiment_score ASC, mention_id LIMIT 3)"""

INFLUENCE_TIERS_SQL = """
SELECT CASE WHEN follower_count >= 5000 THEN 'Macro' WHEN follower_count >= 1000 THEN 'Mid'
            WHEN follower_count >= 500 THEN 'Micro' ELSE 'Nano' END AS tier,
       count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       sum(follower_count) AS total_followers, avg(follower_count) AS avg_followers
FROM social_mentions GROUP BY 1"""

TOP_REACH_MENTIONS_SQL = f"""
SELECT mention_id, podcast_id, platform, follower_count, sentiment_score, mention_timestamp
FROM {_UNIQUE} WHERE follower_count IS NOT NULL
ORDER BY follower_count DESC, mention_id LIMIT 10"""

REACH_BY_SENTIMENT_SQL = f"""
SELECT {_BAND} AS band, count(*) AS mentions, avg(follower_count) AS avg_followers,
       sum(follower_count) AS total_followers, min(follower_count) AS min_followers,
       max(follower_count) AS max_followers
FROM social_mentions GROUP BY 1"""

DAILY_SENTIMENT_SQL = """
SELECT CAST(mention_timestamp AS DATE) AS mention_date, count(*) AS mentions,
       avg(sentiment_score) AS avg_sentiment, sum(follower_count) AS reach
FROM social_mentions GROUP BY 1"""

HOURLY_SENTIMENT_SQL = """
SELECT platform, CAST(hour(mention_timestamp) AS INTEGER) AS hour, count(*) AS mentions,
       avg(sentiment_score) AS avg_sentiment
FROM social_mentions GROUP BY 1, 2"""

PODCAST_SOCIAL_REACH_SQL = f"""
SELECT f.podcast_title, f.episode_count, count(m.mention_id) AS mentions,
       avg(m.sentiment_score) AS avg_sentiment, sum(m.follower_count) AS reach
FROM {_FEEDS} f LEFT JOIN social_mentions m ON m.podcast_id = f.slug
GROUP BY f.podcast_title, f.episode_count"""

SENTIMENT_BY_CATALOG_SIZE_SQL = f"""
SELECT CASE WHEN f.episode_count >= 20 THEN 'Large' WHEN f.episode_count >= 15 THEN 'Medium'
            ELSE 'Small' END AS size,
       count(*) AS mentions, avg(m.sentiment_score) AS avg_sentiment,
       avg(f.episode_count) AS avg_episodes
FROM {_FEEDS} f JOIN social_mentions m ON m.podcast_id = f.slug GROUP BY 1"""

PODCAST_SOCIAL_PROFILE_SQL = f"""
SELECT f.feed_url, f.podcast_title, f.episode_count,
       CASE WHEN f.episode_count >= 20 THEN 'Established' WHEN f.episode_count >= 10 THEN 'Growing'
            ELSE 'New' END AS maturity,
       count(DISTINCT m.mention_id) AS mention_count, avg(m.sentiment_score) AS avg_sentiment,
       sum(m.follower_count) AS total_followers
FROM {_FEEDS} f LEFT JOIN {_UNIQUE} m ON m.podcast_id = f.slug
GROUP BY f.feed_url, f.podcast_title, f.episode_count"""

SOCIAL_SENTIMENT_BY_PLATFORM_SQL = f"""
SELECT platform, count(*) AS mention_count, avg(sentiment_score) AS avg_sentiment,
       min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment,
       stddev_samp(sentiment_score) AS stddev_sentiment, sum(follower_count) AS total_followers,
       avg(follower_count) AS avg_followers, {_BANDS}
FROM social_mentions GROUP BY platform"""

MENTION_TRENDS_BY_PLATFORM_SQL = f"""
SELECT platform, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       max(sentiment_score) AS max_sentiment, min(sentiment_score) AS min_sentiment
FROM social_mentions WHERE mention_timestamp >= {_AS_OF} - INTERVAL 7 DAY GROUP BY platform"""

TOP_MENTIONED_PODCASTS_SQL = f"""
SELECT podcast_id, count(*) AS mentions, avg(sentiment_score) AS avg_sentiment,
       sum(follower_count) AS reach
FROM social_mentions WHERE mention_timestamp >= {_AS_OF} - INTERVAL 7 DAY
GROUP BY podcast_id ORDER BY mentions DESC, podcast_id LIMIT 5"""

TRENDING_TOPICS_SQL = with_warehouse(f"""
SELECT category, current_mentions, previous_mentions,
       CASE WHEN previous_mentions = 0 THEN NULL
            ELSE (current_mentions - previous_mentions) * 100.0 / previous_mentions END AS growth_pct
FROM (
  SELECT category,
         count(*) FILTER (WHERE mention_timestamp >= {_AS_OF} - INTERVAL 7 DAY) AS current_mentions,
         count(*) FILTER (WHERE mention_timestamp < {_AS_OF} - INTERVAL 7 DAY) AS previous_mentions
  FROM (SELECT DISTINCT m.mention_id, c.category, m.mention_timestamp
        FROM {_UNIQUE} m
        JOIN (SELECT DISTINCT replace(lower(podcast_title), ' ', '_') AS slug, category
              FROM dim_podcast) c ON m.podcast_id = c.slug
        WHERE m.mention_timestamp >= {_AS_OF} - INTERVAL 14 DAY AND m.mention_timestamp < {_AS_OF})
  GROUP BY category)
WHERE current_mentions > 0 OR previous_mentions > 0""")
