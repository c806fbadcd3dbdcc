"""Social-mention report jobs."""

from __future__ import annotations

from podlens.jobs import AS_OF
from podlens.jobs.warehouse import models
from podlens.plans import social as so
from podlens.sources.tables import Sources


def _m(spark, source_dir):
    return Sources(spark, source_dir).social_mentions


def sentiment_overview(spark, source_dir):
    return so.sentiment_overview(_m(spark, source_dir))


def sentiment_bands(spark, source_dir):
    return so.sentiment_bands(_m(spark, source_dir))


def sentiment_by_platform(spark, source_dir):
    return so.sentiment_by_platform(_m(spark, source_dir))


def sentiment_by_podcast(spark, source_dir):
    return so.sentiment_by_podcast(_m(spark, source_dir))


def extreme_mentions(spark, source_dir):
    return so.extreme_mentions(_m(spark, source_dir))


def influence_tiers(spark, source_dir):
    return so.influence_tiers(_m(spark, source_dir))


def top_reach_mentions(spark, source_dir):
    return so.top_reach_mentions(_m(spark, source_dir))


def reach_by_sentiment(spark, source_dir):
    return so.reach_by_sentiment(_m(spark, source_dir))


def daily_sentiment(spark, source_dir):
    return so.daily_sentiment(_m(spark, source_dir))


def hourly_sentiment(spark, source_dir):
    return so.hourly_sentiment(_m(spark, source_dir))


def podcast_social_reach(spark, source_dir):
    src = Sources(spark, source_dir)
    return so.podcast_social_reach(src.rss_feeds, src.social_mentions)


def sentiment_by_catalog_size(spark, source_dir):
    src = Sources(spark, source_dir)
    return so.sentiment_by_catalog_size(src.rss_feeds, src.social_mentions)


def podcast_social_profile(spark, source_dir):
    src = Sources(spark, source_dir)
    return so.podcast_social_profile(src.rss_feeds, src.social_mentions)


def social_sentiment_by_platform(spark, source_dir):
    return so.social_sentiment_by_platform(_m(spark, source_dir))


def mention_trends_by_platform(spark, source_dir):
    return so.mention_trends_by_platform(_m(spark, source_dir), AS_OF)


def top_mentioned_podcasts(spark, source_dir):
    return so.top_mentioned_podcasts(_m(spark, source_dir), AS_OF)


def trending_topics(spark, source_dir):
    return so.trending_topics(_m(spark, source_dir), models(spark, source_dir)["dim_podcast"], AS_OF)
