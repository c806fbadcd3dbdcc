"""Social-mention reports: sentiment, reach and podcast matching by title slug.

Sentiment is an input score in 0-1.  Mentions name a podcast by the slug of
its title (lower case, spaces to '_'), so podcast-level reports join feeds to
mentions on that computed key; feeds are first reduced to their latest row
per URL so that re-fetched feeds do not multiply mentions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podlens.functions.text import slug
from podlens.operators.core import latest_per_key, top_n

SENTIMENT = "sentiment_score"
FOLLOWERS = "follower_count"


def _ts(value: str | dt.datetime) -> Column:
    return F.lit(str(value)).cast("timestamp")


def _mentions(name: str = "mentions") -> Column:
    return F.count(F.lit(1)).alias(name)


def _avg_sentiment() -> Column:
    return F.avg(SENTIMENT).alias("avg_sentiment")


def sentiment_band(c: Column) -> Column:
    """very positive (>= 0.8), positive (>= 0.6), neutral (>= 0.4), else negative (NULL too)."""
    return (F.when(c >= 0.8, "very positive").when(c >= 0.6, "positive")
            .when(c >= 0.4, "neutral").otherwise("negative"))


def _band_counts() -> list[Column]:
    s = F.col(SENTIMENT)
    return [F.count_if(s >= 0.8).alias("very_positive"),
            F.count_if((s >= 0.6) & (s < 0.8)).alias("positive"),
            F.count_if((s >= 0.4) & (s < 0.6)).alias("neutral"),
            F.count_if(s < 0.4).alias("negative")]


def unique_mentions(mentions: DataFrame) -> DataFrame:
    """One row per mention id (repeats are exact copies)."""
    return mentions.dropDuplicates(["mention_id"])


def latest_feeds(feeds: DataFrame) -> DataFrame:
    """One row per feed URL: its latest fetch."""
    cols = feeds.select("feed_url", "podcast_title", "episode_count", "ingestion_timestamp",
                        "raw_content")
    return latest_per_key(cols, ["feed_url"], ["ingestion_timestamp"])


def sentiment_overview(mentions: DataFrame) -> DataFrame:
    """One row: count, mean, extremes, sample deviation and band counts."""
    return mentions.agg(
        _mentions(), _avg_sentiment(), F.min(SENTIMENT).alias("min_sentiment"),
        F.max(SENTIMENT).alias("max_sentiment"), F.stddev_samp(SENTIMENT).alias("stddev_sentiment"),
        *_band_counts())


def sentiment_bands(mentions: DataFrame) -> DataFrame:
    """Mentions and mean sentiment per band; NULL scores count as negative."""
    banded = mentions.withColumn("band", sentiment_band(F.col(SENTIMENT)))
    return banded.groupBy("band").agg(_mentions(), _avg_sentiment())


def sentiment_by_platform(mentions: DataFrame) -> DataFrame:
    """Per platform: mentions, sentiment mean and extremes, >= 0.7 count, followers."""
    return mentions.groupBy("platform").agg(
        _mentions(), _avg_sentiment(), F.min(SENTIMENT).alias("min_sentiment"),
        F.max(SENTIMENT).alias("max_sentiment"),
        F.count_if(F.col(SENTIMENT) >= 0.7).alias("positive_mentions"),
        F.avg(FOLLOWERS).alias("avg_followers"), F.sum(FOLLOWERS).alias("total_followers"))


def sentiment_by_podcast(mentions: DataFrame) -> DataFrame:
    """Per podcast slug: mentions, sentiment statistics, strong positive and negative counts.

    ``sentiment_variance`` holds the sample standard deviation, keeping the
    column name that downstream dashboards already read.
    """
    return mentions.groupBy("podcast_id").agg(
        _mentions(), _avg_sentiment(), F.min(SENTIMENT).alias("min_sentiment"),
        F.max(SENTIMENT).alias("max_sentiment"),
        F.stddev_samp(SENTIMENT).alias("sentiment_variance"),
        F.count_if(F.col(SENTIMENT) >= 0.8).alias("high_count"),
        F.count_if(F.col(SENTIMENT) < 0.5).alias("low_count"))


def extreme_mentions(mentions: DataFrame, n: int = 3) -> DataFrame:
    """The n most positive and n most negative mentions, labelled."""
    scored = unique_mentions(mentions).where(F.col(SENTIMENT).isNotNull()).select(
        "mention_id", "podcast_id", "platform", SENTIMENT, FOLLOWERS)
    best = top_n(scored, [F.desc(SENTIMENT), F.asc("mention_id")], n) \
        .select(F.lit("Most Positive").alias("label"), "*")
    worst = top_n(scored, [F.asc(SENTIMENT), F.asc("mention_id")], n) \
        .select(F.lit("Most Negative").alias("label"), "*")
    return best.unionByName(worst)


def influence_tier(c: Column) -> Column:
    """Macro (>= 5000 followers), Mid (>= 1000), Micro (>= 500), else Nano (NULL too)."""
    return (F.when(c >= 5000, "Macro").when(c >= 1000, "Mid").when(c >= 500, "Micro")
            .otherwise("Nano"))


def influence_tiers(mentions: DataFrame) -> DataFrame:
    """Mentions per influence tier: count, mean sentiment, total and mean followers."""
    tiered = mentions.withColumn("tier", influence_tier(F.col(FOLLOWERS)))
    return tiered.groupBy("tier").agg(
        _mentions(), _avg_sentiment(), F.sum(FOLLOWERS).alias("total_followers"),
        F.avg(FOLLOWERS).alias("avg_followers"))


def top_reach_mentions(mentions: DataFrame, n: int = 10) -> DataFrame:
    """The n mentions whose authors have the most followers."""
    rows = unique_mentions(mentions).where(F.col(FOLLOWERS).isNotNull()).select(
        "mention_id", "podcast_id", "platform", FOLLOWERS, SENTIMENT, "mention_timestamp")
    return top_n(rows, [F.desc(FOLLOWERS), F.asc("mention_id")], n)


def reach_by_sentiment(mentions: DataFrame) -> DataFrame:
    """Follower reach per sentiment band."""
    banded = mentions.withColumn("band", sentiment_band(F.col(SENTIMENT)))
    return banded.groupBy("band").agg(
        _mentions(), F.avg(FOLLOWERS).alias("avg_followers"),
        F.sum(FOLLOWERS).alias("total_followers"), F.min(FOLLOWERS).alias("min_followers"),
        F.max(FOLLOWERS).alias("max_followers"))


def daily_sentiment(mentions: DataFrame) -> DataFrame:
    """Per UTC day: mentions, mean sentiment and total follower reach."""
    return mentions.groupBy(F.to_date("mention_timestamp").alias("mention_date")).agg(
        _mentions(), _avg_sentiment(), F.sum(FOLLOWERS).alias("reach"))


def hourly_sentiment(mentions: DataFrame) -> DataFrame:
    """Per platform and UTC hour of day: mentions and mean sentiment."""
    return mentions.groupBy("platform", F.hour("mention_timestamp").alias("hour")).agg(
        _mentions(), _avg_sentiment())


def _feeds_with_slug(feeds: DataFrame) -> DataFrame:
    return latest_feeds(feeds).withColumn("slug", slug("podcast_title"))


def _mentions_by_slug(mentions: DataFrame) -> DataFrame:
    """Sums for each slug, so that a much mentioned podcast joins as one row."""
    return mentions.groupBy(F.col("podcast_id").alias("slug")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(SENTIMENT).alias("_sentiment"),
        F.count(SENTIMENT).alias("_scored"), F.sum(FOLLOWERS).alias("_reach"))


def _avg_of_sums() -> Column:
    return F.try_divide(F.sum("_sentiment"), F.sum("_scored")).alias("avg_sentiment")


def podcast_social_reach(feeds: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per (title, episode count) of the latest feeds: matched mentions, sentiment, reach."""
    f = _feeds_with_slug(feeds).select("podcast_title", "episode_count", "slug")
    joined = f.join(_mentions_by_slug(mentions), "slug", "left")
    return joined.groupBy("podcast_title", "episode_count").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("mentions"), _avg_of_sums(), F.sum("_reach").alias("reach"))


def catalog_size(c: Column) -> Column:
    return F.when(c >= 20, "Large").when(c >= 15, "Medium").otherwise("Small")


def sentiment_by_catalog_size(feeds: DataFrame, mentions: DataFrame) -> DataFrame:
    """Mentions and mean sentiment for large, medium and small catalogues."""
    f = _feeds_with_slug(feeds).select("episode_count", "slug")
    m = mentions.select(F.col("podcast_id").alias("slug"), SENTIMENT)
    joined = f.join(m, "slug").withColumn("size", catalog_size(F.col("episode_count")))
    return joined.groupBy("size").agg(
        _mentions(), _avg_sentiment(), F.avg("episode_count").alias("avg_episodes"))


def maturity(c: Column) -> Column:
    return F.when(c >= 20, "Established").when(c >= 10, "Growing").otherwise("New")


def podcast_social_profile(feeds: DataFrame, mentions: DataFrame) -> DataFrame:
    """Per feed: maturity by episode count and its distinct mentions, sentiment, followers."""
    f = _feeds_with_slug(feeds).select("feed_url", "podcast_title", "episode_count", "slug")
    joined = f.join(_mentions_by_slug(unique_mentions(mentions).where("mention_id is not null")), "slug", "left")
    out = joined.groupBy("feed_url", "podcast_title", "episode_count").agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("mention_count"), _avg_of_sums(),
        F.sum("_reach").alias("total_followers"))
    return out.select("feed_url", "podcast_title", "episode_count",
                      maturity(F.col("episode_count")).alias("maturity"),
                      "mention_count", "avg_sentiment", "total_followers")


def social_sentiment_by_platform(mentions: DataFrame) -> DataFrame:
    """Per platform: counts, sentiment statistics, reach and band counts."""
    return mentions.groupBy("platform").agg(
        _mentions("mention_count"), _avg_sentiment(), F.min(SENTIMENT).alias("min_sentiment"),
        F.max(SENTIMENT).alias("max_sentiment"), F.stddev_samp(SENTIMENT).alias("stddev_sentiment"),
        F.sum(FOLLOWERS).alias("total_followers"), F.avg(FOLLOWERS).alias("avg_followers"),
        *_band_counts())


def _recent(mentions: DataFrame, as_of, days: int) -> DataFrame:
    since = _ts(as_of) - F.make_dt_interval(F.lit(days))
    return mentions.where(F.col("mention_timestamp") >= since)


def mention_trends_by_platform(mentions: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Last ``days`` days per platform: mentions and mean, highest and lowest sentiment."""
    return _recent(mentions, as_of, days).groupBy("platform").agg(
        _mentions(), _avg_sentiment(), F.max(SENTIMENT).alias("max_sentiment"),
        F.min(SENTIMENT).alias("min_sentiment"))


def top_mentioned_podcasts(mentions: DataFrame, as_of, days: int = 7, n: int = 5) -> DataFrame:
    """The n slugs with the most mentions in the last ``days`` days."""
    grouped = _recent(mentions, as_of, days).groupBy("podcast_id").agg(
        _mentions(), _avg_sentiment(), F.sum(FOLLOWERS).alias("reach"))
    return top_n(grouped, [F.desc("mentions"), F.asc("podcast_id")], n)


def trending_topics(mentions: DataFrame, podcasts: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Mentions per podcast category now versus the period before, with percent growth.

    A mention counts once per category even when several current podcasts
    of that category share its slug.
    """
    end = _ts(as_of)
    mid = end - F.make_dt_interval(F.lit(days))
    start = end - F.make_dt_interval(F.lit(2 * days))
    m = unique_mentions(mentions).where(
        (F.col("mention_timestamp") >= start) & (F.col("mention_timestamp") < end)) \
        .select("mention_id", F.col("podcast_id").alias("slug"), "mention_timestamp")
    cats = podcasts.select(slug("podcast_title").alias("slug"), "category").distinct()
    tagged = m.join(cats, "slug").select("mention_id", "category", "mention_timestamp").distinct()
    counts = tagged.groupBy("category").agg(
        F.count_if(F.col("mention_timestamp") >= mid).alias("current_mentions"),
        F.count_if(F.col("mention_timestamp") < mid).alias("previous_mentions"))
    growth = F.try_divide(
        (F.col("current_mentions") - F.col("previous_mentions")).cast("double") * 100.0,
        F.col("previous_mentions").cast("double"))
    return counts.where((F.col("current_mentions") > 0) | (F.col("previous_mentions") > 0)) \
        .withColumn("growth_pct", F.when(F.col("previous_mentions") == 0, F.lit(None))
                    .otherwise(growth))
