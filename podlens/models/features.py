"""Feature tables for segmentation, recommendation and forecasting.

Every table is one set-based job over all users or episodes (no per-user or
per-episode queries): a single ``groupBy`` for the per-user aggregates plus
two small second-level aggregates (top platform, peak hours), joined on the
user key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.functions.text import lexicon_hits, lexicon_score, word_count
from podlens.operators.core import latest_per_key

USER_FEATURES = (
    "listening_frequency", "sessions_per_day", "avg_session_duration", "avg_completion_rate",
    "skip_rate", "content_diversity", "episode_exploration", "genre_diversity",
    "avg_episode_duration", "duration_consistency", "short_episode_preference",
    "long_episode_preference", "platform_diversity", "primary_platform_loyalty",
    "morning_listening", "evening_listening", "weekend_listening",
)

# Hours of day (UTC) counted as morning and evening listening.
MORNING_HOURS = (6, 11)
EVENING_HOURS = (18, 23)
# Fixed holidays (month, day) flagged on release dates.
HOLIDAYS = ((1, 1), (7, 4), (12, 25))


def _ts(value) -> Column:
    return F.lit(str(value)).cast("timestamp")


def window_events(events: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Events of known users in the ``days`` whole days before as_of."""
    end = F.to_date(_ts(as_of)).cast("timestamp")
    start = F.date_sub(F.to_date(_ts(as_of)), days).cast("timestamp")
    return events.where(F.col("user_id").isNotNull() & (F.col("event_timestamp") >= start)
                        & (F.col("event_timestamp") < end))


def _distinct(c: str | Column) -> Column:
    """Number of different values of a user's rows.

    ``count_distinct`` would copy every row once for each column counted.
    A user's set holds at most the catalogue's episodes.
    """
    return F.size(F.collect_set(c))


def user_feature_table(events: DataFrame, episodes: DataFrame, as_of, days: int = 90) -> DataFrame:
    """Seventeen engagement, content and platform features per active user.

    ``episodes`` has one row per episode id.
    """
    eps = episodes.select("episode_id", "duration_seconds", "podcast_id", "category")
    active = window_events(events, as_of, days)
    rows = active.select("user_id", "episode_id", "event_timestamp", "completion_percentage").join(eps, "episode_id", "left")
    rows = rows.withColumn("f", F.col("completion_percentage") / 100.0).select(
        "user_id", "episode_id", "podcast_id", "category", "f", F.to_date("event_timestamp").alias("date"),
        (F.col("duration_seconds") * F.col("f") / 60.0).alias("minutes"))
    n = F.count(F.lit(1))
    base = rows.groupBy("user_id").agg(
        (_distinct("date") / days).alias("listening_frequency"),
        (n / days).alias("sessions_per_day"),
        F.avg("minutes").alias("avg_session_duration"),
        F.avg("f").alias("avg_completion_rate"),
        (F.count_if(F.col("f") < 0.1) / n).alias("skip_rate"),
        (_distinct("podcast_id") / n).alias("content_diversity"),
        (_distinct("episode_id") / n).alias("episode_exploration"),
        F.least(_distinct("category") / 10.0, F.lit(1.0)).alias("genre_diversity"),
        F.avg("minutes").alias("avg_episode_duration"),
        F.stddev_samp("minutes").alias("_sigma"),
        (F.count_if(F.col("minutes") < 15) / n).alias("short_episode_preference"),
        (F.count_if(F.col("minutes") > 60) / n).alias("long_episode_preference"),
        (F.count_if(F.dayofweek("date").isin(1, 7)) / n).alias("weekend_listening"))
    sigma = F.when(F.col("_sigma") == 0, F.lit(1.0)).otherwise(F.col("_sigma"))
    base = base.withColumn("duration_consistency", 1.0 / (1.0 + sigma)).drop("_sigma")

    hour = F.hour("event_timestamp")
    hours = [f"_h{h}" for h in range(24)]
    per_platform = active.groupBy("user_id", "platform").agg(
        n.alias("c"), *[F.count_if(hour == h).alias(name) for h, name in enumerate(hours)])
    known = F.when(F.col("platform").isNotNull(), F.col("c"))
    habits = per_platform.groupBy("user_id").agg(
        F.count("platform").alias("platforms"), (F.max(known) / F.sum(known)).alias("primary_platform_loyalty"),
        *[F.sum(name).alias(name) for name in hours])
    # The three hours with most events, the earlier first among equals.
    heard = F.filter(F.array(*[F.struct((-F.col(name)).alias("c"), F.lit(h).alias("h")) for h, name in enumerate(hours)]),
                     lambda x: x["c"] < 0)
    habits = habits.select("user_id", "platforms", "primary_platform_loyalty", F.slice(F.array_sort(heard), 1, 3).alias("peaks"))

    def peak_within(span: tuple[int, int]) -> Column:
        return F.exists("peaks", lambda x: x["h"].between(*span))

    out = base.join(habits, "user_id").withColumns({
        "platform_diversity": F.least(F.col("platforms") / 3.0, F.lit(1.0)),
        "morning_listening": peak_within(MORNING_HOURS), "evening_listening": peak_within(EVENING_HOURS)})
    out = out.select("user_id", *[F.col(c).cast("double").alias(c) for c in USER_FEATURES])
    return out.fillna(0.0, subset=list(USER_FEATURES))


def standardize(features: DataFrame, cols: Sequence[str] = USER_FEATURES,
                stats: DataFrame | None = None, key: str = "user_id") -> DataFrame:
    """Z-scores with population deviation; a constant column scores 0.

    ``stats`` (one row of ``<col>_mean`` and ``<col>_sd``) lets new rows be
    scored with training statistics; by default they come from ``features``.
    The statistics are two numbers per column, read once and applied as
    literals, like the parameters of a fitted scaler.
    """
    stats = stats if stats is not None else feature_stats(features, cols)
    row = stats.first().asDict()
    z = []
    for c in cols:
        mean, sd = row[f"{c}_mean"], row[f"{c}_sd"]
        if mean is None or sd is None or sd == 0:
            z.append(F.lit(0.0).alias(c))
        else:
            z.append(((F.col(c) - F.lit(mean)) / F.lit(sd)).alias(c))
    return features.select(key, *z)


def feature_stats(features: DataFrame, cols: Sequence[str] = USER_FEATURES) -> DataFrame:
    """One row: mean and population deviation of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"{c}_mean"), F.stddev_pop(c).alias(f"{c}_sd")]
    return features.agg(*aggs)


# --- episode features ---------------------------------------------------------

TEMPORAL_FEATURES = ("hour_norm", "weekday_norm", "day_norm", "month_norm", "quarter_norm",
                     "is_weekend", "is_holiday")
HISTORY_WINDOWS = (7, 14, 30, 90)
HISTORY_FEATURES = tuple(f"{m}_{d}" for d in HISTORY_WINDOWS
                         for m in ("episodes", "downloads", "completion", "engagement"))
TEXT_FEATURES = ("title_length", "description_length", "title_words", "description_words",
                 "description_sentences", "title_has_question", "title_has_number",
                 "title_sentiment", "description_sentiment")


def episode_temporal_features(episodes: DataFrame) -> DataFrame:
    """Calendar features of each release date (released at midnight UTC), scaled to 0-1."""
    d = F.col("published_date")
    weekday = F.weekday(d)
    holiday = F.lit(False)
    for month, day in HOLIDAYS:
        holiday = holiday | ((F.month(d) == month) & (F.dayofmonth(d) == day))
    return episodes.select(
        "episode_id",
        F.lit(0.0).alias("hour_norm"),
        (weekday / 6.0).alias("weekday_norm"),
        (F.dayofmonth(d) / 31.0).alias("day_norm"),
        (F.month(d) / 12.0).alias("month_norm"),
        ((F.quarter(d) - 1) / 3.0).alias("quarter_norm"),
        (weekday >= 5).cast("double").alias("is_weekend"),
        holiday.cast("double").alias("is_holiday"))


def episode_history_features(episodes: DataFrame, metrics: DataFrame) -> DataFrame:
    """The podcast's output and performance in the 7/14/30/90 days before each release.

    Episodes are first summarised per (podcast, release day); a range window
    over day numbers then sums the preceding days.  The window holds one row
    per release day of a podcast, however many episodes share that day.
    """
    m = metrics.select("episode_id", "downloads", "avg_completion_rate", "avg_engagement")
    eps = episodes.select("episode_id", "podcast_id", "published_date").join(m, "episode_id", "left")
    day_no = F.datediff(F.col("published_date"), F.lit("1970-01-01").cast("date"))
    per_day = eps.where(F.col("podcast_id").isNotNull() & F.col("published_date").isNotNull()) \
        .groupBy("podcast_id", day_no.alias("day")).agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("downloads").alias("dl_sum"), F.count("downloads").alias("dl_n"),
            F.sum("avg_completion_rate").alias("co_sum"),
            F.count("avg_completion_rate").alias("co_n"),
            F.sum("avg_engagement").alias("en_sum"), F.count("avg_engagement").alias("en_n"))
    cols = []
    for d in HISTORY_WINDOWS:
        w = Window.partitionBy("podcast_id").orderBy("day").rangeBetween(-d, -1)

        def mean(s: str, c: str) -> Column:
            return F.try_divide(F.sum(s).over(w).cast("double"), F.sum(c).over(w).cast("double"))
        cols += [F.coalesce(F.sum("n").over(w).cast("double"), F.lit(0.0)).alias(f"episodes_{d}"),
                 F.coalesce(mean("dl_sum", "dl_n"), F.lit(0.0)).alias(f"downloads_{d}"),
                 F.coalesce(mean("co_sum", "co_n"), F.lit(0.0)).alias(f"completion_{d}"),
                 F.coalesce(mean("en_sum", "en_n"), F.lit(0.0)).alias(f"engagement_{d}")]
    windows = per_day.select("podcast_id", "day", *cols)
    keyed = episodes.select("episode_id", "podcast_id", day_no.alias("day"))
    out = keyed.join(windows, ["podcast_id", "day"], "left")
    return out.select("episode_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                      for c in HISTORY_FEATURES])


def episode_text_features(episodes: DataFrame) -> DataFrame:
    """Length, word, sentence, question, digit and lexicon features of title and description."""
    title = F.coalesce(F.col("episode_title"), F.lit(""))
    desc = F.coalesce(F.col("episode_description"), F.lit(""))
    return episodes.select(
        "episode_id",
        F.length(title).cast("double").alias("title_length"),
        F.length(desc).cast("double").alias("description_length"),
        word_count(title).cast("double").alias("title_words"),
        word_count(desc).cast("double").alias("description_words"),
        (F.regexp_count(desc, F.lit(r"\.")) + 1).cast("double").alias("description_sentences"),
        F.contains(title, F.lit("?")).cast("double").alias("title_has_question"),
        title.rlike("[0-9]").cast("double").alias("title_has_number"),
        lexicon_score(title).alias("title_sentiment"),
        lexicon_score(desc).alias("description_sentiment"))


def lexicon_sentiment(raw_episodes: DataFrame) -> DataFrame:
    """Lexicon hits and score of each episode's latest description."""
    latest = latest_per_key(raw_episodes.where(F.col("episode_id").isNotNull())
                            .select("episode_id", "description", "ingestion_timestamp"),
                            ["episode_id"], ["ingestion_timestamp"])
    from podlens.functions.text import NEGATIVE_WORDS, POSITIVE_WORDS
    return latest.select(
        "episode_id",
        lexicon_hits("description", POSITIVE_WORDS).cast("int").alias("positive_hits"),
        lexicon_hits("description", NEGATIVE_WORDS).cast("int").alias("negative_hits"),
        lexicon_score("description").alias("sentiment"))


TRAINING_FEATURES = (*TEMPORAL_FEATURES, *HISTORY_FEATURES, *TEXT_FEATURES,
                     "duration_minutes", "episode_number", "is_premiere")
TARGETS = ("downloads", "completion_rate", "engagement", "rating")


def episode_training_set(episodes: DataFrame, metrics: DataFrame, as_of, days: int = 365) -> DataFrame:
    """Episodes of the last ``days`` days with 35 features and four targets."""
    day = F.to_date(_ts(as_of))
    recent = episodes.where((F.col("published_date") >= F.date_sub(day, days))
                            & (F.col("published_date") < day))
    temporal = episode_temporal_features(recent)
    history = episode_history_features(episodes, metrics)
    text = episode_text_features(recent)
    m = metrics.select("episode_id", "downloads", "avg_completion_rate", "avg_engagement")
    base = recent.select(
        "episode_id",
        F.coalesce(F.col("duration_minutes"), F.lit(30.0)).cast("double").alias("duration_minutes"),
        F.coalesce(F.col("episode_number"), F.lit(1)).cast("double").alias("episode_number"))
    base = base.withColumn("is_premiere", (F.col("episode_number") == 1).cast("double"))
    out = (base.join(temporal, "episode_id").join(history, "episode_id", "left")
           .join(text, "episode_id").join(m, "episode_id", "left"))
    return out.select(
        "episode_id", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in TRAINING_FEATURES],
        F.coalesce(F.col("downloads").cast("double"), F.lit(0.0)).alias("downloads"),
        F.coalesce(F.col("avg_completion_rate"), F.lit(0.5)).alias("completion_rate"),
        F.coalesce(F.col("avg_engagement"), F.lit(0.5)).alias("engagement"),
        F.lit(0.5).alias("rating"))


def dense_index(values: DataFrame, col: str, index_col: str) -> DataFrame:
    """0-based rank of each distinct value of ``col`` in ascending order.

    The distinct values are range-partitioned and sorted by Spark; each
    partition's starting offset is the running total of the earlier
    partitions' counts (one small row per partition).  The sorted table is
    checkpointed first so that both passes see the same partitioning.
    """
    from podlens.session import work_dir
    spark = values.sparkSession
    work_dir(spark)
    ordered = values.select(col).where(F.col(col).isNotNull()).distinct().orderBy(col)
    tagged = ordered.select(col, F.spark_partition_id().alias("_p"),
                            F.monotonically_increasing_id().alias("_m")).checkpoint(eager=True)
    counts = tagged.groupBy("_p").agg(F.count(F.lit(1)).alias("_n"), F.min("_m").alias("_base"))
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(
        Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_p", "_base", "_offset")), "_p")
    return out.select(col, (F.col("_offset") + F.col("_m") - F.col("_base")).cast("int")
                      .alias(index_col))
