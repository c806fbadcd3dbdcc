"""Listening analyses over the event fact: audiences, unusual days, returning listeners, drop-off."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from podlens.functions.text import slug
from podlens.models.features import dense_index
from podlens.operators import tables
from podlens.operators.core import top_n_per_group

BASELINE_DAYS = 28
TENTHS = range(1, 11)
#: Days and greatest lag over which mentions are compared with listening.
IMPACT_DAYS = 90
MAX_LAG = 7
#: A listener's podcasts are paired in portions of this size.
PORTION = 200


def podcast_audience_overlap(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` podcasts whose audience overlaps most with each podcast's own.

    ``overlap`` is the share of both audiences together that listens to both
    podcasts.  Pairs are counted listener by listener.  A listener of very
    many podcasts has a great many pairs, so each of them is cut into portions
    that go to different tasks, and tasks add up their own pairs first.
    Pairs are by far the most rows, so they hold podcasts' numbers in the order
    of their ids, and carry both audiences' sizes instead of being joined to them.
    """
    heard = tables.store(fact.where("user_id is not null and podcast_id is not null").select(
        "user_id", "podcast_id").distinct(), "podcast_audiences")
    numbers = tables.store(dense_index(heard, "podcast_id", "podcast"), "podcast_numbers")
    audience = heard.groupBy("podcast_id").agg(F.count(F.lit(1)).alias("listeners")).join(numbers, "podcast_id").drop("podcast_id")
    portions = heard.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / PORTION).alias("portions"))
    numbered = heard.join(numbers, "podcast_id").join(audience, "podcast").join(portions, "user_id")
    one = numbered.select("user_id", "podcast", "listeners", F.pmod(F.xxhash64("podcast"), "portions").alias("portion"))
    each = numbered.select("user_id", F.col("podcast").alias("other"), F.col("listeners").alias("others"),
                           F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("portions") - 1)).alias("portion"))
    shared = one.join(each, ["user_id", "portion"]).where("podcast < other").groupBy(
        "podcast", "other", "listeners", "others").agg(F.count(F.lit(1)).alias("shared_listeners"))
    overlap = F.col("shared_listeners") / (F.col("listeners") + F.col("others") - F.col("shared_listeners"))
    sides = F.array(F.struct("podcast", "other"), F.struct(F.col("other").alias("podcast"), F.col("podcast").alias("other")))
    both = shared.select(F.explode(sides).alias("pair"), "shared_listeners", overlap.alias("overlap")).select(
        "pair.*", "shared_listeners", "overlap")
    best = top_n_per_group(both, ["podcast"], [F.desc("overlap"), F.asc("other")], n)
    return best.join(numbers, "podcast").join(
        numbers.select(F.col("podcast").alias("other"), F.col("podcast_id").alias("other_podcast_id")), "other").select(
        "podcast_id", "rank", "other_podcast_id", "shared_listeners", "overlap")


def podcast_listening_anomalies(fact: DataFrame, as_of: Column) -> DataFrame:
    """Each podcast's daily events against its own four weeks before: spike, drop or normal.

    Quiet days count as 0.  A day is unusual when it is more than two standard
    deviations from the mean; this is decided in whole numbers, so that a day
    exactly on the limit is normal.
    """
    day = F.to_date("event_timestamp")
    counts = fact.where(F.col("podcast_id").isNotNull() & (F.col("event_timestamp") < as_of)).groupBy(
        "podcast_id", day.alias("metric_date")).agg(F.count(F.lit(1)).alias("events"))
    days = counts.groupBy("podcast_id").agg(F.min("metric_date").alias("first")).select("podcast_id", F.explode(F.sequence(
        "first", F.greatest("first", F.date_sub(F.to_date(as_of), 1)))).alias("metric_date"), "first")
    series = days.join(counts, ["podcast_id", "metric_date"], "left").withColumn("events", F.coalesce("events", F.lit(0).cast("bigint")))
    before = Window.partitionBy("podcast_id").orderBy("metric_date").rowsBetween(-BASELINE_DAYS, -1)
    exact = F.col("events").cast("decimal(18,0)")
    rows = series.select("*", F.sum("events").over(before).cast("decimal(18,0)").alias("total"),
                         F.sum((exact * exact).cast("decimal(36,0)")).over(before).cast("decimal(36,0)").alias("squares"))
    rows = rows.where((F.date_diff("metric_date", "first") >= BASELINE_DAYS) & (F.col("metric_date") < F.to_date(as_of)))
    n = BASELINE_DAYS
    # n times the distance from the mean, and n(n-1) times the variance.
    distance = n * exact - F.col("total")
    spread = n * F.col("squares") - F.col("total") * F.col("total")
    unusual = (n - 1) * distance * distance > 4 * n * spread
    return rows.select("podcast_id", "metric_date", "events", (F.col("total").cast("double") / n).alias("baseline_mean"),
                       F.sqrt(spread.cast("double") / (n * (n - 1))).alias("baseline_deviation"),
                       F.when(unusual & (distance > 0), "spike").when(unusual, "drop").otherwise("normal").alias("status"))


def listener_retention_cohorts(fact: DataFrame, as_of: Column) -> DataFrame:
    """Share of each podcast's new listeners of a week who still listen in each later week."""
    week = F.to_date(F.date_trunc("week", "event_timestamp"))
    heard = fact.where(F.col("user_id").isNotNull() & F.col("podcast_id").isNotNull() & (F.col("event_timestamp") < as_of))
    weeks = heard.groupBy("podcast_id", "user_id").agg(F.collect_set(week).alias("weeks"))
    since = weeks.select("podcast_id", F.array_min("weeks").alias("cohort_week"), "weeks")
    active = since.select("podcast_id", "cohort_week", F.explode("weeks").alias("week")).groupBy(
        "podcast_id", "cohort_week", "week").agg(F.count(F.lit(1)).alias("active_listeners"))
    last = F.to_date(F.date_trunc("week", as_of - F.make_dt_interval(secs=F.lit(0.000001))))
    cohorts = active.where("week = cohort_week").select(
        "podcast_id", "cohort_week", F.col("active_listeners").alias("cohort_size"),
        F.explode(F.sequence(F.lit(0), (F.date_diff(last, "cohort_week") / 7).cast("int"))).alias("weeks_after"))
    cohorts = cohorts.withColumn("week", F.date_add("cohort_week", 7 * F.col("weeks_after")))
    returned = F.coalesce("active_listeners", F.lit(0).cast("bigint"))
    return cohorts.join(active, ["podcast_id", "cohort_week", "week"], "left").select(
        "podcast_id", "cohort_week", "weeks_after", "cohort_size", returned.alias("active_listeners"),
        (returned / F.col("cohort_size")).alias("retention_rate"))


def episode_dropoff_curve(fact: DataFrame) -> DataFrame:
    """Share of an episode's plays that reach each tenth of it.

    A play is a session and an episode; its furthest event counts.  Where the
    completion is missing, the position tells, if the episode's length is known.
    """
    completion, duration = F.col("completion_percentage"), F.col("episode_duration_seconds")

    def reached(limit) -> Column:
        steps = F.lit(0)
        for tenth in TENTHS:
            steps = F.when(limit(tenth), tenth).otherwise(steps)
        return steps

    by_position = F.when(F.col("position_seconds").isNotNull() & (duration > 0),
                         reached(lambda t: 10 * F.col("position_seconds") >= t * duration))
    furthest = F.when(completion.isNotNull(), reached(lambda t: completion >= 10 * t)).otherwise(by_position)
    plays = fact.where("session_id is not null and episode_id is not null").groupBy("session_id", "episode_id").agg(
        F.max(furthest).alias("reached")).where("reached is not null")
    episodes = plays.groupBy("episode_id").agg(F.count(F.lit(1)).alias("plays"),
                                               *(F.count_if(F.col("reached") >= t).alias(f"at_{t}") for t in TENTHS))
    curve = F.array(*(F.struct(F.lit(t).alias("tenth"), F.col(f"at_{t}").alias("still_listening")) for t in TENTHS))
    return episodes.select("episode_id", "plays", F.inline(curve)).select(
        "episode_id", "tenth", "plays", "still_listening", (F.col("still_listening") / F.col("plays")).alias("listening_share"))


def category_listening_history(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Monthly listening per category, as podcasts were categorised when people listened.

    Each podcast brings its versions as one sorted array, so an event meets one
    row however often its feed changed.  Events before the first version take
    that version's category; podcasts without any are counted under NULL.
    """
    versions = history.groupBy("podcast_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "category"))).alias("versions"))
    heard = fact.where("podcast_id is not null and event_timestamp is not null").select(
        "podcast_id", "user_id", "event_timestamp", "completion_fraction").join(versions, "podcast_id", "left")
    begun = F.filter("versions", lambda v: v["valid_from"] <= F.col("event_timestamp"))
    then = F.coalesce(F.try_element_at(begun, F.lit(-1)), F.try_element_at("versions", F.lit(1)))["category"]
    today = F.try_element_at("versions", F.lit(-1))["category"]
    rows = heard.select(F.to_date(F.date_trunc("month", "event_timestamp")).alias("month"), then.alias("category"), "podcast_id",
                        "user_id", "completion_fraction", (~then.eqNullSafe(today)).alias("moved"))
    # Each listener of a podcast once, before the distinct counts copy their rows.
    listeners = rows.groupBy("month", "category", "podcast_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("completion_fraction").alias("completion"),
        F.count("completion_fraction").alias("n_completion"), F.count_if("moved").alias("moved"))
    return listeners.groupBy("month", "category").agg(
        F.sum("n").alias("total_events"), F.count_distinct("user_id").alias("unique_listeners"),
        F.count_distinct("podcast_id").alias("podcasts"),
        F.try_divide(F.sum("completion"), F.sum("n_completion")).alias("avg_completion_rate"), F.sum("moved").alias("moved_events"))


def mention_listening_impact(fact: DataFrame, podcasts: DataFrame, mentions: DataFrame, as_of: Column) -> DataFrame:
    """Whether a podcast's daily listening moves with its mentions, on the same day and up to a week later.

    Both sides are counted per day first.  A podcast then holds two arrays of
    ``IMPACT_DAYS`` counts, from which all lags are computed without a shuffle.
    """
    start = F.date_sub(F.to_date(as_of), IMPACT_DAYS)

    def daily(rows: DataFrame, key: str, time: str, name: str) -> DataFrame:
        day = F.date_diff(F.to_date(time), start)
        counts = rows.where(F.col(key).isNotNull()).groupBy(F.col(key), day.alias("day")).agg(F.count(F.lit(1)).alias("n"))
        inside = counts.where((F.col("day") >= 0) & (F.col("day") < IMPACT_DAYS))
        by_day = inside.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("day", "n"))).alias("by_day"))
        return by_day.select(key, F.transform(F.sequence(F.lit(0), F.lit(IMPACT_DAYS - 1)), lambda d: F.coalesce(
            F.try_element_at("by_day", d), F.lit(0).cast("bigint"))).alias(name))

    named = podcasts.select("podcast_id", slug("podcast_title").alias("slug"))
    known = mentions.select("mention_id", F.col("podcast_id").alias("slug"), "mention_timestamp").dropDuplicates(["mention_id"])
    both = named.join(daily(known, "slug", "mention_timestamp", "mentioned"), "slug").join(
        daily(fact, "podcast_id", "event_timestamp", "heard"), "podcast_id")
    lag, n = F.col("lag_days"), IMPACT_DAYS - F.col("lag_days")
    pairs = both.select("podcast_id", F.explode(F.sequence(F.lit(0), F.lit(MAX_LAG))).alias("lag_days"), "mentioned", "heard").select(
        "podcast_id", "lag_days", F.slice("mentioned", F.lit(1), n).alias("x"), F.slice("heard", lag + 1, n).alias("y"))

    def total(values: Column) -> Column:
        return F.aggregate(values, F.lit(0).cast("bigint"), lambda a, b: a + b)

    def spread(a: str, b: str) -> Column:
        """n times the sum of products, less the product of sums: whole numbers up to 2^53."""
        products = F.aggregate(F.zip_with(a, b, lambda u, v: u.cast("double") * v), F.lit(0.0), lambda s, p: s + p)
        return n * products - total(F.col(a)).cast("double") * total(F.col(b))

    varies = (F.array_min("x") < F.array_max("x")) & (F.array_min("y") < F.array_max("y"))
    correlation = spread("x", "y") / (F.sqrt(spread("x", "x")) * F.sqrt(spread("y", "y")))
    return pairs.select("podcast_id", "lag_days", total(F.col("x")).alias("mentions"), total(F.col("y")).alias("events"),
                        F.when(varies, F.round(F.greatest(F.lit(-1.0), F.least(F.lit(1.0), correlation)), 6)).alias("correlation"))
