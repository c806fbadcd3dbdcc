"""Segmentation, recommendation and forecasting jobs."""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podlens.jobs import AS_OF
from podlens.jobs.warehouse import models as warehouse_models
from podlens.models import features as ft
from podlens.models import forecast as fc
from podlens.models import recommend as rc
from podlens.models import segmentation as sg
from podlens.operators import tables
from podlens.plans import reports as rp
from podlens.session import path_exists, run_dir, state_dir
from podlens.sources.tables import Sources


def _features(spark: SparkSession, source_dir: str) -> DataFrame:
    m = warehouse_models(spark, source_dir)
    return ft.user_feature_table(Sources(spark, source_dir).listening_events, m["dim_episodes"], AS_OF)


def _persisted_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """The user feature table written once per run and read back for training and scoring."""
    path = f"{run_dir(spark, 'user_features')}/features"
    _features(spark, source_dir).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def user_feature_table(spark, source_dir):
    return _persisted_features(spark, source_dir)


def standardized_user_features(spark, source_dir):
    return ft.standardize(_persisted_features(spark, source_dir))


def user_pca(spark, source_dir):
    return sg.project_pca(ft.standardize(_persisted_features(spark, source_dir)))


def choose_segment_count(spark, source_dir):
    return sg.choose_k(ft.standardize(_persisted_features(spark, source_dir)))


def _fitted(spark, source_dir, feats=None):
    feats = _persisted_features(spark, source_dir) if feats is None else feats
    return feats, sg.fit_segments(feats)


def fit_user_segments(spark, source_dir):
    feats, model = _fitted(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "user_id string, segment int")
    path = f"{run_dir(spark, 'segment_model')}"
    model.save(path)
    reloaded = sg.SegmentModel.load(spark, path)
    return reloaded.assign(feats)


def _named(spark, source_dir, feats=None):
    feats, model = _fitted(spark, source_dir, feats)
    if model is None:
        return feats, None, None, None
    assigned = model.assign(feats).cache()
    profiles = tables.store(sg.segment_profiles(feats, assigned), "segment_profiles")  # a few rows, read several times
    return feats, model, assigned, profiles


def name_segments(spark, source_dir):
    feats, model, assigned, profiles = _named(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "segment int, users bigint, engagement double, "
                                         "diversity double, segment_name string, lifetime_value double")
    return sg.name_segments(profiles)


def segment_feature_importance(spark, source_dir):
    feats, model, assigned, profiles = _named(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "feature string, importance double")
    return sg.feature_importance(feats, assigned)


def churn_risk(spark, source_dir):
    return sg.churn_risk(_features(spark, source_dir))


def user_preferences(spark, source_dir):
    return sg.user_preferences(_features(spark, source_dir))


def segment_summary(spark, source_dir):
    feats, model, assigned, profiles = _named(spark, source_dir)
    if model is None:
        return spark.createDataFrame([], "segment int, users bigint, share_pct double, "
                                         "segment_name string, lifetime_value double, "
                                         "top_features array<string>")
    return sg.segment_summary(profiles, sg.name_segments(profiles))


def segment_users(spark, source_dir):
    """Whole segmentation job: features, k, model (saved and reloaded), profiles, scores."""
    root = run_dir(spark, "segmentation")
    feats, model, assigned, profiles = _named(spark, source_dir)
    if model is None:
        scored = sg.assign_segments(feats, None, None)
    else:
        model.save(f"{root}/model")
        named = sg.name_segments(profiles)
        named.write.mode("overwrite").parquet(f"{root}/profiles")
        reloaded = sg.SegmentModel.load(spark, f"{root}/model")
        scored = sg.assign_segments(feats, reloaded, spark.read.parquet(f"{root}/profiles"))
    scored.write.mode("overwrite").parquet(f"{root}/scored_users")
    return spark.read.parquet(f"{root}/scored_users")


def assign_segments(spark, source_dir, model_dir: str | None = None):
    """Score users with the saved segment model; one is trained only where none is saved."""
    root = model_dir or state_dir(spark, "segments", source_dir)
    feats = _persisted_features(spark, source_dir)
    if not path_exists(spark, f"{root}/profiles/_SUCCESS"):
        if model_dir:
            raise FileNotFoundError(f"no segment model in {model_dir}")
        _, model, _, profiles = _named(spark, source_dir, feats)
        if model is None:
            return tables.store(sg.assign_segments(feats, None, None), "user_segments")
        model.save(f"{root}/model")
        sg.name_segments(profiles).write.mode("overwrite").parquet(f"{root}/profiles")
    return tables.store(sg.assign_segments(feats, sg.SegmentModel.load(spark, f"{root}/model"),
                                           spark.read.parquet(f"{root}/profiles")), "user_segments")


# --- recommendations ------------------------------------------------------------

def _interactions(spark, source_dir):
    m = warehouse_models(spark, source_dir)
    path = f"{run_dir(spark, 'interactions')}/interactions"
    rc.interaction_matrix(Sources(spark, source_dir).listening_events, m["dim_episodes"]) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), m


def interaction_matrix(spark, source_dir):
    return _interactions(spark, source_dir)[0]


def collaborative_recommendations(spark, source_dir):
    inter, _ = _interactions(spark, source_dir)
    model = rc.fit_collaborative(inter)
    users, items = rc.encoders(inter)
    path = run_dir(spark, "collaborative_model")
    rc.save_collaborative(model, users, items, path)
    model, users, items = rc.load_collaborative(spark, path)
    return rc.recommend_collaborative(model, users, items)


def _item_features(m: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], DataFrame]:
    """Podcast features, and the models with podcast performance stored.

    Fitting the features passes over performance several times, and training
    over the features; each is computed from the events once.
    """
    m = m | {"podcast_performance": tables.store(m["podcast_performance"], "podcast_performance")}
    feats, _ = rc.content_features(m["dim_podcast"], m["dim_episodes"], m["podcast_performance"])
    return m, tables.store(feats, "podcast_features")


def _content(spark, source_dir):
    inter, m = _interactions(spark, source_dir)
    return inter, *_item_features(m)


def content_features(spark, source_dir):
    from pyspark.ml.functions import vector_to_array
    _, feats = _item_features(warehouse_models(spark, source_dir))
    return feats.select("podcast_id", vector_to_array("features").alias("features"))


def content_recommendations(spark, source_dir):
    inter, m, item_features = _content(spark, source_dir)
    model = rc.fit_content(inter, item_features)
    return rc.recommend_content(model, item_features)


def _collaborative_lists(model, users, items):
    """Each user's list, stored: what is made of it reads it several times, and the search is long."""
    return tables.store(rc.recommend_collaborative(model, users, items), "collaborative_lists")


def hybrid_recommendations(spark, source_dir):
    inter, m, item_features = _content(spark, source_dir)
    collab = _collaborative_lists(rc.fit_collaborative(inter), *rc.encoders(inter))
    content = rc.recommend_content(rc.fit_content(inter, item_features), item_features)
    return rc.recommend_hybrid(collab, content, inter.select("user_id"))


def popular_fallback(spark, source_dir):
    perf = warehouse_models(spark, source_dir)["podcast_performance"]
    return rc.recommend_popular(perf).select("rank", "podcast_id", "podcast_title", "score")


def evaluate_recommendations(spark, source_dir):
    """Offline quality on a seeded 80/20 split of the interactions."""
    inter, m, item_features = _content(spark, source_dir)
    train, test = (tables.store(part, "interaction_split") for part in inter.randomSplit([0.8, 0.2], seed=rc.SEED))
    model = rc.fit_collaborative(train)
    users, items = rc.encoders(train)
    collab = _collaborative_lists(model, users, items)
    content = rc.recommend_content(rc.fit_content(train, item_features), item_features)
    relevant = test.where(F.col("rating") > 0.5).select("user_id", "podcast_id").distinct()
    test_users = test.select("user_id").distinct()
    content_lists = rc.recommend_hybrid(collab.limit(0), content, test_users) \
        .select("user_id", "rank", "podcast_id")
    all_podcasts = m["dim_podcast"].count()
    rows = []
    for name, recs in (("collaborative", collab), ("content_based", content_lists)):
        r = rc.ranking_metrics(recs, relevant, test_users).first().asDict()
        coverage = recs.select("podcast_id").distinct().count() / max(all_podcasts, 1)
        rows += [(name, k, float(v) if v is not None else None) for k, v in r.items()]
        rows.append((name, "coverage", float(coverage)))
    seen = test.join(users, "user_id", "left_semi").join(items, "podcast_id", "left_semi")
    preds = model.transform(seen)
    for metric, value in rc.rating_metrics(preds).items():
        rows.append(("collaborative", metric, float(value)))
    return spark.createDataFrame(rows, "model string, metric string, value double")


def build_recommendations(spark, source_dir):
    """Whole recommendation job: interactions, both models (saved, reloaded), hybrid lists,
    and the popularity fallback for users without interactions."""
    root = run_dir(spark, "recommendations")
    inter, m, item_features = _content(spark, source_dir)
    model = rc.fit_collaborative(inter)
    users, items = rc.encoders(inter)
    rc.save_collaborative(model, users, items, f"{root}/collaborative")
    content_model = rc.fit_content(inter, item_features)
    content_model.write().overwrite().save(f"{root}/content")
    model, users, items = rc.load_collaborative(spark, f"{root}/collaborative")
    from pyspark.ml.classification import LogisticRegressionModel
    content_model = LogisticRegressionModel.load(f"{root}/content")
    collab = _collaborative_lists(model, users, items)
    content = rc.recommend_content(content_model, item_features)
    hybrid = rc.recommend_hybrid(collab, content, inter.select("user_id")).select(
        "user_id", "rank", "podcast_id", "score", "rec_type")
    everyone = Sources(spark, source_dir).listening_events.where(F.col("user_id").isNotNull()) \
        .select("user_id").distinct()
    cold = everyone.join(inter.select("user_id").distinct(), "user_id", "left_anti")
    popular = rc.recommend_popular(m["podcast_performance"])
    shared = [(r["rank"], r["podcast_id"], float(r["score"])) for r in popular.collect()]
    listed = F.array(*[F.struct(F.lit(rk).alias("rank"), F.lit(p).alias("podcast_id"),
                                F.lit(sc).alias("score")) for rk, p, sc in shared]) if shared \
        else F.array().cast("array<struct<rank:int,podcast_id:string,score:double>>")
    fallback = cold.select("user_id", F.explode(listed).alias("_p")).select(
        "user_id", F.col("_p.rank").cast("int").alias("rank"), "_p.podcast_id", "_p.score",
        F.lit("popular").alias("rec_type"))
    out = hybrid.unionByName(fallback)
    out.write.mode("overwrite").parquet(f"{root}/recommendations")
    return spark.read.parquet(f"{root}/recommendations")


# --- forecasting ---------------------------------------------------------------

def _episode_inputs(spark, source_dir):
    m = warehouse_models(spark, source_dir)
    return m["dim_episodes"], rp.episode_metrics(m["fct_listening_events"])


def episode_temporal_features(spark, source_dir):
    return ft.episode_temporal_features(_episode_inputs(spark, source_dir)[0])


def episode_history_features(spark, source_dir):
    return ft.episode_history_features(*_episode_inputs(spark, source_dir))


def episode_text_features(spark, source_dir):
    return ft.episode_text_features(_episode_inputs(spark, source_dir)[0])


def lexicon_sentiment(spark, source_dir):
    return ft.lexicon_sentiment(Sources(spark, source_dir).rss_episodes)


def episode_tfidf(spark, source_dir, terms: int = 100):
    """TF-IDF of title and description over their 100 most frequent terms."""
    from pyspark.ml import Pipeline
    from pyspark.ml.feature import IDF, RegexTokenizer, StopWordsRemover
    from pyspark.ml.functions import vector_to_array
    eps = _episode_inputs(spark, source_dir)[0].select(
        "episode_id", F.concat_ws(" ", F.coalesce("episode_title", F.lit("")),
                                  F.coalesce("episode_description", F.lit(""))).alias("text"))
    model = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="_t", pattern=r"\W+"),
        StopWordsRemover(inputCol="_t", outputCol="_w"),
        CountVectorizer(inputCol="_w", outputCol="_tf", vocabSize=terms),
        IDF(inputCol="_tf", outputCol="tfidf")]).fit(eps)
    return model.transform(eps).select("episode_id", vector_to_array("tfidf").alias("tfidf"))


def _training(spark, source_dir, persist: bool = True):
    episodes, metrics = _episode_inputs(spark, source_dir)
    training = ft.episode_training_set(episodes, metrics, AS_OF)
    if not persist:
        return training
    path = f"{run_dir(spark, 'episode_training')}/training"
    training.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def episode_training_set(spark, source_dir):
    return _training(spark, source_dir)


def fit_episode_performance(spark, source_dir):
    training = _training(spark, source_dir)
    train, test = fc.split(training)
    models = fc.fit_performance(train)
    path = run_dir(spark, "episode_models")
    models.save(path, spark)
    return fc.evaluate(fc.EpisodeModels.load(spark, path), train, test)


def forecast_episodes(spark, source_dir):
    """Whole forecasting job: training set, four models (saved, reloaded), predictions."""
    root = run_dir(spark, "forecast")
    training = _training(spark, source_dir)
    train, _ = fc.split(training)
    fc.fit_performance(train).save(f"{root}/models", spark)
    models = fc.EpisodeModels.load(spark, f"{root}/models")
    fc.predict_performance(models, training).write.mode("overwrite").parquet(f"{root}/predictions")
    return spark.read.parquet(f"{root}/predictions")


def predict_episode_performance(spark, source_dir, model_dir: str | None = None):
    """Score episodes with the saved models; they are trained only where none are saved."""
    root = model_dir or state_dir(spark, "episode_models", source_dir)
    training = _training(spark, source_dir)
    if not path_exists(spark, f"{root}/_meta/_SUCCESS"):  # saved last: a half-written set doesn't count
        if model_dir:
            raise FileNotFoundError(f"no complete episode models in {model_dir}")
        fc.fit_performance(fc.split(training)[0]).save(root, spark)
    return tables.store(fc.predict_performance(fc.EpisodeModels.load(spark, root), training), "episode_predictions")


def explain_predictions(spark, source_dir):
    return fc.explain_predictions(_training(spark, source_dir))


def heuristic_forecast(spark, source_dir):
    return fc.heuristic_forecast(_episode_inputs(spark, source_dir)[0])
