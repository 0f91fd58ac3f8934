"""Learned risk that a reachable user blocks the bot on the next campaign.

Every past delivery that got send results is one training example: the
label is whether the user's result for that campaign was 'forbidden'
(they had blocked the bot), the features describe the user as they were
when the campaign started. Features are read from each user's merged
timeline of updates and send results with the skew-safe running scans,
so an example only sees what happened before its campaign started, and no
user's history is paired row by row with their campaigns.

A logistic regression (Spark ML, distributed) is fitted on the older
campaigns; the newest campaigns are held out to measure it. Reachable users
are then scored with their features as of ``as_of``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config
from ..functions.calendar import hour_bucket
from ..functions.outcomes import reachable
from ..functions.scans import running_sums
from ..session import checkpoint_dir
from ..sources.tables import read_table
from .updates import distinct_updates

FEATURES = ["account_days", "updates_before", "updates_30d", "callbacks_before",
            "days_since_update", "results_before", "failed_before", "forbidden_before",
            "blocks_before", "has_source"]


def _probe_features(probes: DataFrame, updates: DataFrame, results: DataFrame,
                    users: DataFrame, unsubscriptions: DataFrame) -> DataFrame:
    """Features of each probe (probe_id, tg_id, ts) from the user's earlier rows.

    Updates and results at the probe's own instant do not count.
    """
    # Rows are ordered by (ts, _tag, _src, _seq): probes (_tag 0) come before
    # events of the same instant, and (_src, _seq) is unique per kind of row
    # (probes: 0 at the probe time, 1 thirty days earlier).
    ev = distinct_updates(updates).select(
        "tg_id", "ts", F.lit(1).alias("_u"), (F.col("kind") == "callback").cast("int").alias("_c"),
        F.lit(0).alias("_r"), F.lit(0).alias("_f"), F.lit(0).alias("_x"), F.lit(0).alias("_b"),
        F.lit(1).alias("_tag"), F.lit(0).alias("_src"), F.col("event_id").alias("_seq"))
    res = distinct_updates(results).select(
        "tg_id", "ts", F.lit(0).alias("_u"), F.lit(0).alias("_c"), F.lit(1).alias("_r"),
        (F.col("status") != "sent").cast("int").alias("_f"),
        F.coalesce((F.col("error_code") == "forbidden").cast("int"), F.lit(0)).alias("_x"),
        F.lit(0).alias("_b"),
        F.lit(1).alias("_tag"), F.lit(1).alias("_src"), F.col("event_id").alias("_seq"))
    blocks = (unsubscriptions.join(users.select(F.col("id").alias("user_id"), "tg_id"), "user_id")
              .select("tg_id", F.col("created_at").alias("ts"), F.lit(0).alias("_u"),
                      F.lit(0).alias("_c"), F.lit(0).alias("_r"), F.lit(0).alias("_f"),
                      F.lit(0).alias("_x"), F.lit(1).alias("_b"), F.lit(1).alias("_tag"),
                      F.lit(2).alias("_src"), F.col("id").alias("_seq")))
    # Each probe also looks 30 days back, to subtract the older updates.
    month = F.make_dt_interval(days=F.lit(30))
    zeros = [F.lit(0).alias(c) for c in ("_u", "_c", "_r", "_f", "_x", "_b")]
    p_now = probes.select("tg_id", "ts", *zeros, F.lit(0).alias("_tag"), F.lit(0).alias("_src"),
                          F.col("probe_id").alias("_seq"))
    p_old = probes.select("tg_id", (F.col("ts") - month).alias("ts"), *zeros,
                          F.lit(0).alias("_tag"), F.lit(1).alias("_src"),
                          F.col("probe_id").alias("_seq"))
    timeline = ev.unionByName(res).unionByName(blocks).unionByName(p_now).unionByName(p_old)
    order = ["ts", "_tag", "_src", "_seq"]
    bucket = hour_bucket(F.col("ts"))
    sums = running_sums(timeline, ["tg_id"], order,
                        {"cu": F.col("_u"), "cc": F.col("_c"), "cr": F.col("_r"),
                         "cf": F.col("_f"), "cx": F.col("_x"), "cb": F.col("_b")}, bucket,
                        # Rows come in the order of time, so the last update is the latest one.
                        {"_last_update": F.when(F.col("_u") == 1, F.col("ts"))})
    at = sums.where(F.col("_tag") == 0)
    now = at.where(F.col("_src") == 0).select(
        F.col("_seq").alias("probe_id"), "tg_id", "ts", "cu", "cc", "cr", "cf", "cx", "cb",
        "_last_update")
    old = at.where(F.col("_src") == 1).select(F.col("_seq").alias("probe_id"),
                                             F.col("cu").alias("cu_old"))
    joined = (now.join(old, "probe_id", "left")
              .join(users.select("tg_id", "created_at", "utm_source"), "tg_id", "left"))
    day = F.lit(86400.0)
    return joined.select(
        "probe_id", "tg_id",
        F.coalesce((F.unix_seconds("ts") - F.unix_seconds("created_at")) / day, F.lit(0.0))
        .alias("account_days"),
        F.col("cu").cast("double").alias("updates_before"),
        (F.col("cu") - F.coalesce("cu_old", F.lit(0))).cast("double").alias("updates_30d"),
        F.col("cc").cast("double").alias("callbacks_before"),
        F.coalesce((F.unix_seconds("ts") - F.unix_seconds("_last_update")) / day, F.lit(365.0))
        .alias("days_since_update"),
        F.col("cr").cast("double").alias("results_before"),
        F.col("cf").cast("double").alias("failed_before"),
        F.col("cx").cast("double").alias("forbidden_before"),
        F.col("cb").cast("double").alias("blocks_before"),
        F.col("utm_source").isNotNull().cast("double").alias("has_source"))


def _examples(deliveries: DataFrame, broadcasts: DataFrame, users: DataFrame,
              results: DataFrame) -> DataFrame:
    """(probe_id, tg_id, ts, broadcast_id, started_at, label) per campaign recipient."""
    started = broadcasts.where(F.col("started_at").isNotNull()).select(
        F.col("id").alias("broadcast_id"), "started_at")
    outcome = (distinct_updates(results).groupBy("broadcast_id", "tg_id")
               .agg(F.max(F.coalesce(F.col("error_code") == "forbidden", F.lit(False)))
                    .cast("double").alias("label")))
    # Campaigns are a small dimension; their start times travel to every task.
    return (deliveries.select("broadcast_id", "user_id")
            .join(users.select(F.col("id").alias("user_id"), "tg_id"), "user_id", "inner")
            .join(outcome, ["broadcast_id", "tg_id"], "inner")
            .join(F.broadcast(started), "broadcast_id", "inner")
            .select((F.col("broadcast_id") * F.lit(1 << 40) + F.col("user_id")).alias("probe_id"),
                    "tg_id", F.col("started_at").alias("ts"), "broadcast_id", "started_at",
                    "label"))


def training_examples(deliveries: DataFrame, broadcasts: DataFrame, users: DataFrame,
                      updates: DataFrame, results: DataFrame,
                      unsubscriptions: DataFrame) -> DataFrame:
    """One row per (campaign, recipient) with results: features at start and label."""
    examples = _examples(deliveries, broadcasts, users, results)
    feats = _probe_features(examples.select("probe_id", "tg_id", "ts"), updates, results, users,
                            unsubscriptions)
    return examples.select("probe_id", "broadcast_id", "started_at", "label").join(
        feats, "probe_id", "inner")


@dataclass
class RiskModel:
    pipeline: object
    holdout_auc: float | None


def fit_risk_model(examples: DataFrame, holdout_campaigns: int = 2) -> RiskModel:
    """Fit on every campaign.

    With ``holdout_campaigns``, a model of all but the newest ones is measured on those first.
    """
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
    ])
    if not holdout_campaigns:
        return RiskModel(pipeline.fit(examples), None)
    newest = (examples.select("broadcast_id", "started_at").distinct()
              .orderBy(F.desc("started_at")).limit(holdout_campaigns))
    test = examples.join(F.broadcast(newest.select("broadcast_id")), "broadcast_id", "left_semi")
    train = examples.join(F.broadcast(newest.select("broadcast_id")), "broadcast_id", "left_anti")
    measured = pipeline.fit(train).transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label").evaluate(measured)
    return RiskModel(pipeline.fit(examples), auc)


def score(model: RiskModel, features: DataFrame) -> DataFrame:
    scored = model.pipeline.transform(features)
    return scored.select(F.col("probe_id").alias("user_id"), "tg_id",
                         vector_to_array("probability")[1].alias("risk"), *FEATURES)


def score_reachable_users(model: RiskModel, users: DataFrame, updates: DataFrame,
                          results: DataFrame, unsubscriptions: DataFrame,
                          as_of: str) -> DataFrame:
    """Every reachable user with the model's probability of a forbidden send."""
    audience = users.where(reachable(F.col("is_active"), F.col("is_blocked")))
    probes = audience.select(F.col("id").alias("probe_id"), "tg_id",
                             F.to_timestamp(F.lit(as_of)).alias("ts"))
    return score(model, _probe_features(probes, updates, results, users, unsubscriptions))


def forbidden_send_risk_job(spark: SparkSession, tables_dir: str,
                            as_of: str = config.REPORT_AS_OF) -> DataFrame:
    """Reachable users scored by a model fitted on every past campaign's results.

    Training probes (each recipient at each campaign's start) and scoring
    probes (each reachable user at ``as_of``) share one pass over the
    timelines; the features are checkpointed to the cluster's checkpoint
    folder, since fitting, evaluating and scoring each read them.
    """
    t = {n: read_table(spark, tables_dir, n) for n in
         ("users", "updates", "send_results", "deliveries", "broadcasts", "unsubscriptions")}
    examples = _examples(t["deliveries"], t["broadcasts"], t["users"], t["send_results"])
    audience = t["users"].where(reachable(F.col("is_active"), F.col("is_blocked")))
    # Scoring probes use negative ids so they never meet a training probe's id.
    scoring = audience.select((-F.col("id") - 1).alias("probe_id"), "tg_id",
                              F.to_timestamp(F.lit(as_of)).alias("ts"))
    probes = examples.select("probe_id", "tg_id", "ts").unionByName(scoring)
    checkpoint_dir(spark)
    feats = _probe_features(probes, t["updates"], t["send_results"], t["users"],
                            t["unsubscriptions"]).checkpoint()
    train = examples.select("probe_id", "broadcast_id", "started_at", "label").join(
        feats.where(F.col("probe_id") >= 0), "probe_id", "inner")
    model = fit_risk_model(train, holdout_campaigns=0)
    to_score = feats.where(F.col("probe_id") < 0).withColumn("probe_id", -F.col("probe_id") - 1)
    return score(model, to_score)
