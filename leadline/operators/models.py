"""Learning from delivery history with Spark MLlib: build failure risk and lead time forecast.

Features are built with DataFrame expressions, training is distributed MLlib, and the
train/test split is a hash of the row's own id, so a rerun (or a retried task) gives the same
split and model inputs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadline.functions.time import parse_event_time
from leadline.operators.delivery import BUILD_OUTCOMES, outcome
from leadline.operators.joins import COMMIT_KEY, ISSUE_KEY
from leadline.operators.lead_time import lead_time_by_issue_attributed
from leadline.sources.tables import Feeds

# Per cent of rows held out for evaluation.
TEST_PERCENT = 20


def holdout_split(key) -> F.Column:
    """'test' for about TEST_PERCENT % of keys, else 'train', by a stable hash of the key."""
    k = F.col(key) if isinstance(key, str) else key
    return F.when(F.pmod(F.xxhash64(k), F.lit(100)) < TEST_PERCENT, F.lit("test")).otherwise(F.lit("train"))


def branch_kind(branch) -> F.Column:
    b = F.lower(F.trim(F.col(branch)))
    return (F.when(b.isNull(), F.lit("none"))
            .when(b.isin("main", "master", "trunk", "develop"), F.lit("mainline"))
            .when(b.startswith("release"), F.lit("release"))
            .when(b.startswith("hotfix") | b.startswith("fix"), F.lit("fix"))
            .when(b.startswith("feature"), F.lit("feature"))
            .otherwise(F.lit("other")))


def build_features(builds: DataFrame, commits: DataFrame) -> DataFrame:
    """One row per build with timing, branch and tenant features and its outcome label."""
    per_commit = (commits.where(F.col("commit_id").isNotNull())
                  .groupBy(*COMMIT_KEY).agg(F.max("branch").alias("branch")))
    result = outcome("build_status", BUILD_OUTCOMES)
    b = builds.select("tenant_id", "build_id", "commit_id", parse_event_time("build_start_time").alias("start"),
                      parse_event_time("build_end_time").alias("end"),
                      F.when(result == "failure", 1.0).when(result == "success", 0.0).alias("label"))
    # builds without a commit would all meet in one task of the join
    b = b.where(F.col("commit_id").isNotNull()).join(per_commit, COMMIT_KEY, "left").unionByName(
        b.where(F.col("commit_id").isNull()).withColumn("branch", F.lit(None).cast("string")))
    minutes = (F.unix_seconds("end") - F.unix_seconds("start")) / 60.0
    return b.select(
        "tenant_id", "build_id", "label",
        F.coalesce(F.signum(minutes) * F.log1p(F.abs(minutes)), F.lit(0.0)).alias("duration"),
        minutes.isNull().cast("double").alias("no_duration"),
        F.coalesce(F.hour("start"), F.lit(-1)).cast("string").alias("start_hour"),
        F.coalesce(F.dayofweek("start"), F.lit(0)).cast("string").alias("start_day"),
        branch_kind("branch").alias("branch_kind"),
        F.col("commit_id").isNull().cast("double").alias("no_commit"),
        holdout_split("build_id").alias("split"))


def _categorical(cols):
    stages, out = [], []
    for c in cols:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep"))
        stages.append(OneHotEncoder(inputCol=f"{c}_ix", outputCol=f"{c}_oh", handleInvalid="keep"))
        out.append(f"{c}_oh")
    return stages, out


def build_failure_model(past_builds: DataFrame, past_commits: DataFrame, builds: DataFrame,
                        commits: DataFrame) -> DataFrame:
    """Learn from past builds which ones fail, and score the given builds.

    Returns ``tenant_id, build_id, failure_probability`` and, on every row, ``held_out_auc``: the
    area under the ROC curve over past builds that were kept from learning.
    """
    history = build_features(past_builds, past_commits)
    cat_stages, cat_cols = _categorical(["tenant_id", "branch_kind", "start_hour", "start_day"])
    assembler = VectorAssembler(inputCols=[*cat_cols, "duration", "no_duration", "no_commit"], outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001)
    known = history.where(F.col("label").isNotNull())
    model = Pipeline(stages=[*cat_stages, assembler, lr]).fit(known.where(F.col("split") == "train"))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(known.where(F.col("split") == "test")))
    return model.transform(build_features(builds, commits)).select(
        "tenant_id", "build_id", vector_to_array("probability")[1].alias("failure_probability"),
        F.lit(auc).alias("held_out_auc"))


def issue_features(by_issue: DataFrame, commits: DataFrame, builds: DataFrame) -> DataFrame:
    """Per issue: tenant, commit and build counts, build failures and early timings.

    Builds reach issues through their commits; builds are reduced per commit before the join.
    """
    failed = outcome("build_status", BUILD_OUTCOMES) == "failure"
    per_commit = (builds.where(F.col("commit_id").isNotNull()).groupBy(*COMMIT_KEY)
                  .agg(F.count("*").alias("builds"),
                       F.count(F.when(failed, True)).alias("failed_builds")))
    commit_rows = (commits.where(F.col("issue_id").isNotNull())
                   .select(*ISSUE_KEY, "commit_id", parse_event_time("commit_time").alias("committed")))
    per_issue = (commit_rows.join(per_commit, COMMIT_KEY, "left").groupBy(*ISSUE_KEY)
                 .agg(F.count("*").alias("commits"), F.coalesce(F.sum("builds"), F.lit(0)).alias("builds"),
                      F.coalesce(F.sum("failed_builds"), F.lit(0)).alias("failed_builds"),
                      F.min("committed").alias("first_commit")))
    f = by_issue.where(F.col("issue_id").isNotNull() & F.col("jira_created_time").isNotNull()).join(
        per_issue, ISSUE_KEY, "left")
    first_commit_h = (F.unix_seconds("first_commit") - F.unix_seconds("jira_created_time")) / 3600.0
    return f.select(
        *ISSUE_KEY, "total_lead_time_hours", "cd_deployed_time",
        *[F.log1p(F.coalesce(c, F.lit(0)).cast("double")).alias(c) for c in ("commits", "builds", "failed_builds")],
        F.coalesce(signed_log(first_commit_h), F.lit(0.0)).alias("hours_to_first_commit"),
        F.month("jira_created_time").cast("string").alias("created_month"),
        holdout_split(F.concat_ws("|", "tenant_id", "issue_id")).alias("split"))


def signed_log(hours) -> F.Column:
    """Hours on a logarithmic scale that keeps their sign, so that spans of all lengths can be fitted."""
    return F.signum(hours) * F.log1p(F.abs(hours))


def lead_time_forecast(past: Feeds, current: Feeds) -> DataFrame:
    """Learn lead times from past issues, and forecast those of open ones.

    Every past issue with a readable lead time counts, negative and very long ones too: four in
    five for learning, the others for the error. A Huber loss on a signed logarithmic scale keeps
    odd spans from bending the fit. Returns ``tenant_id, issue_id, predicted_hours`` and, on every
    row, the held-out mean absolute error on that scale, of the model (``held_out_error``) and of
    always predicting the median (``median_error``).
    """
    def features(feeds: Feeds) -> DataFrame:
        return issue_features(lead_time_by_issue_attributed(feeds), feeds.commits, feeds.builds)

    cat_stages, cat_cols = _categorical(["tenant_id", "created_month"])
    assembler = VectorAssembler(inputCols=[*cat_cols, "commits", "builds", "failed_builds", "hours_to_first_commit"],
                                outputCol="features")
    reg = LinearRegression(featuresCol="features", labelCol="target", loss="huber", regParam=0.001, maxIter=100)
    shipped = features(past).where(F.col("total_lead_time_hours").isNotNull()).withColumn(
        "target", signed_log(F.col("total_lead_time_hours")))
    train = shipped.where(F.col("split") == "train")
    model = Pipeline(stages=[*cat_stages, assembler, reg]).fit(train)
    median = train.agg(F.percentile_approx("target", 0.5)).first()[0]
    error = model.transform(shipped.where(F.col("split") == "test")).agg(
        F.avg(F.abs(F.col("prediction") - F.col("target"))), F.avg(F.abs(F.lit(median) - F.col("target")))).first()
    guess = F.col("prediction")
    return model.transform(features(current).where(F.col("cd_deployed_time").isNull())).select(
        *ISSUE_KEY, (F.signum(guess) * F.expm1(F.abs(guess))).alias("predicted_hours"),
        F.lit(error[0]).alias("held_out_error"), F.lit(error[1]).alias("median_error"))
