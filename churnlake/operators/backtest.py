"""Back-testing of logged churn scores against the churn later observed, and score monitoring."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.functions import calendar_date

DateLike = str | dt.date

SCORE_COLUMNS = ("run_tag", "as_of", "user_id", "churn_probability", "model_version")


def mean_probability(col: str = "churn_probability") -> Column:
    """Mean of the logged probabilities."""
    return F.avg(col)


def _date(value: DateLike) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def backtest_labels(scores: DataFrame, installs: DataFrame, labels: DataFrame, last_install_date: DateLike) -> DataFrame:
    """Each score row (repeats kept) with the observed ``churn`` of its user.

    Only users installed on or before ``last_install_date`` take part: their
    whole label window lies inside the lake.
    """
    matured = (
        installs.where(calendar_date("install_time") <= F.lit(_date(last_install_date)))
        .join(labels, "user_id")
        .select("user_id", "churn")
    )
    return scores.select(*SCORE_COLUMNS).join(matured, "user_id").select(*SCORE_COLUMNS, "churn")


def exact_auc(
    scored: DataFrame,
    group_cols: list[str],
    score: str = "churn_probability",
    label: str = "churn",
    buckets: int = 1024,
) -> DataFrame:
    """Exact ROC AUC per group: P(score of a positive > score of a negative), ties counting one half.

    Rows are first counted per distinct score.  The number of negatives below
    each score is a two-level prefix sum: totals per score bucket (a monotone
    bucketing of the score), cumulated over at most ``buckets + 1`` rows per
    group, plus a running sum inside each (group, bucket).  No window ever
    holds a whole group, so one large run does not land in a single task.
    Returns ``group_cols``, ``row_count``, ``positives`` and ``auc`` (null for one class).
    """
    g = list(group_cols)
    bucket = F.floor(F.col(score) * F.lit(buckets)).cast("long")
    counts = scored.groupBy(*g, bucket.alias("_b"), F.col(score).alias("_s")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    per_bucket = counts.groupBy(*g, "_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_neg_before_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)))
    inside = Window.partitionBy(*g, "_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_neg_before_in", F.coalesce(F.sum("_neg").over(inside), F.lit(0)))
    joined = counts.join(per_bucket.select(*g, "_b", "_neg_before_bucket"), [*g, "_b"])
    below = F.col("_neg_before_bucket") + F.col("_neg_before_in")
    wins = F.col("_pos").cast("double") * (below.cast("double") + F.col("_neg").cast("double") * 0.5)
    agg = joined.groupBy(*g).agg(
        F.sum(F.col("_pos") + F.col("_neg")).alias("row_count"),
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(wins).alias("_wins"),
    )
    pairs = F.col("positives").cast("double") * F.col("_negatives").cast("double")
    auc = F.when((F.col("positives") > 0) & (F.col("_negatives") > 0), F.col("_wins") / pairs)
    return agg.select(*g, F.col("row_count").cast("long"), F.col("positives").cast("long"), auc.alias("auc"))


def approx_auc(
    scored: DataFrame,
    group_cols: list[str],
    score: str = "churn_probability",
    label: str = "churn",
    bins: int = 10_000,
) -> DataFrame:
    """Approximate ROC AUC per group from a fixed histogram of ``bins`` equal-width score bins.

    Pairs in the same bin count one half, so the error is at most half the
    share of positive-negative pairs sharing a bin.  Only groups with both
    classes are returned.  Memory is ``bins`` counters per group.
    """
    g = list(group_cols)
    b = F.floor(F.col(score) * F.lit(bins)).cast("long")
    hist = scored.groupBy(*g, b.alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    before = Window.partitionBy(*g).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.withColumn("_below", F.coalesce(F.sum("_neg").over(before), F.lit(0)))
    wins = F.col("_pos").cast("double") * (F.col("_below").cast("double") + F.col("_neg").cast("double") * 0.5)
    agg = hist.groupBy(*g).agg(
        F.sum(F.col("_pos") + F.col("_neg")).cast("long").alias("row_count"),
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").alias("_negatives"),
        F.sum(wins).alias("_wins"),
    )
    both = (F.col("positives") > 0) & (F.col("_negatives") > 0)
    pairs = F.col("positives").cast("double") * F.col("_negatives").cast("double")
    return agg.where(both).select(*g, "row_count", "positives", (F.col("_wins") / pairs).alias("auc_approx"))


def clipped_log_loss_term(p: Column, y: Column, eps: float = 1e-15) -> Column:
    """-(y ln p + (1 - y) ln(1 - p)) with p clipped to [eps, 1 - eps]."""
    pc = F.least(F.greatest(p, F.lit(eps)), F.lit(1.0 - eps))
    return -(y * F.ln(pc) + (F.lit(1) - y) * F.ln(F.lit(1.0) - pc))


def log_loss_by_run(backtest: DataFrame) -> DataFrame:
    """Per run: rows and mean log-loss of the probabilities against observed churn."""
    term = clipped_log_loss_term(F.col("churn_probability"), F.col("churn").cast("double"))
    return backtest.groupBy("run_tag").agg(F.count(F.lit(1)).alias("row_count"), F.avg(term).alias("log_loss"))


def threshold_metrics_by_run(backtest: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Per run: rows, predicted positives (p > threshold), true positives, accuracy and precision."""
    pred = (F.col("churn_probability") > F.lit(threshold)).cast("int")
    agg = backtest.groupBy("run_tag").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(pred == 1).alias("predicted_positive"),
        F.count_if((pred == 1) & (F.col("churn") == 1)).alias("true_positive"),
        F.count_if(pred == F.col("churn")).alias("_correct"),
    )
    precision = F.coalesce(
        F.try_divide(F.col("true_positive").cast("double"), F.col("predicted_positive")), F.lit(0.0)
    )
    return agg.select(
        "run_tag",
        "row_count",
        "predicted_positive",
        "true_positive",
        (F.col("_correct") / F.col("row_count")).alias("accuracy"),
        precision.alias("precision"),
    )


def score_calibration(backtest: DataFrame, bands: int = 10) -> DataFrame:
    """Per run and probability band of width 1/``bands``: rows, mean probability, observed churn rate."""
    band = F.least(F.floor(F.col("churn_probability") * bands), F.lit(bands - 1)).cast("int")
    return backtest.groupBy("run_tag", band.alias("band")).agg(
        F.count(F.lit(1)).alias("row_count"),
        mean_probability().alias("mean_probability"),
        F.avg(F.col("churn").cast("double")).alias("observed_rate"),
    )


def backtest_by_model_version(backtest: DataFrame) -> DataFrame:
    """Per model version: runs, rows, mean probability, observed churn rate and pooled exact AUC."""
    summary = backtest.groupBy("model_version").agg(
        F.count_distinct("run_tag").alias("runs"),
        F.count(F.lit(1)).alias("row_count"),
        mean_probability().alias("mean_probability"),
        F.avg(F.col("churn").cast("double")).alias("observed_rate"),
    )
    auc = exact_auc(backtest, ["model_version"]).select("model_version", "auc")
    return summary.join(auc, "model_version", "left")


def top_risk_users_by_run(scores: DataFrame, k: int = 100) -> DataFrame:
    """Per run, the ``k`` users of highest probability (repeats count once at their maximum; ties by user_id).

    The rank filter lets Spark keep only ``k`` rows per run in each task before
    the shuffle, so a large run never sorts whole in one place.
    """
    per_user = scores.groupBy("run_tag", "user_id").agg(F.max("churn_probability").alias("churn_probability"))
    w = Window.partitionBy("run_tag").orderBy(F.col("churn_probability").desc(), F.col("user_id").asc())
    ranked = per_user.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("run_tag", F.col("rank").cast("int"), "user_id", "churn_probability")


def score_distribution_by_run(scores: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Per run: as_of and model version (greatest in text order), rows, users, probability spread, flagged rows."""
    return scores.groupBy("run_tag").agg(
        F.max("as_of").alias("as_of"),
        F.max("model_version").alias("model_version"),
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("user_id").alias("users"),
        mean_probability().alias("mean_probability"),
        F.min("churn_probability").alias("min_probability"),
        F.max("churn_probability").alias("max_probability"),
        F.count_if(F.col("churn_probability") >= threshold).alias("flagged"),
    )


def latest_predictions(scores: DataFrame) -> DataFrame:
    """All rows of the run whose tag sorts last; an error when there are no scores."""
    if scores.isEmpty():
        raise ValueError("the prediction log is empty")
    newest = scores.select(F.max("run_tag")).scalar()
    return scores.where(F.col("run_tag") == newest).select(*SCORE_COLUMNS)


def merge_current_risk(current: DataFrame | None, run_rows: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Upsert scoring rows into the per-user current-risk table.

    Each user keeps the row of their greatest run tag, and within it the
    largest probability.  The merge is a max over a struct, so merging runs in
    any order, or one run twice, gives the same table.
    """
    rows = run_rows.select("user_id", "run_tag", "as_of", "churn_probability", "model_version")
    if current is not None:
        rows = current.select("user_id", "run_tag", "as_of", "churn_probability", "model_version").unionByName(rows)
    best = F.max(F.struct("run_tag", "churn_probability", "as_of", "model_version")).alias("b")
    merged = rows.groupBy("user_id").agg(best)
    return merged.select(
        "user_id",
        F.col("b.run_tag").alias("run_tag"),
        F.col("b.as_of").alias("as_of"),
        F.col("b.churn_probability").alias("churn_probability"),
        F.col("b.model_version").alias("model_version"),
        (F.col("b.churn_probability") >= threshold).cast("int").alias("churn_label"),
    )
