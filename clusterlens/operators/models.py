"""Learned models over fleet data: an error-code classifier for message text, a
per-host behaviour baseline, next-day error forecasts and template families.

Training and scoring use Spark ML estimators and DataFrame aggregations, so
every step is distributed; no model is fitted on the driver.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clusterlens.functions.text import is_error_level
from clusterlens.functions.time import ts_lit, utc_day
from clusterlens.operators.logs import UNKNOWN_CODE, distinct_events, message_template

# --------------------------------------------------------------------------- error-code classifier


def error_code_pipeline(num_features: int = 1 << 16) -> Pipeline:
    """Message text -> error code: hashed word and word-pair counts, multinomial naive Bayes.

    Training is a single distributed aggregation of per-class feature counts,
    so its cost is one pass over the examples whatever their number.
    """
    return Pipeline(
        stages=[
            StringIndexer(inputCol="label_code", outputCol="label"),
            RegexTokenizer(inputCol="message", outputCol="words", pattern=r"[^a-z0-9_\-]+", toLowercase=True),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            HashingTF(inputCol="words", outputCol="tf_words", numFeatures=num_features),
            HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=num_features),
            VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="features"),
            NaiveBayes(smoothing=0.1, modelType="multinomial"),
        ]
    )


def train_error_classifier(examples: DataFrame) -> PipelineModel:
    """Fit on (message, label_code) rows."""
    return error_code_pipeline().fit(examples.select(F.coalesce("message", F.lit("")).alias("message"), "label_code"))


def predict_error_codes(model: PipelineModel, messages: DataFrame) -> DataFrame:
    """Add ``predicted_code`` to rows with a ``message`` column."""
    labels = model.stages[0].labels
    # The first stage only numbers the known codes; it would reject rows whose code is new.
    scored = PipelineModel(model.stages[1:]).transform(messages.withColumn("message", F.coalesce("message", F.lit(""))))
    back = IndexToString(inputCol="prediction", outputCol="predicted_code", labels=labels)
    return back.transform(scored)


def error_message_classifier(classified_with_message: DataFrame, holdout_mod: int = 5) -> DataFrame:
    """Train on known-code error messages, evaluate on held-out events (``event_id % holdout_mod == 0``).

    Returns (event_id, true_code, predicted_code) for the held-out events.
    """
    known = classified_with_message.where(F.col("error_code") != UNKNOWN_CODE).select(
        "event_id", "message", F.col("error_code").alias("label_code")
    )
    test = F.pmod(F.col("event_id"), F.lit(holdout_mod)) == 0
    model = train_error_classifier(known.where(~test))
    held = known.where(test)
    return predict_error_codes(model, held).select(
        "event_id", F.col("label_code").alias("true_code"), "predicted_code"
    )


# --------------------------------------------------------------------------- host behaviour baseline


def host_daily_features(service_logs: DataFrame, probe_results: DataFrame, process_metrics: DataFrame) -> DataFrame:
    """One row per (host, UTC day): log volume and error ratio, probe failure rate and
    latency, and mean off-heap memory. Each source is aggregated on its own first."""
    ev = distinct_events(service_logs, ["host", "ts", "level", "component"])
    logs_f = ev.groupBy("host", utc_day(F.col("ts")).alias("day")).agg(
        F.log1p(F.count("*").cast("double")).alias("log_events"),
        (F.count_if(is_error_level(F.col("level"))) / F.count("*")).alias("error_ratio"),
        F.count_distinct("component").cast("double").alias("components"),
    )
    probes_f = probe_results.groupBy("host", utc_day(F.col("ts")).alias("day")).agg(
        (F.count_if(F.col("ok") == F.lit(False)) / F.greatest(F.count("ok"), F.lit(1))).alias("probe_fail_rate"),
        F.avg("latency_ms").alias("probe_latency_ms"),
    )
    mem_f = process_metrics.where(F.col("rss_mb").isNotNull() & F.col("heap_mb").isNotNull()).groupBy(
        "host", utc_day(F.col("ts")).alias("day")
    ).agg(F.avg(F.col("rss_mb") - F.col("heap_mb")).alias("offheap_mb"))
    return logs_f.join(probes_f, ["host", "day"], "full_outer").join(mem_f, ["host", "day"], "full_outer")


HOST_FEATURES = ["log_events", "error_ratio", "components", "probe_fail_rate", "probe_latency_ms", "offheap_mb"]


def host_anomaly_model(service_logs: DataFrame, probe_results: DataFrame, process_metrics: DataFrame, as_of,
                       recent_days: int = 7, threshold: float = 3.0) -> DataFrame:
    """Score each host's recent days against its own earlier days.

    The model is per host and feature: mean and standard deviation over the
    days before ``as_of - recent_days``. The score of a feature is the absolute
    z-score of its recent mean; the host's score is the largest one, and the
    host is anomalous above ``threshold``. Returns host, history_days,
    recent_days, score, top_feature, anomalous.
    """
    feats = host_daily_features(service_logs, probe_results, process_metrics)
    cut = utc_day(ts_lit(as_of) - F.make_dt_interval(days=F.lit(recent_days)))
    end = utc_day(ts_lit(as_of))
    tagged = feats.where(F.col("day") < end).withColumn("recent", F.col("day") >= cut)
    aggs = []
    for f in HOST_FEATURES:
        aggs += [
            F.avg(F.when(~F.col("recent"), F.col(f))).alias(f"{f}_mu"),
            F.stddev_pop(F.when(~F.col("recent"), F.col(f))).alias(f"{f}_sd"),
            F.avg(F.when(F.col("recent"), F.col(f))).alias(f"{f}_now"),
        ]
    model = tagged.groupBy("host").agg(
        F.count_if(~F.col("recent")).alias("history_days"), F.count_if("recent").alias("recent_days"), *aggs
    )
    scores = [
        F.struct(
            F.when(
                F.col(f"{f}_now").isNotNull() & F.col(f"{f}_mu").isNotNull(),
                F.abs(F.col(f"{f}_now") - F.col(f"{f}_mu")) / F.greatest(F.col(f"{f}_sd"), F.lit(1e-3) * F.greatest(F.abs(F.col(f"{f}_mu")), F.lit(1.0))),
            ).alias("z"),
            F.lit(f).alias("feature"),
        )
        for f in HOST_FEATURES
    ]
    best = F.array_max(F.filter(F.array(*scores), lambda s: s["z"].isNotNull()))
    scored = model.select("host", "history_days", "recent_days", best.alias("b"))
    return scored.select(
        "host",
        "history_days",
        "recent_days",
        F.col("b.z").alias("score"),
        F.col("b.feature").alias("top_feature"),
        F.coalesce(F.col("b.z") > threshold, F.lit(False)).alias("anomalous"),
    )


# --------------------------------------------------------------------------- forecasts


def daily_error_series(classified: DataFrame, hosts: DataFrame, until_day: Column | None = None) -> DataFrame:
    """Errors per (cluster, error_code, UTC day), zero-filled from each series' first day."""
    tagged = classified.join(hosts.select("host", "cluster"), "host", "left").select(
        F.coalesce("cluster", F.lit("unlisted")).alias("cluster"), "error_code", utc_day(F.col("ts")).alias("day")
    )
    if until_day is not None:
        tagged = tagged.where(F.col("day") <= until_day)
    counts = tagged.groupBy("cluster", "error_code", "day").agg(F.count("*").alias("errors"))
    span = counts.groupBy("cluster", "error_code").agg(F.min("day").alias("d0"), F.max("day").alias("d1"))
    last = until_day if until_day is not None else F.max("d1").over(Window.partitionBy())
    grid = span.withColumn("last", last).select("cluster", "error_code", F.explode(F.sequence("d0", "last")).alias("day"))
    return grid.join(counts, ["cluster", "error_code", "day"], "left").select(
        "cluster", "error_code", "day", F.coalesce("errors", F.lit(0)).cast("double").alias("errors")
    )


def error_volume_forecast(classified: DataFrame, hosts: DataFrame, last_day: str, history_days: int = 28,
                          alpha: float = 0.3) -> DataFrame:
    """Next-day error count per cluster and code from the ``history_days`` up to ``last_day``.

    The forecast blends an exponentially weighted level of the daily counts
    (weights ``alpha * (1 - alpha)^age``) with the same weekday one week before,
    which keeps weekly rhythms. A 90% band comes from the spread of the
    recent daily counts around the level.
    """
    end = F.to_date(F.lit(last_day))
    series = daily_error_series(classified, hosts, end).where(F.col("day") > F.date_sub(end, history_days))
    age = F.datediff(end, F.col("day"))
    w = F.lit(alpha) * F.pow(F.lit(1 - alpha), age)
    agg = series.groupBy("cluster", "error_code").agg(
        (F.sum(w * F.col("errors")) / F.sum(w)).alias("level"),
        F.sum(F.when(age == 6, F.col("errors"))).alias("same_weekday"),
        F.stddev_pop(F.when(age < 14, F.col("errors"))).alias("spread"),
        F.avg(F.when(age < 7, F.col("errors"))).alias("last_week_mean"),
    )
    forecast = F.when(F.col("same_weekday").isNotNull(), 0.7 * F.col("level") + 0.3 * F.col("same_weekday")).otherwise(F.col("level"))
    return agg.select(
        "cluster",
        "error_code",
        F.date_add(end, 1).alias("day"),
        forecast.alias("forecast"),
        F.greatest(F.lit(0.0), forecast - 1.645 * F.coalesce("spread", F.lit(0.0))).alias("low"),
        (forecast + 1.645 * F.coalesce("spread", F.lit(0.0))).alias("high"),
        "last_week_mean",
    )


# --------------------------------------------------------------------------- template families

#: A token is variable (masked) when it holds a digit mask, an address, a path or key=value.
VARIABLE_TOKEN = r"[#@/=:]|\.[a-z]|^[0-9a-f]{8,}$"


def template_signature(template: Column) -> Column:
    """Template with variable tokens (principals, hosts, paths, ids, numbers) replaced by ``<*>``."""
    tokens = F.split(template, " ")
    masked = F.transform(tokens, lambda t: F.when(t.rlike(VARIABLE_TOKEN), F.lit("<*>")).otherwise(t))
    return F.array_join(masked, " ")


def log_template_clustering(classified_with_message: DataFrame) -> DataFrame:
    """Error message templates grouped into families by their masked signature.

    Each family inherits the root cause (error code) most of its events carry,
    so a new template that falls into a family gets a known code even when the
    dictionary does not match it. Returns one row per template: template,
    family_id, signature, events, family_templates, family_events, family_code.
    """
    t = classified_with_message.select(message_template(F.col("message")).alias("template"), "error_code")
    per_template = t.groupBy("template").agg(F.count("*").alias("events"))
    per_template = per_template.withColumn("signature", template_signature(F.col("template")))
    codes = (
        t.withColumn("signature", template_signature(F.col("template")))
        .where(F.col("error_code") != UNKNOWN_CODE)
        .groupBy("signature", "error_code")
        .agg(F.count("*").alias("n"))
        .groupBy("signature")
        .agg(F.min_by("error_code", F.struct((-F.col("n")).alias("neg"), F.col("error_code"))).alias("family_code"))
    )
    fam = per_template.groupBy("signature").agg(
        F.count("*").alias("family_templates"), F.sum("events").alias("family_events")
    )
    return (
        per_template.join(fam, "signature")
        .join(codes, "signature", "left")
        .select(
            "template",
            F.sha2(F.col("signature"), 256).substr(1, 16).alias("family_id"),
            "signature",
            "events",
            "family_templates",
            "family_events",
            F.coalesce("family_code", F.lit(UNKNOWN_CODE)).alias("family_code"),
        )
    )
