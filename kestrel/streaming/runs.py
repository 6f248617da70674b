"""The live sentiment job in runs that go on from each other, with an account of each."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import confidence_band
from kestrel.operators.text import NaiveBayesModel
from kestrel.streaming import posts as S

BANDS = ["negative", "neutral", "positive"]
_ACCOUNT = ("run int, first_seq long, last_seq long, arrivals long, quarantined long, "
            "negative long, neutral long, positive long")


def run_sentiment_job(spark: SparkSession, source: str, root: str, model: NaiveBayesModel, run: int,
                      width: str = "30 seconds", lo: float = 0.05, hi: float = 0.95, max_files: int | None = None) -> None:
    """Score what is new below ``source`` and stop.

    Each batch stores its partial counts per interval and one row of its
    account under its own number, so that a batch repeated after a failure
    replaces what it left.
    """
    paths = S.StreamPaths(root)

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = S.parse_messages(batch).select("arrival_seq", "received_at", "reason", "text").persist()
        valid = parsed.filter("reason IS NULL")
        scored = parsed.join(model.transform(valid, "arrival_seq"), "arrival_seq", "left").persist()
        S.band_counts(scored.filter("reason IS NULL"), width, lo, hi).write.mode("overwrite").parquet(
            f"{paths.sink('history')}/batch={batch_id}")
        band = confidence_band("prob_positive", lo, hi)
        counts = [F.count_if(F.col("reason").isNull() & (band == b)).alias(b) for b in BANDS]
        (scored.agg(F.min("arrival_seq").alias("first_seq"), F.max("arrival_seq").alias("last_seq"),
                    F.count(F.lit(1)).alias("arrivals"), F.count("reason").alias("quarantined"), *counts)
         .select(F.lit(run).alias("run"), "*").write.mode("overwrite").parquet(f"{paths.sink('accounts')}/batch={batch_id}"))
        scored.unpersist()
        parsed.unpersist()

    S.run_stream(S.read_stream(spark, source, max_files), handle, paths)


def interval_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages per band and interval over all runs below ``root``."""
    partial = S.read_sink(spark, S.StreamPaths(root).sink("history"), "window_start timestamp, window_end timestamp, "
                          "negative long, neutral long, positive long")
    return S.sum_partials(partial, ["window_start", "window_end"], BANDS)


def run_accounts(spark: SparkSession, root: str, runs: int) -> DataFrame:
    """What each of the first ``runs`` runs read, a run that read nothing included."""
    read = S.read_sink(spark, S.StreamPaths(root).sink("accounts"), _ACCOUNT).groupBy("run").agg(
        F.min("first_seq").alias("first_seq"), F.max("last_seq").alias("last_seq"),
        *[F.sum(c).alias(c) for c in ("arrivals", "quarantined", *BANDS)])
    every = spark.range(1, runs + 1).select(F.col("id").cast("int").alias("run"))
    filled = every.join(read, "run", "left").fillna(0, ["arrivals", "quarantined", *BANDS])
    so_far = F.sum(sum(F.col(b) for b in BANDS)).over(Window.orderBy("run"))  # one row for each run
    return filled.select("*", so_far.alias("total_messages"))
