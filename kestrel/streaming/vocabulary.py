"""How many words of the live messages a model does not know, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.text import tokens
from kestrel.operators.text import NaiveBayesModel
from kestrel.streaming import posts as S

_COUNTS = ["messages", "tokens", "unknown_tokens", "blind_messages"]


def vocabulary_drift(spark: SparkSession, source: str, root: str, model: NaiveBayesModel,
                     max_files: int | None = None) -> DataFrame:
    """Count known and unknown words of the messages that are new below ``source``; one row for each day so far.

    Each batch stores its counts for each day, and for each unknown word the
    number of messages that hold it, under its own number: a batch repeated
    after a failure replaces what it left.  The size of a model's vocabulary is
    limited, so it is sent to every task.
    """
    paths = S.StreamPaths(root)
    known = model.weights.select("term", F.lit(True).alias("known")).persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = S.parse_messages(batch).filter("reason IS NULL")
        terms = (valid.select("arrival_seq", F.date_trunc("day", "received_at").alias("day_start"),
                              F.explode_outer(tokens("text")).alias("term"))
                 .groupBy("arrival_seq", "day_start", "term").agg(F.count("term").alias("n"))
                 .join(F.broadcast(known), "term", "left").persist())
        unknown = F.col("term").isNotNull() & F.col("known").isNull()
        (terms.groupBy("arrival_seq", "day_start")
         .agg(F.sum("n").alias("tokens"), F.sum(F.when(unknown, F.col("n")).otherwise(0)).alias("unknown_tokens"),
              F.count("known").alias("known"))
         .groupBy("day_start").agg(F.count(F.lit(1)).alias("messages"), F.sum("tokens").alias("tokens"),
                                   F.sum("unknown_tokens").alias("unknown_tokens"),
                                   F.count_if(F.col("known") == 0).alias("blind_messages"))
         .write.mode("overwrite").parquet(f"{paths.sink('days')}/batch={batch_id}"))
        (terms.filter(unknown).groupBy("day_start", "term").agg(F.count(F.lit(1)).alias("messages"))
         .write.mode("overwrite").parquet(f"{paths.sink('unknown')}/batch={batch_id}"))
        terms.unpersist()

    S.run_stream(S.read_stream(spark, source, max_files), handle, paths)
    known.unpersist()
    days = S.sum_partials(S.read_sink(spark, paths.sink("days"), "day_start timestamp, " + ", ".join(f"{c} long" for c in _COUNTS)),
                          ["day_start"], _COUNTS)
    words = S.sum_partials(S.read_sink(spark, paths.sink("unknown"), "day_start timestamp, term string, messages long"),
                           ["day_start", "term"], ["messages"])
    top = words.groupBy("day_start").agg(F.min(F.struct(-F.col("messages"), "term")).getField("term").alias("top_unknown"))
    return days.join(top, "day_start", "left").select(
        "day_start", "messages", "tokens", "unknown_tokens",
        (F.try_divide("unknown_tokens", "tokens") * 100).alias("unknown_percent"), "blind_messages", "top_unknown")
