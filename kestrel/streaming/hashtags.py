"""What live messages talk about, and in what mood.

A message may be delivered again, in a later batch or run, and it may arrive
days late.  So each batch stores what its messages contribute, and the first
arrival of each message is chosen when the days are counted: late messages
correct the days that they belong to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import confidence_band
from kestrel.operators.text import NaiveBayesModel
from kestrel.streaming import posts as S

_TAG = r"(?<![\p{L}\p{M}\p{Nd}_&])#([\p{L}\p{M}\p{Nd}_]+)"
BANDS = ("negative", "neutral", "positive")


def hashtags(text: str | Column) -> Column:
    """Different lower-cased hashtags of a text, without their '#'."""
    return F.array_distinct(F.transform(F.regexp_extract_all(text, F.lit(_TAG), F.lit(1)), F.lower))


def top_hashtags(messages: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` hashtags of each day that the most messages use, with their counts per band.

    ``messages`` holds message_id, arrival_seq, day_start, band and tags.  Rows
    that share an id count once, as the first to arrive; rows without id all count.
    """
    alone = F.when(F.col("message_id").isNull(), F.col("arrival_seq")).alias("alone")
    first = (messages.groupBy("message_id", alone)
             .agg(F.min(F.struct("arrival_seq", "day_start", "band", "tags")).alias("m")))
    counted = (first.select("m.day_start", "m.band", F.explode("m.tags").alias("hashtag")).groupBy("day_start", "hashtag")
               .agg(F.count(F.lit(1)).alias("messages"), *[F.count_if(F.col("band") == b).alias(b) for b in BANDS]))
    place = F.row_number().over(Window.partitionBy("day_start").orderBy(F.desc("messages"), "hashtag"))
    return (counted.withColumn("rank", place).filter(F.col("rank") <= k)
            .select("day_start", "rank", "hashtag", "messages", *BANDS))


def hashtag_sentiment(spark: SparkSession, source: str, root: str, model: NaiveBayesModel, k: int = 10,
                      lo: float = 0.05, hi: float = 0.95, max_files: int | None = None) -> DataFrame:
    """Score the messages that are new below ``source`` and rank the hashtags of all days so far."""
    paths = S.StreamPaths(root)
    model.weights = model.weights.persist()

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = (S.parse_messages(batch).filter(F.col("reason").isNull() & F.col("created_at").isNotNull())
                 .select("arrival_seq", "message_id", F.date_trunc("day", "created_at").alias("day_start"), "text").persist())
        band = confidence_band("prob_positive", lo, hi).alias("band")
        (model.transform(valid, "arrival_seq").join(valid, "arrival_seq")
         .select("message_id", "arrival_seq", "day_start", band, hashtags("text").alias("tags"))
         .write.mode("overwrite").parquet(f"{paths.sink('tagged')}/batch={batch_id}"))
        valid.unpersist()

    S.run_stream(S.read_stream(spark, source, max_files), handle, paths)
    return top_hashtags(S.read_sink(spark, paths.sink("tagged"),
                                    "message_id long, arrival_seq long, day_start timestamp, band string, tags array<string>"), k)
