"""Saved answers of the feed, taken by the same rules as a live fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortroute.functions.columns import to_local_iso
from sortroute.sources.feed import with_success
from sortroute.sources.feed_source import DEFAULT_RETRY_DELAYS, DEFAULT_TIMEOUT_S, NO_ANSWER


def fetched_windows(windows: DataFrame, replies: DataFrame, timeout: float = DEFAULT_TIMEOUT_S, retries: int = len(DEFAULT_RETRY_DELAYS)) -> DataFrame:
    """The first good answer to each planned window, or none after all retries.

    Requests are told apart by their bounds in local ISO text. An answer is
    good if it came in time, with a 2xx status and a JSON array. Columns:
    window_id, date_from, date_to (as sent), fetched, attempt, http_status, body.
    """
    in_time = (F.col("elapsed_ms") <= timeout * 1000) & (F.col("attempt") <= retries + 1)
    good = with_success(replies.where(in_time)).where("ok")
    first = good.groupBy("date_from", "date_to").agg(F.min_by(F.struct("attempt", "http_status", "body"), F.struct("attempt", "reply_id")).alias("answer"))
    asked = windows.select("window_id", to_local_iso("date_from").alias("date_from"), to_local_iso("date_to").alias("date_to"))
    return asked.join(first, ["date_from", "date_to"], "left").select(
        "window_id",
        "date_from",
        "date_to",
        F.col("answer").isNotNull().alias("fetched"),
        "answer.attempt",
        F.coalesce("answer.http_status", F.lit(NO_ANSWER)).alias("http_status"),
        "answer.body",
    )
