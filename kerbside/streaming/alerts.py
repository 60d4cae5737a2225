"""Live alerts for silent terminals, from payments as the back office receives them.

Spark's state store keeps the minutes in which each terminal paid, so a payment that arrives late, in any
order, corrects what had been concluded without it. Each micro-batch writes the silences of the terminals it
touches; the newest writing of a terminal counts. A terminal's open silence is one of them, so an alert shows
as soon as payments of any terminal prove that its time has passed. After a stop, the stream resumes from its
checkpoint and replayed batches rewrite their own folders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbside.operators import cleaning
from kerbside.operators.terminals import HISTORY_DAYS, LEAST_SILENCES, OUTAGE_FACTOR, TERMINAL

# Whole minutes since 1970; ``NEVER`` stands for none.
NEVER = -1
SILENCES = "park_id long, terminal_id long, last_payment long, alert_at long, cleared_at long"


def long_silences(minutes: np.ndarray) -> pd.DataFrame:
    """Of ascending payment minutes, the silences that lasted beyond their alert, and the open one.

    A silence's alert comes after three times the longest of those that began in the 56 days before, if these
    are five at least; otherwise it has none.
    """
    lengths = pd.Series(np.diff(minutes).astype(float), index=pd.to_datetime(minutes[:-1] * 60, unit="s"))
    lengths.loc[pd.to_datetime(minutes[-1] * 60, unit="s")] = 0.0
    earlier = lengths.rolling(f"{HISTORY_DAYS}D", closed="left")
    enough = (earlier.count() >= LEAST_SILENCES).to_numpy()
    wait = np.where(enough, OUTAGE_FACTOR * earlier.max().to_numpy(), np.nan)
    kept = np.flatnonzero(np.append(lengths.to_numpy()[:-1] > wait[:-1], True))
    until = np.append(minutes[1:].astype(float), np.nan)
    return pd.DataFrame({"last_payment": minutes[kept], "alert_at": (minutes + wait)[kept], "cleared_at": until[kept]})


def _update(key: tuple, parts: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    known = [np.frombuffer(state.get[0], "<i4")] if state.exists else []
    minutes = np.unique(np.concatenate([*known, *[part["minute"].to_numpy() for part in parts]])).astype("<i4")
    state.update((minutes.tobytes(),))
    found = long_silences(minutes.astype(np.int64))
    found.insert(0, "terminal_id", key[1])
    found.insert(0, "park_id", key[0])
    yield found.fillna(NEVER).astype("int64")


def start_alert_stream(spark: SparkSession, bronze: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start watching the streaming Bronze rows ``bronze``; what is found is kept under ``path``."""
    paid = cleaning.stage_transactions(cleaning.to_silver(bronze)).filter("server_timestamp IS NOT NULL").selectExpr(
        *TERMINAL, "CAST(timestampdiff(MINUTE, TIMESTAMP_NTZ'1970-01-01 00:00:00', server_timestamp) AS INT) AS minute")
    silences = paid.groupBy(*TERMINAL).applyInPandasWithState(_update, SILENCES, "minutes binary", "update", "NoTimeout")

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")

    writer = silences.writeStream.outputMode("update").foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def read_alerts(spark: SparkSession, path: str) -> DataFrame:
    """(park_id, terminal_id, last_payment_at, alert_at, cleared_at): the alerts as of now; open ones have no ``cleared_at``."""
    written = spark.read.parquet(path)
    newest = written.groupBy(*TERMINAL).agg(F.max("batch_id").alias("batch_id"))
    current = written.join(newest, [*TERMINAL, "batch_id"]).withColumns({
        c: F.nullif(c, F.lit(NEVER)) for c in ("alert_at", "cleared_at")})
    now = written.agg(F.max("last_payment")).scalar()
    times = [f"timestampadd(MINUTE, {c}, TIMESTAMP_NTZ'1970-01-01 00:00:00') AS {name}" for c, name in (
        ("last_payment", "last_payment_at"), ("alert_at", "alert_at"), ("cleared_at", "cleared_at"))]
    return current.filter(F.coalesce("cleared_at", now) > F.col("alert_at")).selectExpr(*TERMINAL, *times)
