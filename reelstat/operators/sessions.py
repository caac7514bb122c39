"""Group the hits of each client into visits, which end when the client pauses.

Hits of a client less than one pause apart always belong together.  So hits are
first summed up per client and slot of time as long as the pause, which each
task does for its own rows, and only slots are put in order.  A client has no
more slots than time has pauses, however many hits it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def client_sessions(hits: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """One row per session: client, first and last time, hits, distinct counters, first and last counter.

    A session ends when the client's next hit is more than ``pause_minutes``
    later; after exactly that long it goes on.  Each ``hit_id`` counts once,
    wherever it stands and however late it came; hits without a client are left
    out.  Among hits of one instant the lesser ``hit_id`` is first.
    """
    pause = pause_minutes * 60_000_000
    once = hits.where(F.col("client_addr").isNotNull()).select("hit_id", "client_addr", "counter", "ts").dropDuplicates(["hit_id"])
    micros = F.unix_micros("ts")
    hit = F.struct("ts", "hit_id", "counter")
    opened = once.groupBy("client_addr", (micros - F.pmod(micros, F.lit(pause))).alias("slot"), "counter").agg(
        F.count("*").alias("hits"), F.min(hit).alias("first"), F.max(hit).alias("last")
    )
    slots = opened.groupBy("client_addr", "slot").agg(F.min("first.ts").alias("since"), F.max("last.ts").alias("until"))
    ordered = Window.partitionBy("client_addr").orderBy("slot")
    idle = F.unix_micros("since") - F.unix_micros(F.lag("until").over(ordered))
    begun = slots.withColumn("begun", F.when(idle.isNull() | (idle > pause), F.col("slot")))
    sessions = begun.select("client_addr", "slot", F.last("begun", ignorenulls=True).over(ordered).alias("session"))
    # One row per counter of a session first, so that counters are counted without gathering them.
    by_counter = opened.join(sessions, ["client_addr", "slot"]).groupBy("client_addr", "session", "counter")
    summed = by_counter.agg(F.sum("hits").alias("hits"), F.min("first").alias("first"), F.max("last").alias("last"))
    whole = summed.groupBy("client_addr", "session").agg(
        F.sum("hits").alias("hits"), F.count("*").alias("counters"), F.min("first").alias("first"), F.max("last").alias("last")
    )
    return whole.select(
        "client_addr",
        F.col("first.ts").alias("session_start"),
        F.col("last.ts").alias("session_end"),
        "hits",
        "counters",
        F.col("first.counter").alias("entry_counter"),
        F.col("last.counter").alias("exit_counter"),
    )
