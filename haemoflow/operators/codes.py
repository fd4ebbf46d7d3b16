"""One-time codes: which were issued, and what became of every attempt to enter one."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haemoflow.functions.columns import trim_ws
from haemoflow.functions.fold import fold_by_key
from haemoflow.functions.sessions import with_sessions
from haemoflow.sources.tables import once

MINUTE = 60_000_000  # microseconds
VALID, WINDOW = 5 * MINUTE, 15 * MINUTE
MOST_ISSUED, MOST_MISSES, DIGITS = 200, 5, 6


def _judge(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Events arrive by key and session, in order of time."""
    last = opened = code = None
    issued = misses = expires = 0
    for pdf in frames:
        outcomes = []
        for key, session, at, kind, typed in zip(*(pdf[c].tolist() for c in ("code_key", "session", "at", "kind", "code"))):
            if (key, session) != last:
                last, opened, code, issued = (key, session), None, None, 0
            if kind == "issue":
                running = opened is not None and at - opened < WINDOW
                if running and issued >= MOST_ISSUED:
                    outcomes.append("refused")
                    continue
                opened, issued = (opened, issued + 1) if running else (at, 1)
                code, misses, expires = typed, 0, at + VALID
                outcomes.append("issued")
                continue
            if code is None:
                outcomes.append("not_found")
            elif at <= expires and misses < MOST_MISSES and typed != code:
                misses += 1
                outcomes.append("miss")
            else:
                outcomes.append("expired" if at > expires else "exhausted" if misses >= MOST_MISSES else "success")
                opened, code, issued = None, None, 0
        yield pd.DataFrame({"event_id": pdf["event_id"], "code_key": pdf["code_key"], "outcome": outcomes})


def code_sessions(events: DataFrame) -> DataFrame:
    """Issues and attempts with the session they belong to.

    A code issued when the last one is as old as the window or older replaces
    everything that was known of its key.  So sessions begin there, and can be
    judged side by side however many events a key has.
    """
    typed = trim_ws("code")
    padded = F.when(F.char_length(typed) < DIGITS, F.lpad(typed, DIGITS, "0")).otherwise(typed)
    rows = events.where(F.col("kind").isin("issue", "verify")).withColumn("at", F.unix_micros("created_at"))
    rows = rows.withColumn("code", F.when(F.col("kind") == "verify", padded).otherwise(F.col("code")))
    return with_sessions(rows, ["code_key"], "at", "event_id", WINDOW, F.col("kind") == "issue")


def judge_codes(sessions: DataFrame) -> DataFrame:
    """The outcome of every event of whole sessions."""
    rows = sessions.select("event_id", "code_key", "kind", "code", "at", F.coalesce("session", F.lit(-1)).alias("session"))
    return fold_by_key(rows, ["code_key", "session"], [F.col("at").asc(), F.col("event_id").asc()], _judge, "event_id long, code_key string, outcome string")


def code_outcomes(events: DataFrame) -> DataFrame:
    """Replay issued codes and attempts per key: ``issued`` or ``refused``, and ``not_found``, ``expired``, ``exhausted``, ``miss`` or ``success``.

    A code is valid for five minutes and five misses.  Expiry, exhaustion and
    success clear the key; more than 200 codes within 15 minutes are refused.
    """
    return judge_codes(code_sessions(once(events, "event_id", "code_key", "kind", "code", "created_at")))
