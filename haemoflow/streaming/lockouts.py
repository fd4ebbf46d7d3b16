"""Account lockouts as a stream.

State lives in tables under the run folder: every new login-relevant entry
is stored once per log_id in an events table bucketed by account, and each
account's committed state (count, lock, counters and the (time, log_id)
frontier it has folded up to) is kept as per-batch versions.  A
micro-batch folds, for the accounts it touched only, the committed state
over their stored entries past the frontier -- one ordered fold per
partition, JVM-side shuffles and sorts, no per-account Python calls.  It
emits a provisional row per touched account (all entries applied) and
commits the entries older than the watermark (latest entry time seen
minus the delay).  An entry that arrives later than that has its account folded
again from all stored entries, so the latest row per account is exact for all
input read, in whatever order it came.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haemoflow.functions.fold import fold_by_key
from haemoflow.operators.accounts import lockout_events
from haemoflow.policy import POLICY
from haemoflow.session import new_run_dir
from haemoflow.streaming.common import latest, read_if_written, run_until_caught_up, stream_table

BUCKETS = 64
_STATE_COLS = ["count", "locked_until_us", "locks", "ignored", "frontier_ts", "frontier_id"]
_FOLD_OUT = ("user_id long, failures int, locked_until_us long, locks long, ignored long, "
             "c_count int, c_locked_until_us long, c_locks long, c_ignored long, c_frontier_ts long, c_frontier_id long")


def _delay_micros(delay: str) -> int:
    n, unit = delay.split()
    return int(n) * {"minute": 60, "minutes": 60, "hour": 3600, "hours": 3600, "day": 86400, "days": 86400}[unit] * 1_000_000


def _fold(threshold: int, lock_us: int):
    """Rows per account: its committed state (kind -1) first, then entries past the
    frontier by (ts, log_id), each tagged with the batch's commit watermark."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out = []
        user = None
        st = None

        def flush():
            if user is not None:
                out.append((user, *st["live"], *st["commit"]))

        for pdf in batches:
            u = pdf["user_id"].tolist()
            k = pdf["kind"].tolist()
            ts = pdf["ts"].tolist()
            lid = pdf["log_id"].tolist()
            wm = pdf["wm"].tolist()
            c0 = [pdf[c].tolist() for c in _STATE_COLS]
            for i in range(len(u)):
                if u[i] != user:
                    flush()
                    user = u[i]
                    base = (0, None, 0, 0, None, None)
                    st = {"live": list(base[:4]), "commit": list(base), "open": True}
                if k[i] == -1:
                    vals = [None if pd.isna(c0[j][i]) else int(c0[j][i]) for j in range(6)]
                    vals[0] = vals[0] or 0
                    vals[2] = vals[2] or 0
                    vals[3] = vals[3] or 0
                    st["live"] = vals[:4]
                    st["commit"] = vals
                    continue
                count, locked, locks, ignored = st["live"]
                if k[i] == 0:
                    count, locked = 0, None
                elif locked is not None and locked > ts[i]:
                    ignored += 1
                else:
                    count += 1
                    if count >= threshold:
                        locked, locks = ts[i] + lock_us, locks + 1
                    else:
                        locked = None
                st["live"] = [count, locked, locks, ignored]
                if st["open"] and ts[i] < wm[i]:
                    st["commit"] = [count, locked, locks, ignored, ts[i], lid[i]]
                else:
                    st["open"] = False
        flush()
        if out:
            cols = ["user_id", "failures", "locked_until_us", "locks", "ignored", "c_count", "c_locked_until_us",
                    "c_locks", "c_ignored", "c_frontier_ts", "c_frontier_id"]
            df = pd.DataFrame(out, columns=cols)
            for c in cols:
                df[c] = pd.array(df[c], dtype="Int64")
            yield df

    return run


def _read(spark: SparkSession, path: str, before: int) -> DataFrame | None:
    rows = read_if_written(spark, path)
    return None if rows is None else rows.filter(F.col("batch_id") < before)


def _batch_writer(run: str, threshold: int, lock_minutes: int, delay: str):
    store, committed, marks, accounts = (f"{run}/events", f"{run}/committed", f"{run}/marks", f"{run}/accounts")
    delay_us = _delay_micros(delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        fresh = lockout_events(batch).withColumn("bucket", F.pmod(F.xxhash64("user_id"), F.lit(BUCKETS)).cast("int")).persist()
        stats = fresh.agg(F.max("ts").alias("m")).collect()[0]
        if stats.m is None:
            fresh.unpersist()
            return
        prev = _read(spark, marks, batch_id)
        prev_wm = prev.agg(F.max("wm")).collect()[0][0] if prev is not None else None
        wm = max(v for v in (prev_wm, stats.m - delay_us) if v is not None)
        spark.createDataFrame([(wm,)], "wm long").write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")
        # One row per touched bucket: bounded by BUCKETS.
        buckets = [r.bucket for r in fresh.select("bucket").distinct().collect()]
        earlier = _read(spark, store, batch_id)
        new = fresh if earlier is None else fresh.join(
            earlier.filter(F.col("bucket").isin(buckets)).select("log_id"), "log_id", "left_anti")
        new.write.mode("overwrite").partitionBy("bucket").parquet(f"{store}/batch_id={batch_id}")
        touched = new.select("user_id").distinct()
        state = _read(spark, committed, batch_id)
        if state is not None:
            state = latest_state(state).join(touched, "user_id", "left_semi")
            # An entry at or before an account's frontier changes what was folded: that account starts over.
            late = new.join(state.select("user_id", "frontier_ts", "frontier_id"), "user_id").filter(
                (F.col("ts") < F.col("frontier_ts"))
                | ((F.col("ts") == F.col("frontier_ts")) & (F.col("log_id") <= F.col("frontier_id")))
            )
            state = state.join(late.select("user_id").distinct(), "user_id", "left_anti")
        events = spark.read.parquet(store).filter((F.col("batch_id") <= batch_id) & F.col("bucket").isin(buckets)) \
            .join(touched, "user_id", "left_semi")
        if state is not None:
            events = events.join(state.select("user_id", "frontier_ts", "frontier_id"), "user_id", "left").filter(
                F.col("frontier_ts").isNull()
                | (F.col("ts") > F.col("frontier_ts"))
                | ((F.col("ts") == F.col("frontier_ts")) & (F.col("log_id") > F.col("frontier_id")))
            ).drop("frontier_ts", "frontier_id")
        nulls = [F.lit(None).cast("long").alias(c) for c in _STATE_COLS]
        rows = events.select("user_id", "kind", "ts", "log_id", *nulls)
        if state is not None:
            rows = rows.unionByName(state.select("user_id", F.lit(-1).alias("kind"), F.lit(None).cast("long").alias("ts"),
                                                 F.lit(None).cast("long").alias("log_id"),
                                                 *[F.col(c).cast("long").alias(c) for c in _STATE_COLS]))
        rows = rows.withColumn("wm", F.lit(wm).cast("long"))
        folded = fold_by_key(rows, ["user_id"], [(F.col("kind") == -1).desc(),
                                                 F.col("ts").asc(), F.col("log_id").asc()],
                             _fold(threshold, lock_minutes * 60_000_000), _FOLD_OUT).persist()
        folded.select("user_id", F.col("failures").cast("int"), "locked_until_us", "locks", "ignored",
                      F.lit(0).cast("long").alias("_seq")).write.mode("overwrite").parquet(f"{accounts}/batch_id={batch_id}")
        folded.select("user_id", *[F.col(f"c_{c}").alias(c) for c in _STATE_COLS]) \
            .write.mode("overwrite").parquet(f"{committed}/batch_id={batch_id}")
        folded.unpersist()
        fresh.unpersist()

    return write


def latest_state(versions: DataFrame) -> DataFrame:
    """Latest committed state per account across batch versions (a max_by aggregate)."""
    return versions.groupBy("user_id").agg(
        *[F.max_by(c, "batch_id").alias(c) for c in _STATE_COLS]
    )


def stream_lockouts(spark: SparkSession, source: str, run_dir: str | None = None,
                    threshold: int = POLICY.lockout_threshold, delay: str = "1 day") -> DataFrame:
    """Maintain failure counts and locks from audit extracts arriving in ``source``."""
    run = run_dir or new_run_dir(spark, "stream-lockouts")
    run_until_caught_up(stream_table(spark, source, "audit_log"),
                        _batch_writer(run, threshold, POLICY.lockout_minutes, delay), f"{run}/checkpoint")
    return latest(spark, f"{run}/accounts", ["user_id"], ["user_id", "failures", "locked_until_us", "locks", "ignored"]).select(
        "user_id", "failures", F.timestamp_micros("locked_until_us").alias("locked_until"), "locks", "ignored"
    )
