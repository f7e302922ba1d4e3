"""Voice sessions emitted as they close, from a stream of presence samples.

State lives in tables under one folder, each written per batch with
dynamic partition overwrite so a replayed batch only rewrites itself:

* ``samples``: the distinct on-time samples, by (day, batch);
* ``watermarks``: the newest sample time seen by each batch;
* ``sessions``: the emitted sessions, by emitting batch;
* ``pending``: keys with a session still open after each batch;
* ``backfill``: late samples, older than the previous watermark.

A batch examines the keys it touched plus the keys left pending, rebuilds
their sessions from the samples after their last emitted session, emits
those the watermark (newest sample minus the lateness bound) has passed by
more than the gap, and records the rest as pending. An emitted session can
never change: an on-time sample lies after the watermark, so beyond the
gap of every emitted session. A late sample could change one, so it goes
to the backfill table for a batch repair instead. Sessions still open when
the stream ends are part of its result, but stay pending: if it is
resumed, later samples can still join them.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import utc_date
from ..operators.sessions import DEFAULT_GAP_MINUTES, SESSION_KEYS, voice_sessions
from .common import is_dir, run_available

OUTPUT_COLUMNS = ("user_id", "server_id", "voice_id", "session_start", "session_end", "samples")
EMPTY_SESSIONS = ("user_id long, server_id long, voice_id long, session_start timestamp, "
                  "session_end timestamp, samples long")


def _overwrite_batch(df: DataFrame, path: str, batch_id: int, by_day: bool = False) -> None:
    df.sparkSession.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    out = df.withColumn("batch", F.lit(int(batch_id)))
    out.write.mode("overwrite").partitionBy(*(["day", "batch"] if by_day else ["batch"])).parquet(path)


_KEYS = "user_id long, server_id long, voice_id long, "
STATE = {
    "samples": _KEYS + "datetime timestamp, day date, batch long",
    "backfill": _KEYS + "datetime timestamp, day date, batch long",
    "sessions": EMPTY_SESSIONS + ", batch long",
    "pending": _KEYS + "batch long",
    "watermarks": "newest_us long, batch long",
}


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    """One of the state tables, or None while no batch has written it."""
    return spark.read.schema(STATE[path.rsplit("/", 1)[1]]).parquet(path) if is_dir(spark, path) else None


class SessionState:
    def __init__(self, spark: SparkSession, root: str, gap_minutes: int, lateness: _dt.timedelta):
        self.spark = spark
        self.samples, self.backfill = f"{root}/samples", f"{root}/backfill"
        self.sessions, self.pending = f"{root}/sessions", f"{root}/pending"
        self.marks = f"{root}/watermarks"
        self.gap_minutes = gap_minutes
        self.gap_us = gap_minutes * 60 * 1_000_000
        self.late_us = int(lateness.total_seconds() * 1_000_000)

    def previous_newest(self, batch_id: int) -> int | None:
        marks = _read(self.spark, self.marks)
        if marks is None:
            return None
        return marks.filter(F.col("batch") < batch_id).agg(F.max("newest_us")).first()[0]

    def previous_pending(self, batch_id: int) -> DataFrame | None:
        pending = _read(self.spark, self.pending)
        if pending is None:
            return None
        last = pending.filter(F.col("batch") < batch_id).agg(F.max("batch")).first()[0]
        if last is None:
            return None
        return pending.filter(F.col("batch") == last).select(*SESSION_KEYS)

    def unemitted(self, keys: DataFrame, before_batch: int | None = None) -> DataFrame | None:
        """Sessions of these keys after their last emitted one, from the on-time samples."""
        samples = _read(self.spark, self.samples)
        if samples is None:
            return None
        samples = samples.select(*SESSION_KEYS, "datetime").join(keys, list(SESSION_KEYS), "left_semi")
        done = _read(self.spark, self.sessions)
        if done is not None:
            if before_batch is not None:
                done = done.filter(F.col("batch") < before_batch)
            last_end = done.groupBy(*SESSION_KEYS).agg(F.max("session_end").alias("_last_end"))
            samples = (samples.join(last_end, list(SESSION_KEYS), "left")
                       .filter(F.col("_last_end").isNull() | (F.col("datetime") > F.col("_last_end")))
                       .drop("_last_end"))
        return voice_sessions(samples, self.gap_minutes)

    def emit(self, batch_id: int, keys: DataFrame, watermark_us: int) -> None:
        sess = self.unemitted(keys, batch_id)
        if sess is None:
            return
        closed = F.unix_micros("session_end") + F.lit(self.gap_us) < F.lit(watermark_us)
        sess = sess.withColumn("_closed", closed).checkpoint()
        _overwrite_batch(sess.filter("_closed").select(*OUTPUT_COLUMNS), self.sessions, batch_id)
        _overwrite_batch(sess.filter(~F.col("_closed")).select(*SESSION_KEYS).distinct(),
                         self.pending, batch_id)

    def result(self, ended: bool = True) -> DataFrame:
        """The emitted sessions, and those still open once the stream has ended."""
        out = self.spark.createDataFrame([], EMPTY_SESSIONS)
        emitted = _read(self.spark, self.sessions)
        if emitted is not None:
            out = emitted.select(*OUTPUT_COLUMNS)
        marks = _read(self.spark, self.marks)
        if not ended or marks is None:
            return out
        pending = self.previous_pending(marks.agg(F.max("batch")).first()[0] + 1)
        still_open = None if pending is None else self.unemitted(pending)
        return out if still_open is None else out.unionByName(still_open.select(*OUTPUT_COLUMNS))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        prev = self.previous_newest(batch_id)
        rows = batch.select(*SESSION_KEYS, "datetime").distinct().withColumn("day", utc_date("datetime"))
        if prev is not None:
            late = F.unix_micros("datetime") < F.lit(prev - self.late_us)
        else:
            late = F.lit(False)
        rows = rows.withColumn("_late", late).checkpoint()
        _overwrite_batch(rows.filter("_late").drop("_late"), self.backfill, batch_id, by_day=True)
        on_time = rows.filter(~F.col("_late")).drop("_late")
        _overwrite_batch(on_time, self.samples, batch_id, by_day=True)
        newest_here = on_time.agg(F.max(F.unix_micros("datetime"))).first()[0]
        newest = max([x for x in (prev, newest_here) if x is not None], default=None)
        (self.spark.createDataFrame([(newest,)], "newest_us long")
         .withColumn("batch", F.lit(int(batch_id)))
         .write.mode("overwrite").partitionBy("batch").parquet(self.marks))
        keys = on_time.select(*SESSION_KEYS).distinct()
        pending = self.previous_pending(batch_id)
        if pending is not None:
            keys = keys.unionByName(pending).distinct()
        if newest is not None:
            self.emit(batch_id, keys, newest - self.late_us)


def session_stream(spark: SparkSession, stream: DataFrame, root: str,
                   gap_minutes: int = DEFAULT_GAP_MINUTES,
                   lateness: _dt.timedelta = _dt.timedelta(hours=2),
                   finish: bool = True) -> DataFrame:
    """Run the session stream over what is available; with ``finish``, return open sessions too.

    The stream can be resumed either way; late samples are in ``<root>/backfill``.
    """
    from ..session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    state = SessionState(spark, root, gap_minutes, lateness)
    run_available(stream, state.process, f"{root}/checkpoint")
    return state.result(finish)


def repaired_sessions(spark: SparkSession, root: str,
                      gap_minutes: int = DEFAULT_GAP_MINUTES) -> DataFrame:
    """Sessions over all samples, late ones included, from a session stream's state.

    Keys without late samples keep their emitted sessions unchanged; keys
    with late samples (in ``backfill``) are rebuilt from their on-time and
    late samples together. The emitted table itself is never rewritten.
    """
    state = SessionState(spark, root, gap_minutes, _dt.timedelta(0))
    emitted = state.result()
    late = _read(spark, state.backfill)
    if late is None or late.isEmpty():
        return emitted
    touched = late.select(*SESSION_KEYS).distinct()
    samples = _read(spark, state.samples).select(*SESSION_KEYS, "datetime")
    every = samples.unionByName(late.select(*SESSION_KEYS, "datetime"))
    rebuilt = voice_sessions(every.join(touched, list(SESSION_KEYS), "left_semi"), gap_minutes)
    kept = emitted.join(touched, list(SESSION_KEYS), "left_anti")
    return kept.unionByName(rebuilt.select(*OUTPUT_COLUMNS))
