"""Custom stateful operators built on ``applyInPandasWithState``."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import StructType


def emit_first_once(stream: DataFrame, key: str, order_by: Sequence[str], schema: StructType,
                    event_time: str | None = None, within: str | None = None) -> DataFrame:
    """Emit, for every key, its first row by ``order_by`` within the micro-batch
    where the key first appears, and nothing for that key ever after.

    The emitted flag lives in the checkpointed state store, so a restart
    neither re-emits a key nor forgets one.  Rows of a key arrive in chunks
    and only the current best row is kept, so a key with very many rows in
    one batch needs no more memory than one chunk.

    With ``event_time`` and ``within`` the state is bounded: a key's flag is
    dropped once the watermark on ``event_time`` passes its last row by
    ``within``, so only keys seen within that delay are remembered."""
    order = list(order_by)
    cols = [f.name for f in schema.fields]
    bounded = event_time is not None and within is not None
    # Timestamps reach pandas as naive times in the session time zone.
    zone = stream.sparkSession.conf.get("spark.sql.session.timeZone")

    def epoch_ms(values) -> int:
        ts = pd.Timestamp(values.max())
        ts = ts.tz_localize(zone) if ts.tzinfo is None else ts
        return int(ts.value // 1_000_000)

    def first_once(_key, chunks, state):
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            if bounded:
                newest = max((epoch_ms(pdf[event_time]) for pdf in chunks if not pdf.empty), default=None)
                # A late row must not shorten the memory of an id.
                newest = max(newest or 0, state.get[0])
                state.update((newest,))
                state.setTimeoutTimestamp(newest)
                return
            for _ in chunks:
                pass
            return
        best, newest = None, None
        for pdf in chunks:
            if pdf.empty:
                continue
            # Most keys have a single row, which needs no sorting.
            cand = pdf if len(pdf) == 1 else pdf.sort_values(order, kind="stable").head(1)
            best = cand if best is None else pd.concat([best, cand]).sort_values(order, kind="stable").head(1)
            if bounded:
                newest = max(newest or 0, epoch_ms(pdf[event_time]))
        if best is not None:
            state.update((newest or 0,))
            if bounded:
                state.setTimeoutTimestamp(newest)
            yield best[cols]

    if bounded:
        return stream.withWatermark(event_time, within).groupBy(key).applyInPandasWithState(
            first_once, schema, "newest long", "append", GroupStateTimeout.EventTimeTimeout)
    return stream.groupBy(key).applyInPandasWithState(
        first_once, schema, "newest long", "append", GroupStateTimeout.NoTimeout)
