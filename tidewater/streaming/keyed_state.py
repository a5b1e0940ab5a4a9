"""Keyed state of streams for ``transformWithStateInPandas``."""

from __future__ import annotations

import pandas as pd
from pyspark.sql.streaming.stateful_processor import StatefulProcessor


class EventTimer(StatefulProcessor):
    """Every reading sets its key's event-time timer at the absolute instant
    ``deadline_ms``; a firing emits ``(id, deadline, fired_at_watermark)``.

    Timers are registered one millisecond after the deadline so that a timer fires
    once the watermark has passed the deadline, not when it reaches it. Equal
    timers of a key are one timer."""

    SCHEMA = "id string, deadline timestamp, fired_watermark timestamp"

    def __init__(self, deadline_ms: int = 5000):
        self.deadline_ms = deadline_ms

    def init(self, handle):
        self.handle = handle

    def handleInputRows(self, key, rows, timerValues):
        for _ in rows:
            pass
        at = self.deadline_ms + 1
        if at not in set(self.handle.listTimers()):
            self.handle.registerTimer(at)
        return iter(())

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
        yield pd.DataFrame(
            {
                "id": [key[0]],
                "deadline": [pd.Timestamp(self.deadline_ms, unit="ms", tz="UTC")],
                "fired_watermark": [pd.Timestamp(timerValues.getCurrentWatermarkInMs(), unit="ms", tz="UTC")],
            }
        )

    def close(self):
        pass
