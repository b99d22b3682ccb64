"""Alert thresholds and stream settings, with the fleet's defaults."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import timedelta
from typing import Literal

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Event times further ahead of the broker timestamp than this are considered invalid.
MAX_CLOCK_LEAD = timedelta(minutes=5)

# Event-to-broker lag above this is attributed to clock skew rather than network delay.
MAX_CLOCK_LAG = DAY

# A longer gap between readings means the vehicle has ended its trip or stopped reporting.
MAX_READING_GAP = timedelta(minutes=5)

# Target latency for storing a reading or an alert.
LATENCY_TARGET = timedelta(seconds=60)

# Valid range for fuel level readings.
FUEL_RANGE_PCT = (0, 100)

# Longer than the interval from year 1 to the Unix epoch.
UNBOUNDED_DURATION = timedelta(days=720_000)

LabelStrategy = Literal["last", "worst"]


@dataclass(frozen=True)
class Thresholds:
    """Alert rule thresholds. A measurement equal to its threshold does not trigger an alert."""

    critical_temp_c: float = 110
    warning_temp_c: float = 95
    low_fuel_pct: float = 15
    speed_breach_pct: float = 115
    multi_anomaly_count: int = 3


DEFAULT_THRESHOLDS = Thresholds()


@dataclass(frozen=True)
class StreamSettings:
    """Configuration shared by all streaming stages.

    Attributes:
        drain: Process the currently available data and stop, instead of running indefinitely.
        trigger: Interval between micro-batches when not draining.
        window: Duration of the silver windows.
        lateness: Watermark delay, i.e. how far behind the latest event time a window stays open.
        max_clock_lead: If set, windows ignore readings whose event time is more than this far
            ahead of the broker timestamp. Otherwise, one fast device clock can advance the
            watermark and close windows for the whole fleet.
        label_pick: Whether a window uses the label of its latest or its most severe reading.
        keep_newer: Whether to prevent an older window from overwriting a newer one in gold.
        skip_stored: Whether to deduplicate incoming messages against bronze. This costs a
            join per batch, and must be set before the first write to bronze.
        record_changes: Whether each merge into gold is also appended to the `gold_changes` feed.
        spark_options: Spark SQL settings that apply to the started streams only.
    """

    drain: bool = False
    trigger: timedelta = timedelta(seconds=30)
    window: timedelta = MINUTE
    lateness: timedelta = MINUTE
    max_clock_lead: timedelta | None = None
    label_pick: LabelStrategy = "last"
    keep_newer: bool = False
    skip_stored: bool = False
    record_changes: bool = False
    spark_options: Mapping[str, str] = field(default_factory=dict)

    @property
    def time_shift(self) -> timedelta:
        """Offset added to event times before windowing and subtracted afterwards.

        Spark's initial watermark is the epoch, so without this offset even the first batch would
        drop readings dated before 1970. It is a multiple of both the window duration and one day.
        """
        microsecond = timedelta(microseconds=1)
        alignment = (
            math.lcm(self.window // microsecond, DAY // microsecond) * microsecond
        )
        return math.ceil(UNBOUNDED_DURATION / alignment) * alignment
