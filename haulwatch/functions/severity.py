"""Mappings from labels to severities and from severities to alert statuses."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import when

from haulwatch.functions import ColumnOrName, column
from haulwatch.functions.conditions import first_match

NORMAL_LABEL = "normal"
NORMAL_SEVERITY = "NORMAL"

# Device labels grouped by severity, most severe first. All other labels map to NORMAL.
LABELS_BY_SEVERITY = {
    "CRITICAL": ("engine_overheat",),
    "HIGH": ("fuel_critical", "engine_vibration", "battery_failure"),
    "MEDIUM": ("speed_breach", "harsh_braking", "route_deviation"),
    "LOW": ("gps_signal_loss",),
}

SEVERITY_ORDER = tuple(LABELS_BY_SEVERITY)

KNOWN_LABELS = (
    NORMAL_LABEL,
    *(label for group in LABELS_BY_SEVERITY.values() for label in group),
)


def label_to_severity(
    label: ColumnOrName, mapping: Mapping[str, Sequence[str]] = LABELS_BY_SEVERITY
) -> Column:
    """Map a label to its severity by exact match. Unknown and null labels map to NORMAL."""
    label = column(label)
    cases = [(label.isin(*labels), severity) for severity, labels in mapping.items()]
    return first_match(cases, NORMAL_SEVERITY)


def severity_rank(
    severity: ColumnOrName, levels: Sequence[str] = SEVERITY_ORDER
) -> Column:
    """Return the 1-based rank of a severity in `levels`, or `len(levels) + 1` if not listed."""
    severity = column(severity)
    cases = [(severity == level, rank) for rank, level in enumerate(levels, start=1)]
    return first_match(cases, len(levels) + 1)


def is_anomaly(label: ColumnOrName) -> Column:
    """Check whether a label is non-null and not `normal`. Unknown labels count as anomalies."""
    return (column(label) != NORMAL_LABEL).eqNullSafe(True)


def is_open(severity: ColumnOrName) -> Column:
    """Check whether a severity requires an open alert, i.e. is non-null and not NORMAL."""
    return (column(severity) != NORMAL_SEVERITY).eqNullSafe(True)


def alert_status(severity: ColumnOrName) -> Column:
    return when(is_open(severity), "OPEN").otherwise("RESOLVED")
