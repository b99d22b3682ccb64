"""Fleet telemetry analytics on Spark: from keyed JSON messages to windows, alerts and reports."""

__version__ = "0.1.0"
