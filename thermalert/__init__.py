"""Windowed threshold alerting for building sensors, built on PySpark.

Sensors publish JSON readings to a message topic.  The jobs in this package
decode those readings, average them over watermarked sliding event-time
windows, match the rounded means against a table of range rules and publish
the resulting alerts as JSON.  Around that core sit the operational queries a
data team needs: deduplication, quarantine of bad messages, per-sensor
analytics and reconciliation of published alerts.

Every transform is a ``DataFrame -> DataFrame`` function that works the same
on batch and streaming input; I/O happens only in ``sources`` and
``streaming``.
"""

__all__ = ["schemas"]
