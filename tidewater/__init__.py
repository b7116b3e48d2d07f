"""tidewater: Spark-native data jobs for trip, incident, keyed-table, telemetry and flight data.

Every job is a plain composition of DataFrame operators. Sources and sinks live in
``tidewater.sources``, column expressions in ``tidewater.functions``, table-level
operators in ``tidewater.operators``, streaming sources and idempotent sinks in
``tidewater.streaming``, model training and scoring in ``tidewater.ml``, and the
end-to-end jobs that wire them together in ``tidewater.plans``.
"""

__version__ = "0.1.0"
