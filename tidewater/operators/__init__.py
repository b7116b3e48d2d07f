"""Table-level operators: conformance, joins, cleansing, reports, profiling and table changes."""
