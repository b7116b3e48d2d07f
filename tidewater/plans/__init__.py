"""End-to-end jobs: each composes sources, operators and sinks into one data job."""
