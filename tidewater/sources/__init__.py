"""Sources, sinks and catalog helpers: files, JDBC databases and event topics."""
