"""Sources and sinks: stored tables, JSON Lines and CSV event files, the
final per-type table, and the message topic."""
