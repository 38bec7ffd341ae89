"""DataFrame operators: change application, per-key scans, quality rules, checks and table work."""
