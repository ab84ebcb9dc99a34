"""Jobs that load and maintain event tables. Each is safe to rerun, even after an interruption."""
