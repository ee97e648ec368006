"""Table scans, text-format scans and file sinks."""
