"""Table scans, manifest resolution, sinks and ingestion."""
