"""Reports, batch ingest, approximate reports and forecasting."""
