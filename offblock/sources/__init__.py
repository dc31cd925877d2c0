"""Data sources and sinks: input tables, the remote feed, warehouse tables and CSV exports."""
