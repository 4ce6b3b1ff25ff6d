"""Sources and sinks: warehouse tables, campaign folders, CSV datasets."""
