"""Writers: warehouse tables, single-file CSV exports."""
