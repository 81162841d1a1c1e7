"""Report sinks: CSV export, file host uploads and delivery receipts."""
