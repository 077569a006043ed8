"""Data sinks: warehouse tables and views, and file exports for other systems."""
