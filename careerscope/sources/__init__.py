"""Table schemas, readers for the landed feeds and the warehouse tables, and writers."""
