"""Writers for the warehouse tables and the directory tree of contract files."""
