"""File and database readers, and the warehouse tables that jobs write to."""
