"""Landing zone jobs: quality-based file routing across all departments."""
