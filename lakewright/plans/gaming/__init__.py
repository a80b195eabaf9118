"""Game event pipelines: streaming player statistics and sessions, cohort retention, and weekly tournaments."""
