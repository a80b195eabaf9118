"""Healthcare pipelines: bronze and silver patients, claims and appointments, a gold star schema, and reports."""
