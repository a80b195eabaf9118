"""Call detail records: normalise files from multiple switches into one table and validate them before billing."""
