"""Payment data quality: gates that keep invalid payments out of gold, and retries after remediation."""
