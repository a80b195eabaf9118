"""Patient data privacy: encryption, masking, pseudonymisation, PII scans, erasure, row-level security, anonymisation."""
