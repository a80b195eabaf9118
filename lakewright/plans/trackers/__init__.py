"""Athlete tracker pipelines: payloads with schema drift across firmware versions, and downstream match analytics."""
