"""Scheduled jobs that compute reports or summaries and persist them under an output root."""
