"""Scheduled jobs that orchestrate models, checks and storage: builds, refreshes and incremental loads."""
