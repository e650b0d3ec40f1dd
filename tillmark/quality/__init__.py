"""Data quality: declarative checks, check reports, source audits and feed quarantine."""
