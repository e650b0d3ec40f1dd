SELECT * FROM health_snapshots
