"""Convert change data capture (CDC) events into changelog rows, table snapshots and an auditable history."""
