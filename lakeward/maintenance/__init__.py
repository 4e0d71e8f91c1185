"""Repair and reorganize lake tables. Each job updates its table in a single atomic commit."""
