"""Archive ageing rows from an operational database to a data lake, verify the copy, and purge the source rows."""
