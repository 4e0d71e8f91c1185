"""Reconcile the lake with the source using row counts, fingerprints and field-level comparisons."""
