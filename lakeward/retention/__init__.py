"""Purge expired families from the source, optionally verifying them against the lake, and restore purged families."""
