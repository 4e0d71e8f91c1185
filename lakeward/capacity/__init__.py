"""Lightweight estimates and models for sizing, scheduling and prioritizing archive jobs."""
