"""Readers for feeds and landing files, and table storage."""
