"""Tests for the ordermart library."""
