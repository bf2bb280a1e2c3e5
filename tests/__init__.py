"""Tests for the plumbline library."""
