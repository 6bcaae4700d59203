"""Tests for rowtide."""
