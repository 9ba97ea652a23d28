"""Tests for the lakeworks library."""
