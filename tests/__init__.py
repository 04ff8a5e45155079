"""Test suite for shopstream."""
