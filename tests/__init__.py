"""Test suite for tallyline."""
