"""Tests for chargelens."""
