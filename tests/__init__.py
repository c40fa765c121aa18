"""Tests for the visitlens library."""
