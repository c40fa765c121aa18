"""Shared column expressions for periods, day bitmaps, ratios and name normalization."""
