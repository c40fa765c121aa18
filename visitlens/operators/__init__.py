"""Generic DataFrame operators with no visit- or survey-specific logic.

Each is designed for skewed inputs, where one key may account for a large share of the rows.
"""
