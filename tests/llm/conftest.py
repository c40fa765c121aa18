"""Fixtures for the corpus tests."""

import random

import pytest


@pytest.fixture
def rng() -> random.Random:
    return random.Random(7)
