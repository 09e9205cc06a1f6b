"""Tests for the crosswalk package."""

import pytest

pytest.register_assert_rewrite("tests.support")
