"""Tests for the askmill library."""

import pytest

pytest.register_assert_rewrite("tests.support")
