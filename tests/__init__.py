"""Tests for the feedmart library."""

import pytest

pytest.register_assert_rewrite("tests.comparison")
