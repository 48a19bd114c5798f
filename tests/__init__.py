"""Tests for the library. All names, addresses, numbers and files are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
