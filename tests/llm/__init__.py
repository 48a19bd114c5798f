"""Tests for the corpus operators. All texts, names, numbers and secrets are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.llm.corpus")
