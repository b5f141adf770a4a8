"""Shared test utilities: input builders, pure Python reference implementations and comparison helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
