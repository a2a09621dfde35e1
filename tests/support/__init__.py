"""Shared test data builders, pure Python reference implementations and assertion helpers."""

import pytest

pytest.register_assert_rewrite("tests.support.rows")
