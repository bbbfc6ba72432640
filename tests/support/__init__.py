"""Shared test utilities: table helpers, edge-case data, and row-by-row reference implementations of the file jobs."""

import pytest

pytest.register_assert_rewrite("tests.support.tables")
