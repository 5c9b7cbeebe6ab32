"""Shared test helpers. All licence plates, brands and malformed values are synthetic."""

import pytest

pytest.register_assert_rewrite("tests.support.compare")
