"""Test suite for footfall."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
