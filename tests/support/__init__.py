"""Test data builders and single-machine reference implementations."""

import pytest

pytest.register_assert_rewrite("tests.support.frames")
