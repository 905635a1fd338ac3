"""Tests for martflow. TEST_DATA_DIR points to the folder containing the source tables at each scale factor."""

import pytest

pytest.register_assert_rewrite("tests.helpers")
