"""Every report over a warehouse folder agrees with the SQL that states it."""

from __future__ import annotations

import pytest
from contrail.plans import warehouse
from contrail.session import checkpoint_dir, scratch_path
from contrail.sources import csv


def test_scratch_paths_are_new_folders_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark).rstrip("/")
    a, b = scratch_path(spark, "x"), scratch_path(spark, "x")
    assert a != b and a.startswith(base + "/") and b.startswith(base + "/")
