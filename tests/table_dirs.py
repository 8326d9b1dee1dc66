"""Folders of the test tables, below the one that ``TEST_DATA_DIR`` names."""

from __future__ import annotations

import os


def data_dirs() -> list[str]:
    root = os.environ["TEST_DATA_DIR"]
    return [os.path.join(root, d) for d in ("sf0.001", "odd") if os.path.isdir(os.path.join(root, d))]


def small_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def odd_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")
