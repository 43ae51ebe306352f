"""The command line: a calendar year with header files, and what a second run changes."""

from __future__ import annotations

import os

import pytest

from bokslut.__main__ import main


def test_year_needs_header_files(scratch):
    with pytest.raises(SystemExit):
        main(["run", "--tables", scratch, "--out", scratch, "--year", "2024"])
