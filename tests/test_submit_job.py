"""Every job from the command line, from files to files."""

from __future__ import annotations

import os

import pytest

import submit_job
from kfoodtext.sources.tables import read_table


def test_missing_paths_are_an_error():
    with pytest.raises(SystemExit):
        submit_job.parse_arguments(["tag", "articles"])
