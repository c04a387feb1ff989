"""Versions published by several runs at once, on small tables made up for these tests."""

import os

import pytest

from small_feed import tables
from tidemark.storage import Files

HEADER = "product_id,name,price,is_deleted,last_lsn,last_seq,last_event_id"


def test_a_rename_never_replaces_a_file(spark, tmp_path):
    files = Files(spark, str(tmp_path))
    for name in "ab":
        files.write_text(f"{tmp_path}/{name}", name)
    files._rename_new(f"{tmp_path}/a", f"{tmp_path}/c")
    with pytest.raises(Exception, match="FileAlreadyExists"):
        files._rename_new(f"{tmp_path}/b", f"{tmp_path}/c")
    assert files.read_text(f"{tmp_path}/c") == "a"
