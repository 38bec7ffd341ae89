"""A table kept in step with a folder of CSV files. The files are made up for the tests."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from tidemark.sources.folder_sync import FolderSync


def write(folder, name, content, seconds):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    os.utime(path, (1_700_000_000 + seconds, 1_700_000_000 + seconds))


def rows(job):
    return Counter((r._source_file, r.id, r.text, r._rescued_data, round(r._source_modified_at.timestamp()) - 1_700_000_000)
                   for r in job.table().collect())


def test_rewritten_files_replace_their_records(spark):
    folder, root = (tempfile.mkdtemp(prefix=p) for p in ("folder-", "synced-"))
    job = FolderSync(spark, folder, root)
    write(folder, "a/one.csv", b"id,text\n1,x\n1,x\n2,\n", 1)
    write(folder, "b c/two.csv", "text,id\r\n売上,7".encode("cp932"), 2)
    assert job.run() == 2 and job.run() == 0
    first = {("a/one.csv", 1, "x", None, 1): 2, ("a/one.csv", 2, None, None, 1): 1, ("b c/two.csv", 7, "売上", None, 2): 1}
    assert rows(job) == first
    # One file loses a record and gains a column, one keeps only its header, and one is new.
    write(folder, "a/one.csv", b"id,text,lang\n1,y,en\n", 5)
    write(folder, "b c/two.csv", b"text,id\n", 6)
    write(folder, "three.csv", b"ID,Text\nN/A,z\n", 7)
    assert job.run() == 3
    last = {("a/one.csv", 1, "y", '{"lang":"en"}', 5): 1, ("three.csv", None, "z", '{"id":"N/A"}', 7): 1}
    assert rows(job) == last
    assert rows(FolderSync(spark, folder, root)) == last


def test_a_stopped_run_is_repeated_without_harm(spark, monkeypatch):
    folder, root = (tempfile.mkdtemp(prefix=p) for p in ("folder-", "synced-"))
    write(folder, "one.csv", b"id,text\n1,x\n", 1)
    job = FolderSync(spark, folder, root)
    job.run()
    write(folder, "one.csv", b"id,text\n2,y\n", 2)
    with monkeypatch.context() as m:  # the records are stored, but not the note of the file's version
        m.setattr(FolderSync, "taken", lambda self: None)
        job.run()
    noted = job.taken()
    assert job.run() == 0 and noted.count() == 1 and rows(job) == {("one.csv", 2, "y", None, 2): 1}


def test_empty_folder(spark):
    job = FolderSync(spark, tempfile.mkdtemp(prefix="folder-"), tempfile.mkdtemp(prefix="synced-"))
    assert job.run() == 0 and job.table().count() == 0
