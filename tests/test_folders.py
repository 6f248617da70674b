"""Folder trees are scanned whole, on files made up for the test."""

from __future__ import annotations

from kestrel.plans.mining import folder_inventory
from kestrel.sources.folders import scan_folder, stored_name


def test_every_file_is_found(spark, tmp_path):
    files = {"a/b c/é+ü.txt": b"x\ny", ".hidden/_f": b"", "errors.txt": b"1\n", "a/100%25.md": b"\xff\n\n", "a/t.csv": b"1",
             "a/t.CSV": b"1"}
    for path, content in files.items():
        file = tmp_path / stored_name(path)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(content)
    got = {r.path: (r.size_bytes, bytes(r.content)) for r in scan_folder(spark, str(tmp_path)).collect()}
    assert got == {path: (len(content), content) for path, content in files.items()}
    lines = {r.path: r.lines for r in folder_inventory(spark, str(tmp_path)).collect()}
    assert lines == {"a/b c/é+ü.txt": 2, ".hidden/_f": 0, "errors.txt": 1, "a/100%25.md": 2, "a/t.CSV": 1}


def test_no_list_of_files_passes_through_the_driver(spark, tmp_path):
    for folder in ("a/b", "a/c", "d"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "f.txt").write_text(folder)
    found = scan_folder(spark, str(tmp_path))
    assert found.inputFiles() == []
    assert sorted((r.path, bytes(r.content)) for r in found.collect()) == [
        ("a/b/f.txt", b"a/b"), ("a/c/f.txt", b"a/c"), ("d/f.txt", b"d")]
