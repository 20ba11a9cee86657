import pytest

from carestar.sources import parts

DDL = "id long, at timestamp_ntz, note string"


def test_parts_load_once_and_keep_what_does_not_fit(spark, tmp_path, monkeypatch):
    # Made-up lines for the test: some are damaged on purpose.
    delivered, target = tmp_path / "in", f"{tmp_path}/table"
    delivered.mkdir()
    (delivered / "a 1.csv").write_bytes(b'id,at,note\r\n1,2008-01-01 10:00:00,"two\nlines, ""quoted"""\r\n1,2008-01-01 10:00:00,"two\nlines, ""quoted"""\r\nx2,2008-01-01 10:00:00,b\r\n3,2008-01-01 10:00:00\r\n')
    (delivered / "b.csv").write_bytes(b'id,at,note\r\n4,,""\r\n5,yesterday,c\r\n')
    (delivered / "c.csv").write_bytes(b"id,at,note\r\n")

    def load():
        return {tuple(r) for r in parts.load_parts(spark, str(delivered), DDL, target).collect()}

    # Stop after the rows are written, before the files are recorded.
    with monkeypatch.context() as stopped:
        stopped.setattr(parts, "REPORT", "no such type")
        with pytest.raises(Exception):
            load()
    report = load()
    assert {(n, ok, bad) for n, ok, bad in report if n != "a 1.csv"} == {("b.csv", 1, 1), ("c.csv", 0, 0), *((n, 2, 2) for n, *_ in report if n.startswith("a"))}
    assert load() == set()
    (delivered / "d.csv").write_bytes(b"id,at,note\r\n6,,d\r\n")
    assert load() == {("d.csv", 1, 0)}
    rows = sorted((r.id, r.at is None, r.note) for r in parts.loaded_rows(spark, DDL, target).collect())
    assert rows == [(1, False, 'two\nlines, "quoted"')] * 2 + [(4, True, None), (6, True, "d")]
    assert {r.line.strip() for r in parts.rejected_lines(spark, target).collect()} == {"x2,2008-01-01 10:00:00,b", "3,2008-01-01 10:00:00", "5,yesterday,c"}
