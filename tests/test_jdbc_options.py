"""The JDBC functions hand Spark the right options. No database is involved: a recording
stand-in replaces Spark's reader and writer (connection details are made up)."""

from __future__ import annotations

from fiberlens.sources import jdbc

OPTIONS = {"url": "jdbc:example://db/made-up", "driver": "made.up.Driver", "user": "u", "password": "p"}


class _Recorder:
    def __init__(self):
        self.calls = []

    def __getattr__(self, name):
        def record(*args, **kwargs):
            self.calls.append((name, args, kwargs))
            return self

        return record

    def settings(self):
        out = {}
        for name, args, kwargs in self.calls:
            if name == "option":
                out[args[0]] = args[1]
            elif name == "options":
                out.update(kwargs)
            elif name in ("format", "mode"):
                out[name] = args[0]
        return out

    def called(self, name):
        return any(call[0] == name for call in self.calls)


class _Frame:
    def __init__(self):
        self.write = _Recorder()
        self.sparkSession = object()


def test_append_uses_at_most_two_connections():
    df = _Frame()
    jdbc.append_jdbc(df, OPTIONS, "FOOTPRINT")
    got = df.write.settings()
    assert got["format"] == "jdbc" and got["mode"] == "append"
    assert got["dbtable"] == "FOOTPRINT" and got["numPartitions"] == 2 and got["url"] == OPTIONS["url"]
    assert df.write.called("save")


def test_refresh_truncates_and_keeps_the_table_definition():
    df = _Frame()
    jdbc.refresh_jdbc(df, OPTIONS, "FOOTPRINT")
    got = df.write.settings()
    assert got["mode"] == "overwrite" and got["truncate"] == "true" and got["numPartitions"] == 2


def test_refresh_with_a_statement_runs_it_then_appends(monkeypatch):
    ran = []
    monkeypatch.setattr(jdbc, "execute_statement", lambda spark, options, sql: ran.append(sql))
    df = _Frame()
    jdbc.refresh_jdbc(df, OPTIONS, "FOOTPRINT", truncate_sql="CALL EMPTY_TABLE('FOOTPRINT')")
    assert ran == ["CALL EMPTY_TABLE('FOOTPRINT')"]
    assert df.write.settings()["mode"] == "append"


def test_scan_reads_over_one_connection_after_a_statement():
    reader = _Recorder()

    class _Session:
        read = reader

    jdbc.scan_jdbc(_Session(), OPTIONS, "FOOTPRINT", init_sql="SET ROLE reader")
    got = reader.settings()
    assert got["format"] == "jdbc" and got["numPartitions"] == 1
    assert got["sessionInitStatement"] == "SET ROLE reader" and got["dbtable"] == "FOOTPRINT"
    assert reader.called("load")
