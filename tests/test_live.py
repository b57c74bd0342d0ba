"""Results kept up to date by streams: late and corrected rows, restarts, and files cut in other ways. The rows are made up."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

from cinder.plans import live
from tests.conftest import as_bag

START = datetime(2024, 5, 1)


def deliver(spark, folder, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder))


def test_station_flow_takes_back_replaced_versions_after_a_restart(spark, tmp_path):
    source, places = tmp_path / "in", [str(tmp_path / "out"), str(tmp_path / "state")]
    at = lambda hour: START + timedelta(hours=hour, minutes=5)
    send = lambda *rows: deliver(spark, source, rows, live.DELIVERIES)
    flow = lambda: {(r.station_id, r.hour.hour): (r.departures, r.arrivals, r.net) for r in live.stream_station_flow(spark, str(source), *places).collect()}
    send((1, at(1), 10, at(1), 20, at(2)), (1, at(1), 10, at(1), 20, at(2)), (2, at(1), None, at(3), 20, at(4)))
    assert flow() == {(10, 1): (1, 0, -1), (20, 1): (0, 1, 1), (20, 3): (0, 1, 1)}
    send((1, at(1), 10, at(2), 30, at(9)))  # a correction
    send((1, at(1), 10, at(5), 40, at(3)), (1, at(1), 10, at(1), 20, at(2)))  # versions that come late
    assert flow() == {(10, 1): (1, 0, -1), (30, 2): (0, 1, 1), (20, 3): (0, 1, 1)}
    assert flow() == {(10, 1): (1, 0, -1), (30, 2): (0, 1, 1), (20, 3): (0, 1, 1)}


def received(spark, folder, files):
    rng = random.Random(files)
    lines = [(i, START + timedelta(seconds=random.Random(i).randint(0, 9000)), " ".join(random.Random(-i).choices(["a", "b", "c", "", "d\te"], k=6)))
             for i in range(400)]
    rng.shuffle(lines)
    for part in range(files):
        deliver(spark, folder, lines[part::files], live.RECEIVED)
    return lines


def test_replay_does_not_depend_on_files(spark, tmp_path, capsys):
    results = []
    for files in (1, 5):
        lines = received(spark, tmp_path / f"in{files}", files)
        results.append(as_bag(live.stream_socket_replay(spark, str(tmp_path / f"in{files}"), show_rows=2).collect()))
    counts = {}
    for _, time, value in lines:
        start = time - timedelta(seconds=time.second % 5)
        for word in value.split(" "):
            counts[start, word] = counts.get((start, word), 0) + 1
    assert results[0] == results[1] == as_bag([(*key, n) for key, n in counts.items()])
    assert f"{min(counts)[0]} ({min(counts)[1]}, {counts[min(counts)]})" in capsys.readouterr().out


def test_trending_words_do_not_depend_on_files_or_restarts(spark, tmp_path):
    lines = received(spark, tmp_path / "in1", 1)
    whole = as_bag(live.stream_trending_words(spark, str(tmp_path / "in1")).collect())
    places = [str(tmp_path / "in2"), str(tmp_path / "out"), str(tmp_path / "state")]
    for part in range(3):
        deliver(spark, places[0], lines[part::3], live.RECEIVED)
        parts = as_bag(live.stream_trending_words(spark, *places).collect())
    counts = {}
    for _, time, value in lines:
        for word in filter(None, value.split(" ")):
            key = time.replace(second=0), word
            counts[key] = counts.get(key, 0) + 1
    expected = []
    for minute in {m for m, _ in counts}:
        ranked = []
        for (own, word), n in counts.items():
            before = sum(counts.get((minute - timedelta(minutes=k), word), 0) for k in range(1, 61))
            if own == minute and 60 * n > before:
                ranked.append((before - 60 * n, word, n, before))
        expected += [(minute, rank + 1, word, n, before) for rank, (_, word, n, before) in enumerate(sorted(ranked)[:10])]
    assert whole == parts == as_bag(expected)
