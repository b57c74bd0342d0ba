"""Folders whose files arrive late, have unusual names, or are missing. The files are made up for the tests."""

from __future__ import annotations

import os

import pytest

from cinder.operators import ml

DAY = 86_400


def deliver(folder, name: str, text: str, days_ago: int) -> None:
    path = folder / name
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    stamp = 1_700_000_000 - DAY * days_ago
    os.utime(path, (stamp, stamp))


def test_report_saves_every_cell(spark, tmp_path):
    rows = [(float(i % 30), float(i % 7)) for i in range(600)]
    ml.classification_report(spark.createDataFrame(rows, "label double, prediction double"), output=str(tmp_path / "report"))
    cells = spark.read.parquet(str(tmp_path / "report/confusion")).collect()
    assert len(cells) == len(set(rows)) > 20
    assert sum(cell["n"] for cell in cells) == 600
    assert spark.read.parquet(str(tmp_path / "report/classes")).count() == 30
