"""Saved outputs parse back to exactly the rows each job returns."""

from __future__ import annotations

import os
import tempfile

from cinder.plans import numbers
from tests.conftest import data_folder


def out_folder(name: str) -> str:
    return os.path.join(tempfile.mkdtemp(prefix="cinder-out-"), name)


def lines(spark, folder):
    return [r.value for r in spark.read.text(folder).collect()]


def test_prime_flags_write_composite_flags(spark):
    target = out_folder("primes")
    flags = numbers.prime_flags(spark, data_folder("sf0.001"), target)
    parsed = {int(a): int(b) for a, b in (line.split("\t") for line in lines(spark, target))}
    assert parsed == {r.n: r.is_composite for r in flags.collect()}


def test_matrix_product_writes_cells(spark):
    target = out_folder("matrix")
    product = numbers.matrix_product(spark, data_folder("sf0.001"), target)
    parsed = set()
    for line in lines(spark, target):
        ij, v = line.split("\t")
        i, j = ij.split(",")
        parsed.add((int(i), int(j), int(v)))
    assert parsed == {(r.i, r.j, r.v) for r in product.collect()}


def test_squad_lists_write_one_line_per_key(spark):
    target = out_folder("squads")
    lists = numbers.squad_lists(spark, data_folder("sf0.001"), target)
    written = lines(spark, target)
    assert len(written) == lists.count()
    keys = {line.split("\t")[0] for line in written}
    assert keys == {f"{r.match_id},{r.team_initials}" for r in lists.collect()}
