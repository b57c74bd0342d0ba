"""Tokenizers, word counts, primality, integer sorting, matrix products and ordered lists."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from cinder.functions.numbers import decimal_number, int32_token
from cinder.operators.numeric import (flag_primes, is_prime_array, latest_cells, matrix_multiply,
                                      sort_numbers)
from cinder.operators.relational import column_max, secondary_sort, with_running_offset
from cinder.operators.text import word_count_prefix, word_count_sorted

LINE = "An owl,  an owl"


def test_prefix_count_keeps_spellings(spark):
    df = spark.createDataFrame([(LINE,), ("árbol apple Apple",), (None,)], "value string")
    got = {r.word: r.n for r in word_count_prefix(df).collect()}
    assert got == {"An": 1, "an": 1, "apple": 1, "Apple": 1}


def test_sorted_word_count_positions_follow_binary_order(spark):
    df = spark.createDataFrame([("b a B",), ("a, _x Z9",)], "value string").repartition(3)
    rows = word_count_sorted(df).orderBy("pos").collect()
    assert [(r.pos, r.word, r.n) for r in rows] == [(1, "B", 1), (2, "Z9", 1), (3, "_x", 1), (4, "a", 2), (5, "b", 1)]


def test_numeric_max_not_text_max(spark):
    df = spark.createDataFrame([("9",), ("72",), ("100",), (" 35.0",), ("n/a",), (None,)], "age string")
    assert column_max(df, decimal_number("age"), "m").first().m == 100.0


def test_int32_tokens(spark):
    df = spark.createDataFrame([(t,) for t in ["+41", "041", "-7", "12.5", "x17", "NaN", "٤٢",
                                               "2147483647", "2147483648", "-2147483648", "-2147483649"]], "t string")
    got = [r[0] for r in df.select(int32_token("t")).collect()]
    assert got == [41, 41, -7, None, None, None, None, 2147483647, None, -2147483648, None]


def brute_prime(n: int) -> bool:
    if n < 2:
        return False
    d = 2
    while d * d <= n:
        if n % d == 0:
            return False
        d += 1
    return True


def test_prime_array_matches_trial_division():
    rng = random.Random(3)
    values = list(range(-5, 3000)) + [rng.randrange(2, 2 ** 31) for _ in range(300)] + [2147483647, 2147483646,
                                                                                          46337 * 46337, 65521 * 32749]
    got = is_prime_array(np.array(values))
    assert [bool(x) for x in got] == [brute_prime(v) for v in values]


def test_flag_primes_small_case(spark):
    df = spark.createDataFrame([("0 1 2\t3 4",), ("10 13\r14 +13 013",)], "value string")
    got = {r.n: (r.is_composite, r.is_prime) for r in flag_primes(df).collect()}
    assert got == {0: (0, 0), 1: (0, 0), 2: (0, 1), 3: (0, 1), 4: (1, 0), 10: (1, 0), 13: (0, 1), 14: (1, 0)}


def test_sort_numbers_splits_a_hot_value(spark):
    # One value fills most of the input; slices of 4 spread its copies over tasks.
    values = [7] * 23 + [3, -1, 9, 3]
    df = spark.createDataFrame([(" ".join(map(str, values)),)], "value string")
    rows = sort_numbers(df, slice_rows=4).collect()
    assert [r.pos for r in rows] == list(range(1, len(values) + 1))
    assert [r.n for r in rows] == sorted(values)


def test_running_offset_with_weights(spark):
    df = spark.createDataFrame([(k, w) for k, w in [(5, 2), (1, 3), (9, 1), (3, 4)]], "k int, w long").repartition(3)
    got = {r.k: r.start for r in with_running_offset(df, [F.col("k")], weight="w", name="start").collect()}
    assert got == {1: 1, 3: 4, 5: 8, 9: 10}


def test_matrix_product_small_case(spark):
    cells = [(1, "M", 0, 0, 1), (2, "M", 0, 1, 2), (3, "M", 0, 2, 3), (4, "M", 1, 0, 4), (5, "M", 1, 1, 5),
             (6, "M", 1, 2, 6), (7, "N", 0, 0, 1), (8, "N", 1, 0, 0), (9, "N", 2, 0, 2),
             (10, "m", 0, 0, 100), (11, "M", 1, 2, None), (12, "M", 1, 2, 6), (13, " N", 0, 0, 5)]
    df = spark.createDataFrame(cells, "cell_id long, tag string, row_idx long, col_idx long, value long")
    got = {(r.i, r.j): r.v for r in matrix_multiply(latest_cells(df, "M"), latest_cells(df, "N")).collect()}
    assert got == {(0, 0): 7, (1, 0): 16}


def test_latest_null_cell_is_absent(spark):
    df = spark.createDataFrame([(1, "M", 0, 0, 4), (2, "M", 0, 0, None)],
                               "cell_id long, tag string, row_idx long, col_idx long, value long")
    assert latest_cells(df, "M").count() == 0


def test_secondary_sort_keeps_repeats(spark):
    df = spark.createDataFrame([("x", "p", "b"), ("x", "p", "a"), ("x", "p", "a"), ("y", "q", "Z")], "k1 string, k2 string, v string")
    got = {(r.k1, r.k2): r.values for r in secondary_sort(df, ["k1", "k2"], "v").collect()}
    assert got == {("x", "p"): ["a", "a", "b"], ("y", "q"): ["Z"]}


def test_squared_distance_between_array_columns(spark):
    from cinder.functions.vectors import squared_distance, squared_distance_columns

    df = spark.createDataFrame([([1.0, 2.0, 3.0], [0.0, 4.0, 3.5])], "a array<double>, b array<double>")
    row = df.select(squared_distance_columns(F.col("a"), F.col("b"), 3).alias("d"),
                    squared_distance("a", [0.0, 4.0, 3.5]).alias("e")).first()
    assert row.d == row.e == 1.0 + 4.0 + 0.25
