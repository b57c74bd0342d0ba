"""Integer text and matrix jobs: primality flags, sorted integers, sparse products, sorted lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinder.operators.numeric import flag_primes, latest_cells, matrix_multiply, sort_numbers
from cinder.operators.relational import secondary_sort
from cinder.session import fresh_folder, materialize
from cinder.sources.lines import write_lines
from cinder.sources.tables import load_table


def prime_flags(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Flag each distinct 32-bit integer in the number lines; save ``n<TAB>is_composite``."""
    flagged = materialize(flag_primes(load_table(spark, folder, "number_lines")))
    write_lines(flagged.select("n", "is_composite"), output_folder or fresh_folder(spark, "prime_flags"))
    return flagged


def sorted_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Every integer occurrence in ascending order with its 1-based position."""
    return sort_numbers(load_table(spark, folder, "number_lines")).select("pos", "n")


def matrix_product(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """M x N from tagged coordinate cells; save ``i,j<TAB>v`` lines."""
    cells = load_table(spark, folder, "matrix_cells")
    product = materialize(matrix_multiply(latest_cells(cells, "M"), latest_cells(cells, "N")))
    lines = product.select(F.concat_ws(",", "i", "j").alias("ij"), "v")
    write_lines(lines, output_folder or fresh_folder(spark, "matrix_product"))
    return product


def squad_lists(spark: SparkSession, folder: str, output_folder: str | None = None) -> DataFrame:
    """Sorted player names per (match, team); save ``match_id,team<TAB>name,name,...`` lines."""
    squads = load_table(spark, folder, "cup_squads")
    lists = materialize(secondary_sort(squads, ["match_id", "team_initials"], "player_name", "players"))
    lines = lists.select(F.concat_ws(",", "match_id", "team_initials").alias("key"),
                         F.array_join("players", ",").alias("values"))
    write_lines(lines, output_folder or fresh_folder(spark, "squad_lists"))
    return lists


_INT_TOKENS = """
WITH t AS (SELECT unnest(regexp_extract_all(value, '[^ \t\n\r\f]+')) AS tok FROM number_lines),
v AS (SELECT TRY_CAST(tok AS BIGINT) AS n FROM t WHERE regexp_matches(tok, '^[+-]?[0-9]+$')),
ok AS (SELECT n FROM v WHERE n BETWEEN -2147483648 AND 2147483647)
"""
SORT_NUMBERS_SQL = _INT_TOKENS + "SELECT row_number() OVER (ORDER BY n)::BIGINT AS pos, n FROM ok"
# Trial division by every candidate up to the square root, written as a join.
PRIME_FLAGS_SQL = _INT_TOKENS + """,
d AS (SELECT DISTINCT n FROM ok),
has AS (SELECT DISTINCT d.n FROM d, range(2, 46341) r(k) WHERE k * k <= d.n AND d.n % k = 0)
SELECT d.n,
       CASE WHEN d.n >= 4 AND has.n IS NOT NULL THEN 1 ELSE 0 END::INTEGER AS is_composite,
       CASE WHEN d.n >= 2 AND has.n IS NULL THEN 1 ELSE 0 END::INTEGER AS is_prime
FROM d LEFT JOIN has ON d.n = has.n
"""
MATRIX_PRODUCT_SQL = """
WITH c AS (SELECT tag, row_idx, col_idx, arg_max_null(value, cell_id) AS v
           FROM matrix_cells WHERE tag IN ('M', 'N') GROUP BY tag, row_idx, col_idx),
m AS (SELECT row_idx AS i, col_idx AS k, v FROM c WHERE tag = 'M' AND v IS NOT NULL),
n AS (SELECT row_idx AS k, col_idx AS j, v FROM c WHERE tag = 'N' AND v IS NOT NULL)
SELECT m.i, n.j, sum(m.v * n.v)::BIGINT AS v FROM m JOIN n ON m.k = n.k GROUP BY m.i, n.j
"""
SQUAD_LISTS_SQL = """
SELECT match_id, team_initials, list_sort(list(player_name)) AS players FROM cup_squads GROUP BY 1, 2
"""
