"""Shared DuckDB SQL fragments for the expected-result SQL of each query.

The expected-result SQL states what a query returns in plain SQL over the raw
tables; tests run it in DuckDB and compare with the Spark result.  These
fragments spell out the shared rules once: the silver rows and derived
columns, and rounding half up on the exact binary value of a double.
"""

from __future__ import annotations


def round_exact(x: str, places: int = 2) -> str:
    """DuckDB text rounding DOUBLE ``x`` half up on its exact binary value:
    |x| = N * 2^-m with N integral, cents = (2*10^p*N + 2^m) // 2^(m+1)."""
    scale = 10**places
    y = f"abs({x})"
    e = f"(floor(log2({y})) - 1)"
    return (
        f"(CASE WHEN ({x}) IS NULL THEN NULL "
        f"WHEN {y} >= 4503599627370496.0 THEN ({x}) "
        f"WHEN {y} * {scale} < 0.25 THEN 0.0 "
        f"ELSE sign({x}) * CAST(((CAST({y} * pow(2.0, 52 - {e}) AS HUGEINT) * {2 * scale} "
        f"+ (CAST(1 AS HUGEINT) << CAST(52 - {e} AS INTEGER))) "
        f"// (CAST(1 AS HUGEINT) << CAST(53 - {e} AS INTEGER))) AS DOUBLE) / {scale}.0 END)"
    )


TIER = "CASE WHEN amount < 20 THEN 'micro' WHEN amount < 100 THEN 'medium' ELSE 'high' END"
PEAK = (
    "COALESCE(txn_time BETWEEN '12:00' AND '14:00' OR txn_time BETWEEN '18:00' AND '22:00', false)"
)
COMMISSION = f"CASE WHEN txn_type = 'p2m' THEN {round_exact('amount * CAST(0.015 AS DOUBLE)')} ELSE 0.0 END"

# Silver rows with the three derived columns, as a CTE body.
SILVER = (
    "SELECT *, "
    f"{TIER} AS amount_tier, {PEAK} AS is_peak_hour, {COMMISSION} AS commission "
    "FROM payment_txns WHERE status = 'completed' AND amount > 0"
)

# One document per tax id: the one with the smallest _id.
PAYEE_DOCS = (
    "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY tax_id ORDER BY _id) AS _rn "
    "FROM merchant_docs WHERE tax_id IS NOT NULL) WHERE _rn = 1"
)
P2M = "SELECT * FROM silver WHERE txn_type = 'p2m' AND payee_tax_id IS NOT NULL"


def mean_half_even(x: str, places: int = 1, input_scale: int = 4) -> str:
    """DuckDB text for the exact mean of ``x`` rounded half to even."""
    u = f"CAST(sum(CAST({x} AS DECIMAL(18,{input_scale}))) * {10**input_scale} AS HUGEINT)"
    d = f"(count({x}) * CAST({10 ** (input_scale - places)} AS HUGEINT))"
    q = f"({u} // {d})"
    r2 = f"(2 * ({u} - {q} * {d}))"
    return (
        f"(CASE WHEN count({x}) > 0 THEN CAST({q} + CASE WHEN {r2} > {d} OR ({r2} = {d} AND {q} % 2 = 1) "
        f"THEN 1 ELSE 0 END AS DOUBLE) / {10**places}.0 END)"
    )
