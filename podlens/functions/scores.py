"""Engagement scores and platform weights as column expressions.

Two formulas exist on purpose: the warehouse (batch) score weights by
platform and uses the episode duration for the long-episode bonus, while the
streaming score has no weight, uses the playback position instead, a steeper
slope in the 25-50% tier, and reads missing counters as the full cap.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Platform weights of the batch score; matching is exact (case and spaces).
PLATFORM_WEIGHTS = {"ios": "1.10", "android": "1.00", "web": "0.90"}
DEFAULT_PLATFORM_WEIGHT = "1.05"

# Episodes (batch) or playback positions (stream) strictly above this many
# seconds earn the long-listen bonus.
LONG_SECONDS = 3600

# Completion is read into a wide decimal (shortest decimal form of the
# double); constants and weights are narrow decimals, so products stay exact.
_DEC = "decimal(32,20)"
_CONST = "decimal(5,2)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _dec(value: str) -> Column:
    return F.lit(value).cast(_CONST)


def platform_weight_decimal(platform: str | Column) -> Column:
    p = _col(platform)
    expr = F.when(p == "ios", _dec(PLATFORM_WEIGHTS["ios"]))
    expr = expr.when(p == "android", _dec(PLATFORM_WEIGHTS["android"]))
    expr = expr.when(p == "web", _dec(PLATFORM_WEIGHTS["web"]))
    return expr.otherwise(_dec(DEFAULT_PLATFORM_WEIGHT))


def platform_weight(platform: str | Column) -> Column:
    return platform_weight_decimal(platform).cast("double")


def _batch_formula(p: Column, long_ep: Column, w: Column, r: Column, s: Column, num) -> Column:
    """The batch tiers, with constants built by ``num`` (decimal literals here)."""
    def bonus(long_v: str, short_v: str) -> Column:
        return F.when(long_ep, num(long_v)).otherwise(num(short_v))

    hi = F.least(num("100"), (num("90") + bonus("10", "5")
                              + F.least(r * 2, num("10")) - F.least(s * 3, num("15"))) * w)
    mid = F.least(num("100"), (num("60") + (p - 50) * num("0.6") + bonus("5", "2")
                               + F.least(r * num("1.5"), num("8"))
                               - F.least(s * 2, num("10"))) * w)
    low = F.least(num("100"), (num("30") + (p - 25) * num("0.8") + bonus("3", "1")
                               + F.least(r, num("5"))
                               - F.least(s * num("1.5"), num("8"))) * w)
    rest = F.greatest(num("0"), (p + F.least(r, num("3")) - F.least(s, num("5"))) * w)
    return F.when(p >= 80, hi).when(p >= 50, mid).when(p >= 25, low).otherwise(rest)


# Fixed-point units of the integer path: completion in millionths, tier
# coefficients in tenths and weights in hundredths, so every intermediate is
# an exact 64-bit integer.
_P_UNITS = 1_000_000
_TERM = 10 * _P_UNITS                      # one point inside the bracket
_TIERS = (  # (lower bound, A, B x 10, long bonus, short bonus, rewind x10, cap, skip x10, cap, capped)
    (80, 90, 0, 10, 5, 20, 10, 30, 15),
    (50, 30, 6, 5, 2, 15, 8, 20, 10),
    (25, 10, 8, 3, 1, 10, 5, 15, 8),
)
_REST = (0, 0, 10, 0, 0, 10, 3, 10, 5)


def _fixed_point_score(pu: Column, long_ep: Column, w100: Column, r: Column, s: Column) -> Column:
    """Score x 10, rounded half up, as a long; ``pu`` is completion in millionths."""
    def term(spec) -> Column:
        _, a, b10, long_b, short_b, rw10, rcap, sk10, scap = spec
        bonus = F.when(long_ep, F.lit(long_b * _TERM)).otherwise(F.lit(short_b * _TERM))
        rewind = F.least(r * F.lit(rw10 * _P_UNITS), F.lit(rcap * _TERM))
        skip = F.least(s * F.lit(sk10 * _P_UNITS), F.lit(scap * _TERM))
        return (F.lit(a * _TERM) + pu * F.lit(b10) + bonus + rewind - skip) * w100
    cap = F.lit(100 * _TERM * 100)
    expr = F.greatest(F.lit(0), term(_REST))
    for spec in reversed(_TIERS):
        expr = F.when(pu >= spec[0] * _P_UNITS, F.least(cap, term(spec))).otherwise(expr)
    unit = _TERM * 100 // 10               # one tenth of a point, after the weight
    return F.floor((expr + F.lit(unit // 2)) / F.lit(unit)).cast("long")


def engagement_score(completion_pct: str | Column, duration_seconds: str | Column,
                     weight: Column | None = None, skips: Column | int = 0,
                     rewinds: Column | int = 0, scale: int | None = 1) -> Column:
    """Batch engagement score (0-100), rounded half away from zero to ``scale`` places.

    The value is the exact result of the formula on the completion's decimal
    form.  Completions with at most six decimals (all real ones) are scored
    in exact 64-bit fixed point; anything else, and other scales, use exact
    decimal arithmetic.  A NULL completion gives NULL.
    """
    pcol = _col(completion_pct)
    w = weight if weight is not None else _dec("1")
    long_ep = _col(duration_seconds) > LONG_SECONDS
    r = (F.lit(rewinds) if isinstance(rewinds, int) else rewinds)
    s = (F.lit(skips) if isinstance(skips, int) else skips)
    exact = _batch_formula(pcol.cast(_DEC), long_ep, w.cast(_CONST), r.cast("decimal(10,0)"),
                           s.cast("decimal(10,0)"), _dec)
    if scale != 1:
        out = exact if scale is None else F.round(exact, scale)
        return F.when(pcol.isNull(), F.lit(None)).otherwise(out).cast("double")
    pd = pcol.cast("double")
    pu = F.round(pd * F.lit(float(_P_UNITS))).cast("long")
    representable = (F.abs(pd) < F.lit(1e6)) & (pu.cast("double") / F.lit(float(_P_UNITS)) == pd)
    w100 = F.round(w.cast("double") * 100).cast("long")
    fixed = _fixed_point_score(pu, long_ep, w100, r.cast("long"), s.cast("long"))
    return (F.when(pcol.isNull(), F.lit(None).cast("double"))
            .when(representable, fixed.cast("double") / F.lit(10.0))
            .otherwise(F.round(exact, 1).cast("double")))


def stream_engagement_score(completion_pct: str | Column, position_seconds: str | Column,
                            skips: str | Column, rewinds: str | Column) -> Column:
    """Streaming engagement score (0-100), unrounded.

    A NULL counter takes its cap (the full bonus or the full penalty) and a
    NULL completion scores 0, as the streaming job has always done.
    """
    p = _col(completion_pct).cast("double")
    long_ep = _col(position_seconds) > LONG_SECONDS
    r = _col(rewinds).cast("double")
    s = _col(skips).cast("double")

    def capped(x: Column, factor: float, cap: float) -> Column:
        return F.coalesce(F.least(x * factor, F.lit(cap)), F.lit(cap))

    def bonus(long_v: float, short_v: float) -> Column:
        return F.when(long_ep, F.lit(long_v)).otherwise(F.lit(short_v))

    hi = F.least(F.lit(100.0), 90 + bonus(10, 5) + capped(r, 2, 10) - capped(s, 3, 15))
    mid = F.least(F.lit(100.0), 60 + (p - 50) * 0.6 + bonus(5, 2)
                  + capped(r, 1.5, 8) - capped(s, 2, 10))
    low = F.least(F.lit(100.0), 30 + (p - 25) * 1.2 + bonus(3, 1)
                  + capped(r, 1, 5) - capped(s, 1.5, 8))
    rest = F.greatest(F.lit(0.0), p + capped(r, 1, 3) - capped(s, 1, 5))
    return (F.when(p.isNull(), F.lit(0.0))
            .when(p >= 80, hi).when(p >= 50, mid).when(p >= 25, low).otherwise(rest))
