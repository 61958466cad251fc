"""Flat-plane geometry predicates on (decl, ra) columns.

Coordinates are plain numbers: no range check, no spherical distance and no
wrap at ra = 360.  All predicates treat edges as inside and evaluate to false,
never null, so they can be used in filters and in projected flags alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def _finite_number(value) -> Column:
    c = _c(value)
    return c.isNotNull() & ~F.isnan(c)


def valid_position(ra="ra", decl="decl") -> Column:
    """A row has a usable position when ra and decl are both set and not NaN."""
    ra_c, decl_c = F.col(ra) if isinstance(ra, str) else ra, F.col(decl) if isinstance(decl, str) else decl
    return _finite_number(ra_c) & _finite_number(decl_c)


def rect_usable(min_decl, max_decl, min_ra, max_ra) -> Column:
    """A rectangle can match rows when no bound is null or NaN and each minimum
    is at most its maximum.  A request "across ra 0" (min_ra > max_ra) matches nothing."""
    bounds = [min_decl, max_decl, min_ra, max_ra]
    ok = _finite_number(bounds[0])
    for b in bounds[1:]:
        ok = ok & _finite_number(b)
    return ok & (_c(min_decl) <= _c(max_decl)) & (_c(min_ra) <= _c(max_ra))


def _literal_usable(bounds) -> bool:
    if any(b is None or b != b for b in bounds):
        return False
    return bounds[0] <= bounds[1] and bounds[2] <= bounds[3]


def in_rect(decl, ra, min_decl, max_decl, min_ra, max_ra) -> Column:
    """Point inside a rectangle, all four edges included; never true on a null
    or NaN coordinate or an unusable rectangle.

    With literal bounds this is four plain comparisons, so a filter on it
    reaches the Parquet reader as pushed filters (NaN sorts above every number
    in Spark, so it fails the upper bound).  With column bounds it is wrapped
    to be false rather than null.
    """
    decl_c = F.col(decl) if isinstance(decl, str) else decl
    ra_c = F.col(ra) if isinstance(ra, str) else ra
    bounds = [min_decl, max_decl, min_ra, max_ra]
    if not any(isinstance(b, Column) for b in bounds):
        if not _literal_usable(bounds):
            return F.lit(False)
        return ((decl_c >= F.lit(min_decl)) & (decl_c <= F.lit(max_decl))
                & (ra_c >= F.lit(min_ra)) & (ra_c <= F.lit(max_ra)))
    inside = (
        (decl_c >= _c(min_decl)) & (decl_c <= _c(max_decl))
        & (ra_c >= _c(min_ra)) & (ra_c <= _c(max_ra))
    )
    return F.coalesce(
        inside & valid_position(ra_c, decl_c) & rect_usable(min_decl, max_decl, min_ra, max_ra),
        F.lit(False),
    )


def boxes_meet(a, b) -> Column:
    """Two boxes, each given as (min_decl, max_decl, min_ra, max_ra), share at
    least one point (touching edges count); false when either is unusable."""
    a0, a1, a2, a3 = (_c(x) for x in a)
    b0, b1, b2, b3 = (_c(x) for x in b)
    meet = (a0 <= b1) & (a1 >= b0) & (a2 <= b3) & (a3 >= b2)
    return F.coalesce(meet & rect_usable(*a) & rect_usable(*b), F.lit(False))


def box_within(inner, outer) -> Column:
    """The whole of box ``inner`` lies inside box ``outer``, edges included."""
    i0, i1, i2, i3 = (_c(x) for x in inner)
    o0, o1, o2, o3 = (_c(x) for x in outer)
    within = (i0 >= o0) & (i1 <= o1) & (i2 >= o2) & (i3 <= o3)
    return F.coalesce(within & rect_usable(*inner) & rect_usable(*outer), F.lit(False))
