"""Expressions for vessel speed, course and movement plausibility checks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nearwake.functions.geo import NAUTICAL_MILE_M

METRES_PER_SECOND_PER_KNOT = NAUTICAL_MILE_M / 3600

# Sentinel value that a transponder sends when speed over ground is unavailable.
UNKNOWN_SOG = 102.3

# A position jump is a distance between two fixes greater than slack + speed * elapsed seconds.
JUMP_SLACK_M = 1000
JUMP_SPEED_M_S = 100


def is_position_jump(distance_m: str, elapsed_s: str) -> Column:
    """Check whether ``distance_m`` is too far for a single vessel to travel in ``elapsed_s``."""
    return F.expr(f"{distance_m} > {JUMP_SLACK_M} + {JUMP_SPEED_M_S}D * ({elapsed_s})")


def has_course(cog: str = "cog") -> Column:
    return F.expr(f"{cog} >= 0 AND {cog} < 360")


def has_velocity(sog: str = "sog", cog: str = "cog") -> Column:
    """Check that both speed and course are available."""
    return F.expr(f"{sog} >= 0 AND {sog} < {UNKNOWN_SOG}D") & has_course(cog)


def velocity(sog: str = "sog", cog: str = "cog") -> dict[str, Column]:
    """Return the velocity components ``v_north`` and ``v_east`` in metres per second."""
    speed = f"{sog} * {METRES_PER_SECOND_PER_KNOT}D"
    return {
        "v_north": F.expr(f"{speed} * cos(radians({cog}))"),
        "v_east": F.expr(f"{speed} * sin(radians({cog}))"),
    }


def course_difference(cog1: str, cog2: str) -> Column:
    """Return the smaller angle between two courses (0 to 180), or null if either is unavailable."""
    angle = F.expr(f"least(abs({cog1} - {cog2}), 360 - abs({cog1} - {cog2}))")
    return F.when(has_course(cog1) & has_course(cog2), angle)
