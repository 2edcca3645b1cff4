"""Program definitions and compliance-history expressions.

A facility's registry row carries, per program, an enrollment flag, a
quarterly compliance history (one character per quarter) and a count of
formal enforcement actions. These helpers turn those columns into values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Program:
    code: str
    flag: str
    history: str | None
    actions: str | None
    history_length: int | None


# The four programs and the registry columns that describe each:
# CAA (air), CWA (water), RCRA (hazardous waste), GHG (greenhouse gas).
PROGRAMS = (
    Program("CAA", "air_flag", "caa_3yr_compl_qtrs_history", "caa_formal_action_count", 12),
    Program("CWA", "npdes_flag", "cwa_13qtrs_compl_history", "cwa_formal_action_count", 13),
    Program("RCRA", "rcra_flag", "rcra_3yr_compl_qtrs_history", "rcra_formal_action_count", 12),
    Program("GHG", "ghg_flag", None, None, None),
)
PROGRAM_CODES = tuple(p.code for p in PROGRAMS)
HISTORY_PROGRAMS = tuple(p for p in PROGRAMS if p.history)
HISTORY_CODES = tuple(p.code for p in HISTORY_PROGRAMS)

# Characters a quarterly history may hold; S and V mark a non-compliant quarter.
HISTORY_CHARS = "_SVUW"
NONCOMPLIANT_PATTERN = "[SV]"

# A facility is a recurring violator with at least this many bad quarters.
RECURRING_QUARTERS = 3


def flag_is_yes(c) -> Column:
    """True only for the exact flag 'Y'; 'y', 'N' and NULL are false, never NULL."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c == F.lit("Y"), F.lit(False))


def noncompliant_quarters(history) -> Column:
    """Number of upper-case S or V quarters in a history; NULL history gives NULL."""
    history = F.col(history) if isinstance(history, str) else history
    return F.regexp_count(history, F.lit(NONCOMPLIANT_PATTERN)).cast("int")


def is_active(registry_flag="fac_active_flag", geometry="wkb_geometry") -> Column:
    """Active facility: flag exactly 'Y' and a stored location."""
    return flag_is_yes(registry_flag) & F.col(geometry).isNotNull()
