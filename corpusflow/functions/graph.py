"""Parsing of exported adjacency-list lines ``USER<TAB>FRIEND,FRIEND,...``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# After trimming: decimal USER, a tab, then comma-separated items of digits and spaces (an
# empty item is skipped).  One character class and no repeated group: the regular-expression
# engine would recurse once per item of a long list.  An item such as "1 2" fails its cast.
ADJACENCY_LINE = r"\A([0-9]+)\t([0-9, ]*)\z"

# Leading spaces, and trailing spaces and carriage returns, are not part of a line.
EDGE_JUNK = r"\A +|[ \r]+\z"


def trimmed(line: Column) -> Column:
    return F.regexp_replace(line, EDGE_JUNK, "")


def parse_adjacency(line: Column) -> Column:
    """struct(user_id, friends) of a valid line, else null.

    ``friends`` keeps the listed order, repeats and self-references; ids that do not
    fit a long make the whole line invalid.
    """
    t = trimmed(line)
    user = F.regexp_extract(t, ADJACENCY_LINE, 1).try_cast("long")
    items = F.filter(F.split(F.regexp_extract(t, ADJACENCY_LINE, 2), ",", -1), lambda x: F.trim(x) != "")
    ids = F.transform(items, lambda x: F.trim(x).try_cast("long"))
    ok = t.rlike(ADJACENCY_LINE) & user.isNotNull() & F.forall(ids, lambda x: x.isNotNull())
    return F.when(ok, F.struct(user.alias("user_id"), ids.alias("friends")))
