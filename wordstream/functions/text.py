"""Tokens, initials and lengths.

Tokens are the pieces of a text split at every single space (U+0020).  Nothing
is normalized: case, punctuation, tabs and newlines stay inside tokens, and
repeated, leading or trailing spaces give empty tokens, which are counted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Initials the initial statistic accepts (upper case only).
INITIALS = ("S", "P", "R")
# Token lengths, in code points, the length statistic accepts.
LENGTHS = (6, 8, 11)


def split_tokens(text: Column) -> Column:
    """Array of the space-separated pieces of ``text``, empty pieces kept."""
    return F.split(text, " ", -1)


def token_initial(token: Column) -> Column:
    """First code point of a token; NULL for the empty token."""
    return F.when(F.length(token) > 0, F.substring(token, 1, 1))


def token_length(token: Column) -> Column:
    """Length of a token in code points (a combining mark counts as one)."""
    return F.length(token)


def accepted_initial(token: Column, initials=INITIALS) -> Column:
    """The token's initial when it is one of ``initials``, else NULL."""
    first = F.substring(token, 1, 1)
    return F.when(first.isin(*initials), first)


def accepted_length(token: Column, lengths=LENGTHS) -> Column:
    """The token's length when it is one of ``lengths``, else NULL."""
    n = F.length(token)
    return F.when(n.isin(*lengths), n)
