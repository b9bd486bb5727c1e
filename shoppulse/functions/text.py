"""Text columns: phone masking, search tokens and ids."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from .dates import MINUTE_MS, _col

# Search tokens: one per Han character, and one per maximal run of other
# Unicode letters or digits.  Text is lower-cased first; nothing else is
# normalized, so full-width letters stay distinct from ASCII ones.
TOKEN_PATTERN = r"\p{IsHan}|(?:[\p{L}&&[^\p{IsHan}]]|\p{N})+"


def mask_phone(tel: Column | str) -> Column:
    """Keep the first 3 characters, then ``****``, then character 8 onward.

    ``17312341282`` gives ``173****1282``, ``12345`` gives ``123****``, the
    empty string gives ``****`` and NULL stays NULL.
    """
    return F.overlay(_col(tel), F.lit("****"), F.lit(4), F.lit(4))


def search_tokens(text: Column | str) -> Column:
    """Array of search tokens of a text (see ``TOKEN_PATTERN``)."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def has_all_tokens(text: Column | str, keyword: str) -> Column:
    """True when ``keyword`` has a token and all its tokens occur in ``text``."""
    wanted = search_tokens(F.lit(keyword))
    have = search_tokens(text)
    return (F.size(wanted) > 0) & F.forall(wanted, lambda t: F.array_contains(have, t))


def alert_id(mid: Column | str, ts: Column | str) -> Column:
    """Alert key: device id, ``_``, and the epoch minute of ``ts`` (ms)."""
    return F.concat(_col(mid), F.lit("_"), F.floor(_col(ts) / MINUTE_MS).cast("string"))
