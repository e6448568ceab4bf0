"""Text column functions: SKU clean-up, account names, composite listing identifiers.

All are built-in Spark expressions, so they stay inside whole-stage code generation.
Java regular expressions treat ``\\s`` as ASCII only, so Unicode white space is spelled
out as the ``White_Space`` property's members.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters: ASCII \s plus next line, no-break spaces, the
# typographic spaces, line and paragraph separators and the ideographic space.
WHITE_SPACE = r"[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
# The CJK Unified Ideographs block, used to pick the site out of an account name.
CJK_RANGE = r"\x{4E00}-\x{9FFF}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_white(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(_col(c), rf"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def clean_sku(c: Column | str) -> Column:
    """Drop everything from the first '(' and every white-space character; null stays null."""
    no_suffix = F.regexp_replace(_col(c), r"(?s)\(.*", "")
    return F.regexp_replace(no_suffix, WHITE_SPACE, "")


def account_name_eu(c: Column | str) -> Column:
    """Pan-European account name: trimmed, lower-cased, one trailing 站 removed."""
    return F.regexp_replace(F.lower(strip_white(c)), "站$", "")


def site_of(name: Column | str) -> Column:
    """The CJK characters of a name, in order ('' when there are none)."""
    return F.regexp_replace(_col(name), f"[^{CJK_RANGE}]", "")


def split_listing_identifier(c: Column | str) -> Column:
    """Split ``account$seller_sku$x-asin@sku`` into a struct of prefix, account, sku, seller_sku, asin.

    A null, an identifier without '@', fewer than three '$' parts or no '-' in the
    third part gives a struct of nulls.
    """
    item = _col(c)
    at = F.instr(item, "@")
    prefix = F.substring_index(item, "@", 1)
    parts = F.split(prefix, r"\$")
    third = F.get(parts, 2)
    dash = F.instr(third, "-")
    ok = item.isNotNull() & (at > 0) & (F.size(parts) >= 3) & third.isNotNull() & (dash > 0)
    after_at = F.substring(item, at + 1, F.length(item))
    asin = F.substring(third, dash + 1, F.length(third))

    def keep(v: Column) -> Column:
        return F.when(ok, v)

    return F.struct(
        keep(prefix).alias("prefix"),
        keep(F.get(parts, 0)).alias("account"),
        keep(after_at).alias("sku"),
        keep(F.get(parts, 1)).alias("seller_sku"),
        keep(asin).alias("asin"),
    )
