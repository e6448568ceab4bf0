"""Code decoding, lookups, market folding and banding as column expressions.

Small fixed lookups become map literals: they are constants of the plan, so no
join, no broadcast and no shuffle is needed, and decoding stays inside codegen.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sellerlake.functions import lookups as L
from sellerlake.functions.text import strip_white


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def map_literal(mapping: Mapping) -> Column:
    """A MapType literal holding ``mapping``."""
    items = []
    for k, v in mapping.items():
        items.extend([F.lit(k), F.lit(v)])
    return F.create_map(*items)


def lookup(c: Column | str, mapping: Mapping, default: Column | None = None) -> Column:
    """``mapping[c]``; a missing or null key gives ``default`` (null when not given)."""
    key = _col(c)
    found = F.when(key.isNotNull(), F.try_element_at(map_literal(mapping), key))
    return found if default is None else F.coalesce(found, default)


def code_label(c: Column | str, labels: Mapping[int, str]) -> Column:
    """Decode an integer code; an unknown code gives its digits, null gives null."""
    key = _col(c)
    return lookup(key, labels, key.cast("string"))


def order_status_label(c: Column | str) -> Column:
    return code_label(c, L.ORDER_STATUS_LABELS)


def band(c: Column | str, bands: Iterable[tuple[float, str]], closed: str = "left") -> Column:
    """Label a number by left-closed bands given as (lower bound, label), ascending.

    With ``closed="right"`` each band is (lower, upper] instead, so the lowest bound
    itself gets no label.  Values below the first bound, and nulls, give null.
    """
    value = _col(c)
    expr = None
    for lower, label in sorted(bands, key=lambda b: b[0], reverse=True):
        test = value >= lower if closed == "left" else value > lower
        expr = F.when(test, F.lit(label)) if expr is None else expr.when(test, F.lit(label))
    return expr


def canonical_country_code(c: Column | str) -> Column:
    """Trimmed, upper-cased ship country with city codes and aliases merged; '' and null give null."""
    cleaned = F.upper(strip_white(c))
    code = lookup(cleaned, L.COUNTRY_CODE_ALIASES, cleaned)
    return F.when(cleaned != "", code)


def sales_market(code: Column | str) -> Column:
    """Fold a country code into the sales scheme: Europe and Oceania merge, others stay."""
    c = _col(code)
    return (F.when(c.isin(*L.SALES_EUROPE_CODES), F.lit(L.EUROPE))
            .when(c.isin(*L.SALES_OCEANIA_CODES), F.lit(L.OCEANIA))
            .otherwise(c))


def sales_country_code(ship_country: Column | str) -> Column:
    """Upper-cased ship country (white space kept) with EAST read as US, SYD as AU and UK as GB."""
    up = F.upper(_col(ship_country))
    return lookup(up, {"EAST": "US", "SYD": "AU", "UK": "GB"}, up)


def warehouse_market(country: Column | str) -> Column:
    """Fold a warehouse country into the warehouse scheme (central Europe to 欧洲)."""
    c = _col(country)
    return F.when(c.isin(*L.WAREHOUSE_EUROPE_COUNTRIES), F.lit(L.EUROPE)).otherwise(c)


def risk_scope_country(scope_code: Column | str) -> Column:
    """Country name of a risk record's scope code; unknown codes give 未知国家."""
    return lookup(scope_code, L.RISK_SCOPE_COUNTRY_NAMES, F.lit(L.UNKNOWN_COUNTRY))


def fold_account_europe(name: Column | str) -> Column:
    """Replace each European site name inside an account name with 欧洲, then lower-case."""
    pattern = "|".join(L.ACCOUNT_EUROPE_SITES)
    return F.lower(F.regexp_replace(_col(name), pattern, L.EUROPE))
