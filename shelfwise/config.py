"""Planning parameters.

Every literal the planning rules depend on lives here, so a job can be re-run for another season, business
unit or date range by building a new :class:`PlanConfig` instead of editing code.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

# Store formats that count as regular shops.
SHOP_FORMATS = ("A", "B", "C", "D", "M")
# Divisions that are not merchandise (fees, services); their lines are never sales of a product.
NON_MERCH_DIVISIONS = (0, 79)
# The remote fulfilment centre: not a shop, excluded as selling and as ringing location.
FULFILMENT_STORE = 9300
# Business units whose products are planned.
PLANNED_SOARS = (101, 105)
# Season codes of the planned season (fall and winter of 2017).
PLANNED_SEASON_CODES = ("H7", "F7")
# Selling statuses that count as full-price demand (regular and promotion).
REGULAR_STATUSES = ("R", "P")
# Business-unit name fragments that put a division in scope for the assortment history.
SCOPE_UNIT_WORDS = ("APPAREL", "TOOL", "HOME")


@dataclasses.dataclass(frozen=True)
class PlanConfig:
    """Frozen set of rule parameters; defaults reproduce the 2017 fall/winter apparel plan."""

    # candidate window: exclusive bounds on tran_date
    candidate_after: dt.date = dt.date(2017, 4, 30)
    candidate_before: dt.date = dt.date(2017, 12, 31)
    # elasticity demand window: exclusive bounds on tran_date
    elasticity_after: dt.date = dt.date(2017, 4, 1)
    elasticity_before: dt.date = dt.date(2018, 3, 31)
    # elasticity price window: inclusive bounds on start_date
    price_from: dt.date = dt.date(2017, 4, 1)
    price_to: dt.date = dt.date(2018, 3, 31)
    # stock and receipt window of the candidate stage (calendar 2017), inclusive
    stock_from: dt.date = dt.date(2017, 1, 1)
    stock_to: dt.date = dt.date(2017, 12, 31)
    # assortment history windows, inclusive
    history_receipts_from: dt.date = dt.date(2017, 1, 29)
    history_receipts_to: dt.date = dt.date(2018, 1, 27)
    history_stock_from: dt.date = dt.date(2017, 2, 5)
    history_stock_to: dt.date = dt.date(2018, 2, 3)
    history_sales_from: dt.date = dt.date(2017, 1, 1)
    history_min_week: int = 201700
    history_year: int = 2017
    history_group: int = 803

    shop_formats: tuple[str, ...] = SHOP_FORMATS
    non_merch_divisions: tuple[int, ...] = NON_MERCH_DIVISIONS
    fulfilment_store: int = FULFILMENT_STORE
    soar_range: tuple[int, int] = PLANNED_SOARS
    season_codes: tuple[str, ...] = PLANNED_SEASON_CODES
    regular_statuses: tuple[str, ...] = REGULAR_STATUSES
    scope_words: tuple[str, ...] = SCOPE_UNIT_WORDS

    # candidate stage
    top_members: int = 15000
    nearest_members: int = 10
    stock_limit: int = 6

    # elasticity stage
    min_weeks: int = 30
    fit_after_week: int = 201600
    min_window: int = 4
    rcond: float = 1e-9
    zero_tolerance: float = 1e-9
    round_digits: int = 9

    # jobs
    soar: int = 103
    season: str = "fw"
    div_groups: tuple[str, ...] = ("38", "41_43")
    exclude_stores: tuple[int, ...] = (FULFILMENT_STORE,)

    # selection: "all" scores candidates against every earlier pick; "seed" against the first pick only
    neutral_diagonal: bool = False
    interactions: str = "all"

    def with_(self, **changes) -> "PlanConfig":
        return dataclasses.replace(self, **changes)


DEFAULT = PlanConfig()

JOB_KEY = ("store_a", "soar_no", "div_group", "season")
