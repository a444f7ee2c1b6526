"""Parameters of the build, the extract and the explorer.

Every constant of the method is an argument here, so that a panel can be rebuilt
for other periods, countries and thresholds.  The defaults reproduce the
standard panel.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

# Company keys left out of the standard build because of known data problems in
# their quote history (the standard exclusion list, as published with the method).
DEFAULT_EXCLUDED_COMPANIES: tuple[str, ...] = (
    "123916", "033625", "181283", "313077", "290168", "015520", "034290",
    "201355", "170818", "250484", "024584",
)

# Headquarters countries left out of the standard build because hyper-inflation
# makes their local-currency returns unreliable.
DEFAULT_EXCLUDED_COUNTRIES: tuple[str, ...] = ("ZWE", "BRA", "VEN", "ARG")


@dataclass(frozen=True)
class BuildConfig:
    """Parameters of the panel build.

    ``first_year`` and ``last_year`` are inclusive.  Quotes from 1 December of
    the year before ``first_year`` are kept so that the first return can be
    formed.  ``min_cap`` is in billions of USD and inclusive.  ``floor`` applies
    to price, split factor and return factor in the quote currency.  The
    exclusion lists are values or, for long lists, one-column DataFrames.
    """

    first_year: int = 1999
    last_year: int = 2024
    base_year: int = 2018
    min_cap: float = 0.1
    exclude_companies: tuple[str, ...] = DEFAULT_EXCLUDED_COMPANIES
    exclude_countries: tuple[str, ...] = DEFAULT_EXCLUDED_COUNTRIES
    floor: float = 0.01
    zero_sum_abs_tol: float = 1e-10
    zero_sum_rel_tol: float = 1e-12
    # Largest exchange-rate table (rows) that is broadcast to the quote scan.
    # Rates grow with currencies times calendar days, never with quote volume.
    max_broadcast_rate_rows: int = 5_000_000

    def __post_init__(self) -> None:
        if self.first_year > self.last_year:
            raise ValueError("first_year must not exceed last_year")

    @property
    def window_start(self) -> date:
        return date(self.first_year - 1, 12, 1)

    @property
    def window_end(self) -> date:
        return date(self.last_year, 12, 31)

    @property
    def base_month(self) -> int:
        return self.base_year * 100 + 12

    def extract(self, given: ExtractConfig | None = None) -> ExtractConfig:
        """The quote dates to extract: ``given``, which must cover the study window, or else just that window."""
        if given is None:
            return ExtractConfig(self.window_start, date(self.last_year + 1, 1, 1))
        if given.start > self.window_start or given.end < self.window_end:
            raise ValueError(f"extract dates {given.start} to {given.end} do not cover {self.window_start} to {self.window_end}")
        return given


@dataclass(frozen=True)
class ExtractConfig:
    """Inclusive quote-date range of the extract from the raw feeds."""

    start: date = date(1998, 12, 1)
    end: date = date(2025, 1, 1)


ALL = "All"


@dataclass(frozen=True)
class ExplorerConfig:
    """Parameters of one explorer query over a finished panel.

    ``first_year`` and ``last_year`` default to the last twenty years of the
    panel.  ``country`` and ``sector`` equal to ``"All"`` skip that filter.  An
    empty ``pattern`` skips the name search.  ``nco`` is the row budget of the
    top-and-bottom cut.
    """

    first_year: int | None = None
    last_year: int | None = None
    country: str = ALL
    sector: str = ALL
    pattern: str = ""
    nco: int = 20
    level: str = "companies"
    name_length: int = 30
    window_years: int = 20
    levels: tuple[str, ...] = field(default=("companies", "countries", "sectors"), repr=False)

    def __post_init__(self) -> None:
        if self.level not in self.levels:
            raise ValueError(f"level must be one of {self.levels}")
        if self.nco < 0:
            raise ValueError("nco must not be negative")
