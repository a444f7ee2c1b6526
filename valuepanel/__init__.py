"""Shareholder value created against the market, computed on Spark.

From monthly and daily security quotes, company masters and daily exchange
rates, the build measures each company's dollar value gained or lost relative
to a capitalisation-weighted market, discounted to a base date, and rolls it
up into a company-year panel.  The explorer slices, totals, searches and ranks
a finished panel by company, country or sector.

Modules:

- :mod:`valuepanel.sources` - table, text and JDBC sources, extracts and sinks;
- :mod:`valuepanel.functions` - column expressions;
- :mod:`valuepanel.operators` - DataFrame-to-DataFrame steps of build and explorer;
- :mod:`valuepanel.plans` - end-to-end jobs composed from the operators;
"""

from valuepanel.config import BuildConfig, ExplorerConfig, ExtractConfig

__all__ = ["BuildConfig", "ExplorerConfig", "ExtractConfig"]
