"""Bring a finished build up to date with later deliveries of quotes.

Only companies with an update are read again from the quotes.  The company-months and
returns of all others are taken from the stored build; what changes for them is the
market, so their values are summed again from the stored returns.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame

from valuepanel.operators.returns import attach_month_ordinal, company_month_returns
from valuepanel.operators.updates import apply_updates, latest_updates
from valuepanel.plans.build import BuildTables
from valuepanel.session import checkpointed


def update_build(stored: BuildTables, updates: DataFrame) -> BuildTables:
    """The stages of the build as they are with ``updates`` applied to the quotes of ``stored``.

    If the updates change which months have a quote at all, returns across those months
    change for every company and are computed anew from the stored company-months.
    """
    latest = checkpointed(latest_updates(updates))
    affected = checkpointed(latest.select("gvkey").distinct())
    inputs = stored.inputs
    quotes = apply_updates(inputs.quotes.join(affected, "gvkey", "left_semi").select(*inputs.quotes.columns), latest, stored.cfg.extract())
    changed = checkpointed(BuildTables(replace(inputs, quotes=quotes), stored.cfg).company_months())

    def others(table: DataFrame) -> DataFrame:
        return table.join(affected, "gvkey", "left_anti").select(*table.columns)

    updated = BuildTables(replace(inputs, quotes=apply_updates(inputs.quotes, latest, stored.cfg.extract())), stored.cfg)
    updated.monthly = others(stored.monthly).unionByName(changed)
    before, after = ({r.month for r in t.ordinals.collect()} for t in (stored, updated))  # at most the months of the study
    if before == after:
        own = company_month_returns(attach_month_ordinal(changed, updated.ordinals))
        updated.returns = checkpointed(others(stored.returns).unionByName(own.select(*stored.returns.columns)))
    return updated
