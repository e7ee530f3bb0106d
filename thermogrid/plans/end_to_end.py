"""End-to-end pipeline: landing, curation and reporting."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame

from thermogrid.operators import reports
from thermogrid.plans import curation, landing
from thermogrid.sources.lake import Lake
from thermogrid.sources.tables import Feeds


def profile_cities(
    lake: Lake, feeds: Feeds, days: Sequence[dt.date] | None = None
) -> DataFrame:
    """Land and curate the responses for `days` (all by default), then summarize the curated data by city.

    Stages share data only through the lake and overwrite their previous output, so it is safe to rerun
    after an interruption.
    """
    days = landing.collect_request_days(feeds) if days is None else days
    landing.land(lake, feeds, days)
    curation.curate_folders(lake, days)
    return reports.city_summary(lake.curated.read())
