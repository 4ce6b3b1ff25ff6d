"""How often other campaigns wrote to a campaign's members before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DAYS_BEFORE = 90


def response_by_contacts(cases: DataFrame, written_to: DataFrame, starts: dict[str, dt.date], days_before: int = DAYS_BEFORE) -> DataFrame:
    """Responders among ``cases (campaign, user_id, contacted, responder)`` by the number
    of other campaigns that wrote to the user in the days before.

    ``written_to (campaign, user_id)`` may repeat; ``starts`` has each campaign's first
    day.  A user's contacts are one short array, at most as long as the list of
    campaigns, so campaigns are never paired with each other.
    """
    begun = cases.sparkSession.createDataFrame(list(starts.items()), "campaign string, start date")
    contacts = (written_to.select("campaign", "user_id").join(begun, "campaign")
                .groupBy("user_id").agg(F.collect_set(F.struct("campaign", "start")).alias("contacts")))
    earlier = F.filter("contacts", lambda c: c["start"].between(F.date_sub("start", days_before), F.date_sub("start", 1)))
    return (cases.join(begun, "campaign").join(contacts, "user_id", "left")
            .select("contacted", "responder", F.coalesce(F.size(earlier), F.lit(0)).cast("long").alias("prior_contacts"))
            .groupBy("contacted", "prior_contacts")
            .agg(F.count(F.lit(1)).alias("cases"), F.count_if("responder").alias("responders"))
            .withColumn("response_rate", F.col("responders") / F.col("cases")))
