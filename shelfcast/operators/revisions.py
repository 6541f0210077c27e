"""Apply corrections and late-arriving rows to daily sales that are already loaded."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct

from shelfcast.functions.months import month_start
from shelfcast.operators.cleaning import clean_sales
from shelfcast.operators.sieve import split_by_bloom_filter
from shelfcast.operators.skew import salted_anti_join
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.sources.scratch import materialize

_DAY_KEY = ["date", *SERIES_KEYS]


def _deduplicate_revisions(revisions: DataFrame) -> DataFrame:
    values = struct(*(name for name in revisions.columns if name not in _DAY_KEY))
    latest = max_by(values, struct("received_at", "revision_id")).alias("latest")
    return revisions.groupBy(*_DAY_KEY).agg(latest).select(*_DAY_KEY, "latest.*")


def get_latest_revisions(raw_revisions: DataFrame) -> DataFrame:
    """Return the most recently received valid revision for each date, store and family."""
    return _deduplicate_revisions(clean_sales(raw_revisions).dropna(subset=_DAY_KEY))


def add_revision_metadata(sales: DataFrame) -> DataFrame:
    """Add ``revision_id`` and ``received_at`` if missing. Both are null on unrevised rows."""
    if "revision_id" in sales.columns:
        return sales
    return sales.withColumns(
        {
            "revision_id": lit(None).cast("bigint"),
            "received_at": lit(None).cast("timestamp"),
        }
    )


def merge_revisions(
    sales: DataFrame, latest_revisions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replace all rows of each revised key. Return the rows that skip the join, and the rest.

    Previously revised rows keep their metadata and are deduplicated with the new revisions, so the
    merge is idempotent and independent of batch order. A Bloom filter lets nearly all unrevised
    rows skip the join and its shuffle.
    """
    with_metadata = add_revision_metadata(sales)
    candidates, unmatched = split_by_bloom_filter(
        with_metadata.filter(col("revision_id").isNull()), latest_revisions, _DAY_KEY
    )
    unrevised = salted_anti_join(materialize(candidates), latest_revisions, _DAY_KEY)
    revised = with_metadata.filter(col("revision_id").isNotNull())
    current = _deduplicate_revisions(
        revised.unionByName(latest_revisions, allowMissingColumns=True)
    )
    return unmatched, unrevised.unionByName(current).select(*with_metadata.columns)


def get_revised_months(latest_revisions: DataFrame) -> DataFrame:
    """Return the distinct (store, family, month) keys that have a revision."""
    return latest_revisions.select(
        *SERIES_KEYS, month_start("date").alias("month")
    ).distinct()


def add_revised_flag(monthly: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Add ``revised``, true if the row's store, family and month have a revision."""
    flags = get_revised_months(latest_revisions).withColumn("revised", lit(True))
    return monthly.join(flags, list(SERIES_MONTH_KEYS), "left").fillna(
        {"revised": False}
    )
