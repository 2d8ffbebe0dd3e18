"""The latest name of every advertised campaign, kept as a stored table.

Campaigns are renamed mid-flight, and the dimension shows the name of the latest
reporting day. Finding it used to take a scan of every ad row ever landed. Here each
newly landed file is merged into a table with one row for each platform and campaign,
which holds all that later files can change: the latest day and the best copy of
it. Merging a file again, or files in another order, gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger.operators.grouping import Order, first_per_group
from adledger.plans.staging import SEARCH_COPY_ORDER, meta_typed, search_copies
from adledger.schemas import FEEDS
from adledger.sources.snapshots import SnapshotStore, new_build

TABLE = "campaign_name_state"
KEYS = ["platform", "campaign_id"]
LATEST_FIRST = Order("date_day", descending=True)
COLUMNS = [*KEYS, "date_day", *(o.column for o in SEARCH_COPY_ORDER)]


def named_rows(raw: DataFrame, feed: str) -> DataFrame:
    """Rows of a feed with all that the choice of a name depends on.

    Of a search campaign-day exported more than once only the kept copy's name counts;
    social rows all do, so the columns that order copies are left empty there.
    """
    if feed == "google_ads_daily":
        return search_copies(raw).select(COLUMNS)
    like = search_copies(raw.sparkSession.createDataFrame([], FEEDS["google_ads_daily"])).select(COLUMNS).schema
    typed = meta_typed(raw).select(*KEYS, "date_day", "campaign_name_raw")
    return typed.select(*(F.col(f.name) if f.name in typed.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in like))


def latest_rows(rows: DataFrame) -> DataFrame:
    """The row that names each platform's campaign: latest day first, rows without a day last."""
    return first_per_group(rows.where(F.col("campaign_id").isNotNull()), KEYS, [LATEST_FIRST, *SEARCH_COPY_ORDER], COLUMNS)


def merge_new_files(spark: SparkSession, landing: str, feed: str, store: SnapshotStore, checkpoint: str, max_files_per_batch: int = 1000) -> None:
    """Merge the files of ``feed`` that landed since the last run into the stored names.

    The stream's checkpoint records which files were merged. A run that stops is
    taken up by the next one; a batch that is merged twice changes nothing.
    """

    def merge(batch: DataFrame, number: int) -> None:
        rows = latest_rows(named_rows(batch, feed))
        if store.has(TABLE):
            rows = latest_rows(rows.unionByName(store.read(TABLE)))
        store.publish({TABLE: store.stage(rows, TABLE, new_build())})

    files = spark.readStream.schema(FEEDS[feed]).option("maxFilesPerTrigger", max_files_per_batch).parquet(landing)
    stream = files.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    stream.awaitTermination()


def campaign_names(store: SnapshotStore) -> DataFrame:
    """``campaign_id``, ``campaign_name`` and ``latest_day`` over both platforms.

    Of several names on the latest day the first in byte order is taken.
    """
    latest = first_per_group(store.read(TABLE), ["campaign_id"], [LATEST_FIRST, Order("campaign_name_raw")], ["campaign_id", "campaign_name_raw", "date_day"])
    return latest.toDF("campaign_id", "campaign_name", "latest_day")
