"""Jobs that rewrite the visit archive into a new folder; the old archive stays as it is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runway import schemas
from runway.functions.visits import utc_date
from runway.operators import archive_care
from runway.sources import tables_dir as src
from runway.workspace import new_run


def archive_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The repaired archive: no empty rows, sub-categories restored, one spelling per region."""
    folder = new_run(spark, "archive-repair").path("visit_archive")
    archive_care.repaired_visits(src.visit_archive(spark, tables_dir)).write.mode("errorifexists").parquet(folder)
    return spark.read.schema(schemas.VISIT_SCHEMA).parquet(folder)


ARCHIVE_REPAIR_SQL = """
WITH v AS (SELECT *, lower(trim(state, ' ')) AS region FROM visit_archive
           WHERE COALESCE(category, "type", state, sub_category, ip_address, CAST(pid AS VARCHAR),
                          CAST(date_time AS VARCHAR)) IS NOT NULL),
s AS (SELECT category, "type", sub_category AS usual FROM v WHERE sub_category IS NOT NULL GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY category, "type" ORDER BY count(*) DESC, sub_category) = 1),
r AS (SELECT region, state AS spelling FROM v WHERE state IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY region ORDER BY count(*) DESC, state) = 1)
SELECT v.category, date_time, v."type", pid, spelling AS state, COALESCE(sub_category, usual) AS sub_category, ip_address
FROM v LEFT JOIN s ON s.category = v.category AND s."type" = v."type" LEFT JOIN r ON r.region = v.region
"""


def compact_archive(visits: DataFrame, folder: str, files: int) -> DataFrame:
    """Write visits into ``files`` files in a new folder, laid out for filters on date and on region; read back."""
    laid_out = archive_care.laid_out_by_date_and_region(visits, files)
    laid_out.write.mode("errorifexists").option("maxRecordsPerFile", 0).parquet(folder)
    return visits.sparkSession.read.schema(visits.schema).parquet(folder)


def archive_compaction(spark: SparkSession, tables_dir: str, files: int = 64) -> DataFrame:
    """The archive rewritten into few files, with the number of them that each date and region needs."""
    folder = new_run(spark, "archive-compaction").path("visit_archive")
    compacted = compact_archive(src.visit_archive(spark, tables_dir), folder, files)
    event_date = utc_date(F.col("date_time")).cast("string")
    return archive_care.files_needed(compacted, {"event_date": event_date, "state": F.col("state")})
