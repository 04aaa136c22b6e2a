"""Archival of old record versions to keep live replicas small."""

import datetime as dt

from pyspark.sql.functions import coalesce, col, lit

from fundstrata.functions.dates import date_literal, utc_midnight
from fundstrata.operators.latest import latest_per_key
from fundstrata.sources.tables import Table


def archive_versions(
    replica: Table, archive: Table, key: str, closed_before: dt.date
) -> None:
    """Move versions that ended before ``closed_before`` to the archive, and deduplicate both tables.

    The archive is written first, so a failure between the writes leaves versions in both tables and loses
    no data. Moved versions are upserted, replacing any archived copy. An externally created archive is
    instead rewritten once in full to drop its stale open rows and duplicates.
    """
    versions = replica.read()
    version_key = [key, "start_at"]
    is_expired = coalesce(
        col("end_at") < utc_midnight(date_literal(closed_before)), lit(False)
    )
    if archive.create_like(versions, version_key).state().keys:
        archive.merge(versions.filter(is_expired).distinct(), version_key)
    else:
        archived = archive.read().filter(col("end_at").isNotNull())
        combined = (
            versions.filter(is_expired)
            .withColumn("__moved", lit(True))
            .unionByName(archived, allowMissingColumns=True)
        )
        archive.overwrite(
            latest_per_key(combined, version_key, ["__moved"]).drop("__moved"),
            keys=version_key,
        )
    replica.overwrite(versions.filter(~is_expired).distinct(), keys=version_key)
