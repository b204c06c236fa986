"""Contact evidence and current contact state kept up to date while exports arrive as a stream.

Nothing is dropped for lateness: the stateful steps have no watermark, so a row with an older change time still counts, and a
late version never replaces a newer one because the current state is a maximum over versions. Contacts are kept as distinct
(domain, country, contact) and people as distinct (company, person); companies are joined when counts are read, so a company
record that changes later needs no replay.

Each micro-batch writes only what it adds or changes, to a folder of the table named after the batch. A replayed batch
overwrites its own folder, so replays are harmless. `compact` merges the changes so far into one version of the table, which
readers then take together with the later changes only. Folders that a version covers may be removed at any time.
Progress is saved in the query's checkpoint folder, so a restarted query continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from concordia.config import DEFAULT_POLICY, Policy
from concordia.functions.expressions import contact_counts, contact_country
from concordia.operators.contacts import count_contacts_by_group

CONTACT_VERSION_FIELDS = ["domain", "primaryCountry", "personalCountry", "lvl", "isSuspended", "isDeleted"]


def file_stream(spark: SparkSession, directory: str, table: str, schema, files_per_trigger: int = 100) -> DataFrame:
    """The Parquet table `table` of `directory`, a folder of files or a single file, read as a stream."""
    path = f"{directory.rstrip('/')}/{table}"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    first = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path).select("path").first()
    if first and first["path"].endswith(f"/{table}"):  # a stream reads folders only
        return reader.option("pathGlobFilter", table).parquet(directory)
    return reader.parquet(path)


BATCH = "batch"


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Write one micro-batch's new or changed rows below the table folder `path`, under its batch id."""
    batch.write.mode("overwrite").parquet(f"{path}/changes/{BATCH}={batch_id}")


def _last_compacted(spark: SparkSession, path: str) -> int | None:
    try:
        return spark.read.parquet(f"{path}/compacted").agg(F.max(BATCH)).first()[0]
    except AnalysisException:  # never compacted
        return None


def _stored(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest complete version and of all later changes, each with its batch."""
    changes, last = spark.read.parquet(f"{path}/changes"), _last_compacted(spark, path)
    if last is None:
        return changes
    version = spark.read.parquet(f"{path}/versions/{last}").withColumn(BATCH, F.lit(last))
    return version.unionByName(changes.filter(F.col(BATCH) > last))


def current_state(spark: SparkSession, path: str, *key: str) -> DataFrame:
    """The current table: for each key, its row from the latest batch that changed it."""
    rows = _stored(spark, path)
    latest = F.max_by(F.struct(*[c for c in rows.columns if c != BATCH]), F.col(BATCH)).alias("row")
    return rows.groupBy(*key).agg(latest).select("row.*")


def compact(spark: SparkSession, path: str, *key: str) -> None:
    """Merge all changes so far into a new version with one row per key. It counts only once it is complete."""
    last = spark.read.parquet(f"{path}/changes").agg(F.max(F.col(BATCH).cast("int"))).first()[0]
    if last is None or last == _last_compacted(spark, path):
        return
    current_state(spark, path, *key).write.mode("overwrite").parquet(f"{path}/versions/{last}")
    spark.createDataFrame([(last,)], f"{BATCH} int").write.mode("append").parquet(f"{path}/compacted")


def _start(result: DataFrame, path: str, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(lambda batch, batch_id: write_changes(batch, batch_id, path))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


PLACE = ("primary_domain", "company_country", "contactid")
PERSON = ("company_id", "person_id")


def contact_places_stream(contacts: DataFrame, path: str, checkpoint: str,
                          policy: Policy = DEFAULT_POLICY, available_now: bool = True) -> StreamingQuery:
    """Every distinct (domain, resolved country, contact) that counts, written once, from a stream of contact rows."""
    places = contacts.filter(contact_counts(policy) & F.col("domain").isNotNull() & F.col("contactid").isNotNull()).select(
        F.col("domain").alias("primary_domain"), contact_country(policy).alias("company_country"), "contactid"
    )
    return _start(places.dropDuplicates(), path, checkpoint, available_now)


def hv_counts(spark: SparkSession, path: str, scope: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Distinct counting contacts per scoped company id, from the places stored so far."""
    places = current_state(spark, path, *PLACE).withColumn("is_mgr", F.lit(False))
    counts = count_contacts_by_group(scope, places, ["company_id"], policy)
    return counts.select("company_id", F.col("n").cast("bigint").alias("hvc"))


def company_people_stream(positions: DataFrame, path: str, checkpoint: str,
                          policy: Policy = DEFAULT_POLICY, available_now: bool = True) -> StreamingQuery:
    """Every distinct (company, person) of the counted source, written once, from a stream of position rows."""
    people = positions.filter(
        (F.col("person_source") == F.lit(policy.person_source)) & F.col("person_id").isNotNull() & F.col("company_id").isNotNull()
    ).select(*PERSON)
    return _start(people.dropDuplicates(), path, checkpoint, available_now)


def mv_counts(spark: SparkSession, path: str, scope: DataFrame) -> DataFrame:
    """Distinct people per scoped company id, from the people stored so far."""
    counts = current_state(spark, path, *PERSON).groupBy("company_id").agg(F.count(F.lit(1)).cast("bigint").alias("mvc"))
    return counts.join(scope.select("company_id").distinct(), "company_id", "left_semi")


def latest_contact_stream(contacts: DataFrame, path: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """One current row per contact id: the version with the greatest change time (NULL lowest),
    ties broken by the other fields compared as text in byte order, NULL lowest."""
    best = F.max(F.struct("updated_at", *CONTACT_VERSION_FIELDS)).alias("v")
    state = contacts.filter(F.col("contactid").isNotNull()).groupBy("contactid").agg(best).select(
        "contactid", *[F.col(f"v.{c}").alias(c) for c in CONTACT_VERSION_FIELDS], F.col("v.updated_at").alias("updated_at")
    )
    return _start(state, path, checkpoint, available_now, "update")
