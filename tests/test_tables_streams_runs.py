"""Saved tables, streams and the quarterly run, including restarts."""

import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from concordia.config import DEFAULT_POLICY
from concordia.functions.expressions import normalize_revenue
from concordia.operators import contacts, election
from concordia.plans import jobs, pipeline
from concordia.plans.tables import CatalogStore, KeyedFolder, PathStore, TableExistsError
from concordia.session import fresh_location
from concordia.sources.inputs import MissingColumnError, MissingTableError, load_inputs, schema_report
from concordia.streaming import contacts as streams
from tests.conftest import data_root


def bag(df):
    return sorted(map(tuple, df.collect()), key=str)


def test_create_refuses_existing_table_and_keeps_it(spark, golden):
    store = CatalogStore.fresh(spark, fresh_location(spark, "t"))
    r1 = election.master_rule1(golden.companies)
    store.create(r1, "masters")
    with pytest.raises(TableExistsError):
        store.create(r1, "masters")
    assert bag(store.read("masters")) == bag(r1)


def test_append_by_position_reads_its_target(spark, golden):
    store = CatalogStore.fresh(spark, fresh_location(spark, "t"))
    store.create(election.master_rule1(golden.companies), "masters")
    store.append(election.master_rule2(golden.companies, store.read("masters")), "masters")
    assert sorted(r.company_id for r in store.read("masters").collect()) == [1, 1, 6, 15, 16]


def test_staging_tables_are_dropped(spark):
    out = jobs.table_drop_staging(spark, f"{data_root()}/sf0.001").collect()[0]
    assert out.n_tables_left == 1
    assert out.n_lookup_rows == jobs.lookup_row_count(spark, f"{data_root()}/sf0.001").collect()[0].n_rows


def test_merge_twice_changes_nothing(spark, golden):
    store = CatalogStore.fresh(spark, fresh_location(spark, "t"))
    store.create(election.elect_masters(golden.companies, golden.hv_contacts, golden.mv_positions), "masters")
    pipeline.backfill_masters_naics(store, golden)
    once = bag(store.read("masters"))
    pipeline.backfill_masters_naics(store, golden)
    assert bag(store.read("masters")) == once


def test_missing_column_stops_before_anything_runs(spark, golden):
    tables = golden.as_dict()
    tables["hv_contacts"] = tables["hv_contacts"].drop("isDeleted")
    with pytest.raises(MissingColumnError, match="hv_contacts.isDeleted"):
        schema_report(tables)


HV = "contactid long, domain string, primaryCountry string, personalCountry string, lvl string, isSuspended string, isDeleted string, updated_at timestamp"


def test_counts_follow_late_and_repeated_contacts_over_restarts(spark):
    """Contacts arrive in three files, with a restart and a compaction between them. All rows are made up."""
    location = fresh_location(spark, "stream")
    scope = spark.createDataFrame([(1, "a", "US"), (1, "a", "DE"), (2, "a", "US"), (3, "b", "US")], "company_id long, primary_domain string, company_country string")
    day = lambda n: datetime(2025, 1, n)
    row = lambda i, domain, country, n, deleted="0": (i, domain, country, None, "mgr", "0", deleted, day(n))
    files = [
        [row(10, "a", "US", 5)],
        [row(10, "a", "US", 5), row(10, "a", "DE", 2), row(11, "a", "DE", 1), row(12, "a", "US", 1, "1"), row(13, "c", "US", 9)],
        [row(14, "b", "US", 1), row(11, "a", "US", 3), row(10, "a", "FR", 4)],
    ]
    want = [[(1, 1), (2, 1)], [(1, 2), (2, 1)], [(1, 2), (2, 2), (3, 1)]]
    latest = [{10: ("US", 5)}, {10: ("US", 5), 11: ("DE", 1), 12: ("US", 1), 13: ("US", 9)}, {10: ("US", 5), 11: ("US", 3), 12: ("US", 1), 13: ("US", 9), 14: ("US", 1)}]
    for at, rows in enumerate(files):
        spark.createDataFrame(rows, HV).coalesce(1).write.mode("append").parquet(f"{location}/hv.parquet")
        for start, name in ((streams.contact_places_stream, "places"), (streams.latest_contact_stream, "latest")):
            source = streams.file_stream(spark, location, "hv.parquet", spark.createDataFrame([], HV).schema)
            start(source, f"{location}/{name}", f"{location}/_{name}").awaitTermination()
        assert bag(streams.hv_counts(spark, f"{location}/places", scope)) == want[at]
        now = streams.current_state(spark, f"{location}/latest", "contactid").collect()
        assert {r.contactid: (r.primaryCountry, r.updated_at.day) for r in now} == latest[at] and len(now) == len(latest[at])
        if at == 1:
            streams.compact(spark, f"{location}/places", *streams.PLACE)
            streams.compact(spark, f"{location}/latest", "contactid")
            stored = spark.read.parquet(f"{location}/latest/versions/1")
            assert stored.count() == stored.select("contactid").distinct().count() == 4


def test_latest_change_of_a_key_wins(spark):
    path = fresh_location(spark, "changes")
    schema = "company_id bigint, hvc bigint"
    streams.write_changes(spark.createDataFrame([(1, 3), (2, 5)], schema), 0, path)
    streams.write_changes(spark.createDataFrame([(1, 4)], schema), 1, path)
    # A replayed batch overwrites its own folder.
    streams.write_changes(spark.createDataFrame([(1, 4)], schema), 1, path)
    assert bag(streams.current_state(spark, path, "company_id")) == [(1, 4), (2, 5)]


def test_merge_of_one_company_leaves_other_parts_untouched(spark, tmp_path):
    table = KeyedFolder(spark, str(tmp_path / "masters"), "id", parts=8)
    table.write(spark.createDataFrame([(i, "old" if i % 2 else None) for i in range(40)], "id long, naics string"))
    files = lambda: {str(p.relative_to(tmp_path)) for p in tmp_path.rglob("*.parquet") if p.is_file()}
    before = files()
    table.merge_fill_nulls(spark.createDataFrame([(4, "new"), (5, "new"), (99, "new")], "id long, naics string"), "naics")
    assert bag(table.read()) == bag(spark.createDataFrame([(i, "old" if i % 2 else "new" if i == 4 else None) for i in range(40)], "id long, naics string"))
    assert len({f.split("/")[1] for f in before ^ files()}) == 1


def test_run_on_catalog_tables_publishes_dated_tables(spark, golden):
    inputs, schema = {}, f"quarter_{uuid.uuid4().hex[:8]}"
    source = CatalogStore(spark, f"raw_{schema}", fresh_location(spark, "raw"))
    for name, df in golden.as_dict().items():
        source.create(df, f"{name}_20250703")
        inputs[name] = source.name(f"{name}_20250703")
    with pytest.raises(MissingTableError, match="hv_contacts"):
        pipeline.run_quarterly_tables(spark, inputs | {"hv_contacts": "nowhere.hv_contacts"}, schema, "20250723")
    assert not spark.catalog.databaseExists(schema)
    place = fresh_location(spark, schema)
    counts = dict(map(tuple, pipeline.run_quarterly_tables(spark, inputs, schema, "20250723", location=place).collect()))
    assert len(counts) == 13 and counts["masters_20250723"] == 6 and counts["lookup_20250723"] == 12
    assert counts["employee_count_delivery_20250723"] == 5 and counts["relationship_delivery_20250723"] == 2
    pipeline.run_quarterly_tables(spark, inputs, schema, "20251023")
    companies = golden.companies.filter("primary_domain <> 'g.example'")
    source.replace(companies, "companies_20250703")
    again = dict(map(tuple, pipeline.run_quarterly_tables(spark, inputs, schema, "20250723").collect()))
    assert again["masters_20250723"] == 4 == spark.table(f"{schema}.masters_20250723").count()
    assert spark.table(f"{schema}.masters_20251023").count() == 6
    assert len(CatalogStore(spark, schema).tables()) == 26 and len(source.tables()) == 5


def test_interrupted_run_resumes_to_the_same_tables(spark):
    folder = f"{data_root()}/sf0.001"
    i = load_inputs(spark, folder)
    clean_out = fresh_location(spark, "clean")
    clean = bag(pipeline.run_quarterly(spark, i, clean_out))
    out = fresh_location(spark, "resumed")
    store = PathStore(spark, out)
    # Leave the state of a run that stopped right after Rule 2 was appended.
    store.replace(election.master_rule1(i.companies), "masters")
    store.append(election.master_rule2(i.companies, store.read("masters")), "masters")
    pipeline.run_quarterly(spark, i, out, stop_after="naics_qa")
    resumed = bag(pipeline.run_quarterly(spark, i, out))
    assert resumed == clean
    clean_store = PathStore(spark, clean_out)
    for stage in pipeline.STAGES:
        assert bag(store.read(stage)) == bag(clean_store.read(stage)), stage
    assert bag(pipeline.run_quarterly(spark, i, out)) == clean


def test_run_on_changed_data_or_options_redoes_its_stages(spark, tmp_path):
    source, out = str(tmp_path / "in"), fresh_location(spark, "changed")
    tables = load_inputs(spark, f"{data_root()}/sf0.001").as_dict()
    for name, df in tables.items():
        df.write.parquet(f"{source}/{name}.parquet")
    before = dict(map(tuple, pipeline.run_quarterly(spark, load_inputs(spark, source), out, stop_after="masters").collect()))
    c = tables["companies"]
    c.unionByName(c.limit(1).withColumns({
        "company_country": F.lit("US"), "company_status": F.lit("whitelist"), "primary_domain": F.lit("new.example"),
    })).write.mode("overwrite").parquet(f"{source}/companies.parquet")
    inputs = load_inputs(spark, source)
    after = dict(map(tuple, pipeline.run_quarterly(spark, inputs, out, stop_after="masters").collect()))
    assert after["masters"] == before["masters"] + 1 == spark.read.parquet(f"{out}/masters").count()
    prints = {pipeline.run_fingerprint(inputs, DEFAULT_POLICY, changed) for changed in (True, False)}
    assert len(prints) == 2


def test_stream_reads_a_table_of_several_files(spark, tmp_path):
    spark.range(10).repartition(3).write.parquet(str(tmp_path / "t.parquet"))
    stream = streams.file_stream(spark, str(tmp_path), "t.parquet", spark.range(1).schema)
    query = stream.writeStream.format("memory").queryName("several_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("several_files").count() == 10


def test_revenue_keeps_exact_halves(spark):
    values = spark.createDataFrame([("4.0000015",), ("-4.0000015",), ("1e3",), ("1e300",), ("0",)], "t string")
    got = [r[0] for r in values.select(normalize_revenue("t")).collect()]
    assert got == [4000002, -4000002, 1_000_000_000, None, None]
