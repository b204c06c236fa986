"""The quarterly run: elect masters, count contacts, deliver four attribute corrections and the
relationship edges, and report the rows of every stage.

Every stage writes its full result below the output location, named after the stage. A stage is
recorded as done only after its table is complete, together with a fingerprint of inputs and options. A
restarted run skips the stages recorded for the same fingerprint and redoes the first unrecorded stage
and every stage after it from scratch, so a run stopped after any write (say after Rule 2 rows
were appended, or after the industry-code fill) ends with the tables of one uninterrupted run.
"""

from __future__ import annotations

import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from concordia.config import DEFAULT_POLICY, Policy
from concordia.operators import contacts, election, propagation, relationships
from concordia.plans.tables import CatalogStore, PathStore
from concordia.session import cut_lineage
from concordia.sources.inputs import Inputs, check_required_columns, load_catalog_inputs

STAGES = (
    "masters", "lookup",
    "employee_count_qa", "employee_count_delivery",
    "revenue_qa", "revenue_delivery",
    "logo_qa", "logo_delivery",
    "naics_qa", "naics_delivery",
    "master_edges", "sibling_edges", "relationship_delivery",
)

ATTRIBUTE_STAGES = {
    "employee_count": propagation.EMPLOYEE_COUNT,
    "revenue": propagation.REVENUE,
    "logo": propagation.LOGO,
    "naics": propagation.NAICS,
}


def build_masters(store: CatalogStore | PathStore, inputs: Inputs, table: str = "masters",
                  scores_table: str = "rule3_scores", policy: Policy = DEFAULT_POLICY) -> None:
    """Write the masters table rule by rule.

    Rule 1 creates the table (replacing any earlier attempt), Rule 2 is appended, the Rule 3 scores go to a
    staging table outside the results, and Rule 3 is appended from it. Which domains Rules 2 and 3 decide comes
    from one pass over the companies.
    """
    c = inputs.companies
    rules = election.save_rule_domains(c, policy)
    store.replace(election.master_rule1(c, policy), table)
    store.append(election.master_rule2(c, None, policy, rules), table)
    candidates = election.rule3_candidates(c, None, policy, rules)
    scores = election.candidate_scores(candidates, inputs.hv_contacts, inputs.mv_positions, policy)
    if isinstance(store, CatalogStore):
        store.replace(scores, scores_table)
        store.append(election.master_rule3(c, store.read(scores_table), policy), table)
        store.drop(scores_table)
    else:  # the output location holds results only
        store.append(election.master_rule3(c, cut_lineage(scores), policy), table)


def backfill_masters_naics(store: CatalogStore | PathStore, inputs: Inputs, table: str = "masters",
                           drop_blank: bool = False, policy: Policy = DEFAULT_POLICY) -> None:
    """Add the industry-code column to the saved masters and fill its NULLs from the code lists."""
    masters = store.read(table)
    ids = masters.select("company_id").distinct()
    codes = propagation.naics_rollup(inputs.company_naics.join(ids, "company_id", "left_semi"), drop_blank, policy)
    if isinstance(store, CatalogStore):
        if "naics" not in masters.columns:
            store.add_column(table, "naics", "string")
        store.merge_fill_nulls(table, codes, "company_id", "naics")
    else:
        # A folder table is rewritten by the merge anyway, so the new column is added in the same write.
        if "naics" not in masters.columns:
            masters = propagation.add_column(masters, "naics", "string")
        store.update(propagation.merge_fill_nulls(masters, codes, "company_id", "naics"), table)


def run_fingerprint(inputs: Inputs, policy: Policy, changed_only: bool) -> str:
    """A digest of the input data and the options; a rerun on other data or with other options redoes every stage.

    Inputs read from files count by path, length and change time of each file, others by their rows. Each gives one row.
    """
    parts = [repr(policy), str(changed_only)]
    for name, df in inputs.as_dict().items():
        try:
            state = df.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        except AnalysisException:
            state = df
        row = F.xxhash64(*[F.col(c) for c in state.columns]).cast("decimal(38,0)")
        parts.append(f"{name} {state.agg(F.count(F.lit(1)), F.sum(row)).first()}")
    return hashlib.sha256("\n".join(parts).encode("utf-8")).hexdigest()


class StageLog:
    """Records of completed stages below the output location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = f"{location.rstrip('/')}/_stages"

    def done(self, stage: str, fingerprint: str) -> bool:
        try:
            rows = self.spark.read.text(f"{self.location}/{stage}").collect()
        except AnalysisException:
            return False
        return bool(rows) and json.loads(rows[0].value).get("inputs") == fingerprint

    def mark(self, stage: str, fingerprint: str) -> None:
        doc = json.dumps({"stage": stage, "inputs": fingerprint})
        self.spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("overwrite").text(
            f"{self.location}/{stage}"
        )


def _stage_builders(store: CatalogStore | PathStore, inputs: Inputs, policy: Policy, changed_only: bool):
    c = inputs.companies

    salts = []  # of the pair joins: one table for the four attributes

    def masters():
        elected = cut_lineage(election.elect_masters(c, inputs.hv_contacts, inputs.mv_positions, policy))
        store.replace(propagation.naics_backfill(elected, inputs.company_naics, policy=policy), "masters")

    def lookup():
        store.replace(
            contacts.build_contact_lookup(c, store.read("masters"), inputs.hv_contacts, inputs.mv_positions, policy),
            "lookup",
        )

    builders = {"masters": masters, "lookup": lookup}
    for attr, spec in ATTRIBUTE_STAGES.items():
        def qa(spec=spec, attr=attr):
            if not salts:
                salts.append(propagation.pair_salts(store.read("masters"), c, policy))
            siblings = propagation.sibling_code_lists(inputs.company_naics, policy) if spec is propagation.NAICS else None
            store.replace(
                propagation.attribute_qa(store.read("masters"), c, store.read("lookup"), spec, policy, siblings, salts[0]),
                f"{attr}_qa",
            )

        def delivery(spec=spec, attr=attr):
            store.replace(propagation.attribute_delivery(store.read(f"{attr}_qa"), spec), f"{attr}_delivery")

        builders[f"{attr}_qa"] = qa
        builders[f"{attr}_delivery"] = delivery

    def master_edges():
        store.replace(
            relationships.master_relationships(store.read("masters"), c, inputs.company_relations, policy=policy),
            "master_edges",
        )

    def sibling_edges():
        store.replace(
            relationships.sibling_relationships(store.read("masters"), c, inputs.company_relations, policy),
            "sibling_edges",
        )

    def relationship_delivery():
        m, s = store.read("master_edges"), store.read("sibling_edges")
        keys = relationships.relationship_mismatch_keys(m, s)
        deliver = relationships.relationship_delivery_changed if changed_only else relationships.relationship_delivery
        store.replace(deliver(m, keys, limit=None), "relationship_delivery")

    builders.update(master_edges=master_edges, sibling_edges=sibling_edges, relationship_delivery=relationship_delivery)
    return builders


def run_quarterly_tables(
    spark: SparkSession, names: dict[str, str], schema: str, run_date: str, policy: Policy = DEFAULT_POLICY,
    changed_only: bool = False, location: str | None = None,
) -> DataFrame:
    """Run the quarterly job on catalog tables and publish every stage as table STAGE_RUNDATE; returns (table_name, n_rows).

    `names` gives the catalog name of each input. A missing table or column stops the run before anything is written. All
    stages are written under staging names first and only renamed once the last is complete, so a failed run leaves the tables
    of its date as they were. A rerun replaces the tables of its own date only. `location` is for a schema that is still to be created.
    """
    if not re.fullmatch(r"\d{8}", run_date):
        raise ValueError("the run date must be written as YYYYMMDD")
    inputs = load_catalog_inputs(spark, names)
    check_required_columns(inputs.as_dict())
    staging = CatalogStore(spark, schema, location, prefix=f"staging_{run_date}_")
    builders = _stage_builders(staging, inputs, policy, changed_only)
    try:
        for stage in STAGES:
            builders[stage]()
        for stage in STAGES:
            staging.publish(stage, f"{stage}_{run_date}")
    finally:
        for stage in STAGES:
            staging.drop(stage)
    published = CatalogStore(spark, schema)
    return stage_counts(published, tuple(f"{s}_{run_date}" for s in STAGES)).withColumnRenamed("stage", "table_name")


def stage_counts(store: CatalogStore | PathStore, stages: tuple[str, ...] = STAGES) -> DataFrame:
    """(stage, n_rows) read back from the written tables."""
    parts = [store.read(s).agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(s).alias("stage"), "n_rows")
             for s in stages]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_quarterly(
    spark: SparkSession,
    inputs: Inputs,
    output: str,
    policy: Policy = DEFAULT_POLICY,
    resume: bool = True,
    changed_only: bool = False,
    stop_after: str | None = None,
) -> DataFrame:
    """Run (or resume) the quarterly job into `output` and return (stage, n_rows).

    Required input columns are checked before anything is written. `changed_only=True` publishes
    only the edges of mismatching keys instead of the all-or-nothing delivery.
    `stop_after` ends the run after the named stage, as an operator would between hand-offs.
    """
    check_required_columns(inputs.as_dict())
    store = PathStore(spark, output)
    log = StageLog(spark, output)
    fingerprint = run_fingerprint(inputs, policy, changed_only)
    builders = _stage_builders(store, inputs, policy, changed_only)
    redo = not resume
    for stage in STAGES:
        if redo or not log.done(stage, fingerprint):
            redo = True
            builders[stage]()
            log.mark(stage, fingerprint)
        if stage == stop_after:
            return stage_counts(store, STAGES[: STAGES.index(stage) + 1])
    return stage_counts(store)
