"""Predefined queries that access exported tables through a database and a catalog.

The database is embedded, so each result is materialized to scratch storage before the database is dropped.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lakeward.entities import CHILD, CHILDREN_FIRST, PARENT
from lakeward.functions.times import DEFAULT_ZONE
from lakeward.operators.joins import union_all
from lakeward.operators.mapping import is_invalid, select_with_entity_label, to_lake
from lakeward.plans.grids import TimeGrid
from lakeward.plans.ranges import TimeRange
from lakeward.session import materialize, run_concurrently
from lakeward.sources.catalog import CatalogTable, create_database, run_sql
from lakeward.sources.dataset import HISTORY, SCHEMAS, Dataset

JOINED_DATES = TimeRange.of_dates(date(2023, 12, 5), date(2023, 12, 6))
SLICED_DATES = TimeRange.of_dates(date(2023, 12, 5), date(2023, 12, 9))

ARCHIVED_SUBMISSIONS_SQL = """
SELECT DISTINCT workflow_id, w.user
FROM IDENTIFIER(:lake_workflows) w
WHERE create_time >= CAST(:start AS TIMESTAMP_LTZ) AND create_time < CAST(:end AS TIMESTAMP_LTZ)
"""

# Scan the children once and pre-aggregate by the set of parents their copies reference, so a large family joins as
# one row. Each set is counted once per submitter, even if the submitter owns several of its parents.
COUNTS_PER_SUBMITTER_SQL = """
WITH families AS (
    SELECT parents, count(*) AS results
    FROM (SELECT sort_array(collect_set(workflow_id_id)) AS parents FROM IDENTIFIER(:lake_results) GROUP BY id)
    GROUP BY parents
), members AS (
    SELECT explode(parents) AS workflow_id, sha2(to_json(parents), 256) AS family, results FROM families
), counted AS (
    SELECT s.user, workflow_id, if(family IS NULL, 0, max(results)) AS results
    FROM archived_submissions s LEFT JOIN members USING (workflow_id)
    GROUP BY GROUPING SETS ((s.user, workflow_id), (s.user, family))
)
SELECT c.user, count(workflow_id) AS workflows, sum(results) AS results FROM counted c GROUP BY c.user
"""

OUTCOMES_PER_TYPE_SQL = """
SELECT workflow_type, workflow_status, count(*) AS workflows, max(update_time) AS last_edit
FROM archivable_parents
GROUP BY workflow_type, workflow_status
"""


def lake_sql_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived workflows and results per submitter using parameterized SQL over catalog tables and a view."""
    dataset = Dataset(spark, data_dir)
    database = create_database(spark, dataset.scratch("catalog"))
    parameters = {
        "start": f"{HISTORY.start} {DEFAULT_ZONE}",
        "end": f"{HISTORY.end} {DEFAULT_ZONE}",
    }
    for name in ("lake_workflows", "lake_results"):
        parameters[name] = CatalogTable.register(
            spark, f"{database}.{name}", SCHEMAS[name], dataset.location(name)
        ).name
    return run_sql(
        spark,
        COUNTS_PER_SUBMITTER_SQL,
        parameters,
        views={"archived_submissions": ARCHIVED_SUBMISSIONS_SQL},
    )


def lake_insert_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert all valid parents into a new catalog table by column position and return its contents."""
    dataset = Dataset(spark, data_dir)
    name = f"{create_database(spark, dataset.scratch('catalog'))}.workflows"
    table = CatalogTable.register(spark, name, PARENT.lake_schema)
    table.insert(_archivable_parents(dataset))
    return table.read()


def temp_view_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate valid parents by type and status using SQL over a temporary view."""
    parents_df = _archivable_parents(Dataset(spark, data_dir))
    return run_sql(
        spark, OUTCOMES_PER_TYPE_SQL, views={"archivable_parents": parents_df}
    )


def _archivable_parents(dataset: Dataset) -> DataFrame:
    return to_lake(
        PARENT, dataset.read("src_workflow").filter(~is_invalid(PARENT)), DEFAULT_ZONE
    )
