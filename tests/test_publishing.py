import uuid

import pytest
from pitwall.plans.reports import write_report_bundle
from pitwall.sources.store import Store
from pitwall.warehouse import catalog
from pitwall.warehouse.build import write_warehouse
from pitwall.warehouse.queries import FAILURES_BY_TEAM_SQL
from pitwall.warehouse.schema import TABLES
from tests.archive import BLUE, RED, table
from tests.support import rows


@pytest.fixture(scope="module")
def star(spark, season):
    names = [(RED, "Écurie 速 🏁 " * 5000), (BLUE, "Blue"), (3, None)]
    teams = table(spark, "constructors", "constructor_id constructor_name", names)
    return write_warehouse(season.replacing(constructors=teams), Store(spark))


def test_catalog_tables_preserve_rows_comments_and_defaults(spark, star, tmp_path):
    namespace = f"racing_{uuid.uuid4().hex}"
    for _ in range(2):
        catalog.create_warehouse(spark, namespace, str(tmp_path))
        catalog.load_catalog(spark, namespace, star)
    catalog.create_warehouse(spark, namespace, str(tmp_path))

    row_counts = {spec.name: star.table(spec.name).count() for spec in TABLES}
    assert rows(catalog.list_catalog_columns(spark, namespace)) == sorted(
        (spec.name, column.name, ordinal, column.type, row_counts[spec.name])
        for spec in TABLES
        for ordinal, column in enumerate(spec.columns, start=1)
    )
    fact_table = f"{namespace}.fact_result"
    assert (
        spark.catalog.getTable(fact_table).description == "One row per driver and race"
    )
    assert all(column.description for column in spark.catalog.listColumns(fact_table))
    spark.sql(f"INSERT INTO {fact_table} (driver_sk, season) VALUES (1, 1900)")
    inserted = spark.table(fact_table).filter("season = 1900")
    assert rows(inserted, "points", "laps", "pit_stops", "retired") == [
        (0, 0, 0, False)
    ]


def test_sql_parameters_are_bound_as_literals(star):
    def query_failures(category):
        return rows(
            catalog.run_sql(
                star, FAILURES_BY_TEAM_SQL, {"season": 2023, "category": category}
            )
        )

    # Simulate a SQL injection attempt.
    assert query_failures("x' OR '1' = '1'; DROP VIEW dim_team; --") == []
    assert query_failures("Abandono mecanico") == [("Blue", "Engine", 1, 1, 0)]
