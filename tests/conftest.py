"""Shared fixtures: a local Spark session and the test data directories."""

import os
from pathlib import Path

import pytest
from cohortwatch.operators import probing
from cohortwatch.session import build_session
from tests.support import TABLES, connect

# Synthetic skew for the sample tables: one hot key, value or row makes up a third of each table.
_SKEW_QUERIES = {
    "assessments": """
        WITH hot AS (
            SELECT * REPLACE (
                if(assessment_id % 3 = 0, ' UNASSIGNED', student_id) AS student_id,
                if(assessment_id % 3 = 1, NULL, programme) AS programme,
                if(assessment_id % 6 < 2, 0.6, low_performance_probability)
                    AS low_performance_probability
            )
            FROM assessments
        )
        FROM hot
        UNION ALL
        SELECT * EXCLUDE (copy) FROM (SELECT *, unnest(range(250)) AS copy FROM (FROM hot LIMIT 1))
    """,
    "graduates": """
        SELECT * REPLACE (
            record_id * 1000000007 AS record_id,
            if(record_id % 3 = 0, 'HOT', institution) AS institution,
            if(record_id % 3 = 1, 3.25, final_cgpa) AS final_cgpa,
            if(record_id % 50 = 0, '', programme) AS programme,
            NULL::DOUBLE AS gpa_200
        )
        FROM graduates
    """,
    "course_records": """
        SELECT * REPLACE (
            if(record_id % 3 = 0, NULL, school) AS school, NULL::INTEGER AS medu,
            NULL::VARCHAR AS mjob, NULL::VARCHAR AS fjob, 17 AS age
        )
        FROM course_records
    """,
    "upload_rows": """
        FROM upload_rows
        UNION ALL
        SELECT * REPLACE (-unnest(range(1, 1200)) AS row_id) FROM (FROM upload_rows LIMIT 1)
    """,
    "adviser_decisions": """
        SELECT * REPLACE (if(decision_id % 3 = 0, 'UNASSIGNED', student_id) AS student_id)
        FROM adviser_decisions
    """,
    "followups": """
        SELECT * REPLACE (if(followup_id % 3 = 0, 'UNASSIGNED', student_id) AS student_id)
        FROM followups
    """,
}


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "8g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:+UseTransparentHugePages",
            "spark.sql.shuffle.partitions": "8",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


def _write_derived_tables(
    source_dir: str, target_dir: Path, table_queries: dict[str, str]
) -> str:
    connection = connect(source_dir)
    for table in TABLES:
        query = table_queries.get(table, f"FROM {table}")
        connection.sql(query).write_parquet(str(target_dir / f"{table}.parquet"))
    return str(target_dir)


@pytest.fixture(scope="session")
def skewed_dir(sample_dir, tmp_path_factory) -> str:
    return _write_derived_tables(
        sample_dir, tmp_path_factory.mktemp("skewed"), _SKEW_QUERIES
    )


@pytest.fixture(scope="session")
def empty_dir(sample_dir, tmp_path_factory) -> str:
    table_queries = {table: f"FROM {table} LIMIT 0" for table in TABLES}
    return _write_derived_tables(
        sample_dir, tmp_path_factory.mktemp("empty"), table_queries
    )


@pytest.fixture
def as_if_large(monkeypatch) -> None:
    """Force small inputs through the partitioning and salting paths used for large datasets."""
    monkeypatch.setattr(probing, "MIN_ROWS_PER_PROBE", 1)


@pytest.fixture
def output_dir(tmp_path) -> str:
    return str(tmp_path / "output")
