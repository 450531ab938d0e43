"""Tests for registering and querying published releases in the Spark SQL catalog."""

import pytest
from pyspark.errors import AnalysisException, ParseException

from proofmill.cli import main
from proofmill.errors import DataQualityError
from proofmill.operators.evidence_graph.analysis import REPORTS, SQL_NAMES
from proofmill.operators.photos import QualityRules, quality_function_sql
from proofmill.plans import evidence_graph
from proofmill.sources import catalog
from proofmill.sources.releases import current_release, new_release
from proofmill.sources.tables import CLAIMS, PHOTO_LABELS, STORED_OBJECTS
from tests.support.compare import assert_same_rows, collect_rows

PHOTO_QUALITY_SQL = "photo_quality(decode_ok, image_width, image_height, brightness_mean, brightness_std, blur_score)"


@pytest.fixture(scope="module")
def evidence(spark, sample, tmp_path_factory):
    """Publish a release with a stricter photo quality rule than the default and return its output directory."""
    claims, store, labels = (
        table.path(sample) for table in (CLAIMS, STORED_OBJECTS, PHOTO_LABELS)
    )
    output = str(tmp_path_factory.mktemp("the evidence"))
    options = evidence_graph.GraphOptions(rules=QualityRules(120))
    evidence_graph.run(spark, claims, store, output, labels, options)
    return output


def test_new_session_resolves_release_tables_and_sql_function(spark, evidence):
    session = spark.newSession()
    release = catalog.use_current_release(session, evidence)
    for name in release.manifest["tables"]:
        assert_same_rows(
            collect_rows(session.sql(f"TABLE {SQL_NAMES.get(name, name)}")),
            collect_rows(release.table(name)),
            name,
        )
    quality_df = session.sql(
        f"SELECT file_id, rule.* FROM (SELECT file_id, {PHOTO_QUALITY_SQL} AS rule FROM photo_evidence)"
    )
    assert_same_rows(
        collect_rows(quality_df), collect_rows(release.table("photo_evidence"))
    )
    assert "Python" not in quality_df._jdf.queryExecution().executedPlan().toString()
    assert session.sql(
        "SELECT photo_quality(true, 640, 480, 100, 50, 99).issue_flags"
    ).first()[0] == ["too_dark"]


def test_reports_match_release_tables(spark, evidence, output):
    release = current_release(spark, evidence)
    metrics = release.table("photo_quality_eval").first()
    assert (
        catalog.query(release, REPORTS["disputed_photos"]).count()
        == metrics.false_positive + metrics.false_negative
    )
    flag_count = sum(
        len(row["issue_flags"]) for row in collect_rows(release.table("photo_evidence"))
    )
    photo_counts = [
        row.photos for row in catalog.query(release, REPORTS["photo_issues"]).collect()
    ]
    assert sum(photo_counts) == flag_count and photo_counts == sorted(
        photo_counts, reverse=True
    )
    assert main(["sql", evidence, "packets", output]) == 0
    result_df = current_release(spark, output).table("answer")
    assert sum(row.tasks for row in result_df.collect()) == release.rows("review_tasks")


def test_large_worklist_has_sequential_queue_positions(spark, evidence, output):
    tasks_df = spark.range(6000).selectExpr(
        "string(id) AS task_id",
        "'claim' AS claim_id",
        "string(id % 3) AS task_type",
        "if(id % 5 = 0, 'high', 'medium') AS priority",
        "string(nullif(id % 7, 0)) AS source_file_id",
    )
    summary_df = spark.sql(
        "SELECT 'claim' AS claim_id, 'needs_review' AS claim_packet_status, 6000 AS review_task_count"
    )
    photos_df = current_release(spark, evidence).table("photo_evidence")
    tables = dict(
        review_tasks=tasks_df, claim_summary=summary_df, photo_evidence=photos_df
    )
    release = new_release(spark, output).write(parquet=tables)
    release.declare_sql({}, {"photo_quality": quality_function_sql()}).publish("tasks")
    queue = catalog.query(release, REPORTS["worklist"]).collect()
    queue.sort(
        key=lambda row: (
            row.priority,
            row.task_type,
            row.source_file_id or "last",
            row.task_id,
        )
    )
    assert [row.queue_position for row in queue] == list(range(1, 6001))


def test_catalog_switches_releases_atomically_and_ignores_unpublished_runs(
    spark, output
):
    def stage_release(run_id, **extra_tables):
        df = spark.sql(f"SELECT {run_id} AS run, array('a,\\n\"b') AS notes")
        release = new_release(spark, output).write(
            parquet={"one": df, **extra_tables}, csv={"two": df}
        )
        return release.declare_sql(
            {"two": "other"}, {"rule": f"() RETURNS INT RETURN {run_id}"}
        )

    session = spark.newSession()
    query = "SELECT one.run, other.run, rule() FROM one JOIN other USING (notes)"
    first_release = stage_release(1, optional=spark.range(1)).publish("job")
    unpublished_release = stage_release(2)
    catalog.use_current_release(session, output)
    before_switch_df = session.sql(query)
    stage_release(3).publish("job")
    catalog.use_current_release(session, output)
    assert [tuple(df.first()) for df in (before_switch_df, session.sql(query))] == [
        (1, 1, 1),
        (3, 3, 3),
    ]
    with pytest.raises(AnalysisException, match="optional"):
        session.table("optional")
    with pytest.raises(DataQualityError, match="never published"):
        catalog.register_release(unpublished_release)

    spark.sql(f"DROP DATABASE {catalog.register_release(first_release)} CASCADE")
    spark.range(0).createOrReplaceTempView("one")
    result_df = catalog.query(
        first_release,
        "WITH own AS (TABLE one) SELECT run + :more FROM own;",
        {"more": 10},
    )
    assert (
        result_df.first()[0],
        result_df.sparkSession,
        spark.catalog.currentDatabase(),
    ) == (11, spark, "default")
    with pytest.raises(ParseException):
        catalog.query(first_release, "INSERT OVERWRITE one SELECT 9, NULL")
