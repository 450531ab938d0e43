"""SQL table names and predefined reports for analysts querying an evidence release."""

SQL_NAMES = {
    "document_spans": "document_evidence",
    "photo_labels": "photo_human_labels",
    "photo_quality_eval": "photo_eval_metrics",
}
"""SQL aliases for release tables. Tables not listed keep their original names."""

# A global window would sort all review tasks in one partition. Instead, 1,023 rows sampled by hash act as range
# boundaries, each row finds its range by binary search, and only the range sizes are summed in a single partition.
WORKLIST = """
WITH tasks AS (
    SELECT task_id, claim_id, task_type, priority, source_file_id,
        struct(priority != 'high', task_type, source_file_id IS NULL, source_file_id, task_id) AS turn
    FROM review_tasks
), fence AS (
    SELECT sort_array(collect_list(turn)) AS posts
    FROM (SELECT turn FROM tasks ORDER BY xxhash64(task_id), task_id LIMIT 1023)
), sections AS (
    SELECT * EXCEPT (posts), aggregate(
        array(512, 256, 128, 64, 32, 16, 8, 4, 2, 1), 0,
        (passed, step) -> if(get(posts, passed + step - 1) <= turn, passed + step, passed)
    ) AS section
    FROM (SELECT *, (SELECT posts FROM fence) AS posts FROM tasks)
), queue AS (
    SELECT *, ahead + row_number() OVER (PARTITION BY section ORDER BY turn) AS queue_position
    FROM sections JOIN (
        SELECT section, sum(count(*)) OVER (ORDER BY section) - count(*) AS ahead FROM sections GROUP BY section
    ) USING (section)
), photos AS (
    SELECT file_id AS source_file_id, decode_ok,
        photo_quality(decode_ok, image_width, image_height, brightness_mean, brightness_std, blur_score) AS rule
    FROM photo_evidence
)
SELECT task_id, queue_position, claim_id, task_type, priority, source_file_id, claim_packet_status, review_task_count,
    decode_ok, rule.quality_score, rule.issue_flags
FROM queue JOIN claim_summary USING (claim_id) LEFT JOIN photos USING (source_file_id)
"""

REPORTS = {
    "worklist": WORKLIST,
    "packets": """
        SELECT claim_packet_status, count(*) AS claims, sum(file_count) AS files, sum(review_task_count) AS tasks
        FROM claim_summary GROUP BY ALL ORDER BY claims DESC
    """,
    "photo_issues": """
        SELECT issue, count(*) AS photos, count(DISTINCT claim_id) AS claims, avg(quality_score) AS mean_score
        FROM photo_evidence LATERAL VIEW explode(issue_flags) AS issue GROUP BY ALL ORDER BY photos DESC, issue
    """,
    "disputed_photos": """
        SELECT file_id, claim_id, labeler_id, needs_review, issue_flags, usable_for_review, needs_reshoot
        FROM photo_evidence JOIN photo_human_labels USING (claim_id, file_id)
        WHERE needs_review != (usable_for_review IS NOT TRUE OR needs_reshoot IS TRUE)
    """,
}
"""Queries for the open task queue, claims by status, photo issues, and photos where human label and rule disagree."""
