"""Schema contracts for the published evidence tables."""

_MODEL_SCHEMA = "provider string, model_name string, model_version string, prompt_version string, schema_version string"

OUTPUT_SCHEMAS = {
    "claim_files": """file_id string, claim_id string, kind string, object_key string, file_exists boolean,
        file_size_bytes bigint, sha256 string, material_index int, annotation_key string""",
    "photo_evidence": """file_id string, claim_id string, object_key string, file_size_bytes bigint, sha256 string,
        material_index int, decode_ok boolean, image_width bigint, image_height bigint, aspect_ratio double,
        megapixels double, brightness_mean double, brightness_std double, blur_score double, perceptual_hash string,
        decode_error string, quality_score double, issue_flags array<string>, needs_review boolean""",
    "document_spans": """file_id string, form_id bigint, claim_id string, field_type string, field_name string,
        field_value string, box array<double>, box_valid boolean, needs_review boolean, evidence_node_id string""",
    "review_tasks": """task_id string, claim_id string, task_type string, priority string, source_file_id string,
        status string, reason string, suggested_action string""",
    "evidence_nodes": """node_id string, claim_id string, node_type string, source_file_id string,
        requires_human_confirmation boolean, created_by string, payload_json string""",
    "claim_summary": """claim_id string, file_count bigint, photo_count bigint, document_count bigint,
        review_task_count bigint, photo_review_count bigint, document_review_count bigint,
        claim_packet_status string""",
    "photo_model_runs": f"""run_id string, claim_id string, file_id string, status string, input_image_sha256 string,
        response_id string, requested_at timestamp, finished_at timestamp, latency_ms double, error_code string,
        error_message string, {_MODEL_SCHEMA}""",
    "photo_damage_evidence": f"""run_id string, claim_id string, file_id string, status string,
        vehicle_visible boolean, target_vehicle_clear boolean, damage_visible boolean, damaged_parts array<string>,
        damage_types array<string>, uncertainty_reasons array<string>, severity_hint string,
        evidence_description string, confidence double, needs_review boolean, {_MODEL_SCHEMA}""",
}
