"""Call OCR engines and vision models, and parse their untrusted output into typed facts.

Models only extract facts. All decisions are made by downstream rules.
"""

ASSESSMENT_TASK = "damage_assessment"
REPORT_TASK = "damage_report"
AUDIT_TASK = "audit_fact"

REQUEST_KEY = ("task", "subject_id", "file_id", "input_sha256")
"""Composite key linking a response to its request. The content hash stops responses to stale input from matching."""
