"""Detect whether scores from an expert with a conflict of interest changed a tender award.

Findings are indicators for manual review.
"""

EVIDENCE_BUCKET = "audit-evidence"

# Required document type for each file role.
DOCUMENT_TYPES = {
    "expert_recommendation": "recommendation_record",
    "committee_minutes": "committee_minutes",
}
