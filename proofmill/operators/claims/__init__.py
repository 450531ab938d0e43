"""Recommend a disposition for each claim from its uploaded materials. Recommendations are not final decisions."""

TRUSTED_BUCKET = "claim-files"
