"""Operators to resolve, verify and profile a catalog's text, document, image and audio assets."""

MODALITIES = ("audio", "document", "image", "text")
STORE_BUCKET = "asset-store"
ORIGIN_BUCKET = "asset-origin"
