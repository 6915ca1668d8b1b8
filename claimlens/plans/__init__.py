"""End-to-end batch pipelines built from the operators."""
