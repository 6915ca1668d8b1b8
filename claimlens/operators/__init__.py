"""DataFrame jobs: extraction, reshaping, audit, progress and quality reports."""
