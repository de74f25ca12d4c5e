"""End-to-end jobs and queries, each module beside the answer SQL of its queries (*.sql)."""
