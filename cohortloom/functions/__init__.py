"""Row-level column expressions and array helpers."""
