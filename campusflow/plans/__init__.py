"""The campus-recruitment pipeline: feeds -> raw -> staged -> cleaned ->
history -> dimensions and fact -> views and reports, with quality checks,
load audits and role policies."""
