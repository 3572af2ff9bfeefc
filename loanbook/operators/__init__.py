"""Table-level building blocks: status classes, relations, enrichment and schedules."""
