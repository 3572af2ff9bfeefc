"""End-to-end jobs: credit history, provisions, collections, cohorts and validation."""
