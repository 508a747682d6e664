"""Table-agnostic lake jobs: generic loads, backfills, compaction and audits."""
