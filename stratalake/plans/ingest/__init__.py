"""Jobs that ingest raw source responses into the bronze layer and inspect bronze documents."""
