"""DataFrame-to-DataFrame operators: records, ingest, views, matching and merchants."""
