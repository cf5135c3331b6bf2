"""Jobs that read, validate and write data: ingest, build, load, view, export, and the end-to-end pipeline."""
