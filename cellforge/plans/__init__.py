"""End-to-end jobs that write stored tables: ingest, QC, publish and the staged study driver."""
