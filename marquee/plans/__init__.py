"""Jobs and reports: the curated-table builds, the ranking reports over them,
and ready-to-run entry points over a folder of deliveries."""
